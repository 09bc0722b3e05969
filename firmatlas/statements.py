"""Render the ``.sql`` files next to the jobs, which define each job's result in DuckDB SQL.

They are simple reference implementations, and the tests compare each job against its own. A file can read the
results of other files by listing them in a ``-- uses:`` line, inline another as a subquery with ``$name``, and use
the macros below.
"""

import re
from pathlib import Path

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
_TRIM_SQL = rf"concat('').regexp_replace('^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"

# Most macros are chained onto a value, as in nome.$trimmed. ASCII folding covers Latin letters only.
SQL_MACROS = {
    "space": f"[{_WHITESPACE_CHARS}]",
    "text": "concat('')",
    "trimmed": _TRIM_SQL,
    "digits": "concat('').regexp_replace('[^0-9]', '', 'g')",
    "folded": (
        r"concat('').strip_accents().translate('ºª' || chr(160), 'oa ').regexp_replace('[^\x00-\x7F]', '', 'g')"
        r".regexp_replace('[\t-\r ]+', ' ', 'g').trim().upper()"
    ),
    "number": rf"{_TRIM_SQL}.regexp_extract('^[+-]?[0-9]{{1,3}}(\.[0-9]+)?$').nullif('')::DOUBLE",
    "date": "regexp_extract('^(19|[2-9][0-9])[0-9]{6}$').try_strptime('%Y%m%d')::DATE",
    "amount": "regexp_extract('^[0-9]{1,15},[0-9]{2}$').replace(',', '.').nullif('')::DECIMAL(17, 2)",
    "pieces": (
        f"concat('').string_split_regex('[;,/]').list_transform(lambda p: (p).{_TRIM_SQL})"
        ".list_filter(lambda p: p <> '')"
    ),
    "in_order_once": (
        "list_transform(lambda v: [v]).list_reduce(lambda a, b: if(list_has_all(a, b), a, a || b), []::VARCHAR[])"
    ),
    "json_text": """concat('').regexp_extract('^".*').nullif('').json_extract_string('$')""",
    "month": (
        r"coalesce(nullif(regexp_extract(source_file, 'K(\d{6})\.', 1), ''),"
        r" regexp_extract(source_file, '\.D(\d{6})\.', 1))"
    ),
}


def render_statement(name: str, *folders: Path) -> str:
    """Build a self-contained query for a job. SQL files are looked up in the package and in ``folders``."""
    paths = [
        path
        for folder in (Path(__file__).parent, *folders)
        for path in folder.rglob("*.sql")
    ]
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def resolve_dependencies(cte_name: str) -> list[str]:
        dependencies = " ".join(
            re.findall("^-- uses: (.*)", sql_by_name[cte_name], re.MULTILINE)
        ).split()
        return [
            upstream
            for dependency in dependencies
            for upstream in resolve_dependencies(dependency)
        ] + [cte_name]

    def expand_macros(sql: str) -> str:
        return re.sub(
            r"\$([a-z_]+)",
            lambda match: SQL_MACROS.get(match[1])
            or f"({expand_macros(sql_by_name[match[1]])})",
            sql,
        )

    ctes = [
        f"{cte_name} AS (\n{expand_macros(sql_by_name[cte_name])})"
        for cte_name in dict.fromkeys(resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
