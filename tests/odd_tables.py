"""Build edge-case tables by injecting synthetic dirty values into the smallest sample dataset."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import TABLE_SCHEMAS, get_data_folder, write_tables

NON_NULLABLE_COLUMNS = {"source_file", "file_name", "provider", "folder"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\xa0",
    "0",
    "NA",
    "-",
    "a;b, c/ ;",
    'x"y\\',
    "1\n",
    "é<&>'",
    "٣٤",
    "🚀",
    "123456789" * 2,
]
EDGE_CASE_FILE_NAMES = [
    "loose.csv",
    "K202601.ESTABELE.csv",
    "x.D202401.y.K202402.SOCIOCSV07.csv",
]

EDGE_CASE_LINES = [
    b"",
    b"\r",
    b";",
    b'""',
    b'"',
    b'a"b;c',
    b'"a" ;b',
    b";" * 40,
    b' 7 ;"";x',
]
EDGE_CASE_LINES.append(b'"a""b";"c;d";\\;\xe3\x85\r\r')
EDGE_CASE_FEATURES = [
    None,
    7,
    "text",
    [],
    {
        "cnpj": 5,
        "nome": True,
        "latitude": "1.5",
        "longitude": 2,
        "n_socios": 2**31,
        "emails": "a",
        "socios": {},
    },
    {"latitude": 1, "longitude": -2.5e1, "n_socios": 0, "phones": ["<1>", 2, None]},
    {"latitude": 1, "longitude": 1, "razao_social": "", "nome": "&amp;"},
    {
        "latitude": 0.5,
        "longitude": 999.0,
        "n_socios": -(2**31),
        "socios": ["", None, 3, {"name": "", "nome": "n"}, {}],
    },
    {
        "latitude": 0.5,
        "longitude": 1.0,
        "n_socios": 2.5,
        "socios": [f"'{number}'" for number in range(25)],
    },
]
EDGE_CASE_BODIES = [
    *[None, "", "null", "[]", "7", '"features"', '{"features": {}}'],
    *['{"features": [{}]} x', '{"features": [{}]}]', "1,2"],
    json.dumps({"meta": {"source_base": 1}, "features": EDGE_CASE_FEATURES}),
    " \n"
    + json.dumps(
        {"meta": {"source_base": ""}, "Features": EDGE_CASE_FEATURES}, indent=2
    )
    + "\n",
]
EDGE_CASE_BOXES = [
    ["-999", "999", "-999", "999"],
    ["-30", "0", "-60", "-50"],
    ["0", "-30", "-60", "-50"],
    ["1", None, "2", "3"],
    [],
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    tables = {name: _generate_dirty_rows(name, rng) for name in TABLE_SCHEMAS}
    for row in [
        row
        for name in ("estabelecimentos", "empresas", "socios")
        for row in rng.sample(tables[name], 12)
    ]:
        row["source_file"] = rng.choice(EDGE_CASE_FILE_NAMES[::2])
    file_names = {row["source_file"] for row in tables["dump_lines"]} | {
        *EDGE_CASE_FILE_NAMES,
        "one.QUALSCSV.csv",
    }
    _append(
        tables["dump_lines"],
        [{"source_file": "one.QUALSCSV.csv", "raw_line": b"single field"}],
    )
    for name in sorted(file_names):
        _append(
            tables["dump_lines"],
            [{"source_file": name, "raw_line": line} for line in EDGE_CASE_LINES],
        )
    _append(
        tables["map_documents"],
        [{"file_name": "odd.json", "body": body} for body in EDGE_CASE_BODIES],
    )
    _append(
        tables["city_boxes"],
        [
            {"city": f"Odd {box}", "uf": "XX", "boundingbox": box}
            for box in EDGE_CASE_BOXES
        ],
    )
    return write_tables(folder, **tables)


def _generate_dirty_rows(name: str, rng: random.Random) -> list[dict]:
    """Duplicate 10% of a sample table's rows, then corrupt about 4% of the values in nullable string columns."""
    table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
    rows = table.to_pylist()
    _append(rows, [dict(row) for row in rng.sample(rows, len(rows) // 10)])
    string_columns = [
        field.name
        for field in table.schema
        if field.type == "string" and field.name not in NON_NULLABLE_COLUMNS
    ]
    for row in rows:
        for column in string_columns:
            value = row[column]
            if value is not None and rng.random() < 0.04:
                dirty_values = [
                    rng.choice(EDGE_CASE_TEXTS),
                    f"\xa0{value}\t",
                    value.lower(),
                    value.lstrip("0"),
                ]
                row[column] = rng.choice(dirty_values)
    return rows


def _append(rows: list[dict], new_rows: list[dict]) -> None:
    """Append rows in place, assigning new IDs if the table has an ID column."""
    key = next(iter(rows[0]))
    next_id = max(row[key] for row in rows) + 1 if key.endswith("_id") else None
    rows.extend(
        row | {key: next_id + offset} if next_id else row
        for offset, row in enumerate(new_rows)
    )
