"""All URLs in these tests are synthetic."""

import json
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmatlas.llm.jobs import SITE_RULES, url_verdicts
from firmatlas.llm.url_filter import (
    ALLOW,
    BLOCK,
    SOFT_TERMS,
    STRICT_TERMS,
    SiteRule,
    Vocabulary,
    with_url_verdicts,
)
from tests.llm.support import assert_input_columns_preserved, with_colliding_columns
from tests.support import rows_of


def pages(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


def make_rules_df(spark, rules):
    return spark.createDataFrame(
        list(map(tuple, rules)), "verdict string, host string, path string"
    ).coalesce(1)


@pytest.fixture(params=["list", "table"])
def given_as(request, spark):
    """Return a converter to each supported rule format: a list or a DataFrame."""
    return (
        list if request.param == "list" else lambda rules: make_rules_df(spark, rules)
    )


def collect_url_verdicts(spark, urls, *columns, **options) -> list[tuple]:
    return [
        row[1:]
        for row in rows_of(
            with_url_verdicts(pages(spark, urls), **options), "page_id", *columns
        )
    ]


def by_brute_force(url: str) -> tuple:
    host_and_path = re.split("[?#]", url.partition("://")[2])[0]
    host = host_and_path.split("/")[0].encode().lower().decode()
    path = host_and_path[len(host) :]
    matches = [
        rule
        for rule in SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if matches:
        rule = max(matches, key=lambda rule: len(rule.host + rule.path))
        return host, path, rule.host + rule.path, rule.verdict

    def contains_term(term: str) -> bool:
        return bool(
            re.search(
                f"(?<![a-z]){term.replace(' ', '[^a-z0-9]+')}(?![a-z])", url.lower()
            )
        )

    weights = [weight for term, weight in SOFT_TERMS.items() if contains_term(term)]
    is_blocked = (
        any(map(contains_term, STRICT_TERMS)) or len(weights) >= 2 and sum(weights) >= 2
    )
    return host, path, None, BLOCK if is_blocked else ALLOW


def test_longest_matching_rule_takes_precedence(spark, given_as):
    expected = {
        "https://A.Example.NET/en/porn?x=/de/#y": (
            "a.example.net",
            "/en/porn",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "a#b://É.org/fr/\n://c": ("É.org", "/fr/\n://c", "org/fr/", ALLOW),
        f"x://{'a.' * 100_000}net/": (f"{'a.' * 100_000}net", "/", "net/", BLOCK),
        "x://.net/": (".net", "/", "net/", BLOCK),
        "x://net./": ("net.", "/", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "example.com/porn": ("", "", None, BLOCK),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts = collect_url_verdicts(
        spark, expected, "host", "path", "rule", "verdict", rules=given_as(SITE_RULES)
    )
    assert verdicts == list(expected.values())


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://example.com/a%2FPORN2/porn": (2, 0, ["porn"], BLOCK),
        "http://link__farm.example.com": (1, 0, ["link farm"], BLOCK),
        "http://essex.example.com/alphabet/pornic/éporn": (0, 0, [], ALLOW),
        "http://casino.example.com/casino/casino": (0, 1, ["casino"], ALLOW),
        "http://casino777.example.com/?q=bonus": (0, 2, ["bonus", "casino"], BLOCK),
        "http://example.com/free-adult-education": (0, 2, ["adult", "free"], ALLOW),
        "http://example.com/link": (0, 0, [], ALLOW),
        "farm.example.com": (0, 0, [], ALLOW),
        "http://example.com/"
        + "😀 long/" * 200_000
        + "warez": (1, 0, ["warez"], BLOCK),
    }
    columns = "n_strict_hits", "n_soft_terms", "matched_terms", "verdict"
    assert collect_url_verdicts(spark, expected, *columns) == list(expected.values())


def test_custom_vocabularies_and_rule_tie_breaking(spark, given_as):
    overlapping = Vocabulary(strict=[], soft={"Free": 1, "free-money": 1, "money": 1})
    assert collect_url_verdicts(
        spark, ["free+money", "money/free"], "verdict", vocabulary=overlapping
    ) == [(ALLOW,), (BLOCK,)]
    tied_rules = given_as(
        [
            SiteRule(ALLOW, "A.org", "/"),
            SiteRule(ALLOW, "org", "/a/"),
            SiteRule(BLOCK, "org", "/a/"),
        ]
    )
    verdicts = collect_url_verdicts(
        spark,
        ["x://a.org/a/", "x://a.org/porn"],
        "rule",
        rules=tied_rules,
        vocabulary=Vocabulary([], {}),
    )
    assert verdicts == [("org/a/",), ("a.org/",)]
    with pytest.raises(ValueError, match="letter or a digit"):
        Vocabulary(strict=["--"])
    with pytest.raises(ValueError, match="name a host"):
        with_url_verdicts(pages(spark, []), given_as([SiteRule("maybe", "org")]))


def test_random_urls_match_brute_force(spark, given_as):
    rng = random.Random(1)
    parts = [
        *SOFT_TERMS,
        "porn",
        "link",
        "farm",
        "example",
        ".net",
        ".org",
        "/fr/",
        "/en/",
        "A",
        *"//..--7?#",
    ]
    urls = [
        "http://" + "".join(rng.choices(parts, k=rng.randrange(25)))
        for _ in range(3000)
    ]
    verdicts = collect_url_verdicts(
        spark, urls, "host", "path", "rule", "verdict", rules=given_as(SITE_RULES)
    )
    assert verdicts == list(map(by_brute_force, urls))
    assert sum(row[2:] == (None, BLOCK) for row in verdicts) > 300


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, given_as):
    df = with_colliding_columns(
        pages(spark, ["x://a/"]).selectExpr(
            "*", "1 AS Host", "2 AS page", "3 AS fitting"
        )
    )
    result = with_url_verdicts(df.union(df), given_as([]))
    assert rows_of(result, "host", "page", "fitting") == [("a", 2, 3)] * 2
    assert_input_columns_preserved(result, [])
    assert collect_url_verdicts(spark, [], "verdict", rules=given_as(SITE_RULES)) == []


def test_hot_host_does_not_skew_shuffle(spark, many_tasks, set_conf, event_log):
    set_conf({"spark.sql.shuffle.partitions": "24"})
    hot_key_rows = 4000
    ids_df = spark.range(0, 12_000, 1, 4)
    # A third of the pages share a host, a third share a single URL, and the rest each have their own host.
    shared_host_expr = "'x://www.hosting.example/' || id || '/a'"
    unique_host_expr = "'x://www.site' || id || '.example/'"
    url = f"CASE id % 3 WHEN 0 THEN {shared_host_expr} WHEN 1 THEN 'x://site2.example/' ELSE {unique_host_expr} END AS url"
    rules = ids_df.filter("id % 2 = 0").select(
        F.lit(BLOCK).alias("verdict"),
        F.expr("if(id % 3 = 0, 'hosting.example', 'site' || id || '.example') AS host"),
        F.expr("if(id % 3 = 0, '/' || id || '/', NULL) AS path"),
    )
    with event_log() as events:
        verdicts = rows_of(
            with_url_verdicts(ids_df.selectExpr("id", url, "map(1, 2) AS m"), rules),
            "id",
            "verdict",
        )
    assert verdicts == [
        (n, BLOCK if n % 2 == 0 or n % 3 == 1 else ALLOW)
        for n in range(3 * hot_key_rows)
    ]
    max_shuffle_read = events.largest_shuffle_read
    n_shuffled = events.rows_shuffled
    assert max_shuffle_read < hot_key_rows / 2 and n_shuffled < 30 * hot_key_rows


def test_job_accepts_blocklist_and_vocabulary_file(spark, out, tmp_path):
    urls = [
        "x://a.bad.example/",
        "x://example.net/porn",
        "x://a.example/lotto",
        "x://a.example/win-now",
    ]
    pages(spark, urls).write.parquet(f"{out}/pages.parquet")
    make_rules_df(spark, [SiteRule(BLOCK, "bad.example")]).drop("path").write.parquet(
        f"{out}/blocked.parquet"
    )
    terms_path = tmp_path / "terms.json"
    terms_path.write_text(
        json.dumps(
            {
                "strict": ["lotto"],
                "soft": {"win": 1, "now": 0.5},
                "min_soft_weight": 1.5,
            }
        )
    )
    verdicts = rows_of(
        url_verdicts(spark, out, "blocked", str(terms_path)),
        "page_id",
        "rule",
        "verdict",
    )
    assert verdicts == [
        (0, "bad.example", BLOCK),
        (1, None, ALLOW),
        (2, None, BLOCK),
        (3, None, BLOCK),
    ]
    for invalid_config in ({"hard": []}, {"strict": "lotto"}):
        terms_path.write_text(json.dumps(invalid_config))
        with pytest.raises(ValueError, match="terms.json"):
            Vocabulary.load(spark, str(terms_path))


def test_sample_pages_match_brute_force(spark, sample_tables):
    sample_pages = pq.read_table(
        f"{sample_tables}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    expected = sorted(
        (page["page_id"], *by_brute_force(page["url"])) for page in sample_pages
    )
    assert (
        rows_of(
            url_verdicts(spark, sample_tables),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )
