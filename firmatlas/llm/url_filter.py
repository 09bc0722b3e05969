"""Allow or block pages by URL alone, before any of their content is read.

Site rules take precedence. All other URLs are classified by their words: an Aho-Corasick automaton matches every
term of a weighted vocabulary in a single pass, regardless of the vocabulary's size.

A short rule list is compiled into one column expression. A blocklist of millions is a table, joined on URL domains.
"""

import bisect
import itertools
import json
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.llm.batches import to_utf8_bytes, with_computed_columns
from firmatlas.operators.columns import require_columns, with_missing_as_empty
from firmatlas.operators.joins import (
    join_to_one_balanced,
    prefilter_by_keys,
    materialize_if_large,
)
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.scratch import materialize, materialize_and_aggregate

ALLOW, BLOCK = "allow", "block"

# A starter vocabulary for adult, gambling, pharmacy and spam sites. Soft terms also have harmless uses; the more they
# have, the lower their weight.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "link farm",
    "porn",
    "porno",
    "spam farm",
    "warez",
)
SOFT_TERMS = {
    "adult": 0.5,
    "bet": 0.5,
    "betting": 1.0,
    "bonus": 0.5,
    "casino": 1.5,
    "cheap": 0.5,
    "cialis": 1.5,
    "crack": 1.0,
    "escort": 1.5,
    "free": 0.5,
    "jackpot": 1.0,
    "keygen": 1.5,
    "nude": 1.5,
    "payday loan": 1.5,
    "pills": 1.0,
    "poker": 1.0,
    "replica": 1.0,
    "sex": 1.0,
    "slots": 1.0,
    "torrent": 1.0,
    "viagra": 1.5,
    "xxx": 1.5,
}

_SEPARATOR_PATTERN = re.compile(r"[\W_]+")
_SCHEME_PATTERN = re.compile(r"\A[A-Za-z][A-Za-z0-9+.-]*://")
_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
_INVALID_RULE_MESSAGE = f"Every rule must name a host and say {ALLOW} or {BLOCK}."
_HITS_SCHEMA = pa.schema(
    {
        "n_strict_hits": pa.int64(),
        "n_soft_terms": pa.int64(),
        "soft_weight": pa.float64(),
        "matched_terms": pa.list_(pa.string()),
    }
)


def _normalise_text(text: str) -> str:
    return _SEPARATOR_PATTERN.sub(" ", text.casefold()).strip()


class SiteRule(NamedTuple):
    """A verdict for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by one ``strict`` term, or by at least ``min_soft_terms`` distinct ``soft`` terms with a total
    weight of at least ``min_soft_weight``. Matching is case-insensitive, and any punctuation between the words of a
    term counts as one space.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def __post_init__(self):
        if not all(map(_normalise_text, [*self.strict, *self.soft])):
            raise ValueError("Every term must have a letter or a digit.")
        if self.min_soft_terms < 1:
            raise ValueError("min_soft_terms must be at least 1.")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary from a JSON object with any subset of the fields. The default terms are not included."""
        config = {"strict": [], "soft": {}} | json.loads(files.read_text(spark, path))
        if unknown := sorted(config.keys() - {f.name for f in fields(cls)}):
            raise ValueError(f"{path} has unknown fields: {', '.join(unknown)}.")
        if not isinstance(config["strict"], list) or not isinstance(
            config["soft"], dict
        ):
            raise ValueError(
                f"In {path}, strict must be a list of terms, and soft must give each term its weight."
            )
        return cls(**config)


def with_url_verdicts(
    pages: DataFrame,
    rules: Sequence[SiteRule] | DataFrame = (),
    vocabulary: Vocabulary = Vocabulary(),
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path`` and ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A to Z lowercased, and the path from there
    to a ``?`` or ``#``. The longest matching rule sets the verdict and is reported as ``rule``; on ties, block takes
    precedence over allow. A list of rules suits up to a few hundred and needs no shuffle. Any number of rules can be
    passed as a DataFrame of ``verdict``, ``host`` and optionally ``path``, where null paths are treated as empty and
    duplicates are allowed. The pages are then shuffled once, unless the matching URLs are few enough to broadcast.

    If no rule matches, the vocabulary sets the verdict. Terms are matched against the percent-decoded URL after its
    scheme, and only if not adjacent to a letter: "casino777" matches, "Essex" does not. A term nested in a longer
    match is ignored. Match details are added to every row: ``n_strict_hits``, ``n_soft_terms`` (distinct), their
    total ``soft_weight``, and the distinct ``matched_terms`` in alphabetical order.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. It is still checked against
    the vocabulary, so null and empty URLs are allowed. Long URLs are not truncated. Duplicate rows are preserved, an
    empty input returns no rows, and existing columns with the same name as an output column are replaced.
    """
    url_col = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.select(
        F.struct("*").alias("page"),
        url_col.alias("address"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    if isinstance(rules, DataFrame):
        with_rule = _join_longest_matching_rule(parsed, rules)
    else:
        with_rule = parsed.withColumn("fitting", _longest_matching_rule(rules))
    with_hits = with_computed_columns(
        with_rule,
        to_utf8_bytes("address"),
        lambda: _TermCounter(vocabulary).count,
        _HITS_SCHEMA,
    )
    meets_soft_thresholds = (F.col("n_soft_terms") >= vocabulary.min_soft_terms) & (
        F.col("soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = F.when(
        (F.col("n_strict_hits") > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    classified = with_hits.withColumns(
        {
            "rule": F.col("fitting.rule"),
            "verdict": F.coalesce("fitting.verdict", term_verdict),
        }
    )
    added_cols = ["host", "path", "rule", "verdict", *_HITS_SCHEMA.names]
    input_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return classified.select(*input_cols, *added_cols)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    """Return a struct of the longest ``rule`` matching ``host`` and ``path`` and its ``verdict``, or null if none."""
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(_INVALID_RULE_MESSAGE)

    def match_rule(rule: SiteRule) -> Column:
        host = rule.host.encode().lower().decode()
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return F.coalesce(
        *map(match_rule, ranked),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _join_longest_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``fitting`` column, as defined by ``_longest_matching_rule``, by joining a table of rules.

    One site may have a third of the pages and a third of the rules, so a join on domain alone would explode. Instead,
    each URL looks up the path prefix lengths of its domains' rules, then joins on its path truncated to each length.
    """
    rule_table, max_domain_length = _prepare_rule_table(rules)
    url_keys = ["host", "path"]
    # The first label of this host suffix is either empty or part of a domain longer than any in the rules.
    labels = f"split(right('.' || host, {max_domain_length + 1}), '[.]')"
    domains = "transform(labels, (label, at) -> array_join(slice(labels, at + 2, size(labels)), '.'))"
    url_domains = pages.selectExpr(*url_keys, f"{labels} AS labels").selectExpr(
        *url_keys, f"explode({domains}) AS domain"
    )
    candidates = materialize_if_large(
        prefilter_by_keys(
            url_domains.filter("domain != ''"), rule_table, ["domain"]
        ).distinct()
    )

    prefix_lengths = rule_table.groupBy("domain").agg(
        F.collect_set(F.length("opening")).alias("lengths")
    )
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    prefixes = join_to_one_balanced(
        candidates, prefix_lengths, ["domain"], url_keys
    ).selectExpr(*url_keys, "domain", f"explode({prefixes_expr}) AS opening")
    matches = join_to_one_balanced(
        materialize_if_large(prefixes),
        rule_table,
        ["domain", "opening"],
        url_keys,
        "inner",
    )
    longest = keep_first_per_key(
        matches,
        url_keys,
        [F.expr("-length(domain || opening)"), F.col("verdict") != BLOCK, "domain"],
    )
    matched_rules = materialize(
        longest.selectExpr(
            *url_keys, "struct(domain || opening AS rule, verdict) AS fitting"
        )
    )
    # Salt pages that share a URL by their other columns, cast to string so that any type can be hashed.
    salted = pages.withColumn("lot", F.xxhash64(F.col("page").cast("string")))
    return join_to_one_balanced(salted, matched_rules, url_keys, ["lot"])


def _prepare_rule_table(rules: DataFrame) -> tuple[DataFrame, int]:
    """Validate the rules and deduplicate them to one ``verdict`` per ``domain`` and path prefix (``opening``).

    Returns the rule table and the length of the longest domain.
    """
    require_columns(rules, ["verdict", "host"])
    verdict, host, path = (
        F.expr(f"ifnull(string({name}), '')") for name in SiteRule._fields
    )
    normalised = with_missing_as_empty(rules, ["path"]).select(
        verdict, _ascii_lower(host), path
    )
    deduplicated = (
        normalised.toDF("said", "domain", "opening")
        .groupBy("domain", "opening")
        .agg(
            F.when(F.bool_or(F.col("said") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict"),
            F.bool_and(F.col("said").isin(ALLOW, BLOCK)).alias("clear"),
        )
    )
    stats = F.expr(
        "struct(count_if(domain = '' OR NOT clear), ifnull(max(length(domain)), 0))"
    )
    rule_table, (n_invalid, max_domain_length) = materialize_and_aggregate(
        deduplicated, stats
    )
    if n_invalid:
        raise ValueError(_INVALID_RULE_MESSAGE)
    return rule_table.drop("clear"), max_domain_length


class _TermCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.strict = set(map(_normalise_text, vocabulary.strict))
        self.weights = {
            _normalise_text(term): weight for term, weight in vocabulary.soft.items()
        }
        self.automaton = ahocorasick.Automaton()
        for term in self.strict | self.weights.keys():
            self.automaton.add_word(term, term)
        self.automaton.make_automaton()

    def count(self, urls: pa.Array) -> list[tuple]:
        """Compute the ``_HITS_SCHEMA`` columns in one automaton pass over the newline-joined URLs."""
        lines = [
            _normalise_text(
                unquote(_SCHEME_PATTERN.sub("", url.decode(errors="replace")))
            )
            for url in urls.to_pylist()
        ]
        line_ends = list(itertools.accumulate(len(line) + 1 for line in lines))
        hits = defaultdict(list)
        for start, term in self._whole_terms("\n".join(lines)):
            hits[bisect.bisect(line_ends, start)].append(term)
        return list(zip(*(self._tally(hits.get(row, ())) for row in range(len(lines)))))

    def _whole_terms(self, text: str) -> Iterator[tuple[int, str]]:
        matches = self.automaton.iter(text) if len(self.automaton) else ()
        prev_end = 0
        for start, _, term in sorted(
            (last + 1 - len(term), -len(term), term) for last, term in matches
        ):
            end = start + len(term)
            if (
                end > prev_end
                and not text[start - 1 : start].isalpha()
                and not text[end : end + 1].isalpha()
            ):
                prev_end = end
                yield start, term

    def _tally(self, terms: Sequence[str]) -> tuple[int, int, float, list[str]]:
        distinct = sorted(set(terms))
        weights = [self.weights[term] for term in distinct if term not in self.strict]
        return (
            sum(term in self.strict for term in terms),
            len(weights),
            float(sum(weights)),
            distinct,
        )
