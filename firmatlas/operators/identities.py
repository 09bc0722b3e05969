"""Entity resolution for partner rows that refer to the same person.

The registry exposes only six digits of a person's document number, which many unrelated people share, and names
are free text. Two rows therefore match if those digits are equal and the names differ only by a single typo,
particles and numerals, or abbreviated middle names. Without a document, names are matched only within a
company, and typos are not tolerated, because the names of relatives there often differ by one letter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.registry import PARTNER_TYPE_CODES, pad_cnpj_base
from firmatlas.functions.text import digits, folded, matches_fully, trimmed
from firmatlas.operators.graphs import connected_components
from firmatlas.operators.joins import (
    join_many_to_one,
    join_to_one_balanced,
    join_many_to_one_salted,
    with_group_aggregates,
)
from firmatlas.operators.partners import PARTNER_NAME_COLUMN
from firmatlas.operators.snapshots import with_month
from firmatlas.scratch import materialize

# In shorter names, a one-letter difference is too significant to treat as a typo.
MIN_TYPO_MATCH_LENGTH = 10

# Rows with equal values in these columns are resolved together. Context is set only if the name or document is missing.
_VARIANT_KEYS = ["name", "doc", "context"]


def resolve_identities(partners: DataFrame) -> DataFrame:
    """Assign an identity to each individual or foreign partner row that has a name or a document.

    Names are never compared pairwise. Each distinct spelling is reduced to blocking keys shared by its variants,
    so the cost stays linear even for a document number that appears in thousands of rows.
    """
    mentions = materialize(_extract_mentions(partners))
    variants = materialize(_build_variants(mentions))
    people = join_many_to_one_salted(
        variants, _merge_spellings(variants), ["spelling"], _VARIANT_KEYS
    )
    people = people.withColumn("person", F.ifnull("person", "spelling"))
    canonical_name = F.min(F.struct(_is_abbreviated(), -F.col("count"), "known_name"))[
        "known_name"
    ]
    aggregates = F.min("spelling").alias("first_spelling"), canonical_name.alias(
        "person_name"
    )
    identified = with_group_aggregates(people, ["person"], _VARIANT_KEYS, *aggregates)
    resolved = identified.select(*_VARIANT_KEYS, "first_spelling", "person_name")
    return join_many_to_one_salted(
        mentions, materialize(resolved), _VARIANT_KEYS, ["row_id"], "inner"
    ).select(
        "row_id",
        "company",
        "month",
        "name",
        "doc",
        F.md5("first_spelling").alias("person_id"),
        "person_name",
    )


def _extract_mentions(partners: DataFrame) -> DataFrame:
    partner_type = trimmed("identificador_socio")
    is_masked = matches_fully(trimmed("cnpj_cpf_socio"), r"\*+[0-9]+\*+")
    people = partners.filter(
        partner_type.isin(PARTNER_TYPE_CODES["PF"], PARTNER_TYPE_CODES["EXT"])
        | is_masked
    )
    mentions = with_month(people).select(
        "row_id",
        F.when(F.col("cnpj_basico") != "", pad_cnpj_base()).alias("company"),
        "month",
        folded(PARTNER_NAME_COLUMN).alias("name"),
        F.regexp_replace(digits("cnpj_cpf_socio"), "^0+$", "").alias("doc"),
    )
    return mentions.withColumn(
        "context",
        F.expr("if(name = '' OR doc = '', ifnull(company, 'row ' || row_id), '')"),
    )


def _build_variants(mentions: DataFrame) -> DataFrame:
    """Compute each variant's ``spelling``, imputing a missing name or document if the company's other rows agree."""
    variant_counts = (
        mentions.filter("name != '' OR doc != ''").groupBy(_VARIANT_KEYS).count()
    )
    incomplete = variant_counts.filter("context != ''").withColumn(
        "clue", F.concat("name", "doc")
    )
    complete_rows = mentions.filter("context = ''").selectExpr(
        "company AS context", "name", "doc", "row_id"
    )
    fill_values = (
        join_many_to_one_salted(
            complete_rows,
            incomplete.select("context").distinct(),
            ["context"],
            ["row_id"],
            "left_semi",
        )
        .selectExpr("context", "stack(2, name, doc, doc, name) AS (clue, answer)")
        .groupBy("context", "clue")
        .agg(F.expr("if(min(answer) = max(answer), min(answer), NULL) AS answer"))
    )
    imputed = join_many_to_one(incomplete, fill_values, ["context", "clue"])
    cleaned_name = F.regexp_replace(
        "known_name", r"[^A-Z0-9 ]|\bD[AEO]S?\b| I{2,3}$", " "
    )
    return (
        variant_counts.filter("context = ''")
        .unionByName(imputed, allowMissingColumns=True)
        .withColumn(
            "scope", F.expr("coalesce(nullif(doc, ''), answer, 'in ' || context)")
        )
        .withColumn("known_name", F.expr("coalesce(nullif(name, ''), answer, '')"))
        .withColumn("core", F.trim(F.regexp_replace(cleaned_name, "  +", " ")))
        .withColumn("spelling", F.expr("scope || '|' || if(core = '', context, core)"))
        .drop("clue", "answer")
    )


def _merge_spellings(variants: DataFrame) -> DataFrame:
    """Map spellings of the same person to one ``person`` label, matching typos first and then abbreviations."""
    # Block on prefix and suffix: no typo or abbreviation changes both, which rules out nearly all spellings.
    blocking_keys = variants.filter("core != ''").selectExpr(
        "spelling",
        "scope",
        "core",
        "explode(array(xxhash64(scope, left(core, 4)), xxhash64(right(core, 4), scope))) AS end",
    )
    blocks = blocking_keys.groupBy("end").agg(
        F.expr("min(xxhash64(spelling)) != max(xxhash64(spelling)) AS varies")
    )
    similar_spellings = join_to_one_balanced(
        blocking_keys, blocks.filter("varies"), ["end"], ["spelling"], "left_semi"
    )
    candidates = materialize(similar_spellings.drop("end").distinct())

    typo_clusters = connected_components(_build_typo_edges(candidates)).toDF(
        "spelling", "person"
    )
    initials = F.regexp_replace("core", r"(?<= )(\S)\S*(?= )", "$1")
    clustered = candidates.join(typo_clusters, "spelling", "left").withColumns(
        {"person": F.ifnull("person", "spelling"), "initials": initials}
    )
    # An abbreviation that matches more than one person is ambiguous and stays unmerged.
    abbreviation_lookup = (
        clustered.filter(~_is_abbreviated())
        .groupBy("scope", "initials")
        .agg(F.expr("if(min(person) = max(person), min(person), NULL) AS meant"))
    )
    person = F.when(_is_abbreviated(), F.col("meant")).otherwise(F.col("person"))
    labels = join_many_to_one(
        clustered, abbreviation_lookup, ["scope", "initials"]
    ).select("spelling", person.alias("person"))
    return materialize(labels.filter("spelling != person"))


def _build_typo_edges(spellings: DataFrame) -> DataFrame:
    """Build edges linking full names that share a document and match after deleting at most one letter from each."""
    deletion_hashes = "transform(sequence(1, length(core) + 1), at -> xxhash64(scope, overlay(core, '', at, 1)))"
    allows_typo = (
        matches_fully("scope", "[0-9]+")
        & (F.length("core") >= MIN_TYPO_MATCH_LENGTH)
        & ~_is_abbreviated()
    )
    keys = spellings.filter(allows_typo).selectExpr(
        "spelling", f"explode(array_distinct({deletion_hashes})) AS key"
    )
    shared_keys = join_many_to_one(
        keys, keys.groupBy("key").count().filter("count > 1"), ["key"], "left_semi"
    )
    return materialize(shared_keys.selectExpr("spelling", "string(key) AS key"))


def _is_abbreviated() -> Column:
    return F.col("core").rlike(" [A-Z] ")
