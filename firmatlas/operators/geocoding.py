"""Locating addresses by joining them to the recorded replies of two geocoding services.

No task calls a service: a retried task would repeat its calls, and a cluster would overrun any rate limit.
``geocoder_requests`` lists what to ask, and whatever fetches the replies appends them to a table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions import built_once
from firmatlas.functions.addresses import geocoder_street, typed_postal_code
from firmatlas.functions.geo import coordinate, in_bounding_box
from firmatlas.functions.text import folded, or_null, trimmed
from firmatlas.operators.joins import (
    join_to_one_balanced,
    prefilter_by_keys,
    has_small_inputs,
)
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.scratch import materialize

COUNTRY = "Brasil"
PRIMARY, FALLBACK = "primary", "fallback"
NOT_FOUND_REASON = "no_hit_all"
VALIDATION_STATUSES = ("valid", "outside", "boundary", "no_coordinates")

# The types of boundary with which the primary service answers when it knows only the town.
CITY_BOUNDARY_TYPES = ("administrative", "city", "town", "municipality")

_CANDIDATE_FIELDS = ["street", "postalcode", "free_text"]
_REQUEST_COLUMNS = [*_CANDIDATE_FIELDS, "city", "uf", "provider"]


def with_street_and_cep(
    addresses: DataFrame, keep_whole_words: bool = False
) -> DataFrame:
    """Add the two parts of ``query`` that geocoders are asked for."""
    street = geocoder_street("query", keep_whole_words)
    return addresses.withColumns({"street": street, "cep": typed_postal_code("query")})


def with_candidates(addresses: DataFrame) -> DataFrame:
    """Add ``candidates``: the requests that can be made for an address, from the most to the least exact."""
    return (
        with_street_and_cep(addresses)
        .withColumn("candidates", _build_candidates())
        .drop("street", "cep")
    )


@built_once
def _build_candidates() -> Column:
    street = F.col("street")
    cep = F.col("cep")
    blank = F.lit("")
    town = F.concat_ws(", ", "city", "uf", F.lit(COUNTRY))

    def request(
        priority: int, possible: Column, spelled_out: list[Column], **used: Column
    ) -> Column:
        fields = [used.get(name, blank).alias(name) for name in _CANDIDATE_FIELDS]
        fallback_text = F.concat_ws(", ", *spelled_out, town).alias("fallback_text")
        return F.when(
            possible,
            F.struct(F.lit(priority).alias("priority"), *fields, fallback_text),
        )

    has_street, has_cep = street != "", cep != ""
    candidates = F.array(
        request(
            1, has_street & has_cep, [street, town, cep], street=street, postalcode=cep
        ),
        request(2, has_street, [street, town], street=street),
        request(3, has_cep, [cep, town], postalcode=cep),
        request(
            4, has_street, [street, town], free_text=F.concat_ws(", ", street, town)
        ),
    )
    return F.array_compact(candidates)


def build_geocoder_requests(addresses: DataFrame) -> DataFrame:
    """One row per address and candidate, with a ``request_key`` that is equal for equal requests."""
    structured = F.struct(
        "city",
        F.lit(COUNTRY).alias("country"),
        or_null("postalcode").alias("postalcode"),
        F.col("uf").alias("state"),
        or_null("street").alias("street"),
    )
    request_key = F.ifnull(
        or_null("free_text"), F.to_json(structured, {"ignoreNullFields": "true"})
    )
    return (
        with_candidates(addresses)
        .select("query", "city", "uf", F.inline_outer("candidates"))
        .filter(F.isnotnull("priority"))
        .select(
            "query",
            "priority",
            "city",
            "uf",
            *_CANDIDATE_FIELDS,
            "fallback_text",
            request_key.alias("request_key"),
        )
    )


def get_city_bounds(city_boxes: DataFrame) -> DataFrame:
    """Per folded ``city`` and ``uf``, the ``box`` of the first reply; null unless that is four numbers."""
    places = city_boxes.withColumns(
        {
            "city": folded("city"),
            "uf": folded("uf"),
            "edge": F.transform("boundingbox", coordinate),
        }
    )
    # The service lists the edges as south, north, west and east.
    box = "struct(edge[2] AS west, edge[0] AS south, edge[3] AS east, edge[1] AS north)"
    boxed = places.withColumn(
        "box",
        F.expr(f"if(size(edge) = 4 AND size(array_compact(edge)) = 4, {box}, NULL)"),
    )
    return keep_first_per_key(boxed, ["city", "uf"], ["box_id"]).select(
        "city", "uf", "box"
    )


def validate_responses(answers: DataFrame, city_boxes: DataFrame) -> DataFrame:
    """Add ``has_box`` and one of the ``VERDICTS`` to every reply. The replies may be a stream."""
    bounds = get_city_bounds(city_boxes).toDF("_city", "_uf", "_box")
    latitude = F.col("_latitude")
    longitude = F.col("_longitude")
    has_box = F.isnotnull("_box")
    only_the_town = (
        (F.col("provider") == PRIMARY)
        & (F.col("place_class") == "boundary")
        & F.col("place_type").isin(*CITY_BOUNDARY_TYPES)
    )
    verdict = (
        F.when(F.isnull(latitude) | F.isnull(longitude), "no_coordinates")
        .when(has_box & ~in_bounding_box(latitude, longitude, F.col("_box")), "outside")
        .when(~has_box & only_the_town, "boundary")
        .otherwise("valid")
    )
    helpers = {
        "_city": folded("city"),
        "_uf": folded("uf"),
        "_latitude": coordinate("lat"),
        "_longitude": coordinate("lon"),
    }
    return (
        answers.fillna("")
        .withColumns(helpers)
        .transform(join_to_one_balanced, bounds, ["_city", "_uf"], ["answer_id"])
        .withColumns({"has_box": has_box, "verdict": verdict})
        .drop("_box", *helpers)
    )


def resolve_addresses(
    addresses: DataFrame, answers: DataFrame, city_boxes: DataFrame
) -> DataFrame:
    """One row per distinct ``query``, with the first valid reply: by service, then candidate, then arrival.

    The replies are narrowed to the addresses' requests, and retries reduced to one, so an address meets at most eight
    of them. Without any, ``reason`` says so and the reply's fields are empty.
    """
    primary = F.col("provider") == PRIMARY
    # The fallback service is asked in free text alone.
    structured = {
        name: F.when(primary, F.col(name)).otherwise("")
        for name in ("street", "postalcode")
    }
    attempts = (
        with_candidates(addresses)
        .select("query", "city", "uf", F.inline_outer("candidates"))
        .select("*", F.posexplode(F.lit([PRIMARY, FALLBACK])).alias("turn", "provider"))
        .withColumns(
            structured
            | {
                "free_text": F.when(primary, F.col("free_text")).otherwise(
                    F.col("fallback_text")
                )
            }
        )
        .select("query", "turn", "priority", *_REQUEST_COLUMNS)
    )
    answers = answers.fillna("", _REQUEST_COLUMNS).withColumns(structured)
    if not (has_small_inputs(answers) and has_small_inputs(attempts)):
        attempts = materialize(attempts)
        answers = prefilter_by_keys(answers, attempts, _REQUEST_COLUMNS)
    valid = validate_responses(answers, city_boxes).filter("verdict = 'valid'")
    replies = keep_first_per_key(valid, _REQUEST_COLUMNS, ["answer_id"]).select(
        *_REQUEST_COLUMNS,
        "answer_id",
        trimmed("lat").alias("latitude"),
        trimmed("lon").alias("longitude"),
        "display",
    )
    found = F.isnotnull("answer_id")
    answered = join_to_one_balanced(attempts, replies, _REQUEST_COLUMNS, ["query"])
    best = keep_first_per_key(answered, ["query"], [~found, "turn", "priority"])
    return best.select(
        "query",
        "city",
        "uf",
        F.when(found, F.col("provider")).alias("provider"),
        F.when(found, F.col("priority")).alias("priority"),
        "answer_id",
        "latitude",
        "longitude",
        "display",
        F.when(~found, NOT_FOUND_REASON).alias("reason"),
    ).fillna("")


def build_success_log(resolved: DataFrame) -> DataFrame:
    return resolved.filter("reason = ''").select(
        "query", "provider", "latitude", "longitude", "display"
    )


def build_failure_log(resolved: DataFrame) -> DataFrame:
    """The addresses that weren't found, with every request that was tried as JSON."""
    failed = with_candidates(resolved.filter("reason != ''"))
    return failed.select("query", F.to_json("candidates").alias("candidates"), "reason")
