"""Strict JSON parsing. Unlike a typed ``from_json``, it never coerces a value from one JSON type to another."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmatlas.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def is_json(body: ColumnOrName) -> Column:
    """Return whether the entire string, of any size, is a single valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the string is parsed as
    the first of two array elements. The second is a sentinel, a hash the string cannot contain, that must round-trip.
    """
    sentinel = F.md5(body)
    parsed_array = F.from_json(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.ifnull(F.get(parsed_array, 1) == sentinel, F.lit(False))


def get_top_level_field(
    body: ColumnOrName, name: str, data_type: str = "variant"
) -> Column:
    """Extract a top-level field from a valid JSON object string; null if there is no such field of ``data_type``.

    A variant is limited to 128 MiB. The string is streamed and has no such limit, and in an ``array<variant>`` the
    limit applies per element.
    """
    return F.from_json(body, f"{name} {data_type}", _STRICT_JSON_OPTIONS)[name]


def get_variant_field(value: Column, path: str) -> Column:
    """Return an object's field as a variant; null if the value is not an object or the field is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_int(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def get_array_elements(value: Column) -> Column:
    """Return an array's elements as variants; empty if the value is not an array."""
    return F.ifnull(value.try_cast("array<variant>"), F.array())


def json_strings(value: Column) -> Column:
    return F.array_compact(F.transform(get_array_elements(value), json_string))
