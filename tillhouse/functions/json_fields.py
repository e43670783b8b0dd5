"""Strict JSON parsing and typed field extraction.

Spark's JSON readers are permissive: they coerce ``"2"`` to 2, return partial results for malformed input, and ignore
trailing content after the first value. Here a field is accepted only if the whole document is valid and the field
has the requested JSON type. For duplicate keys, the last value is used.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_keys,
    schema_of_variant,
    sha2,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.functions.evaluation import let, evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in the variant parser. They are valid JSON, but only a session config can enable them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _end_sentinel(text: Column) -> Column:
    """Return a sentinel to append to the text. It parses as the next element only if the text is exactly one value.

    The input cannot forge the sentinel, as it would have to contain its own SHA-256 digest.
    """
    return sha2(text, 256)


def parse_value(text: Column) -> Column:
    """Parse text to a variant, or null if it isn't exactly one valid JSON value. Call ``allow_duplicate_keys`` first."""

    def parse(sentinel: Column) -> Column:
        def extract_value(pair: Column) -> Column:
            sentinel_matches = try_variant_get(pair, "$[1]", "string") == sentinel
            return when(sentinel_matches, try_variant_get(pair, "$[0]", "variant"))

        return let(
            try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]'))),
            extract_value,
        )

    return let(_end_sentinel(text), parse)


def with_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a variant column using ``parse_value``. Each row is parsed once, however many of its fields are checked."""
    allow_duplicate_keys(df.sparkSession)
    return df.withColumn(output_col, evaluate_once(parse_value(col(input_col))))


def parse_array(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a JSON array of objects into structs with the given typed fields. Return null for any other input."""
    element_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in fields.items()
    )

    def parse(sentinel: Column) -> Column:
        def extract_array(pair: Column) -> Column:
            elements = transform(pair[0], lambda element: element.dropFields("_mark"))
            return when(get(get(pair, 1), 0)["_mark"] == sentinel, elements)

        wrapped_json = concat(
            lit("["), text, lit(',[{"_mark":"'), sentinel, lit('"}]]')
        )
        pair = from_json(
            wrapped_json,
            f"array<array<struct<{element_schema}, _mark string>>>",
            _STRICT_JSON_OPTIONS,
        )
        return let(pair, extract_array)

    # from_json is twice as fast as the variant fallback, but rejects the whole array on any element's schema mismatch.
    return coalesce(
        let(_end_sentinel(text), parse),
        try_cast_variant(parse_value(text), f"array<struct<{element_schema}>>"),
    )


def member(value: Column, path: str) -> Column:
    """Return the variant at a dotted path, or SQL null (distinct from JSON null) if the path is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def extract_fields(value: Column, keys: Iterable[str]) -> Column:
    """Extract several fields into a struct of variants with a single cast. Return null if the value isn't an object."""
    return try_cast_variant(
        value, "struct<" + ", ".join(f"`{key}` variant" for key in keys) + ">"
    )


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant, allowing type coercion. Return null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def is_absent(value: Column) -> Column:
    """Check whether a field is missing or a JSON null."""
    return value.isNull() | is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_boolean(value: Column) -> Column:
    """Check whether a variant is a JSON boolean."""
    return schema_of_variant(value) == "BOOLEAN"


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def object_keys(value: Column) -> Column:
    """Return the keys of a JSON object."""
    return map_keys(try_cast_variant(value, "map<string,variant>"))


def as_array(value: Column, element_type: str = "variant") -> Column:
    """Return the elements if the value is a JSON array, otherwise null."""
    return try_cast_variant(value, f"array<{element_type}>")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(is_string(value), try_cast_variant(value, "string"))


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return when(is_boolean(value), try_cast_variant(value, "boolean"))


def as_number(value: Column, data_type: str = "double") -> Column:
    """Return the value if it is a JSON number, otherwise null."""
    return when(is_number(value), try_cast_variant(value, data_type))


def as_integer(value: Column, data_type: str = "bigint") -> Column:
    """Return the value if it is a JSON number with no fractional part, such as 2 or 2.0, otherwise null."""
    return when(as_number(value) % 1 == 0, try_cast_variant(value, data_type))
