"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in an
array between two sentinels and is valid only if it parses to exactly those three elements. The sentinel is a hash
of the input, so input that closes the array or opens another cannot forge the sentinel it displaces.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.reshape import with_computed_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_with_sentinels(
    df: DataFrame, json_col: str, parser: Callable[[Column], Column]
) -> DataFrame:
    """Add `_seal`, the hash of `json_col`, and `_frame`, the sentinel-wrapped JSON parsed with `parser`."""
    sentinel = F.concat(F.lit('{"_seal":"'), "_seal", F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"framed":['),
        sentinel,
        F.lit(","),
        json_col,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return with_computed_once(
        with_computed_once(df, {"_seal": F.md5(json_col)}),
        {"_frame": parser(wrapped_json)},
    )


def _has_intact_sentinels(length: Column, first: Column, last: Column) -> Column:
    return (length == 3) & (first == F.col("_seal")) & (last == F.col("_seal"))


def with_json_object(
    df: DataFrame, json_col: str, fields_ddl: str, name: str
) -> DataFrame:
    """Parse `json_col` into the struct column `name`; null unless it is a valid JSON object matching `fields_ddl`."""
    schema = f"framed array<struct<{fields_ddl}, _seal string>>, corrupt string"
    parsed_df = _parse_with_sentinels(
        df, json_col, lambda text: F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )
    elements = F.col("_frame.framed")
    sentinels_match = _has_intact_sentinels(
        F.size(elements), F.get(elements, 0)["_seal"], F.get(elements, 2)["_seal"]
    )
    value = F.when(
        sentinels_match & F.col("_frame.corrupt").isNull(),
        F.get(elements, 1).dropFields("_seal"),
    )
    return parsed_df.withColumn(name, value).drop("_frame", "_seal")


def with_json_variant(df: DataFrame, json_col: str, name: str) -> DataFrame:
    """Parse `json_col` into the variant column `name` for inspecting JSON types; null unless it is valid JSON.

    Do not extract strings from it: Spark decodes variant strings using the JVM's default charset.
    Duplicate keys are valid JSON, but Spark accepts them only in a session set up by `session.configure_session`.
    """

    def extract(path: str, data_type: str) -> Column:
        return F.try_variant_get("_frame", f"$.framed{path}", data_type)

    length = get_variant_array_length(F.col("_frame"), "$.framed")
    value = F.when(
        _has_intact_sentinels(
            length, extract("[0]._seal", "string"), extract("[2]._seal", "string")
        ),
        extract("[1]", "variant"),
    )
    return with_computed_once(
        _parse_with_sentinels(df, json_col, F.try_parse_json), {name: value}
    ).drop("_frame", "_seal")


def parse_json_objects(json_array: Column, element_schema: str) -> Column:
    """Parse a JSON array into `element_schema` structs. Mismatched values become null without affecting the rest."""

    def parse_array(text: Column) -> Column:
        per_element_fallback = F.transform(
            F.from_json(text, "array<string>"),
            lambda item: F.from_json(item, element_schema),
        )
        return F.when(
            text.startswith("["),
            F.coalesce(
                F.from_json(text, f"array<{element_schema}>"), per_element_fallback
            ),
        )

    # Bind `json_array` to a lambda variable so it is evaluated once, however often `parse_array` references it.
    return F.get(F.transform(F.array(json_array), parse_array), 0)


def get_variant_integer(variant: Column, path: str) -> Column:
    """Return the JSON integer at `path`, or null for any other type, including 1.0 and "1"."""
    value = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def get_variant_array_length(variant: Column, path: str) -> Column:
    """Return the length of the JSON array at `path`, or null for any other type."""
    # The elements are not needed, and a cast to boolean is the cheapest way to discard them.
    return F.array_size(F.try_variant_get(variant, path, "array<boolean>"))
