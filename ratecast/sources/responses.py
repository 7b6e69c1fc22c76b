"""Parse annual indicator API responses (`[metadata, [record, ...]]`) into envelopes and flat rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.dates import iso_instant, parse_year
from ratecast.functions.numbers import finite
from ratecast.operators.ranking import latest_per_key
from ratecast.operators.reshape import with_computed_once
from ratecast.sources.json_text import (
    parse_json_objects,
    get_variant_integer,
    get_variant_array_length,
    with_json_variant,
)
from ratecast.sources.tables import INDICATOR_RECORD_SCHEMA

SOURCE_NAME = "indicator_api"
ENVELOPE_KEY = ("country_id", "indicator_code", "snapshot_date")

_PAGING_FIELDS = ("page", "pages", "per_page", "total")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `outcome` and, for 'ok' responses, the pagination fields and `record_count`.

    `truncated` is true when the API reports more records than the downloaded page contains.
    """
    document = F.col("_document")
    status = F.col("http_status")
    record_count = F.col("_record_count")
    outcome = (
        F.when(status.isNull() | (status >= 400), "http_error")
        .when(record_count.isNotNull(), "ok")
        .when(get_variant_array_length(document, "$").isNotNull(), "no_records")
        .otherwise("malformed")
    )
    metadata_cols = {
        **{
            name: get_variant_integer(document, f"$[0].{name}")
            for name in _PAGING_FIELDS
        },
        "record_count": record_count.cast("long"),
    }
    parsed_df = with_json_variant(responses, "body", "_document")
    return (
        with_computed_once(
            parsed_df, {"_record_count": get_variant_array_length(document, "$[1]")}
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(F.col("outcome") == "ok", value)
                for name, value in metadata_cols.items()
            }
        )
        .withColumn("truncated", F.col("total") > F.col("record_count"))
        .drop("_document", "_record_count")
    )


def pack_envelopes(split: DataFrame) -> DataFrame:
    """Build one envelope per country, indicator and day, decoding only that day's latest successful response."""
    successful_df = split.where(F.col("outcome") == "ok").select(
        *ENVELOPE_KEY, "response_id", "fetched_at", "record_count", "body"
    )
    return latest_per_key(
        successful_df, ENVELOPE_KEY, ["fetched_at", "response_id"]
    ).select(
        F.col("response_id").alias("envelope_id"),
        *ENVELOPE_KEY,
        F.lit(SOURCE_NAME).alias("source_name"),
        iso_instant(F.col("fetched_at")).alias("extracted_at"),
        "record_count",
        parse_json_objects(
            F.get_json_object("body", "$[1]"), INDICATOR_RECORD_SCHEMA
        ).alias("records"),
    )


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode each day's latest envelope into one row per record. `obs_year` is null if `period` is not a year."""
    latest_df = latest_per_key(
        envelopes.select(*ENVELOPE_KEY, "envelope_id", "records"),
        ENVELOPE_KEY,
        ["envelope_id"],
    )
    records_df = latest_df.select(
        "envelope_id",
        "snapshot_date",
        F.posexplode("records").alias("record_pos", "record"),
    )
    return records_df.select(
        "envelope_id",
        "record_pos",
        "snapshot_date",
        F.col("record.country.id").alias("country_id"),
        F.col("record.country.value").alias("country_name"),
        "record.countryiso3code",
        F.col("record.indicator.id").alias("indicator_id"),
        F.col("record.indicator.value").alias("indicator_name"),
        F.col("record.date").alias("period"),
        parse_year(F.col("record.date")).alias("obs_year"),
        finite(F.col("record.value")).alias("obs_value"),
    )
