"""Encode and decode decision messages: one JSON object per decision, with the economy as a message attribute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.dates import parse_month_name_date
from ratecast.operators.reshape import with_computed_once
from ratecast.sources.json_text import with_json_object

# Maps each payload field to its column name.
PAYLOAD_FIELDS = {
    "date": "date_text",
    "change": "change_text",
    "cash_rate": "cash_rate_text",
}


def encode_payload() -> Column:
    """Serialize a decision's text columns to a JSON payload, including null fields."""
    fields = (F.col(column).alias(field) for field, column in PAYLOAD_FIELDS.items())
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the payload into text columns and `decision_date`, and add a rejection `reason` (null if valid)."""
    payload_schema = ", ".join(f"{field} string" for field in PAYLOAD_FIELDS)
    body = F.col("_body")
    reason = (
        F.when(body.isNull(), "malformed")
        .when(F.col("date_text").isNull(), "no_date")
        .when(F.col("decision_date").isNull(), "bad_date")
    )
    return (
        with_json_object(messages, "payload", payload_schema, "_body")
        .withColumns({column: body[field] for field, column in PAYLOAD_FIELDS.items()})
        .transform(
            with_computed_once,
            {"decision_date": parse_month_name_date(F.col("date_text"))},
        )
        .withColumn("reason", reason)
        .drop("_body")
    )


def filter_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that contain a decision with a valid date."""
    return decoded_df.where(F.col("reason").isNull()).drop("reason", "payload")


def filter_invalid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their rejection reason and raw payload."""
    return decoded_df.where(F.col("reason").isNotNull()).select(
        "message_id", "economy_id", "reason", "payload"
    )
