"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators.balance import repartition_for_parsing

# One yearly value as the indicator service delivers it. An inner `value` is a name; `date` is a year.
INDICATOR_RECORD_SCHEMA = (
    "struct<indicator struct<id string, value string>, country struct<id string, value string>, "
    "countryiso3code string, date string, value double, unit string, obs_status string, decimal int>"
)

SCHEMAS = {
    "observations": (
        "obs_id long, economy_id long, series string, snapshot_date date, date_ns long, "
        "measure_1 double, measure_2 double"
    ),
    "series_files": "file_id long, economy_id long, series string, fetched_at timestamp_ntz, csv_text string",
    "rate_decisions": (
        "decision_id long, economy_id long, date_text string, change_text string, cash_rate_text string"
    ),
    "decision_pages": "page_id long, economy_id long, url string, fetched_at timestamp_ntz, html string",
    "decision_messages": "message_id long, economy_id long, published_at timestamp_ntz, payload string",
    "decision_fixes": "fix_id long, economy_id long, decision_date date, cash_rate double, rate_change double",
    "forecast_log": "forecast_id long, economy_id long, meeting_date date, model_name string, forecast string",
    "api_responses": (
        "response_id long, country_id string, indicator_code string, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "indicator_envelopes": (
        "envelope_id long, country_id string, indicator_code string, snapshot_date date, "
        f"source_name string, extracted_at string, record_count long, records array<{INDICATOR_RECORD_SCHEMA}>"
    ),
    "annual_indicators": (
        "country_id string, country_name string, countryiso3code string, indicator_id string, "
        "indicator_name string, obs_year int, obs_value double, snapshot_date date"
    ),
    "cube_messages": "cube_id long, economy_id long, dataflow string, fetched_at timestamp_ntz, body string",
}


@dataclass(frozen=True)
class Inputs:
    """A folder that holds each input table as `<name>.parquet`, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """A table under its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def documents(self, name: str) -> DataFrame:
        """A table of whole pages, files or bodies, spread so that every core helps to parse them."""
        return repartition_for_parsing(self.table(name))

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """A table as a stream of the files that it has and gains."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A stream accepts a single file only through a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
