"""Data lake layout: the path and schema of every dataset that the jobs maintain."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratecast.indicators import MEASURE_COLUMNS, MEETING_FEATURES
from ratecast.sources.tables import SCHEMAS
from ratecast.storage.buckets import BucketedTable, UpsertTable
from ratecast.storage.parquet import overwrite
from ratecast.storage.scratch import get_scratch_dir
from ratecast.storage.snapshots import SnapshotTable
from ratecast.storage.tables import AtomicDirectory, Table
from ratecast.storage.topic import Topic

# Tables that are appended to on every streaming micro-batch and so need periodic compaction.
APPENDED_TABLES = (
    "decisions",
    "dead_letters",
    "message_tallies",
    "enriched_decisions",
    "live_forecasts",
    "unusable_downloads",
)

_MEASURES_DDL = "measure_1 double, measure_2 double"
_ANNUAL_VALUE_DDL = (
    "country_id string, country_name string, countryiso3code string, indicator_id string, "
    "indicator_name string, obs_year int, obs_value double"
)
_ANNUAL_RECORD_DDL = (
    f"envelope_id long, record_pos int, snapshot_date date, {_ANNUAL_VALUE_DDL}"
)
_STAGED_DECISION_DDL = (
    "economy_id long, decision_date date, rate_change string, cash_rate string"
)
_FEATURES_DDL = ", ".join(f"{name} double" for name in MEETING_FEATURES)
_FEATURES_WITH_LAGS_DDL = ", ".join(
    f"{name} double, {name}_lag1 double" for name in MEETING_FEATURES
)
_MESSAGE_DATE_DDL = "message_id long, economy_id long, decision_date date"
_DEAD_LETTER_DDL = "message_id long, economy_id long, reason string, payload string"


@dataclass(frozen=True)
class Lake:
    """A data lake rooted at a directory on shared storage."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's scratch directory."""
        return cls(spark, get_scratch_dir(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the full path of a dataset."""
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report, quarantine or result table and return the stored table."""
        return overwrite(df, self.path(name))

    def save_daily(self, name: str, df: DataFrame, day: date | None) -> None:
        """Overwrite one snapshot date partition of a report or quarantine table, or all those in `df` if no `day`."""
        self._snapshots(name, df.schema.toDDL()).write(df, day)

    def load(self, name: str) -> DataFrame:
        """Read a dataset written by `save` or `save_daily`."""
        return self.spark.read.parquet(self.path(name))

    # Raw and cleaned layers

    @property
    def envelopes(self) -> SnapshotTable:
        """Response envelopes from the annual indicator API, stored as JSON."""
        schema = f"{SCHEMAS['indicator_envelopes']}, indicator string"
        return self._snapshots(
            "raw/envelopes", schema, subfolders=("indicator",), format="json"
        )

    @property
    def landed_envelopes(self) -> SnapshotTable:
        """Envelope keys, stored separately so that landed envelopes can be listed without scanning the JSON."""
        return self._snapshots(
            "raw/envelope_keys",
            "country_id string, indicator_code string, snapshot_date date",
        )

    @property
    def series_files(self) -> SnapshotTable:
        """Downloaded CSV files, stored as raw bytes."""
        schema = "economy_id long, series string, snapshot_date date, file_id long, content binary, kind string"
        return self._snapshots("raw/series_files", schema, subfolders=("kind",))

    @property
    def annual_rows(self) -> SnapshotTable:
        """Typed annual values."""
        return self._snapshots("clean/annual", _ANNUAL_RECORD_DDL)

    @property
    def strict_annual_rows(self) -> Table:
        """Typed annual values from envelopes with no unparseable years."""
        return self._table("clean/strict_annual", _ANNUAL_RECORD_DDL)

    @property
    def series_rows(self) -> SnapshotTable:
        """Typed, complete records parsed from the CSV files."""
        schema = f"economy_id long, series string, snapshot_date date, obs_date date, {_MEASURES_DDL}"
        return self._snapshots("clean/series", schema, subfolders=("series",))

    @property
    def current_series(self) -> UpsertTable:
        """The latest version of each period."""
        schema = f"economy_id long, series string, date_ns long, snapshot_date date, {_MEASURES_DDL}"
        return self._keyed(
            "clean/current_series",
            schema,
            ("economy_id", "series", "date_ns"),
            ("snapshot_date",),
        )

    @property
    def daily_readings(self) -> UpsertTable:
        """The mart's readings, deduplicated per series and day and bucketed for lookups of a few economies."""
        schema = f"{SCHEMAS['observations']}, obs_date date, disputed boolean"
        precedence = ("date_ns", "snapshot_date", "obs_id", *MEASURE_COLUMNS)
        return self._keyed(
            "clean/daily_readings",
            schema,
            ("economy_id", "series", "obs_date"),
            precedence,
        )

    # Marts and models

    @property
    def annual_mart(self) -> Table:
        """Distinct annual observations."""
        return self._table("gold/mart_annual", _ANNUAL_VALUE_DDL)

    @property
    def meetings(self) -> Table:
        """Each meeting's features and lags as of the last gold layer build. Backs the feature view."""
        schema = f"economy_id long, decision_date date, {_FEATURES_WITH_LAGS_DDL}, first_index long"
        return self._table("gold/meetings", schema)

    @property
    def decision_mart(self) -> BucketedTable:
        """Decisions with their features and lags, keyed by `economy_id` and the row position `mart_index`."""
        schema = f"decision_id long, {_STAGED_DECISION_DDL}, {_FEATURES_WITH_LAGS_DDL}, mart_index long, origin string, page_id long"
        return BucketedTable(
            self.spark, self.path("gold/mart_decisions"), schema, "economy_id"
        )

    @property
    def mart_digests(self) -> Table:
        """Digests of each economy's decisions and new readings as of the last mart build or refresh."""
        return self._table(
            "gold/mart_digests",
            "economy_id long, decisions decimal(38), readings decimal(38)",
        )

    @property
    def strict_training_rows(self) -> Table:
        """Labelled mart rows from economies with no unparseable rate changes."""
        decision_ddl = "decision_id long, economy_id long, decision_date date, rate_change double, cash_rate string"
        return self._table(
            "gold/strict_training",
            f"{decision_ddl}, {_FEATURES_WITH_LAGS_DDL}, direction string",
        )

    def training_runs(self, experiment: str) -> AtomicDirectory:
        """Return the atomically replaced directory with the tables and model of an experiment's latest run."""
        return AtomicDirectory(self.spark, self.path(f"models/{experiment}"))

    # Decision feed

    @property
    def decisions(self) -> Table:
        """Unparsed decisions. `origin` is 'history', 'batch' or 'message'; only history rows have a `decision_id`."""
        ingestion_ddl = (
            "origin string, page_id long, message_id long, published_at timestamp_ntz"
        )
        return self._table(
            "feed/decisions", f"{SCHEMAS['rate_decisions']}, {ingestion_ddl}"
        )

    @property
    def deleted_messages(self) -> Table:
        """Tombstones for messages whose decisions were deleted. Their ids cannot be reused."""
        return self._table("feed/deleted_messages", _MESSAGE_DATE_DDL)

    @property
    def decision_topic(self) -> Topic:
        """The topic that delivers published decisions to the subscriber."""
        return Topic(
            self.spark,
            self.path("feed/topic"),
            f"{SCHEMAS['decision_messages']}, page_id long",
        )

    @property
    def dead_letters(self) -> Table:
        """Messages rejected by the subscriber."""
        return self._table("quarantine/messages", _DEAD_LETTER_DDL)

    # Tables maintained by streaming jobs

    @property
    def current_decisions(self) -> UpsertTable:
        """One row per meeting. History rows have no `published_at`, so any message takes precedence over them."""
        schema = f"{_STAGED_DECISION_DDL}, message_id long, published_at timestamp_ntz"
        return self._keyed(
            "live/decisions",
            schema,
            ("economy_id", "decision_date"),
            ("published_at", "message_id"),
        )

    @property
    def rejected_corrections(self) -> UpsertTable:
        """Messages that could not be merged into `current_decisions`."""
        return self._keyed(
            "quarantine/corrections", _DEAD_LETTER_DDL, ("economy_id", "message_id")
        )

    @property
    def starting_marks(self) -> Table:
        """Initial high-water marks: each economy's latest stored decision date when message counting started."""
        return self._table("live/starting_marks", "economy_id long, stored_mark date")

    @property
    def message_tallies(self) -> Table:
        """Message counts and high-water marks per micro-batch and economy."""
        schema = "economy_id long, stored_mark date, final_mark date, message_count long, stale_count long"
        return self._table("live/message_tallies", schema)

    @property
    def enriched_decisions(self) -> Table:
        """Streamed decisions enriched with the features as of their decision date."""
        return self._table(
            "live/enriched_decisions",
            f"{_MESSAGE_DATE_DDL}, matched_series int, {_FEATURES_DDL}",
        )

    @property
    def live_forecasts(self) -> Table:
        """The forecast for the meeting after each streamed decision."""
        return self._table(
            "live/forecasts",
            f"{_MESSAGE_DATE_DDL}, {_FEATURES_DDL}, predicted_direction string",
        )

    @property
    def newest_downloads(self) -> UpsertTable:
        """Cleaned records from the latest usable file of each series."""
        schema = (
            "economy_id long, series string, file_id long, fetched_at timestamp_ntz, "
            f"records array<struct<obs_date date, {_MEASURES_DDL}>>"
        )
        return self._keyed(
            "live/series", schema, ("economy_id", "series"), ("fetched_at", "file_id")
        )

    @property
    def unusable_downloads(self) -> Table:
        """Streamed files that contained no complete records."""
        schema = (
            "economy_id long, series string, file_id long, fetched_at timestamp_ntz"
        )
        return self._table("reports/unusable_downloads", schema)

    @property
    def latest_periods(self) -> UpsertTable:
        """The current version of each series' two most recent periods, newest first."""
        period_type = (
            f"struct<date_ns long, snapshot_date date, obs_id long, {_MEASURES_DDL}>"
        )
        schema = f"economy_id long, series string, periods array<{period_type}>"
        return self._keyed("live/latest_periods", schema, ("economy_id", "series"))

    def _snapshots(self, name: str, schema: str, **options) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), schema, **options)

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.spark, self.path(name), schema)

    def _keyed(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...],
        precedence: tuple[str, ...] = (),
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, self.path(name), schema, "economy_id", key, precedence
        )
