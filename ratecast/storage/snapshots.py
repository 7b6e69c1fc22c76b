"""Datasets partitioned by snapshot date, so that a daily run reads and overwrites only its own partition."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.storage import files
from ratecast.storage.parquet import create_empty_df

SNAPSHOT_DATE_COL = "snapshot_date"


def filter_by_snapshot_date(df: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return the rows for `snapshot_date`, or all rows if it is None."""
    return (
        df
        if snapshot_date is None
        else df.where(F.col(SNAPSHOT_DATE_COL) == snapshot_date)
    )


def sanitize_partition_value(name: Column) -> Column:
    """Convert an untrusted name to a partition value. Names that are not path-safe map to 'other'."""
    return F.when(name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,63}\z"), name).otherwise(
        "other"
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A table partitioned by `snapshot_date` and then by `subfolders`. `schema` includes the partition columns."""

    spark: SparkSession
    path: str
    schema: str
    subfolders: tuple[str, ...] = ()
    format: str = "parquet"

    def write(self, df: DataFrame, snapshot_date: date | None = None) -> None:
        """Overwrite the `snapshot_date` partition with its rows in `df`; if None, overwrite every partition in `df`."""
        # Without rebalancing, every task would write a file to every partition directory.
        output_df = (
            filter_by_snapshot_date(df, snapshot_date)
            .select(*self._columns())
            .hint("rebalance", SNAPSHOT_DATE_COL, *self.subfolders)
        )
        if snapshot_date is None:
            writer = output_df.write.partitionBy(
                SNAPSHOT_DATE_COL, *self.subfolders
            ).option("partitionOverwriteMode", "dynamic")
        else:
            writer = (
                output_df.drop(SNAPSHOT_DATE_COL)
                .write.partitionBy(*self.subfolders)
                .option("partitionOverwriteMode", "static")
            )
        writer.format(self.format).mode("overwrite").save(self._folder(snapshot_date))

    def read(self, snapshot_date: date | None = None) -> DataFrame:
        """Read one date partition without listing the others, or all if None. A missing partition reads as empty."""
        if not files.exists(self.spark, self._folder(snapshot_date)):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.format).schema(self.schema)
        return (
            reader.options(basePath=self.path, mode="FAILFAST")
            .load(self._folder(snapshot_date))
            .select(*self._columns())
        )

    def _folder(self, snapshot_date: date | None) -> str:
        return (
            self.path
            if snapshot_date is None
            else f"{self.path}/{SNAPSHOT_DATE_COL}={snapshot_date.isoformat()}"
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
