"""A file-backed message topic that a producer job appends to and a streaming query consumes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratecast.storage import files


@dataclass(frozen=True)
class Topic:
    """A topic with a declared schema. Consumers accept any streaming DataFrame, so a message broker can replace it."""

    spark: SparkSession
    path: str
    schema: str

    def publish(self, messages: DataFrame, together_by: str) -> None:
        """Append messages. Those with the same `together_by` value share a file, so they become visible atomically."""
        messages.repartition(together_by).write.option("maxRecordsPerFile", 0).mode(
            "append"
        ).parquet(self.path)

    def read(self) -> DataFrame:
        """Return all published messages as a batch DataFrame."""
        files.make_dirs(self.spark, self.path)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, files_per_batch: int = 1000) -> DataFrame:
        """Return a streaming DataFrame of all existing and future messages."""
        files.make_dirs(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self.path)
