"""Corpus table schemas and DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.tokens import CHUNK_BYTES
from ratecast.session import scoped_setting
from ratecast.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# In Spark's regular expressions, whitespace is the space character and the range from tab to carriage return.
WHITESPACE_PATTERN = r"\s"
WORD_PATTERN = r"\S+"

# Maximum number of fixed-width entries, such as ids or spans, to broadcast. Larger tables use a shuffle join.
MAX_BROADCAST_ENTRIES_CONF = "spark.ratecast.maxBroadcastEntries"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory. The table has at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its id as a string, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def row_key() -> Column:
    """Build a join key that distinguishes rows even when ids are null or reused. Duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def column_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as a DDL fragment, for passing the column through a task unchanged."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def batch_column(
    batch_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.Array]],
    return_type: str,
    *input_cols: str,
) -> Column:
    """Apply `batch_fn` to batches of `input_cols` as an Arrow UDF. It must produce one value per row, in order.

    The other columns stay in the JVM, so whole rows can be filtered on the result without a join.
    """

    @F.arrow_udf(return_type)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from batch_fn(map(pa.RecordBatch.from_struct_array, batches))
        # Release unused memory, since this worker may sit idle while the workers of later steps run.
        pa.default_memory_pool().release_unused()

    return batch_udf(F.struct(*input_cols))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the Arrow batches that the session of `df` sends to Python to about one chunk of text.

    Spark holds several off-heap copies of each batch, and batches default to at most 64 MB. The setting is left on
    the session because it is only read when the caller triggers an action.
    """
    df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES))
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to the shared checkpoint directory.

    The step runs with small Arrow batches, and Spark deletes its shuffle files as soon as it finishes.
    """
    spark = df.sparkSession
    with scoped_setting(spark, _ARROW_BATCH_BYTES_CONF, "8m"), scoped_setting(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        return materialize(df, label)


def broadcast_if_small(
    df: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough, to avoid shuffling the text it is joined to.

    `entries_per_row` gives the entry count of rows that hold an array. By default each row counts as one entry.
    """
    max_entries = int(df.sparkSession.conf.get(MAX_BROADCAST_ENTRIES_CONF, "1000000"))
    total_entries = df.agg(
        F.sum(F.lit(1) if entries_per_row is None else entries_per_row)
    ).first()[0]
    return F.broadcast(df) if (total_entries or 0) <= max_entries else df


def replace_text_column(docs: DataFrame, text: Column) -> list[Column]:
    """Return the columns of `docs` with `text` replaced and `n_chars`, if present, recomputed."""
    overrides = {"text": text, "n_chars": F.length(text).cast("long")}
    return [
        overrides[name].alias(name) if name in overrides else _quoted_column(docs, name)
        for name in docs.columns
    ]


def _quoted_column(df: DataFrame, name: str) -> Column:
    """Look up a column by its literal name, which may contain dots and backticks."""
    return df["`" + name.replace("`", "``") + "`"]
