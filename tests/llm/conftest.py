"""Fixtures for building document DataFrames and reading the sample corpus."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratecast.llm.corpus import MAX_BROADCAST_ENTRIES_CONF
from ratecast.session import scoped_setting
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture
def documents(frame):
    """Return a DataFrame factory for rows or an id-to-text dict, adding columns that clash with operator internals."""

    def build_df(rows, schema: str = DOCUMENT_SCHEMA):
        df = frame(
            list(rows.items() if isinstance(rows, dict) else rows), schema
        ).coalesce(3)
        return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))

    return build_df


@pytest.fixture(scope="session")
def sample(small):
    """Return a function that reads the given columns of a sample table as tuples."""

    def read_rows(name: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{small}/{name}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return dict(sample("documents", "doc_id", "text"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasts to simulate tables that are too large to broadcast."""
    with scoped_setting(spark, MAX_BROADCAST_ENTRIES_CONF, "-1"):
        with scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield
