"""Shared fixtures: the Spark session, sample datasets, and factories for small test inputs."""

import contextlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.lake import Lake
from ratecast.operators.balance import MIN_PARTITION_ROWS_KEY
from ratecast.session import build_session, scoped_setting
from ratecast.sources.tables import SCHEMAS, Inputs

pytest.register_assert_rewrite("tests.compare")


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Java defaults to ASCII on a machine without a locale; text must not be corrupted there either.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start in a temporary directory so the Python workers cannot import the package, as on a cluster without it.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("ratecast-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001").absolute())


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01").absolute())


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema or input table name."""
    return lambda rows, schema: spark.createDataFrame(
        _to_arrow_table(rows, SCHEMAS.get(schema, schema)), SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    """Create empty input tables. Use `deliver` to populate them."""
    for name in SCHEMAS:
        (tmp_path / "inputs" / f"{name}.parquet").mkdir(parents=True)
    return Inputs(spark, str(tmp_path / "inputs"))


@pytest.fixture
def deliver(inputs):
    """Return a function that appends rows to an input table as one Parquet file."""

    def add_file(name: str, rows) -> None:
        table_dir = Path(inputs.folder, f"{name}.parquet")
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS[name]),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )

    return add_file


@pytest.fixture
def plans_writing(spark, monkeypatch):
    """Capture the physical plans of Parquet writes and yield a lookup by path substring, oldest write first."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        captured_plans.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with scoped_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield lambda name: [plan for path, plan in captured_plans if name in path]


@pytest.fixture
def tiny_pieces(spark):
    """Lower the partition size threshold so that groups of a few rows trigger hot-key handling."""
    with scoped_setting(spark, MIN_PARTITION_ROWS_KEY, "2"):
        yield


@pytest.fixture(params=["whole", "split"])
def any_piece_size(request):
    """Parametrize a test to run with and without hot-key splitting."""
    if request.param == "split":
        request.getfixturevalue("tiny_pieces")
