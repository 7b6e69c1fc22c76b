"""Tests for concurrent model training on large tables."""

from contextlib import nullcontext
from threading import Barrier

from pyspark import StorageLevel

from ratecast.ml import binned, fitting
from ratecast.session import scoped_setting
from tests.samples import FAST_MODEL_SETTINGS


def test_logistic_fit_runs_concurrently_with_binning_on_all_rows_without_caching(
    spark, monkeypatch
):
    barrier = Barrier(2, timeout=20)

    def fake_fit_logistic(matrix, _settings):
        barrier.wait()
        return [matrix.rows.storageLevel, matrix.rows.count()]

    monkeypatch.setattr(fitting, "_fit_logistic", fake_fit_logistic)
    monkeypatch.setattr(fitting, "_fit_binned", lambda *_: [])
    monkeypatch.setattr(binned, "binned_rows", lambda *_: nullcontext(barrier.wait()))
    df = spark.range(90).selectExpr("id", "double(id) AS x", "string(id % 3) AS y")
    with scoped_setting(spark, fitting.MAX_UNBINNED_ROWS, "0"):
        classifiers = fitting.fit_classifiers(
            df, key=["id"], features=["x"], label="y", settings=FAST_MODEL_SETTINGS
        )
    assert tuple(classifiers) == fitting.MODEL_NAMES and classifiers[
        "logistic"
    ].models == [StorageLevel.NONE, 90]
