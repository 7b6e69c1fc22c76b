"""Tests for the jobs that land and clean downloads. Their inputs, including malformed ones, are synthetic."""

import hashlib
import json
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from ratecast.jobs import annual, legacy, series
from ratecast.queries import ingest
from ratecast.queries.series import series_current
from ratecast.sources.downloads import (
    read_downloads_from_folder,
    read_downloads_from_table,
)
from tests import plain
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import (
    NAN,
    make_csv_text,
    day,
    parse_timestamp,
    to_epoch_nanos,
    record,
    make_response_body,
)

MAY, JUNE = day("2026-05-01"), day("2026-06-01")


def test_responses_are_loaded_into_envelopes_and_rows_per_run_date(lake, frame):
    records = (
        record("2025", 1.5),
        None,
        record("2019Q3", 2),
        record("2024", None),
        record("2023", 7),
    )
    responses_df = frame(
        [
            (
                1,
                "XA",
                "FR.INR.LEND",
                parse_timestamp("2026-05-01T23:59"),
                200,
                make_response_body(record("2025", 1.0)),
            ),
            (
                3,
                "XA",
                "FR.INR.LEND",
                parse_timestamp("2026-06-01T01:00"),
                200,
                make_response_body(record("2025", 9.0)),
            ),
            (
                2,
                "XA",
                "FR.INR.LEND",
                parse_timestamp("2026-06-01T02:00"),
                200,
                make_response_body(*records),
            ),
            (
                4,
                "XA",
                "FR.INR.LEND",
                parse_timestamp("2026-06-01T03:00"),
                200,
                "<html>",
            ),
            (
                5,
                "XA",
                "",
                parse_timestamp("2026-06-01T03:00"),
                200,
                make_response_body(),
            ),
            (
                6,
                "XA",
                "é/=..",
                parse_timestamp("2026-06-01T03:00"),
                200,
                make_response_body(),
            ),
        ],
        "api_responses",
    )
    for run_date in (MAY, JUNE, JUNE):
        annual.extract(lake, responses_df, run_date)
        annual.transform(lake, run_date)
    envelopes = collect_sorted_rows(
        lake.envelopes.read(), "envelope_id", "indicator_code", "record_count"
    )
    assert envelopes == [
        (1, "FR.INR.LEND", 1),
        (2, "FR.INR.LEND", 5),
        (5, "", 0),
        (6, "é/=..", 0),
    ]
    assert collect_sorted_rows(
        lake.annual_rows.read(),
        "snapshot_date",
        "record_pos",
        "country_name",
        "obs_year",
        "obs_value",
    ) == [
        (MAY, 0, "Île XA", 2025, 1.0),
        (JUNE, 0, "Île XA", 2025, 1.5),
        (JUNE, 3, "Île XA", 2024, None),
        (JUNE, 4, "Île XA", 2023, 7.0),
    ]
    assert collect_sorted_rows(
        lake.load("quarantine/responses"), "response_id", "outcome", "body"
    ) == [(4, "malformed", "<html>")]
    assert collect_sorted_rows(
        lake.load("quarantine/annual_records"), "record_pos", "period"
    ) == [(1, None), (2, "2019Q3")]
    assert lake.load("reports/missing_indicators").count() == 2 * 5


def test_record_with_wrong_type_does_not_affect_other_records(lake, frame):
    bodies = [
        make_response_body(record("2025", "n/a"), malformed, record(2024, 1.5))
        for malformed in ({"country": "XA"}, 5, [])
    ]
    rows = [
        (n, "XA", f"code {n}", parse_timestamp("2026-06-01"), 200, body)
        for n, body in enumerate(bodies)
    ]
    annual.extract(lake, frame(rows, "api_responses"))
    annual.transform(lake)
    actual = collect_sorted_rows(
        lake.annual_rows.read(), "record_pos", "country_id", "obs_year", "obs_value"
    )
    assert actual == [(0, "XA", 2025, None)] * 3 + [(2, "XA", 2024, 1.5)] * 3


def test_drop_folder_files_are_landed_byte_for_byte(spark, lake, tmp_path):
    contents = {"cpi": b"\xef\xbb\xbfa,b \r\n\xff", "gdp": b"", "Odd name": b"x"}
    (tmp_path / "files" / str(JUNE)).mkdir(parents=True)
    (tmp_path / "manifest").mkdir()
    for n, (name, content) in enumerate(contents.items()):
        entry = {
            "file_name": f"{name}.csv",
            "byte_count": len(content),
            "file_id": n,
            "economy_id": 1,
            "series": name,
        }
        (tmp_path / "files" / str(JUNE) / entry["file_name"]).write_bytes(content)
        (tmp_path / "manifest" / f"{n}.json").write_text(
            json.dumps({**entry, "fetched_at": "2026-06-01T10:00:00"})
        )
    series.land(lake, read_downloads_from_folder(spark, str(tmp_path), JUNE), JUNE)
    expected_checksums = sorted(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    )
    assert (
        collect_sorted_rows(
            series.compute_landed_checksums(lake), "series", "byte_count", "sha256"
        )
        == expected_checksums
    )
    assert read_downloads_from_folder(spark, str(tmp_path), MAY).count() == 0

    (tmp_path / "files" / str(JUNE) / "cpi.csv").write_bytes(b"cut")
    with pytest.raises(PySparkException, match="missing or incomplete: cpi.csv"):
        read_downloads_from_folder(spark, str(tmp_path), JUNE).collect()


def test_daily_transform_reports_missing_series_and_quarantines_invalid_dates(
    lake, frame
):
    june_csv = make_csv_text(
        "cpi",
        [
            ("31/03/2021", 1.5, 0.4),
            ("31/06/2021", 1, 1),
            ("30/09/2021", 1.7, None),
            ("",),
        ],
    )
    files = [
        (
            1,
            1,
            "cpi",
            parse_timestamp("2026-05-01T10:00"),
            make_csv_text("cpi", [("31/03/2021", 9, 9)]),
        ),
        (2, 1, "cpi", parse_timestamp("2026-06-01T10:00"), june_csv),
        (
            3,
            1,
            "gdp",
            parse_timestamp("2026-06-01T10:00"),
            make_csv_text("gdp", [("31/03/2021", 9, 9)]),
        ),
        (4, 1, "gdp", parse_timestamp("2026-06-01T10:00"), ""),
    ]
    series.land(lake, read_downloads_from_table(frame(files, "series_files")))
    series.transform(lake, JUNE)
    assert collect_sorted_rows(lake.series_rows.read()) == [
        (1, "cpi", JUNE, day("2021-03-31"), 1.5, 0.4)
    ]
    assert [
        text[:10]
        for (text,) in collect_sorted_rows(
            lake.load("quarantine/series_records"), "record"
        )
    ] == ["31/06/2021"]
    assert lake.load("reports/missing_series").count() == 4
    assert Path(lake.series_rows.path, f"snapshot_date={JUNE}", "series=cpi").is_dir()


def test_snapshot_merge_is_order_independent(lake, frame):
    initial_rows = [
        (1, 1, "cpi", day("2026-05-15"), to_epoch_nanos("2021-03-31"), 1.0, None)
    ]
    files = [
        (
            1,
            1,
            "cpi",
            parse_timestamp("2026-05-01T10:00"),
            make_csv_text("cpi", [("31/3/2021", 2, 2), ("30/6/2021", 2, 2)]),
        ),
        (
            2,
            1,
            "cpi",
            parse_timestamp("2026-06-01T10:00"),
            make_csv_text("cpi", [("30/6/2021", 3, 1), ("30/6/2021", 1, 9)]),
        ),
        (
            3,
            2,
            "cpi",
            parse_timestamp("2026-06-01T10:00"),
            make_csv_text("cpi", [("1/1/1500", 1, 1), ("1/1/2262", 1, 1)]),
        ),
    ]
    series.land(lake, read_downloads_from_table(frame(files, "series_files")))
    series.transform(lake)
    for run_date in (JUNE, MAY, MAY):
        series.start_current_series(lake, frame(initial_rows, "observations"))
        series.merge_snapshots(lake, run_date)
    assert collect_sorted_rows(
        lake.current_series.read(), "snapshot_date", "measure_1"
    ) == [(day("2026-05-15"), 1.0), (JUNE, 3.0)]


def test_incremental_merges_report_same_changes_as_full_merge(lake, frame):
    initial_rows = [
        (n, economy, "cpi", MAY, to_epoch_nanos("2021-03-31"), 1.0, 1.0)
        for n, economy in enumerate((1, 2, 3))
    ]
    run_dates = [day(f"2026-06-{n}") for n in range(10, 20)]
    rows = [
        (n % 4 + 1, "cpi", run_date, day("2021-03-31"), 1.0 + (n < 9), 1.0)
        for n, run_date in enumerate(run_dates)
    ]
    lake.series_rows.write(frame(rows, lake.series_rows.schema))
    series.start_current_series(lake, frame(initial_rows, "observations"))
    for run_date in run_dates:
        series.merge_snapshots(lake, run_date)
        if run_date == run_dates[4]:
            lake.current_series.compact()
    incremental_rows = collect_sorted_rows(
        lake.current_series.read_with_changes("revised")
    )
    assert [row[-1] for row in incremental_rows] == [
        "revised",
        "unchanged",
        "revised",
        "inserted",
    ]
    lake.current_series.replace(lake.current_series.read_start())
    series.merge_snapshots(lake)
    assert (
        collect_sorted_rows(lake.current_series.read_with_changes("revised"))
        == incremental_rows
    )


def test_snapshot_merge_matches_reference_on_sample_data(spark, tiny):
    columns = (
        "economy_id",
        "series",
        "date_ns",
        "snapshot_date",
        "measure_1",
        "measure_2",
    )
    initial = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(series_current(spark, tiny), *columns)
    }
    merged = dict(initial)
    for economy, name, snapshot, period, *values in sorted(
        plain.clean_snapshots(plain.table(tiny, "series_files"))
    ):
        key = economy, name, to_epoch_nanos(str(period))
        if key not in merged or snapshot >= merged[key][0]:
            merged[key] = snapshot, *values

    def get_change_type(key):
        return (
            "inserted"
            if key not in initial
            else "unchanged" if initial[key][1:] == merged[key][1:] else "revised"
        )

    assert_same_rows(
        ingest.series_snapshot_merge(spark, tiny),
        [(*key, *row, get_change_type(key)) for key, row in merged.items()],
    )


def test_imports_parquet_files_written_by_pandas(lake, tmp_path):
    (tmp_path / "old" / "gdp").mkdir(parents=True)
    timestamps = pd.to_datetime(
        ["1969-12-31 23:59:59.999999999", "2020-03-31 00:00:00.0", None]
    )
    legacy_pdf = pd.DataFrame(
        {"economy_id": 1, "date": timestamps, "GDP_%": [1.0, NAN, 2.0]}, index=[1, 4, 5]
    )
    legacy_pdf.to_parquet(tmp_path / "old" / "gdp" / "rows.parquet")
    imported = legacy.import_series(lake, str(tmp_path / "old"))
    assert imported["gdp"].columns == ["economy_id", "date", "GDP__"]
    assert collect_sorted_rows(legacy.summarise_import(imported)) == [
        (1, "gdp", "GDP__", 3, 2, day("1969-12-31"), day("2020-03-31"))
    ]

    legacy_pdf.assign(**{"GDP_$": 0.0}).to_parquet(
        tmp_path / "old" / "gdp" / "rows.parquet"
    )
    with pytest.raises(ValueError, match="collide"):
        legacy.import_series(lake, str(tmp_path / "old"))


def test_classified_responses_are_read_back_from_splittable_files(lake, frame):
    responses_df = frame(
        [
            (
                1,
                "XA",
                "FR.INR.LEND",
                parse_timestamp("2026-06-01"),
                200,
                make_response_body(),
            )
        ],
        "api_responses",
    )
    with mock.patch.object(
        annual, "pack_envelopes", wraps=annual.pack_envelopes
    ) as pack_spy:
        annual.extract(lake, responses_df)
    (classified_df,) = pack_spy.call_args.args
    assert classified_df.inputFiles() and lake.envelopes.read().count() == 1


def test_skewed_file_scan_is_repartitioned_evenly_for_parsing(spark):
    parallelism = spark.sparkContext.defaultParallelism
    columns = (
        "id AS file_id",
        "id AS economy_id",
        "'cpi' AS series",
        "DATE'2026-06-01' AS snapshot_date",
        "'' AS content",
    )
    skewed_df = (
        spark.range(1000 * parallelism, numPartitions=parallelism)
        .where("id < 1000")
        .selectExpr(*columns)
    )
    partition_sizes = (
        series._decode_landed_files(skewed_df).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 250
