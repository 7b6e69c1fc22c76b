"""Parse statistical CSV files: a preamble ending in a row of column codes, followed by one record per period."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.csv_text import csv_cells, split_csv_records
from ratecast.functions.dates import parse_day_first_date
from ratecast.functions.numbers import parse_number
from ratecast.indicators import MEASURE_COLUMNS, SERIES, Measure
from ratecast.operators.reshape import with_computed_once

PREAMBLE_RECORDS = 11


def parse_layouts(
    files_df: DataFrame, layouts: Mapping[str, Sequence[Measure]]
) -> DataFrame:
    """Return one row per record after the preamble, for files whose `series` has a layout.

    Layouts may have any number of measures. `csv_text` is replaced by `record`, `obs_date` and one column per
    measure name. A value is null if it cannot be parsed or the file's layout does not include that measure.
    """
    indices_by_measure = defaultdict(list)
    for series, layout in layouts.items():
        for measure in layout:
            indices_by_measure[measure.name].append(
                F.when(F.col("series") == series, measure.cell)
            )
    if conflicting_names := indices_by_measure.keys() & {
        *files_df.columns,
        "record",
        "obs_date",
    }:
        raise ValueError(
            f"measures cannot be named like other columns: {', '.join(sorted(conflicting_names))}"
        )
    records_df = _extract_data_records(
        _split_into_records(files_df.where(F.col("series").isin(*layouts)))
    )
    measure_cols = {
        name: parse_number(F.get("_cells", F.coalesce(*indices)))
        for name, indices in indices_by_measure.items()
    }
    return with_computed_once(
        records_df, {"obs_date": _parse_period(), **measure_cols}
    ).drop("_cells")


def parse_series_files(
    files_df: DataFrame, layouts: Mapping[str, Sequence[Measure]] = SERIES
) -> DataFrame:
    """Apply `parse_layouts` to layouts with exactly two measures, renaming them `measure_1` and `measure_2`."""
    renamed_layouts = {
        series: [
            Measure(measure.cell, name)
            for measure, name in zip(layout, MEASURE_COLUMNS, strict=True)
        ]
        for series, layout in layouts.items()
    }
    return parse_layouts(files_df, renamed_layouts)


def filter_complete_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that have a date and both measures."""
    return parsed_df.dropna(subset=["obs_date", *MEASURE_COLUMNS]).drop("record")


def find_undated_records(parsed_df: DataFrame) -> DataFrame:
    """Return non-blank records without a parseable date, such as footers and malformed lines."""
    return parsed_df.where(
        F.col("obs_date").isNull() & F.col("record").rlike(r"[^\s,]")
    ).drop("obs_date", *MEASURE_COLUMNS)


def scan_all_columns(files_df: DataFrame) -> DataFrame:
    """Unpivot dated records into one row per non-empty value cell, with its column code from the preamble."""
    split_df = _split_into_records(files_df)
    column_codes = F.transform(
        csv_cells(F.get("_records", PREAMBLE_RECORDS - 1)), lambda code: F.trim(code)
    )
    records_df = with_computed_once(
        _extract_data_records(split_df.withColumn("_codes", column_codes)),
        {"obs_date": _parse_period()},
    )
    cells_df = records_df.where(F.col("obs_date").isNotNull()).select(
        "file_id",
        "obs_date",
        "_codes",
        F.posexplode("_cells").alias("cell_pos", "cell"),
    )
    return cells_df.where((F.col("cell_pos") > 0) & (F.trim("cell") != "")).select(
        "file_id",
        "obs_date",
        "cell_pos",
        F.nullif(F.get("_codes", "cell_pos"), F.lit("")).alias("column_code"),
        parse_number(F.col("cell")).alias("cell_value"),
    )


def _split_into_records(files_df: DataFrame) -> DataFrame:
    return with_computed_once(
        files_df, {"_records": split_csv_records(F.col("csv_text"))}
    ).drop("csv_text")


def _extract_data_records(split_df: DataFrame) -> DataFrame:
    exploded_df = split_df.select(
        "*", F.posexplode("_records").alias("_number", "record")
    )
    records_df = exploded_df.where(F.col("_number") >= PREAMBLE_RECORDS).drop(
        "_records", "_number"
    )
    return records_df.withColumn("_cells", csv_cells(F.col("record")))


def _parse_period() -> Column:
    return parse_day_first_date(F.get("_cells", 0))
