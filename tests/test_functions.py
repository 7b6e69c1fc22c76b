"""Tests for column expressions, using synthetic edge-case and malformed input."""

from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ratecast.functions import csv_text, dates, html_text, labels, numbers
from ratecast.functions.strict import parse_or_raise
from tests import plain
from tests.samples import INF, NAN


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, input_type: str, cases: dict) -> None:
        rows = (
            frame(list(enumerate(cases)), f"n int, x {input_type}")
            .orderBy("n")
            .select(column_fn(F.col("x")))
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in rows))) == cases

    return assert_cases


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {"1": 1.0, " 0.50 ": 0.5, "-.25": -0.25, "+3.": 3.0, "1E-2": 0.01}
    invalid = ["", " ", ".", "NaN", "inf", "1d", "0x1p3", "1,204.5", "4.25%"]
    invalid += ["\u22120.3", "1e999", "\t1", "1\n", "\u0661", None]
    check(numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_signed_strips_all_plus_signs(check):
    check(
        numbers.parse_signed,
        "string",
        {"+0.25": 0.25, "+ 1": 1.0, "+-1": -1.0, "1e+2": 100.0, "+": None},
    )


def test_ranges_parse_to_midpoint(check):
    valid = {"10.00 to 10.50": 10.25, "2 to -1": 0.5, " 1  to  2 ": 1.5, "4.5": 4.5}
    invalid = ["up to 3.00", "1 to 2 to 3", "1to2", "1 TO 2", "1 to ", None]
    check(numbers.range_midpoint, "string", valid | dict.fromkeys(invalid))
    check(numbers.is_range, "string", {"1to2": True, "1 TO 2": False, None: False})


def test_non_finite_values_become_null(check):
    check(
        numbers.finite,
        "double",
        {1.5: 1.5, NAN: None, INF: None, -INF: None, None: None},
    )


def test_format_percent_rounds_half_to_even(check):
    cases = {
        0.125: "0.12%",
        0.135: "0.14%",
        2.675: "2.68%",
        0.1250000001: "0.12%",
        0.125000001: "0.13%",
    }
    check(
        numbers.format_percent,
        "double",
        cases | {-1.5: "-1.50%", -0.001: "0.00%", 1234.5: "1234.50%", None: None},
    )


def test_parse_month_name_date(check):
    valid = dict.fromkeys(
        ["4 Jun 2019", "04 JUNE 2019", " 4 jun 2019  "], date(2019, 6, 4)
    )
    valid |= {"29 February 2020": date(2020, 2, 29), "10 Oct 1582": date(1582, 10, 10)}
    invalid = [
        "31 Feb 2021",
        "7 Sept 2021",
        "2021-03-02",
        "99 May 2099",
        "0 May 2020",
        "4  Jun 2019",
        "4 Jun 19",
        None,
    ]
    invalid += [
        "\t4 Jun 2019",
        "4\xa0Jun 2019",
        "4 Jun 2019\n",
        "3 févr. 2020",
        "1 Jan 0000",
        "004 Jun 2019",
        "4 6 2019",
    ]
    check(dates.parse_month_name_date, "string", valid | dict.fromkeys(invalid))


def test_parse_day_first_date(check):
    valid = dict.fromkeys(
        ["5/3/2021", " 05/03/2021 ", "5-Mar-2021", "05-MAR-2021"], date(2021, 3, 5)
    )
    invalid = [
        "2021-03-05",
        "5-March-2021",
        "5-3-2021",
        "5/Mar/2021",
        "31/04/2021",
        "5/13/2021",
        "30/0",
        "Q3 2019",
        "",
    ]
    check(dates.parse_day_first_date, "string", valid | dict.fromkeys(invalid))


def test_parse_year_requires_exactly_four_digits(check):
    check(
        dates.parse_year,
        "string",
        {"2019": 2019, "2019Q3": None, " 2019": None, "219": None, None: None},
    )


def test_epoch_nanos_convert_to_and_from_utc_dates(check):
    day_before_epoch = date(1969, 12, 31)
    epoch = date(1970, 1, 1)
    cases = {
        0: epoch,
        dates.NANOS_PER_DAY - 1: epoch,
        -1: day_before_epoch,
        -dates.NANOS_PER_DAY: day_before_epoch,
        None: None,
    }
    check(
        dates.nanos_to_date,
        "long",
        cases | {-(2**63): date(1677, 9, 21), 2**63 - 1: date(2262, 4, 11)},
    )
    check(
        dates.date_to_nanos,
        "date",
        {
            day_before_epoch: -dates.NANOS_PER_DAY,
            date(1677, 12, 31): None,
            date(2262, 1, 1): None,
        },
    )


def test_iso_instant_keeps_microsecond_precision_even_in_dst_gap(check):
    cases = {
        datetime(2026, 5, 1, 3, 4, 5, 60): "2026-05-01T03:04:05.000060+00:00",
        datetime(2026, 3, 8, 2, 30): "2026-03-08T02:30:00.000000+00:00",
        datetime(2026, 3, 8, 23, 59, 59, 999999): "2026-03-08T23:59:59.999999+00:00",
        None: None,
    }
    check(dates.iso_instant, "timestamp_ntz", cases)


def test_labels(check):
    check(
        labels.up_or_down,
        "double",
        {0.5: "up", 0.0: "down", -1.0: "down", NAN: None, None: None},
    )
    check(
        labels.raise_hold_or_cut,
        "double",
        {0.5: "raise", -0.0: "hold", -1.0: "cut", NAN: None, None: None},
    )


def test_strict_parsing_raises_on_invalid_input_but_not_on_null(check):
    check(
        lambda text: parse_or_raise(numbers.parse_signed, text),
        "string",
        {"+1": 1.0, None: None},
    )
    with pytest.raises(
        SparkRuntimeException, match="parse_day_first_date cannot read: soon"
    ):
        check(
            lambda text: parse_or_raise(dates.parse_day_first_date, text),
            "string",
            {"soon": None},
        )


def test_cell_text(check):
    cases = {
        " <B>4&nbsp;Jun</B>\n 2019 ": "4 Jun 2019",
        '<span title="a>b">&#43;0.25</span>': "+0.25",
        "&minus;1 &plus;&#x2B;&#128512;": "\u22121 ++\U0001f600",
        "&amp;nbsp; &lt;b&gt;": "&nbsp; <b>",
        "a & b &unknown; &#0; &#99999999999; &#;": "a & b &unknown; \ufffd \ufffd &#;",
        "1 < 2": "1 < 2",
        "<br/>&#160;": None,
        None: None,
    }
    check(html_text.cell_text, "string", cases)


@settings(
    max_examples=5,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "é", " ", ",", '"', '""', "\n", "\r\n"])).map(
            "".join
        ),
        min_size=100,
    )
)
def test_csv_splitting_matches_stdlib_csv(check, texts):
    cases = {
        text: [cells or [""] for cells in plain.parse_csv_records(text)]
        for text in texts
    }
    check(
        lambda text: F.transform(csv_text.split_csv_records(text), csv_text.csv_cells),
        "string",
        cases,
    )


def test_very_long_inputs_are_parsed_without_truncation(check):
    long_cell = 'a "quoted", word\n' * 50_000
    text = '\ufeff"' + long_cell.replace('"', '""') + '",x\r\n' + '"",' * 50_000
    expected = [[long_cell, "x"], [""] * 50_001]
    check(
        lambda text: F.transform(csv_text.split_csv_records(text), csv_text.csv_cells),
        "string",
        {text: expected},
    )
    markup = "<table>" + "<tr><td><b>x</b></td></tr>" * 50_000 + "</table>"
    check(
        lambda html: F.size(html_text.extract_first_table_rows(html)),
        "string",
        {markup: 50_000},
    )
