"""Small sample inputs shared across test modules. All data is synthetic, including the malformed records."""

import json
from datetime import date, datetime

from ratecast.functions.dates import NANOS_PER_DAY
from ratecast.indicators import SERIES
from ratecast.ml.fitting import ModelSettings

NAN, INF = float("nan"), float("inf")
FAST_MODEL_SETTINGS = ModelSettings(
    logistic_iterations=20,
    forest_trees=5,
    forest_depth=3,
    boosted_rounds=2,
    boosted_depth=2,
)
FEW_ROUNDS_SETTINGS = ModelSettings(boosted_rounds=7)

SERIES_HISTORIES = {
    "cpi": [
        ("2018-12-31", 1.8, 0.4),
        ("2019-03-31", 1.6, 0.3),
        ("2019-06-30", 1.5, 0.4),
        ("2019-09-30", 1.7, None),
    ],
    "labour_force": [
        ("2019-01-31", 5.0, 5.0),
        ("2019-03-31", 5.1, 5.1),
        ("2019-05-31", 5.2, 5.1),
        ("2019-09-30", 5.3, 5.2),
    ],
    "commodity_prices": [
        ("2019-01-31", 100.0, 110.0),
        ("2019-05-31", 120.0, 150.0),
        ("2019-09-30", 100.0, 90.0),
    ],
    "gdp": [
        ("2018-12-31", 2.4, 100.0),
        ("2019-03-31", 1.8, 103.0),
        ("2019-06-30", NAN, 104.0),
    ],
    "government_expenditure": [("2018-12-31", 2.0, 6.0), ("2019-06-30", 1.5, 5.5)],
    "productivity": [
        ("2018-12-31", None, 0.5),
        ("2019-03-31", 2.3, -0.5),
        ("2019-09-30", 2.2, 0.2),
    ],
}
MEETINGS = [
    ("5 Feb 2019", "0.00", "1.50"),
    ("2 Apr 2019", "0.00", "1.50"),
    ("4 Jun 2019", "-0.25", "1.25"),
    ("30 June 2019", "+0.25", "1.50"),
    ("1 Oct 2019", "0.00", "1.50"),
]


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_epoch_nanos(text: str) -> int:
    return (day(text) - date(1970, 1, 1)).days * NANOS_PER_DAY


def observations(economy_id: int = 1) -> list[tuple]:
    """Return `SERIES_HISTORIES` as rows of the observations table, each available as of its period date."""
    rows = [
        (series, *row)
        for series, history in SERIES_HISTORIES.items()
        for row in history
    ]
    return [
        (
            economy_id * 100 + n,
            economy_id,
            series,
            day(period),
            to_epoch_nanos(period),
            first,
            second,
        )
        for n, (series, period, first, second) in enumerate(rows)
    ]


def decisions(economy_id: int = 1) -> list[tuple]:
    """Return `MEETINGS` as rows of the decisions table."""
    return [
        (economy_id * 100 + n, economy_id, *fields) for n, fields in enumerate(MEETINGS)
    ]


def make_csv_text(series: str, records) -> str:
    """Build CSV text with an 11-record preamble, followed by `(date, first, second)` records in the series' columns."""
    preamble = [
        "Title",
        "Heading,a",
        'Notes,"two\nlines, ""quoted"""',
        "",
        "",
        ",,",
        "a",
        "b",
        "c",
        "d",
        "Code,C1,C2",
    ]
    lines = []
    for period, *values in records:
        cells = [period] + [""] * 21
        for measure, value in zip(SERIES[series], values):
            cells[measure.cell] = "" if value is None else str(value)
        lines.append(",".join(cells))
    return "\n".join(preamble + lines) + "\n"


def page(*meetings: tuple) -> str:
    """Build an HTML page with a table of `(date, change, cash rate)` rows."""
    header = (
        "<tr><th>Date</th><th>Change</th><th>Rate</th><th>Related Documents</th></tr>"
    )
    rows = "".join(
        "<tr><th>{}</th><td>{}</td><td>{}</td><td>notes</td></tr>".format(*row)
        for row in meetings
    )
    return f"<html><table>{header}{rows}<tr><td>Legend: none</td></tr></table></html>"


def payload(date_text, change="0.00", cash_rate="1.50") -> str:
    return json.dumps({"date": date_text, "change": change, "cash_rate": cash_rate})


def record(year, value, country="XA", code="FR.INR.LEND") -> dict:
    return {
        "indicator": {"id": code, "value": "Some rate"},
        "country": {"id": country, "value": f"Île {country}"},
        "countryiso3code": f"Q{country}",
        "date": year,
        "value": value,
    }


def make_response_body(*records) -> str:
    return json.dumps(
        [{"page": 1, "pages": 1, "per_page": 100, "total": len(records)}, list(records)]
    )
