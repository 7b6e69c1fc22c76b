"""Tests for the CSV, HTML and JSON readers against a pure Python reference. The malformed documents are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from ratecast.indicators import MONTHLY_CPI_LAYOUT, WIDE_LAYOUTS
from ratecast.queries import feed, ingest
from ratecast.sources.decision_pages import read_pages, unusable_pages
from ratecast.sources.json_text import with_json_object, with_json_variant
from ratecast.sources.messages import decode_messages, encode_payload
from tests import plain
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import make_csv_text, parse_timestamp, page, payload

NOON_TIMESTAMP = parse_timestamp("2026-06-01T12:00")
HEADER_ROW_HTML = "<tr><td>a<td>b<td>c<td>Related Documents"
EDGE_CASE_FILES = [
    "",
    "<html>Try again later</html>",
    make_csv_text("gdp", []),
    "\ufeff"
    + make_csv_text(
        "gdp", [(" 5/3/2021 ", '" 1.5"', '"1,204.5"'), ("Q3", 1, 2)]
    ).replace("\n", "\r\n"),
    make_csv_text("gdp", [("5-mar-2021", "1d", '5" pipe'), ("5-mar-2021", 1, 2)])
    + '\n6/3/2021\n7/3/2021,,"4',
    "1/1/2020,1,2\n" * 13,
]
EDGE_CASE_PAGES = [
    "",
    page(
        ("4 Jun 2019", "", "1.25"),
        ("", "1", "2"),
        ("Cash rate note", "1", "2"),
        ("cash rate", "1", "2"),
    ),
    page(("4 Jun 2019", "0", "1")).removesuffix("</table></html>"),
    page(("4 Jun 2019", "0", "1")).replace("Related Documents", "Papers"),
    "<!-- <table><tr><td>old</td></tr></table> -->"
    + page(("4 Jun 2019", "0", "1"))
    + page(("5 Jun 2019", "0", "1")),
    "<TABLE class='a>b'><TR><TH>Related&nbsp;Documents</TH><TH>d</TH></TR>"
    + "<TR><TD>x</TD><TD>1 May 2020</TD></TR></TABLE >",
    "<table><tr><td>d<td>Related Documents<td>c<tr><!-- <tr><td>hidden -->"
    + "<tr><td>1 May 2020<td>x<td>+1<td>2<td>3</table>",
    f"<table><thead>{HEADER_ROW_HTML}</thead>"
    + "<tbody><tr><td><track>1 <i>May</i>\n2020</td> stray <td>&minus;1</td></tbody></table>",
    page(("4&nbspJun&nbsp2019", "&#150;1 &notit; &nothing", "&#x81;&copy")),
]
EDGE_CASE_CUBE = {
    "structures": [
        {
            "dimensions": {
                "series": [
                    {
                        "id": "A",
                        "values": [
                            {"id": "a", "name": 'É "x"'},
                            {"id": "b"},
                            {},
                            None,
                            5,
                        ],
                    },
                    {},
                    7,
                ],
                "observation": [
                    {
                        "values": [
                            {"id": "2021"},
                            {"id": "2020"},
                            {"name": "no id"},
                            {"id": "2021"},
                        ]
                    }
                ],
            }
        }
    ],
    "dataSets": [
        {
            "series": {
                "0:0": {
                    "observations": {
                        "0": [5, "flag"],
                        "1": [7.5],
                        "2": [1e-3],
                        "3": [6],
                        "9": [8],
                    }
                },
                "1": {
                    "observations": {
                        "0": ["5"],
                        "1": [],
                        "2": None,
                        "3": [True],
                        "-1": [1],
                        "x": [1],
                    }
                },
                "2:x:": {"observations": {"1": [None, 3], "0": 4, "1234567890": [1]}},
                "3": {"observations": {}},
                "4": None,
            }
        },
        {"series": {"9": {"observations": {"0": [1]}}}},
    ],
}
EDGE_CASE_CUBES = [
    json.dumps({"data": EDGE_CASE_CUBE}),
    json.dumps({"data": {"dataSets": EDGE_CASE_CUBE["dataSets"]}}),
    json.dumps({"data": EDGE_CASE_CUBE}) + "}",
    json.dumps({"data": EDGE_CASE_CUBE})[:-1],
    json.dumps({"data": EDGE_CASE_CUBE}) + '],"x":[1',
    json.dumps([{"data": EDGE_CASE_CUBE}]),
    '{"problem": "nothing matches"}',
    None,
]


@pytest.fixture(params=["sample", "odd"])
def folder(request, small, inputs, deliver) -> str:
    if request.param == "sample":
        return small
    deliver(
        "series_files",
        [(n, n, "gdp", NOON_TIMESTAMP, text) for n, text in enumerate(EDGE_CASE_FILES)],
    )
    deliver(
        "decision_pages",
        [(n, n, "", NOON_TIMESTAMP, html) for n, html in enumerate(EDGE_CASE_PAGES)],
    )
    deliver(
        "cube_messages",
        [(n, n, "", NOON_TIMESTAMP, body) for n, body in enumerate(EDGE_CASE_CUBES)],
    )
    return inputs.folder


def test_cleaned_series_match_reference(spark, folder):
    expected = plain.clean_snapshots(plain.table(folder, "series_files"))
    assert_same_rows(ingest.series_transform_job(spark, folder), expected)


def test_monthly_cpi_scan_matches_reference(spark, small):
    files = plain.table(small, "series_files")
    expected = [
        (f["file_id"], f["economy_id"], *row)
        for f in files
        for row in plain.clean_records(f, MONTHLY_CPI_LAYOUT)
    ]
    assert expected
    assert_same_rows(ingest.monthly_cpi_scan(spark, small), expected)


def test_series_column_scan_matches_reference(spark, folder):
    expected = []
    for file in plain.table(folder, "series_files"):
        codes = plain.get_nested_value(plain.parse_csv_records(file["csv_text"]), 10)
        expected += [
            (
                file["file_id"],
                period,
                n,
                (plain.get_nested_value(codes, n) or "").strip(" ") or None,
                plain.parse_number(cell),
            )
            for period, cells in plain.parse_dated_records(file["csv_text"])
            for n, cell in enumerate(cells)
            if n and cell.strip(" ")
        ]
    assert_same_rows(ingest.series_column_scan(spark, folder), expected)


def test_decision_page_scan_matches_reference(spark, folder):
    expected = [
        (row["page_id"], row_number, row["economy_id"], *texts)
        for row in plain.table(folder, "decision_pages")
        for row_number, *texts in plain.page_rows(row["html"])
    ]
    assert_same_rows(feed.decision_page_scan(spark, folder), expected)


def test_unusable_pages_are_reported_with_reason(frame):
    pages_df = frame(list(enumerate(EDGE_CASE_PAGES)), "page_id int, html string")
    assert collect_sorted_rows(unusable_pages(read_pages(pages_df))) == [
        (0, "no_table"),
        (2, "no_table"),
        (3, "no_links_heading"),
    ]


@pytest.mark.parametrize(
    "query, unpack",
    [
        (ingest.cube_dimensions, plain.cube_members),
        (ingest.cube_observations, plain.cube_points),
        (ingest.cube_series_labels, plain.cube_catalogue),
    ],
)
def test_cube_queries_match_reference(spark, folder, query, unpack):
    expected = [
        row for cube in plain.table(folder, "cube_messages") for row in unpack(cube)
    ]
    assert_same_rows(query(spark, folder), expected)


def test_api_responses_are_classified_by_outcome(spark, inputs, deliver):
    nulls = [None] * 6
    cases = [
        (
            200,
            '[{"page":1,"pages":2,"per_page":2,"total":3},[{},null]]',
            "ok",
            1,
            2,
            2,
            3,
            2,
            True,
        ),
        (
            399,
            ' [ {"total": 9, "total": 0, "Page": 1} , [ ] , 7 ]\n',
            "ok",
            None,
            None,
            None,
            0,
            0,
            False,
        ),
        (
            200,
            '[{"page":"1","pages":1.0,"per_page":1e2,"total":true},[1,"a",[]]]',
            "ok",
            *nulls[:4],
            3,
            None,
        ),
        (200, "[null,[]]", "ok", *nulls[:4], 0, None),
        *(
            (200, body, "no_records", *nulls)
            for body in ["[]", "[{}]", "[{},null]", '[{},"[]"]', "[{},{}]"]
        ),
        *(
            (200, body, "malformed", *nulls)
            for body in [None, "", "{}", '"[]"', "[{},[]", "[{},[]] x", "[{},[]]]"]
        ),
        *(
            (200, body, "malformed", *nulls)
            for body in ["[{'a':1},[]]", "[{},[NaN]]", "[{},[1,]]", "[{},[]],[]"]
        ),
        *((status, "[{},[]]", "http_error", *nulls) for status in [None, 400]),
    ]
    deliver(
        "api_responses",
        [(n, "XA", "code", NOON_TIMESTAMP, *case[:2]) for n, case in enumerate(cases)],
    )
    assert collect_sorted_rows(ingest.api_response_split(spark, inputs.folder)) == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]


def test_message_payloads_are_strictly_validated(frame):
    valid = payload("4 Jun 2019")
    malformed = [
        None,
        "",
        "ping",
        "null",
        "5",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + valid,
        valid.replace('"', "'"),
    ]
    cases = {
        valid: (None, "0.00", "1.50"),
        '{"x": [1], "cash_rate": [ true ], "change": 0.25, "date": "4 Jun \\u0032019"}': (
            None,
            "0.25",
            "[true]",
        ),
        '{"Date": "4 Jun 2019"}': ("no_date", None, None),
        '{"date": null}': ("no_date", None, None),
        '{"date": 20190604}': ("bad_date", None, None),
        '{"date": ""}': ("bad_date", None, None),
        **dict.fromkeys(malformed, ("malformed", None, None)),
    }
    decoded_df = decode_messages(frame([(text,) for text in cases], "payload string"))
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            decoded_df, "payload", "reason", "change_text", "cash_rate_text"
        )
    } == cases


def test_encode_payload_includes_null_fields(frame):
    df = frame(
        [("4 Jun 2019", None, '"\u22121"')],
        "date_text string, change_text string, cash_rate_text string",
    )
    encoded = df.select(encode_payload()).first()[0]
    assert json.loads(encoded) == {
        "date": "4 Jun 2019",
        "change": None,
        "cash_rate": '"\u22121"',
    }


def test_wide_layouts_return_all_measures_for_each_dated_record(spark, small):
    files = [
        file
        for file in plain.table(small, "series_files")
        if file["series"] in WIDE_LAYOUTS
    ]
    latest_files = plain.get_latest_per_key(
        files,
        lambda file: (file["economy_id"], file["series"], file["fetched_at"].date()),
        lambda file: (file["fetched_at"], file["file_id"]),
    )
    expected = []
    for file in latest_files:
        for period, cells in plain.parse_dated_records(file["csv_text"]):
            values = (
                (
                    plain.parse_number(
                        plain.get_nested_value(cells, measure.cell) or ""
                    )
                    if series == file["series"]
                    else None
                )
                for series, layout in WIDE_LAYOUTS.items()
                for measure in layout
            )
            file_metadata = (
                file["file_id"],
                file["economy_id"],
                file["series"],
                file["fetched_at"].date(),
            )
            expected.append((*file_metadata, period, *values))
    assert_same_rows(ingest.series_layout_scan(spark, small), expected)


def test_json_validation_matches_strict_parser(frame):
    rng = random.Random(3)
    valid_documents = [
        '{"date":"4 Jun 2019"}',
        "[{},[]]",
        '{"a":[1,{"b":null}],"a":"\\u00e9"}',
        '[1.5e3,"]",true]',
    ]
    fragments = [
        *'[]{}",: \\1-',
        '],"x":[1',
        '],"framed":[',
        "]}",
        ',{"_seal":"0"}',
        "NaN",
        "null",
        "{}",
    ]
    texts = {
        text + fragment for text in valid_documents for fragment in ("", *fragments)
    }
    while len(texts) < 3000:
        text = rng.choice(valid_documents)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randint(0, 2) :]
            )
        texts.add(text)

    def get_expected_validity(text: str) -> tuple[bool, bool]:
        try:
            return True, isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False, False

    variant_df = with_json_variant(
        frame([(text,) for text in texts], "text string"), "text", "value"
    )
    parsed_df = with_json_object(variant_df, "text", "date string", "object")
    actual_df = parsed_df.select("text", F.isnotnull("value"), F.isnotnull("object"))
    assert_same_rows(
        actual_df, [(text, *get_expected_validity(text)) for text in texts]
    )
