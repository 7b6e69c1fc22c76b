"""Row-by-row Python reference implementations of the parsing and feed rules, used to verify the Spark jobs."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import datetime
from html.parser import HTMLParser

import pyarrow.parquet as pq

from ratecast.indicators import SERIES


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_latest_per_key(rows, key, order) -> list:
    return list({key(row): row for row in sorted(rows, key=order)}.values())


def parse_date(text, *formats):
    text = (text or "").strip(" ")
    for pattern in (
        formats if re.fullmatch(r"[0-9]+[ /-][A-Za-z0-9]+[ /-][0-9]{4}", text) else ()
    ):
        try:
            return datetime.strptime(text, pattern).date()
        except ValueError:
            continue
    return None


def decision_date(text):
    return parse_date(text, "%d %b %Y", "%d %B %Y")


def parse_number(text):
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE ") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_csv_records(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))


def parse_dated_records(text: str) -> list[tuple]:
    records = (
        (parse_date(cells[0], "%d/%m/%Y", "%d-%b-%Y"), cells)
        for cells in parse_csv_records(text)[11:]
        if cells
    )
    return [(period, cells) for period, cells in records if period]


def clean_records(file: dict, layouts=SERIES) -> list[tuple]:
    if file["series"] not in layouts:
        return []
    rows = (
        (
            period,
            *(
                parse_number("".join(cells[measure.cell : measure.cell + 1]))
                for measure in layouts[file["series"]]
            ),
        )
        for period, cells in parse_dated_records(file["csv_text"])
    )
    return [row for row in rows if None not in row]


def clean_snapshots(files: list[dict]) -> list[tuple]:
    def snapshot_key(file):
        return file["economy_id"], file["series"], file["fetched_at"].date()

    latest_files = get_latest_per_key(
        files, snapshot_key, lambda file: (file["fetched_at"], file["file_id"])
    )
    return [
        (*snapshot_key(file), *row)
        for file in latest_files
        for row in clean_records(file)
    ]


class _FirstTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows = []
        self.state = "before"
        self.in_cell = False

    def handle_starttag(self, tag, attrs):
        if tag == "table" and self.state == "before":
            self.state = "inside"
        elif tag == "tr" and self.state == "inside":
            self.rows.append([])
            self.in_cell = False
        elif tag in ("td", "th") and self.state == "inside":
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        if tag == "table" and self.state == "inside":
            self.state = "closed"
        self.in_cell = self.in_cell and tag not in ("td", "th", "tr", "table")

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def page_rows(html: str) -> list[tuple]:
    """Return the row number, date, change and cash rate of each decision on a page."""
    parser = _FirstTableParser()
    parser.feed(html)
    rows = [[" ".join(cell.split()) or None for cell in row] for row in parser.rows]
    if parser.state != "closed" or not rows or "Related Documents" not in rows[0]:
        return []
    links_index = rows[0].index("Related Documents")
    data_rows = [
        (n, *(row[:links_index] + row[links_index + 1 :] + [None] * 3)[:3])
        for n, row in enumerate(rows)
    ][1:]
    return [
        row
        for row in data_rows
        if row[1] and "Legend" not in row[1] and "Cash rate" not in row[1]
    ]


def replay(pages: list[dict], existing_rows: list[dict]) -> list[tuple]:
    """Replay pages in fetch order and return new rows as (economy, date, route, three raw text fields, page id)."""
    dates_by_economy, new_rows = defaultdict(set), []
    for row in existing_rows:
        dates_by_economy[row["economy_id"]] |= {decision_date(row["date_text"])} - {
            None
        }
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        known_dates = dates_by_economy[page["economy_id"]]
        watermark = max(known_dates, default=None)
        for _, *fields in page_rows(page["html"]):
            parsed_date = decision_date(fields[0])
            if (
                parsed_date
                and parsed_date not in known_dates
                and (watermark is None or parsed_date > watermark)
            ):
                known_dates.add(parsed_date)
                new_rows.append(
                    (
                        page["economy_id"],
                        parsed_date,
                        "message" if watermark else "batch",
                        *fields,
                        page["page_id"],
                    )
                )
    return new_rows


def get_nested_value(value, *path):
    """Return the value at a path of field names and list indices, or None if it is missing."""
    for step in path:
        if isinstance(step, int):
            value = (
                value[step] if isinstance(value, list) and step < len(value) else None
            )
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return value


def _parse_cube_data(cube: dict):
    try:
        return get_nested_value(json.loads(cube["body"] or ""), "data")
    except ValueError:
        return None


def cube_members(cube: dict) -> list[tuple]:
    return [
        (
            cube["cube_id"],
            level,
            dimension_index,
            get_nested_value(dimension, "id"),
            member_index,
            get_nested_value(member, "id"),
            get_nested_value(member, "name"),
        )
        for level in ("series", "observation")
        for dimension_index, dimension in enumerate(
            get_nested_value(
                _parse_cube_data(cube), "structures", 0, "dimensions", level
            )
            or []
        )
        for member_index, member in enumerate(
            get_nested_value(dimension, "values") or []
        )
    ]


def cube_points(cube: dict) -> list[tuple]:
    data, points = _parse_cube_data(cube), []
    periods = get_nested_value(
        data, "structures", 0, "dimensions", "observation", 0, "values"
    )
    for key, series in (get_nested_value(data, "dataSets", 0, "series") or {}).items():
        for index, entry in (get_nested_value(series, "observations") or {}).items():
            if re.fullmatch("[0-9]{1,9}", index):
                value = (
                    float(get_nested_value(entry, 0))
                    if type(get_nested_value(entry, 0)) in (int, float)
                    else None
                )
                points.append(
                    (
                        cube["cube_id"],
                        key,
                        int(index),
                        get_nested_value(periods, int(index), "id"),
                        value,
                    )
                )
    return points


def cube_catalogue(cube: dict) -> list[tuple]:
    members = [row for row in cube_members(cube) if row[1] == "series"]
    member_names = {
        (dimension_index, str(member_index)): name or code
        for _, _, dimension_index, _, member_index, code, name in members
    }
    points_by_series, rows = defaultdict(list), []
    for _, key, index, period, value in cube_points(cube):
        points_by_series[key].append((period, index, value))
    for key, points in points_by_series.items():
        label = " | ".join(
            member_names.get(member_key) or "?"
            for member_key in enumerate(key.split(":"))
        )
        period, _, value = max(
            (point for point in points if None not in point), default=(None, None, None)
        )
        rows.append(
            (
                cube["cube_id"],
                key,
                label,
                sum(point[2] is not None for point in points),
                period,
                value,
            )
        )
    return rows
