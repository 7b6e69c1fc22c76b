"""Date parsing and epoch conversions. All are independent of the session time zone."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_DAY = 86_400 * 10**9

# Range of full years representable as signed 64-bit epoch nanoseconds.
_NANOSECOND_YEAR_RANGE = (1678, 2261)

_MONTHS = "january february march april may june july august september october november december".split()
_FULL_MONTHS = {name: number for number, name in enumerate(_MONTHS, start=1)}
_SHORT_MONTHS = {name[:3]: number for name, number in _FULL_MONTHS.items()}


def parse_month_name_date(text: Column) -> Column:
    """Parse dates like '4 Jun 2019' or '04 JUNE 2019'. Return null for invalid dates or other formats."""
    return _parse_day_month_year(text, " ", _SHORT_MONTHS | _FULL_MONTHS)


def parse_day_first_date(text: Column) -> Column:
    """Parse dates like '5/3/2021', '05/03/2021' or '5-Mar-2021'. Return null for invalid dates or other formats."""
    return F.coalesce(
        _parse_day_month_year(text, "/"),
        _parse_day_month_year(text, "-", _SHORT_MONTHS),
    )


def parse_year(text: Column) -> Column:
    """Parse exactly four ASCII digits as an integer year. Return null for other periods, such as '2019Q3'."""
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def nanos_to_date(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a UTC date, flooring correctly for timestamps before 1970."""
    truncated_days = F.call_function("div", nanos, F.lit(NANOS_PER_DAY)).cast("int")
    return F.date_from_unix_date(
        truncated_days - (nanos % NANOS_PER_DAY < 0).cast("int")
    )


def date_to_nanos(day: Column) -> Column:
    """Convert a date to epoch nanoseconds at midnight UTC. Return null if the year is out of range."""
    return F.when(
        F.year(day).between(*_NANOSECOND_YEAR_RANGE),
        F.unix_date(day).cast("long") * NANOS_PER_DAY,
    )


def iso_instant(utc: Column) -> Column:
    """A zone-less UTC timestamp as text like '2026-05-01T03:04:05.000060+00:00'."""
    day = utc.cast("date").cast("string")
    seconds = F.extract(F.lit("second"), utc).cast("double")
    text = F.format_string(
        "%sT%02d:%02d:%09.6f+00:00", day, F.hour(utc), F.minute(utc), seconds
    )
    return F.when(utc.isNotNull(), text)


def _parse_day_month_year(
    text: Column, separator: str, month_names: dict[str, int] | None = None
) -> Column:
    """Parse a trimmed day-month-year string. Reordering and casting is twice as fast as using a date format."""
    text = F.trim(text)
    day = F.substring_index(text, separator, 1)
    year = F.substring_index(text, separator, -1)
    month = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    month_pattern = "[0-9][0-9]?"
    if month_names:
        month_lookup = F.str_to_map(
            F.lit(",".join(f"{name}:{number}" for name, number in month_names.items()))
        )
        month = month_lookup[F.translate(month, ascii_uppercase, ascii_lowercase)]
        month_pattern = "[A-Za-z]++"
    date_pattern = (
        rf"\A[0-9][0-9]?{separator}{month_pattern}{separator}(?!0000)[0-9]{{4}}\z"
    )
    return F.when(
        text.rlike(date_pattern),
        F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date"),
    )
