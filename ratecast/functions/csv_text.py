"""Split CSV content stored in a string column into records and fields.

Spark's CSV reader drops blank lines and does not number records, so it cannot skip a fixed-length
preamble. The regexes use possessive quantifiers to run in linear time and avoid stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An opening quote is recognized only at the start of a field. The closing quote may be missing in a truncated file.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}[^,\n]*+"
_RECORD_PATTERN = (
    rf'(?!\z)((?>[^"\n]*)|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\n|\z)'
)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records on LF or CRLF, preserving blank records and quoted line breaks."""
    return F.regexp_extract_all(
        F.ltrim(text, F.lit("\ufeff")), F.lit(_RECORD_PATTERN), 1
    )


def csv_cells(record: Column) -> Column:
    """Split a CSV record into unquoted fields."""
    record = F.rtrim(record, F.lit("\r"))
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    quoted_content, remainder = (
        F.regexp_extract(
            cell, rf'(?s)(?:"({_QUOTED_CONTENT_PATTERN})"?+)?+(.*+)', group
        )
        for group in (1, 2)
    )
    return F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), remainder)
