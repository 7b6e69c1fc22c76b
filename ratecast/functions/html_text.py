"""Extract rows, cells and cell text from simple HTML tables. Row/column spans and nested tables are not handled."""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
# Matches the rest of a tag after its name. A quoted attribute value may contain '>'.
_TAG_END_PATTERN = r"""(?:>|(?=[\s/])(?>[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+>)"""
_ANY_TAG_PATTERN = rf"</?[A-Za-z][^\s/>]*+{_TAG_END_PATTERN}"
_NAMED_ENTITIES_JSON = json.dumps(html5)
# Legacy named entities are recognized without a trailing semicolon, regardless of what follows.
_UNTERMINATED_ENTITY_PATTERN = (
    rf"\A&({'|'.join(name for name in html5 if not name.endswith(';'))})"
)
# Numeric character references in the C1 control range are decoded as Windows-1252.
_C1_CONTROL_CHARS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252_CHARS = "".join(
    unescape(f"&#{ord(control)};") for control in _C1_CONTROL_CHARS
)
_MAX_CODE_POINT = 0x10FFFF


def _markup_before_pattern(tag: str) -> str:
    """Build a regex capturing markup up to the next `<tag`. It never backtracks, so long pages cannot overflow the stack."""
    return rf"((?>[^<]*)(?:<(?!{tag})(?>[^<]*))*+)"


def _element_pattern(name: str) -> str:
    """Build a regex capturing an element's content up to its end tag or, if that is omitted, its next sibling."""
    return f"(?i)<{name}{_TAG_END_PATTERN}" + _markup_before_pattern(rf"/?{name}[\s/>]")


def extract_first_table_rows(html: Column) -> Column:
    """Return the inner HTML of each row in the first table, ignoring comments. An unclosed table yields no rows."""
    pattern = (
        f"(?i)<table{_TAG_END_PATTERN}"
        + _markup_before_pattern(r"/table\s*>")
        + "</table"
    )
    table = F.regexp_extract(F.regexp_replace(html, _COMMENT_PATTERN, ""), pattern, 1)
    return F.regexp_extract_all(table, F.lit(_element_pattern("tr")), 1)


def extract_row_cells(row: Column) -> Column:
    """Return the inner HTML of each header or data cell in a row."""
    return F.regexp_extract_all(row, F.lit(_element_pattern("t[hd]")), 1)


def cell_text(cell: Column) -> Column:
    """Strip tags, decode entities and collapse whitespace in a cell. Return null if the result is empty."""
    # Replace the most common entity directly so that most cells skip the entity lookup.
    text = F.replace(
        F.regexp_replace(cell, _ANY_TAG_PATTERN, ""), F.lit("&nbsp;"), F.lit(" ")
    )
    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    plain_text = F.when(cell.rlike("&(?!nbsp;)"), decoded).otherwise(text)
    collapsed = F.trim(F.regexp_replace(plain_text, r"(?U)\s+", " "))
    # Avoid `nullif`, which would evaluate the whole expression twice.
    return F.get(F.array_remove(F.array(collapsed), ""), 0)


def _decode_leading_entity(piece: Column) -> Column:
    entity_lookup = F.from_json(F.lit(_NAMED_ENTITIES_JSON), "map<string, string>")
    candidate = F.regexp_extract(
        piece, r"\A&(#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++;?)", 1
    )
    is_known = candidate.startswith("#") | F.map_contains_key(entity_lookup, candidate)
    entity = F.when(is_known, candidate).otherwise(
        F.regexp_extract(piece, _UNTERMINATED_ENTITY_PATTERN, 1)
    )
    character = F.when(entity.startswith("#"), _decode_numeric_entity(entity)).when(
        entity != "", entity_lookup[entity]
    )
    return F.coalesce(F.concat(character, F.substr(piece, F.length(entity) + 2)), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, r"\A#[xX]?0*([0-9A-Fa-f]{1,7});?\z", 1)
    code_point = (
        F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    is_valid = code_point.between(1, _MAX_CODE_POINT) & ~code_point.between(
        0xD800, 0xDFFF
    )
    character = F.translate(
        F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"),
        _C1_CONTROL_CHARS,
        _WINDOWS_1252_CHARS,
    )
    return F.when(is_valid, character).otherwise("\ufffd")
