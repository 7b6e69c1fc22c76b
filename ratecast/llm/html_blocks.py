"""Split an HTML page into text blocks, tolerating missing and unmatched end tags."""

import html
import re
from collections import Counter
from typing import NamedTuple

# The zone of a block, inferred from its markup: boilerplate, unmarked, main content or article.
FURNITURE, UNMARKED, CONTENT, ARTICLE = range(4)

# Matches comments and elements that never contain page text. Spark strips them before pages are shuffled.
INVISIBLE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title|textarea|noscript|template)(?=[\s>]).*?(?:</\1\s*>|\z))"

# HTML tag names, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav select svg".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate or content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

_TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)|[!?][^>]*+)(?:>|\Z)"""
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")
_HIDDEN_PATTERN = re.compile(r"""\shidden(?:=""|\s*$|\s+[\w-]+=)|display:\s*none""")


class Block(NamedTuple):
    """A run of text between block-level tags.

    `tags` lists the block-level tags since the previous block, and `linked` counts the characters of link text.
    """

    tags: str
    text: str
    zone: int
    linked: int


def parse_blocks(page: str) -> list[Block]:
    """Parse a page into text blocks, decoding character references and collapsing whitespace.

    Matches of `INVISIBLE_PATTERN` must already have been removed from the page.
    """
    parts = _TAG_PATTERN.split(page)
    blocks, tags, fragments, link_chars = [], [], [html.unescape(parts[0])], 0
    open_elements, open_counts = [("", UNMARKED)], Counter()

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            blocks.append(Block(" ".join(tags), text, open_elements[-1][1], link_chars))
            tags.clear()
        fragments.clear()
        link_chars = 0

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_name, _ = open_elements.pop()
            open_counts[closed_name] -= 1
            if closed_name == name:
                return

    for closing_slash, name, attributes, text in zip(
        parts[1::4], parts[2::4], parts[3::4], parts[4::4]
    ):
        name = (name or "wbr").lower()
        if name == "br":
            fragments.append(" ")
        elif name not in _INLINE_TAGS:
            flush_block()
            tags.append(f"<{closing_slash}{name}>")
            if not closing_slash:
                close_element("p")
                if name in _OPTIONAL_END_TAGS and open_elements[-1][0] == name:
                    close_element(name)
        if closing_slash:
            if len(open_elements) > 1 and open_elements[-1][1] != open_elements[-2][1]:
                flush_block()
            close_element(name)
        elif name not in _VOID_TAGS and not (
            name == "svg" and attributes.endswith("/")
        ):
            zone = _classify_zone(name, attributes, open_elements)
            if zone != open_elements[-1][1]:
                flush_block()
            open_elements.append((name, zone))
            open_counts[name] += 1
        if text:
            fragments.append(html.unescape(text))
            link_chars += len(fragments[-1].strip()) if open_counts["a"] else 0
    flush_block()
    return blocks


def _classify_zone(
    name: str, attributes: str, open_elements: list[tuple[str, int]]
) -> int:
    """Return the zone of an element, given its tag name, attributes and the stack of enclosing elements."""
    parent_name, parent_zone = open_elements[-1]
    if name == "h1" and parent_name == "header" and open_elements[-2][1] >= CONTENT:
        return open_elements[-2][1]
    if name == "main":
        return max(parent_zone, CONTENT)
    attribute_zone = (
        _zone_from_attributes(attributes)
        if attributes and name not in ("html", "body")
        else UNMARKED
    )
    if name in _BOILERPLATE_TAGS or FURNITURE in (parent_zone, attribute_zone):
        return FURNITURE
    return (
        ARTICLE
        if name == "article"
        else parent_zone if name in _INLINE_TAGS else max(parent_zone, attribute_zone)
    )


def _zone_from_attributes(attributes: str) -> int:
    attributes = attributes.lower()
    names = set(
        re.findall(
            "[a-z]+",
            _LAYOUT_MODIFIER_PATTERN.sub(
                "", " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes))
            ),
        )
    )
    if names & _BOILERPLATE_NAMES or _HIDDEN_PATTERN.search(attributes):
        return FURNITURE
    return CONTENT if names & _CONTENT_NAMES else UNMARKED
