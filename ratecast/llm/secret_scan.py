"""Detect credentials in text by linking their components, using only built-in DataFrame functions.

Three base kinds are always reported: `assign`, a long value assigned to a name like password; `access`, an access
key id; and `hex`, a long hexadecimal string. Other credential components are too common to report alone. These weak
matches (`identifier`, `secret` or `endpoint`) are reported only when an interval join finds a complementary match
nearby in the same scope. A scope ends at a blank line or a [section] header. Under such a header, matches are linked
at any distance.

Offsets are in code points and end offsets are exclusive. Only findings are shuffled, and each is joined only with
those in the same offset bucket, so long documents with many keys stay cheap. Each input row produces one output row,
including duplicate rows and null ids. Null text is treated as empty, and an empty table produces an empty result.
"""

import codecs
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.corpus import broadcast_if_small, row_key, stored, replace_text_column
from ratecast.operators.reshape import with_computed_once


class SecretPattern(NamedTuple):
    """A detection rule. Capture group `value` must end the `regex` match, and is a finding if it passes `qualifies`."""

    kind: str
    role: str
    regex: str
    value: int = 0
    qualifies: Callable[[Column], Column] = F.isnotnull


def _looks_random(value: Column) -> Column:
    """Check whether a value resembles a generated key: mixed case, digits and many distinct characters."""
    has_varied_chars = F.size(F.array_distinct(F.split(value, ""))) >= 12
    return (
        value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & value.rlike("[0-9]")
        & has_varied_chars
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# This order breaks ties between findings with the same start offset.
PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        lambda value: F.length(value) >= 12,
    ),
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "secret", r"[0-9a-f]{16,}"),
    SecretPattern(
        "identifier",
        "identifier",
        rf"(?i)(user(?:name)?|login|account|uid|[_-]s?id){_ASSIGNMENT_PATTERN}([\w.@+-]+\w)",
        2,
    ),
    SecretPattern("identifier", "identifier", r"://([\w.%+-]+)(?=:[^\s/@]+@)", 1),
    SecretPattern(
        "secret",
        "secret",
        rf"""(?i)(pass(?:word|wd)?|pwd|secret|token|key){_ASSIGNMENT_PATTERN}([^\s"',;\[]{{4,}})""",
        2,
    ),
    SecretPattern("secret", "secret", r"://[\w.%+-]+:([^\s/@\[]+)(?=@)", 1),
    SecretPattern(
        "secret",
        "secret",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{24,}={0,2}",
        0,
        _looks_random,
    ),
    SecretPattern(
        "endpoint", "endpoint", r"://(?:[^\s/@]+@)?([\w-][\w.-]*\w(?::\d+)?)", 1
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"(?i)(host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w+://)([\w.-]*\w(?::\d+)?)",
        2,
    ),
    SecretPattern("scope", "scope", r"\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,80}\]\r?\n)"),
    SecretPattern(
        "section", "section", r"(?:\A|\n)[\x20\t\r]*(\[[^\]\n]{1,80}\])(?=\r?\n)", 1
    ),
)
BASE_KINDS = ("assign", "access", "hex")

_ROLES = ("identifier", "secret", "endpoint")
_KINDS = list(dict.fromkeys(pattern.kind for pattern in PATTERNS))


def find_secrets(
    docs_df: DataFrame, max_distance: int = 200, whole_assignments: bool = False
) -> DataFrame:
    """Return `doc_id, spans`, where spans are `kind, start, end` structs sorted by start offset.

    Outside sections, matches are linked only within `max_distance` characters. An `assign` span covers the value,
    or everything from the name to the end of the value if `whole_assignments` is set.
    """
    kind_rank = F.array_position(F.lit(_KINDS), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", kind_rank, "end", "kind"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    findings_df = _collect_findings(docs_df, max_distance)
    if whole_assignments:
        start = F.when(F.col("kind") == "assign", F.col("match_start")).otherwise(
            F.col("start")
        )
        findings_df = findings_df.withColumn("start", start)
    spans_df = stored(findings_df.groupBy("key").agg(spans.alias("spans")), "secrets")
    joined_df = docs_df.select(row_key().alias("key")).join(spans_df, "key", "left")
    return joined_df.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs_df: DataFrame, mask: str = "[REDACTED]", max_distance: int = 200
) -> DataFrame:
    """Replace each finding with `mask`, merging overlapping findings. Texts without findings are unchanged."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings_df = _collect_findings(docs_df, max_distance).withColumn(
        "reached", F.max("end").over(preceding_rows)
    )
    starts_new_range = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    gap = F.when(
        starts_new_range,
        F.struct(F.zeroifnull("reached").alias("start"), F.col("start").alias("end")),
    )
    gaps_df = findings_df.groupBy("key").agg(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )
    gaps_df = broadcast_if_small(stored(gaps_df, "redactions"), F.size("gaps"))

    def apply_mask(utf32_text: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            gap_bytes = F.substr(
                utf32_text, 4 * gap.start + 1, 4 * (gap.end - gap.start)
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        tail_text = F.substr(docs_df["text"], gaps_df["tail"] + 1)
        return F.concat(
            F.array_join(F.transform(gaps_df["gaps"], extract_gap_text), mask),
            F.lit(mask),
            tail_text,
        )

    # A fixed-width encoding makes each substring O(its length) by avoiding a scan from the start of the text.
    redacted = F.transform(F.array(F.encode(docs_df["text"], "UTF-32")), apply_mask)[0]
    text = F.when(gaps_df["gaps"].isNull(), docs_df["text"]).otherwise(redacted)
    return docs_df.join(gaps_df, row_key() == gaps_df["key"], "left").select(
        *replace_text_column(docs_df, text)
    )


def _collect_findings(docs_df: DataFrame, max_distance: int) -> DataFrame:
    """Return `key, kind, start, end` for base findings and for weak matches linked to a complementary match.

    The complementary match must be within `max_distance` or in the same section. Base findings also include
    `match_start`, the start offset of the full regex match.
    """
    candidates_df = stored(_extract_candidate_matches(docs_df), "secret-parts")
    is_base = F.col("kind").isin(*BASE_KINDS)

    def explode_buckets(margin: int) -> Column:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(lower / max_distance), F.floor(upper / max_distance))
        ).alias("stretch")

    def is_linked(role: str) -> Column:
        in_section = (F.col(f"last_{role}") >= F.col("end")) | (
            F.col(f"first_{role}") <= F.col("start")
        )
        return distance.between(0, max_distance) & (other.role == role) | F.coalesce(
            in_section, F.lit(False)
        )

    # Linked matches must not overlap. A role's minimum end and maximum start show whether it has a disjoint match.
    scopes_df = candidates_df.groupBy("key", "scope").agg(
        F.bool_or(F.col("kind") == "section").alias("is_section"),
        *(
            F.min(F.when(F.col("role") == role, F.col("end"))).alias(f"first_{role}")
            for role in _ROLES
        ),
        *(
            F.max(F.when(F.col("role") == role, F.col("start"))).alias(f"last_{role}")
            for role in _ROLES
        ),
    )
    weak_df = candidates_df.where(F.col("kind").isin(*_ROLES)).join(
        scopes_df.where("is_section"), ["key", "scope"], "left"
    )
    match_struct = F.struct("role", "start", "end", is_base.alias("base"))
    bucketed_df = candidates_df.select(
        "key", "scope", explode_buckets(0), match_struct.alias("other")
    )
    other = F.col("other")
    distance = F.greatest(other.start - F.col("end"), F.col("start") - other.end)
    neighbours_df = weak_df.select("*", explode_buckets(max_distance)).join(
        bucketed_df, ["key", "scope", "stretch"]
    )
    linked_df = neighbours_df.groupBy("key", "kind", "start", "end").agg(
        *(F.bool_or(is_linked(role)).alias(role) for role in _ROLES),
        F.bool_or(
            other.base & (other.start <= F.col("start")) & (F.col("end") <= other.end)
        ).alias("known"),
    )
    has_required_links = (
        F.when(F.col("kind") == "secret", F.col("identifier") | F.col("endpoint"))
        .when(F.col("kind") == "identifier", F.col("secret"))
        .otherwise(F.col("identifier") & F.col("secret"))
    )
    columns = ["key", "kind", "start", "end"]
    confirmed_df = linked_df.where(has_required_links & ~F.col("known")).select(
        *columns
    )
    return (
        candidates_df.where(is_base)
        .select(*columns, "match_start")
        .unionByName(confirmed_df, allowMissingColumns=True)
    )


def _extract_candidate_matches(docs_df: DataFrame) -> DataFrame:
    """Return `key, kind, role, match_start, start, end, scope` for each qualifying match in candidate texts.

    Every link requires a secret, so the remaining patterns run only on texts that match a secret or base pattern.
    Spark's regex functions return matches without offsets. Splitting on the same pattern gives the text between
    matches, and a cumulative sum of the gap and match lengths recovers the offsets.
    """
    match_cols = [f"matches_{index}" for index in range(len(PATTERNS))]
    match_exprs = {
        name: F.regexp_extract_all("text", F.lit(pattern.regex), 0)
        for name, pattern in zip(match_cols, PATTERNS)
    }
    prefilter_cols = [
        name
        for name, pattern in zip(match_cols, PATTERNS)
        if pattern.role == "secret" or pattern.kind in BASE_KINDS
    ]
    scanned_df = with_computed_once(
        docs_df.select("doc_id", "text"),
        {name: match_exprs.pop(name) for name in prefilter_cols},
    )
    candidate_docs_df = with_computed_once(
        scanned_df.where(sum(F.size(name) for name in prefilter_cols) > 0), match_exprs
    )
    extents = F.concat(
        *(
            _compute_match_extents(index, F.col(name))
            for index, name in enumerate(match_cols)
        )
    )
    matches_df = candidate_docs_df.select(
        row_key().alias("key"), extents.alias("found")
    ).dropDuplicates(["key"])

    running_frame = (Window.unboundedPreceding, Window.currentRow)
    end = (
        F.sum("advance")
        .over(
            Window.partitionBy("key", "pattern")
            .orderBy("place")
            .rowsBetween(*running_frame)
        )
        .cast("int")
    )
    offsets_df = matches_df.select("key", F.inline("found")).withColumns(
        {"start": end - F.col("length"), "end": end}
    )
    is_scope_boundary = F.col("kind") == "scope"
    scope = F.count_if(is_scope_boundary).over(
        Window.partitionBy("key")
        .orderBy("start", "pattern")
        .rowsBetween(*running_frame)
    )
    scoped_df = offsets_df.withColumn("scope", scope).where(
        F.col("qualifies") & ~is_scope_boundary
    )
    match_start = (F.col("end") - F.col("match_length")).alias("match_start")
    return scoped_df.select("key", "kind", "role", match_start, "start", "end", "scope")


def _compute_match_extents(pattern_index: int, matches: Column) -> Column:
    """Compute each match's length, its value's length, and the distance from the previous match's end to its own."""
    pattern = PATTERNS[pattern_index]
    values = F.regexp_extract_all("text", F.lit(pattern.regex), pattern.value)
    rows = F.arrays_zip(
        matches.alias("match"),
        values.alias("value"),
        F.split("text", pattern.regex).alias("gap"),
    )

    def build_extent(row: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(pattern_index).alias("pattern"),
            F.lit(pattern.kind).alias("kind"),
            F.lit(pattern.role).alias("role"),
            match_index.alias("place"),
            (F.length(row.gap) + F.length(row.match)).alias("advance"),
            F.length(row.match).alias("match_length"),
            F.length(row.value).alias("length"),
            pattern.qualifies(row.value).alias("qualifies"),
        )

    return F.when(
        F.size(matches) > 0,
        F.transform(F.slice(rows, 1, F.size(matches)), build_extent),
    ).otherwise(F.array())
