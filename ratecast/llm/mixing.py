"""Mix sources to target weights with a van der Corput schedule, using only built-in DataFrame functions.

Each source's documents are shuffled, concatenated once per epoch and split into fixed-size blocks. The mix has one
slot per block. Slot i draws the van der Corput point of i (its bit reversal) and takes the next block from the
source whose cumulative weight interval contains that point. Every contiguous range of the mix therefore matches the
target proportions to within a few blocks, and each source contributes exactly its target, rounded to a whole word.

A slot's rank within its source is computed from its bits, and document offsets are computed per hash bucket, so no
step moves a whole source into one task. Only the table with one row per source uses an unpartitioned window.

Null or blank texts have size 0 and are never sampled, and a null source is treated as a separate source. Long texts
span multiple blocks. Rows are deduplicated by id, and rows with a null id are dropped. Ties in the shuffle order
are broken by id, so results are deterministic. Empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    broadcast_if_small,
    stored,
)
from ratecast.operators.reshape import with_computed_once
from ratecast.session import get_shuffle_parallelism

_BUCKETS_PER_TASK = 8
_POINTS_PER_CELL = 1024
# A prime larger than any block count, so multiplying by it modulo the count permutes a source's blocks.
_SHUFFLE_PRIME = 2**61 - 1
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class MixSettings:
    """Sample `budget` times the corpus word count in blocks of `block_words`, capping each source at `max_epochs`."""

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 512
    seed: int = 42


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id, source, size` for each document, where `size` is the word count."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", "source", size.alias("size")
    )
    return stored(
        sizes.groupBy("doc_id").agg(
            F.max("source").alias("source"), F.max("size").alias("size")
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning weights from `cycle` round-robin in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[source_index % len(cycle)])
    )


def allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return `source, source_size, target`, splitting the budget by weight and redistributing any excess over a cap.

    Sources without a positive weight get a target of 0. If the budget exceeds the sum of the caps, all are capped.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _join_on_source(
        totals, weights.groupBy("source").agg(F.max("weight").alias("weight")), "left"
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, settings.max_epochs * F.col("source_size")).otherwise(0)
    # Water-filling: sources hit their caps in this order. Each level assumes all earlier ones are capped; take the max.
    preceding = Window.orderBy(F.try_divide(cap, weight), "source").rowsBetween(
        *_PRECEDING_ROWS
    )
    all_sources = Window.partitionBy()
    words_left = settings.budget * F.sum("source_size").over(
        all_sources
    ) - F.zeroifnull(F.sum(cap).over(preceding))
    weight_left = F.sum(weight).over(all_sources) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    levels = weighted.withColumn("level", F.try_divide(words_left, weight_left))
    target = F.least(cap, weight * F.max("level").over(all_sources))
    return stored(
        levels.select("source", "source_size", target.alias("target")), "targets"
    )


def build_schedule(
    sizes: DataFrame, targets: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mix as one row per document piece: `slot, slot_offset, source, doc_id, epoch, start, taken`.

    A piece is a span of `taken` words beginning at word `start` of a document, placed `slot_offset` words into its
    slot. Slots are numbered consecutively from 0, and at most one slot per source is partially filled.
    """
    quotas = stored(_compute_quotas(targets, settings.block_words), "quotas")
    n_points = quotas.agg(F.sum("blocks")).first()[0] or 0
    pieces = _split_into_pieces(
        _join_on_source(sizes.where(F.col("size") > 0), broadcast_if_small(quotas)),
        settings,
    )
    scheduled = pieces.join(_assign_slots(quotas, n_points), ["first_point", "rank"])
    return scheduled.select(
        "slot", "slot_offset", "source", "doc_id", "epoch", "start", "taken"
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Return `doc_id, size, source_size, target, taken, source, first_slot` per document; `taken` includes repeats."""
    sampled = pieces.groupBy("doc_id").agg(
        F.sum("taken").alias("taken"), F.min("slot").alias("first_slot")
    )
    joined = _join_on_source(
        sizes.join(sampled, "doc_id", "left"), broadcast_if_small(targets)
    )
    return joined.fillna(0, "taken").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def with_piece_text(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a `text` column containing each piece's words, preserving the whitespace that follows each word."""
    piece_cols = [name for name in pieces.columns if name != "doc_id"]
    by_document = pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct(*piece_cols)).alias("pieces")
    )
    joined = (
        docs.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .join(by_document, "doc_id")
    )
    tokenised = with_computed_once(
        joined,
        {
            "words": F.regexp_extract_all(
                "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            )
        },
    )
    text = F.array_join(
        F.slice("words", (F.col("start") + 1).cast("int"), F.col("taken").cast("int")),
        "",
    )
    return tokenised.select("doc_id", "words", F.inline("pieces")).select(
        *pieces.columns, text.alias("text")
    )


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    renamed = per_source.withColumnRenamed("source", "twin")
    return df.join(renamed, F.col("source").eqNullSafe(F.col("twin")), how).drop("twin")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Compute each source's quota in `words` and `blocks`, and the `first_point` of its range (one point per block)."""
    words = F.round("target").cast("long")
    quotas = targets.where(words > 0).select(
        "source",
        "source_size",
        words.alias("words"),
        _int_div(words + block_words - 1, block_words).alias("blocks"),
    )
    earlier_sources = Window.orderBy("source").rowsBetween(*_PRECEDING_ROWS)
    return quotas.withColumn(
        "first_point", F.zeroifnull(F.sum("blocks").over(earlier_sources))
    )


def _assign_slots(quotas: DataFrame, n_points: int) -> DataFrame:
    """Return `slot, first_point, rank`: each slot's source and the number of earlier slots with the same source."""
    start = F.col("first_point")
    end = F.col("first_point") + F.col("blocks")
    cells = F.sequence(
        _int_div(start, _POINTS_PER_CELL), _int_div(end - 1, _POINTS_PER_CELL)
    )
    source_ranges = quotas.select(
        "first_point", "blocks", F.explode(cells).alias("cell")
    )
    point = F.col("id")
    points = quotas.sparkSession.range(n_points).withColumn(
        "cell", _int_div(point, _POINTS_PER_CELL)
    )
    matched = points.join(source_ranges, "cell").where((start <= point) & (point < end))
    n_bits = n_points.bit_length()
    rank = _count_earlier_draws(point, end, n_bits) - _count_earlier_draws(
        point, start, n_bits
    )
    return matched.select(
        _count_earlier_draws(point, F.lit(n_points), n_bits).alias("slot"),
        "first_point",
        rank.alias("rank"),
    )


def _count_earlier_draws(point: Column, limit: Column, n_bits: int) -> Column:
    """Count the points below `limit` that precede `point` in the van der Corput sequence.

    An earlier point has a 0 at some bit where `point` has a 1, and matches `point` on all lower bits. For each such
    bit, these points form an arithmetic progression, so the terms below `limit` can be counted with a single shift.
    """
    count = F.lit(0).cast("long")
    for bit in range(n_bits):
        n_terms = F.shiftright(
            limit - point.bitwiseAND(2**bit - 1) + (2 ** (bit + 1) - 1), bit + 1
        )
        count += F.getbit(point, F.lit(bit)) * n_terms
    return count


def _split_into_pieces(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Split each source's stream into blocks, up to its quota, and assign each block a shuffled `rank`."""
    epochs = F.sequence(
        F.lit(0), _int_div(F.col("words") - 1, F.col("source_size")).cast("int")
    )
    shuffle_key = F.xxhash64("doc_id", "epoch", F.lit(settings.seed))
    shuffled = sizes.withColumn("epoch", F.explode(epochs)).withColumn(
        "lot", shuffle_key
    )
    within_quota = _with_stream_offset(shuffled).where(F.col("offset") < F.col("words"))

    width = settings.block_words
    offset = F.col("offset")
    end = F.least(offset + F.col("size"), F.col("words"))
    pieces = within_quota.withColumn(
        "block",
        F.explode(F.sequence(_int_div(offset, width), _int_div(end - 1, width))),
    )
    block_start = F.col("block") * width
    piece_start = F.greatest(offset, block_start)
    block_hash = F.col("block").cast("decimal(18,0)") * _SHUFFLE_PRIME + F.xxhash64(
        "source", F.lit(settings.seed)
    )
    return pieces.withColumns(
        {
            "rank": F.pmod(block_hash, F.col("blocks")).cast("long"),
            "slot_offset": piece_start - block_start,
            "start": piece_start - offset,
            "taken": F.least(end, block_start + width) - piece_start,
        }
    )


def _with_stream_offset(shuffled: DataFrame) -> DataFrame:
    """Add each document's word `offset` in its source's stream, ordered by epoch and the shuffle key `lot`."""
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_parallelism(shuffled.sparkSession)
    ).bit_length()
    bucketed = shuffled.withColumn("bucket", F.shiftright("lot", 64 - bucket_bits))
    keys = ["first_point", "epoch", "bucket"]
    earlier_buckets = (
        Window.partitionBy("first_point")
        .orderBy("epoch", "bucket")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    totals = bucketed.groupBy(*keys).agg(F.sum("size").alias("total"))
    bucket_offsets = totals.select(
        *keys, F.zeroifnull(F.sum("total").over(earlier_buckets)).alias("carry")
    )
    local_offset = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("lot", "doc_id").rowsBetween(*_PRECEDING_ROWS)
    )
    return bucketed.join(bucket_offsets, keys).withColumn(
        "offset", F.col("carry") + F.zeroifnull(local_offset)
    )
