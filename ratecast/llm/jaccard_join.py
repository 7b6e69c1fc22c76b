"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

1. Prune documents that provably have no match, and deduplicate identical shingle sets.
2. Sort each set by ascending shingle frequency. Similar sets must share shingles in a short prefix (prefix filtering).
3. Small sets enumerate the two-shingle subsets of their prefix. Large sets scan the inverted lists of their prefix
   shingles. The size boundary between small and large is chosen to minimise the combined cost.
4. Verify sets that share a subset or inverted list by exact comparison, in bounded tiles (see `neighbourhoods`).

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A null, empty or blank text has an
empty set and matches nothing. Texts are never truncated. Rows with the same id are treated as duplicates and counted
once, rows with a null id are ignored, and empty input produces empty results.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm import neighbourhoods
from ratecast.llm.components import connected_components
from ratecast.llm.corpus import broadcast_if_small, stored
from ratecast.llm.shingles import find_isolated_documents, build_shingle_sets
from ratecast.operators.joins import lookup_join

# Shuffling one signature costs about as much as scanning this many inverted list entries within a task.
_SIGNATURE_COST = 200
_SIZE_CLASSES_PER_DOUBLING = 8


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and tuning options for the Jaccard join.

    Two documents are linked if their sets of `shingle_words`-word shingles are at least `percent` percent similar.
    The other settings only affect performance. `boundary` overrides the minimum size of a large set, and each block
    of a tile is limited to roughly `block_sets` sets or `block_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    boundary: int | None = None
    block_sets: int = 400
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError(
                "percent must be above 50, so that linked sets share two shingles, and at most 100"
            )


def cluster_similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, n_shingles, component_id, set_id` for every document.

    `component_id` is the smallest id in the connected component, and `set_id` the smallest id with an identical set.
    The full list of pairs is never materialised, so the row count is linear in the size of a cluster.
    """
    membership, ranked_sets = _prepare_shingle_sets(docs, settings)
    edges = neighbourhoods.find_spanning_edges(
        _generate_candidates(ranked_sets, settings), ranked_sets, settings.percent
    )
    components = connected_components(edges).toDF("set_id", "component_id")
    component_id = F.coalesce("component_id", "set_id").alias("component_id")
    joined = membership.join(components, "set_id", "left")
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id, "set_id"
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (`left_id, right_id, jaccard`) and the `doc_id, set_id` mapping."""
    membership, ranked_sets = _prepare_shingle_sets(docs, settings)
    links = neighbourhoods.find_all_links(
        _generate_candidates(ranked_sets, settings), ranked_sets, settings.percent
    )
    return links, membership.select("doc_id", "set_id")


def count_links(links: DataFrame, membership: DataFrame) -> DataFrame:
    """Count each document's similar documents from the output of `find_similar_pairs`. Returns `doc_id, n_links`.

    Documents with identical sets are counted by group size rather than expanded into pairs.
    """
    membership = stored(membership, "membership")
    member_counts = membership.groupBy("set_id").agg(F.count("*").alias("members"))
    left, right = F.col("left_id"), F.col("right_id")
    directed_edges = (
        F.struct(src.alias("own"), dst.alias("set_id"))
        for src, dst in [(left, right), (right, left)]
    )
    neighbour_counts = lookup_join(
        links.select(F.inline(F.array(*directed_edges))), member_counts, ["set_id"]
    )
    all_counts = member_counts.union(neighbour_counts.select("own", "members"))
    totals = all_counts.groupBy("set_id").agg((F.sum("members") - 1).alias("n_links"))
    return lookup_join(membership, totals, ["set_id"]).select("doc_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns. Rows with a null id are kept."""
    clusters = cluster_similar_documents(docs, settings)
    dropped_ids = stored(
        clusters.where(F.col("doc_id") != F.col("component_id")).select("doc_id"),
        "near-copies",
    )
    repeated_ids = (
        docs.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    repeated_ids = stored(
        repeated_ids.join(dropped_ids, "doc_id", "left_anti"), "repeated-ids"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids)
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    return filter_by_ids(dropped_ids.union(repeated_ids), "left_anti").union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def choose_size_boundary(ranked_sets: DataFrame) -> int:
    """Return the size boundary with the lowest total cost. Sets below it enumerate subsets; the rest scan lists.

    Costs are aggregated per size bucket in Spark, so at most a few hundred rows are collected to the driver.
    """
    prefix_length = F.col("prefix").cast("double")
    saving = F.col("scanned") + _SIGNATURE_COST * (
        prefix_length - prefix_length * (prefix_length + 1) / 2
    )
    by_size_bucket = ranked_sets.groupBy(
        F.floor(_SIZE_CLASSES_PER_DOUBLING * F.log2("size"))
    )
    bucket_stats = sorted(
        by_size_bucket.agg(
            F.max("size").alias("largest"), F.sum(saving).alias("saving")
        ).collect()
    )
    cumulative_savings = accumulate((row.saving for row in bucket_stats), initial=0.0)
    return max(
        zip(cumulative_savings, [0, *(row.largest + 1 for row in bucket_stats)])
    )[1]


def _prepare_shingle_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `size` and `set_id`, and the distinct ranked sets that may have a match."""
    shingle_size = settings.shingle_words
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    isolated_docs = stored(
        find_isolated_documents(docs, shingle_size, settings.percent), "isolated"
    )
    candidate_ids = stored(
        docs.select("doc_id").join(isolated_docs, "doc_id", "left_anti"), "undecided"
    )
    # Materialise these texts: they are read twice, and the semi join may shuffle the whole corpus.
    docs = stored(
        docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"),
        "undecided-texts",
    )

    by_fingerprint = (
        build_shingle_sets(docs, shingle_size)
        .where(F.col("size") > 0)
        .groupBy("fingerprint", "size")
    )
    distinct_sets = stored(
        by_fingerprint.agg(
            F.min("doc_id").alias("set_id"), F.first("shingles").alias("shingles")
        ),
        "sets",
    )
    docs_with_set_id = build_shingle_sets(docs, shingle_size, share=0).join(
        distinct_sets.select("fingerprint", "set_id"), "fingerprint", "left"
    )
    members = docs_with_set_id.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.min("set_id").alias("set_id")
    )
    membership = members.unionByName(isolated_docs, allowMissingColumns=True)
    return membership.withColumn(
        "set_id", F.coalesce("set_id", "doc_id")
    ), _rank_shingles(distinct_sets, settings.percent)


def _rank_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Keep each set's shared `shingles`, sorted rarest first, and drop sets with too few to reach the threshold.

    Any match must share one of the first `prefix` shingles; `scanned` is the total length of their inverted lists.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = stored(
        postings.groupBy("shingle").count().where(F.col("count") > 1), "shared-shingles"
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    sorted_sets = (
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id", "size")
        .agg(by_frequency.alias("ranked"))
    )
    prefix_length = (F.size("ranked") - F.ceil(F.col("size") * percent / 100) + 1).cast(
        "int"
    )
    ranked_sets = sorted_sets.where(prefix_length > 0).select(
        "set_id",
        "size",
        prefix_length.alias("prefix"),
        F.aggregate(
            F.slice("ranked.count", 1, prefix_length),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        ).alias("scanned"),
        F.col("ranked.shingle").alias("shingles"),
    )
    return stored(ranked_sets, "ranked-sets")


def _generate_signatures(
    ranked_sets: DataFrame, boundary: int, percent: int
) -> DataFrame:
    """Return one signature row per two-shingle subset of a small set and per inverted list entry.

    `room` is an upper bound on the overlap of two sets whose first shared signature is this one. A small set that
    could match a large one is indexed in the inverted lists but does not probe them (`seeks` is false).
    """
    is_small = F.col("size") < boundary
    prefixes = ranked_sets.withColumns(
        {
            "shared": F.size("shingles"),
            "head": F.slice("shingles", 1, F.col("prefix") + 1),
        }
    )
    prefix_entry = F.posexplode("head").alias("place", "shingle")
    max_overlap = F.col("shared") - F.col("place")

    def select_signatures(
        df: DataFrame, signature: Column, max_overlap: Column, is_probe: Column
    ) -> DataFrame:
        signature_cols = (
            signature.alias("signature"),
            max_overlap.alias("room"),
            is_probe.alias("seeks"),
        )
        return df.select("set_id", "size", "scanned", *signature_cols)

    subsets = (
        prefixes.where(is_small)
        .select("*", prefix_entry)
        .select("*", F.explode(F.slice("head", 1, "place")).alias("rarer"))
    )
    postings = prefixes.where(100 * F.col("size") >= percent * boundary).select(
        "*", prefix_entry
    )
    return select_signatures(
        subsets, F.xxhash64("rarer", "shingle"), max_overlap + 1, F.lit(True)
    ).union(
        select_signatures(
            postings.where(F.col("place") < F.col("prefix")),
            F.col("shingle"),
            max_overlap,
            ~is_small,
        )
    )


def _generate_candidates(ranked_sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return candidate neighbourhoods as `anchor, set_id, load`. Any two similar sets share at least one.

    Sets with the same signature are assigned to an anchor, the one with the highest `scanned`. Near-duplicates get the
    same anchor for most of their signatures, so each set is shuffled a few times rather than once per signature.
    """
    percent = settings.percent
    boundary = (
        choose_size_boundary(ranked_sets)
        if settings.boundary is None
        else settings.boundary
    )
    signatures = _generate_signatures(ranked_sets, boundary, percent)
    signature_stats = signatures.groupBy("signature").agg(
        ((F.count("*") > 1) & F.bool_or("seeks")).alias("needed"),
        F.min("size").alias("smallest"),
        F.max(F.struct("scanned", "set_id", "size")).alias("best"),
    )
    entries = signatures.join(
        stored(signature_stats.where("needed"), "signature-lists"), "signature"
    )
    can_meet_threshold = F.col("room") * (100 + percent) >= percent * (
        F.col("size") + F.col("smallest")
    )
    set_and_anchor = F.array(
        F.struct("set_id", "size"), F.struct("best.set_id", "best.size")
    )
    members = entries.where(
        can_meet_threshold & (F.col("set_id") != F.col("best.set_id"))
    ).select(F.col("best.set_id").alias("anchor"), F.inline(set_and_anchor))
    load = F.greatest(
        F.lit(1 / settings.block_sets), F.col("size") / settings.block_shingles
    )
    return stored(
        members.distinct().select("anchor", "set_id", load.alias("load")),
        "neighbourhoods",
    )
