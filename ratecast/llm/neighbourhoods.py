"""Compute exact Jaccard similarity between the sets in each neighbourhood, in tiles of bounded size.

`members` has columns `anchor, set_id, load`, where `load` is the fraction of a block that the set occupies. `sets`
has columns `set_id, size, shingles`; shingles unique to one set may be omitted. A tile consists of one or two blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from ratecast.llm import tokens
from ratecast.llm.corpus import stored
from ratecast.operators.joins import lookup_join

_SHINGLES_PER_STRIPE = 4096


def find_spanning_edges(
    members: DataFrame, sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return `set_id, root` edges, at most one per set and tile, that preserve the links' connected components.

    Sets are first compared within each block, which also includes the anchor. Sets connected to the anchor are marked
    `settled`, since a link between two of them is redundant. Only pairs with an unsettled set are needed across blocks.
    """
    block_counts = members.groupBy("anchor").agg(F.ceil(F.sum("load")).alias("blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block_ids = F.when(F.col("set_id") == F.col("anchor"), all_blocks).otherwise(
        F.array(_hash_block_id("blocks"))
    )
    assigned = lookup_join(members, block_counts, ["anchor"]).withColumn(
        "block", F.explode(block_ids)
    )
    tiles = _with_shingles(assigned, sets).groupBy("anchor", "block")
    schema = "anchor long, set_id long, load double, root long, settled boolean"
    intra_block = stored(
        tiles.applyInArrow(
            lambda tile: _find_tile_components(tile, threshold_percent), schema
        ),
        "block-components",
    )

    non_anchors = intra_block.where(F.col("set_id") != F.col("anchor"))
    multi_block = lookup_join(
        non_anchors, block_counts.where(F.col("blocks") > 1), ["anchor"], "left_semi"
    )
    cross_block = _group_into_tiles(multi_block, sets).applyInArrow(
        lambda tile: _find_tile_components(tile, threshold_percent), schema
    )
    return intra_block.unionByName(cross_block).select("set_id", "root")


def find_all_links(
    members: DataFrame, sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return `left_id, right_id, jaccard` for each pair that meets the threshold, with `left_id < right_id`."""
    tiles = _group_into_tiles(members.withColumn("settled", F.lit(False)), sets)
    schema = "left_id long, right_id long, jaccard double"
    return tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, threshold_percent), schema
    ).distinct()


def _hash_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("anchor", "set_id"), F.col(block_count_col))


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    return members.join(sets.select("set_id", "size", "shingles"), "set_id")


def _group_into_tiles(members: DataFrame, sets: DataFrame) -> GroupedData:
    """Group members so that each set that is not `settled` shares a tile with every other set in its neighbourhood."""
    settled = F.col("settled")
    block_counts = members.groupBy("anchor").agg(
        F.ceil(F.sum(F.when(~settled, F.col("load")))).alias("open_blocks"),
        F.ceil(F.sum(F.when(settled, F.col("load")).otherwise(0))).alias(
            "settled_blocks"
        ),
    )
    candidates = _with_shingles(
        lookup_join(members, block_counts.where(F.col("open_blocks") > 0), ["anchor"]),
        sets,
    )
    settled_block = F.col("open_blocks") + _hash_block_id("settled_blocks")
    block = F.when(settled, settled_block).otherwise(_hash_block_id("open_blocks"))
    n_partners = F.col("open_blocks") + F.when(settled, 0).otherwise(
        F.col("settled_blocks")
    )
    paired = candidates.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tiled = paired.withColumns(
        {"row": F.least(block, "partner"), "column": F.greatest(block, "partner")}
    )
    return tiled.groupBy("anchor", "row", "column")


def _compute_pairwise_overlaps(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of sets in a tile."""
    shingle_lists = tile["shingles"].combine_chunks()
    shingles = shingle_lists.flatten().to_numpy()
    order = np.argsort(shingles)
    is_run_start = tokens.run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_indices = shingle_lists.value_parent_indices().to_numpy()[order][is_shared]
    col_indices = np.cumsum(is_run_start[is_shared]) - 1

    intersection = np.zeros((len(tile), len(tile)), np.int64)
    for start in range(0, is_run_start[is_shared].sum(), _SHINGLES_PER_STRIPE):
        stripe = slice(
            *np.searchsorted(col_indices, [start, start + _SHINGLES_PER_STRIPE])
        )
        incidence = np.zeros(
            (len(tile), col_indices[stripe][-1] - start + 1), np.float32
        )
        incidence[row_indices[stripe], col_indices[stripe] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    sizes = tile["size"].to_numpy()
    return intersection, sizes[:, None] + sizes - intersection


def _find_tile_links(tile: pa.Table, threshold_percent: int) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    intersection, union = _compute_pairwise_overlaps(tile)
    left, right = np.nonzero(
        (100 * intersection >= threshold_percent * union) & (ids[:, None] < ids)
    )
    return pa.table(
        {
            "left_id": ids[left],
            "right_id": ids[right],
            "jaccard": (intersection / union)[left, right],
        }
    )


def _find_tile_components(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Label each set with the smallest id in its connected component in the tile, and flag the anchor's component."""
    ids = tile["set_id"].to_numpy()
    intersection, union = _compute_pairwise_overlaps(tile)
    adjacency = 100 * intersection >= threshold_percent * union
    roots = ids.copy()
    unvisited = np.ones(len(ids), np.bool_)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    settled = np.isin(roots, roots[ids == tile["anchor"][0].as_py()])
    return pa.table(
        {
            "anchor": tile["anchor"],
            "set_id": ids,
            "load": tile["load"],
            "root": roots,
            "settled": settled,
        }
    )
