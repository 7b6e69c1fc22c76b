"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.corpus import stored
from ratecast.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for an edge list of two id columns, labelling each component by its smallest id.

    The smallest node of each component has no row. Components can be of any size: the edge count never grows, minima
    use map-side partial aggregation, and each step is materialized to the checkpoint directory.
    """
    id_columns = edges.columns
    edges = edges.select(
        F.greatest(*id_columns).alias("high"), F.least(*id_columns).alias("low")
    )
    edges = stored(edges.where(F.col("high") != F.col("low")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stored(
            _large_star(stored(_small_star(edges), "edges")).distinct(), "edges"
        )
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0
