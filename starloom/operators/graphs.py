"""Connected components and PageRank, implemented as iterative joins with checkpointing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from starloom.operators.skew import join_lookup
from starloom.runtime import checkpoint

_ITERATIONS_PER_CHECKPOINT = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (the first two columns) in both directions, as ``node`` and ``other``."""
    src, dst, *attribute_cols = edges.columns
    directions = (
        struct(col(node).alias("node"), col(other).alias("other"))
        for node, other in ((src, dst), (dst, src))
    )
    return edges.select(inline(array(*directions)), *attribute_cols)


def connected_components(graph: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the lowest id in its component.

    Root nodes are omitted. Uses the alternating star algorithm of Kiveris et al. (2014), whose
    iteration count is logarithmic in the longest path and which never collects adjacency lists.
    """
    src, dst = graph.columns
    oriented = graph.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    )
    edges = checkpoint(oriented.where(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_ids = edges.groupBy("node").agg(least("node", F.min("other")).alias("lowest"))
    return join_lookup(edges, min_ids, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    to_higher = _with_min_neighbour(symmetrize_edges(edges)).where(
        col("other") > col("node")
    )
    return to_higher.select("other", "lowest").toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    relinked = _with_min_neighbour(edges).select(
        explode(array("node", "other")), "lowest"
    )
    return relinked.toDF("node", "other").where(col("node") != col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one edge."""
    has_parent = bool_or(col("other") < col("node"))
    nodes = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_parent & (count("*") > 1)).alias("open"))
    )
    return nodes.where("open").isEmpty()


def page_rank(
    graph: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank from an undirected edge list (two node columns, then ``weight``).

    Returns each connected ``node`` with its number of ``neighbours`` and its ``score``.
    """
    edges = symmetrize_edges(checkpoint(graph))
    nodes = checkpoint(
        edges.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("total")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    share = (col("weight") / col("total")).alias("share")
    shares = checkpoint(
        join_lookup(edges, nodes, ["node"], "inner").select("node", "other", share)
    )

    scores = nodes.select("node", lit(uniform_score).alias("score"))
    incoming_score = F.sum(col("score") * col("share"))
    for iteration in range(1, iterations + 1):
        scores = (
            join_lookup(shares, scores, ["node"], "inner")
            .groupBy(col("other").alias("node"))
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.drop("total").join(scores, "node")
