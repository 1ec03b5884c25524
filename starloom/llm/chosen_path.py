"""Candidate generation with the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash tokens. A tree node samples a few token positions for each
branch, and sets that match at those positions go to the same child. Similar sets therefore tend
to share at least one path, while dissimilar sets are separated.

- In a small node, all pairs are compared on their full signatures.
- A large node of mostly similar sets would never split, so all its sets become candidates.
- Any other node is split again.

Independent trees are added until a pair at the similarity threshold reaches the target recall.
All trees are processed together, one level per round of shuffles, and no task ever holds an entire
large node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from starloom.llm.hashing import random_constants
from starloom.llm.union_find import EDGE_SCHEMA, build_root_edges, union_pairs
from starloom.operators.skew import salted_join
from starloom.runtime import checkpoint

_TREE_DEPTH = 12
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Forest:
    """Parameters for finding a pair of Jaccard similarity ``threshold`` at the given ``recall``."""

    threshold: float
    recall: float
    small_node: int
    seed: int

    @property
    def stride(self) -> int:
        """Tokens per branch (1-8): the most a pair at the threshold matches 40% of the time."""
        return max(n for n in range(1, 9) if n == 1 or self.threshold**n >= 0.4)

    @property
    def branches(self) -> int:
        """Branches per node, so that a pair at the threshold shares 1.5 children on average."""
        return ceil(1.5 / self.threshold**self.stride)

    @property
    def trees(self) -> int:
        """Number of trees needed at any depth, using half of the false-negative budget."""
        collision_prob = self.threshold**self.stride
        extinction_prob = 0.0
        for _ in range(_TREE_DEPTH):
            extinction_prob = (
                1 - collision_prob * (1 - extinction_prob)
            ) ** self.branches
        miss_prob = 1 - collision_prob * (1 - extinction_prob)
        return ceil(log((1 - self.recall) / 2) / log(miss_prob)) if miss_prob else 1

    @property
    def tokens(self) -> int:
        """MinHash tokens per set, enough for each tree to start from different tokens."""
        return max(128, self.trees * self.stride)

    @property
    def min_agreement(self) -> int:
        """Matching tokens a candidate needs, using the other half of the false-negative budget."""
        n, p = self.tokens, self.threshold
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= (1 - self.recall) / 2 for prob in cdf)


class MinHasher:
    """Converts a set of 64-bit hashes to a ``signature`` of 16-bit tokens and 64 one-bit tokens."""

    def __init__(self, forest: Forest):
        factors = random_constants(forest.tokens, forest.seed).astype(np.uint32) | 1
        self._factors = factors[:, None]

    def __call__(self, shingles: np.ndarray) -> tuple[bytes, int]:
        values = shingles.astype(np.uint32) | 1
        min_hashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        tokens = (min_hashes >> 1).astype("<u2")
        return tokens.tobytes(), int(np.packbits(tokens[-64:] & 1).view("<i8")[0])


def find_candidate_links(sets: DataFrame, forest: Forest) -> DataFrame:
    """Return edges (``id``, ``other``) that connect every candidate pair, possibly transitively.

    ``sets`` must be materialised, with a unique ``id`` and the ``signature`` and ``bits`` produced
    by a MinHasher.
    """
    sketches = sets.select("id", "signature", "bits")
    members = _assign_initial_nodes(sketches, forest)
    edge_dfs = []
    is_small = col("count") <= forest.small_node
    for level in range(1, _TREE_DEPTH + 1):
        node_sizes = checkpoint(members.groupBy("node").count().where(col("count") > 1))
        collisions = salted_join(
            members, node_sizes, ["node"], ["id"], counts=node_sizes
        )
        collisions = checkpoint(collisions.join(sketches, "id"))
        edge_dfs.append(_compare_exhaustively(collisions.where(is_small), forest))
        if node_sizes.where(~is_small).isEmpty():
            break

        large_nodes = collisions.where(~is_small)
        is_terminal = (_mean_similarity() >= forest.threshold**2) | lit(
            level == _TREE_DEPTH
        )
        min_id = F.min("id").alias("other")
        node_stats = checkpoint(
            large_nodes.groupBy("node").agg(min_id, is_terminal.alias("alike"))
        )
        large_nodes = salted_join(
            large_nodes, node_stats, ["node"], ["id"], counts=node_sizes
        )
        edge_dfs.append(large_nodes.where("alike").select("id", "other"))
        if node_stats.where(~col("alike")).isEmpty():
            break
        members = _assign_child_nodes(large_nodes.where(~col("alike")), forest)
    return reduce(DataFrame.union, edge_dfs)


def _assign_initial_nodes(sketches: DataFrame, forest: Forest) -> DataFrame:
    tree = explode(sequence(lit(0), lit(forest.trees - 1))).alias("tree")
    path = substring(
        "signature", 2 * forest.stride * col("tree") + 1, 2 * forest.stride
    )
    return sketches.select("*", tree).select(xxhash64("tree", path).alias("node"), "id")


def _assign_child_nodes(members: DataFrame, forest: Forest) -> DataFrame:
    branch = explode(sequence(lit(1), lit(forest.branches))).alias("branch")
    hashes = (xxhash64("node", "branch", lit(step)) for step in range(forest.stride))
    positions = (pmod(hash_col, lit(forest.tokens)).cast("int") for hash_col in hashes)
    path = (substring("signature", 2 * position + 1, 2) for position in positions)
    child = xxhash64("node", "branch", *path).alias("node")
    return members.select("*", branch).select(child, "id")


def _mean_similarity() -> Column:
    """Build an aggregate that estimates a node's mean pairwise similarity without a self-join.

    If a bit is 1 in a fraction p of the sets, two agree on it with probability p^2 + (1 - p)^2.
    """
    signed_bit_sums = array(
        *(F.sum(2.0 * getbit("bits", lit(bit)) - 1) for bit in range(64))
    )
    sum_of_squares = aggregate(signed_bit_sums, lit(0.0), lambda acc, x: acc + x * x)
    return sum_of_squares / 64 / count("*") ** 2


def _compare_exhaustively(members: DataFrame, forest: Forest) -> DataFrame:
    sorted_members = sort_array(collect_list(struct("id", "signature"))).alias(
        "members"
    )
    nodes = members.groupBy("node").agg(sorted_members).select("members")
    return nodes.mapInArrow(
        partial(_find_similar_pairs, forest.min_agreement), EDGE_SCHEMA
    )


def _find_similar_pairs(
    min_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each node's members pairwise at increasing offsets, vectorised across nodes."""
    for batch in filter(len, batches):
        ids, signatures = batch["members"].flatten().flatten()
        tokens = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
            len(ids), -1
        )
        node_sizes = batch["members"].value_lengths().to_numpy()
        node_ends = np.repeat(np.cumsum(node_sizes), node_sizes)
        rows = np.arange(len(ids))
        roots = np.arange(len(ids))
        for offset in range(1, node_sizes.max()):
            rows = rows[rows + offset < node_ends[rows]]
            unconnected = rows[roots[rows] != roots[rows + offset]]
            agreement = (tokens[unconnected] == tokens[unconnected + offset]).sum(
                axis=1
            )
            similar = unconnected[agreement >= min_agreement]
            union_pairs(roots, similar, similar + offset)
        yield from build_root_edges(ids.to_numpy(), roots).to_batches()
