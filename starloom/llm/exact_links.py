"""Verify near-duplicate candidates against their full shingle sets.

Each candidate cluster is partitioned into size-bounded blocks. A task compares one block, plus at
most one block of probe rows, with a single matrix product. Each text is therefore shuffled once
per task rather than once per pair, and only a spanning forest of the edges is emitted.

Most clusters fit in one block. In larger ones, a few sampled members are first compared with every
block, which is enough to connect a near-duplicate group of any size. Only members still outside
their cluster's largest component are then compared with every block too, so that no edge between
components is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starloom.llm.hashing import shingle_set
from starloom.llm.union_find import EDGE_SCHEMA, build_root_edges, union_pairs
from starloom.operators.graphs import connected_components
from starloom.operators.skew import salted_join
from starloom.runtime import checkpoint

_SHINGLES_PER_SLOT = 1024
_NUM_PROBES = 8
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class JaccardVerifier:
    """Links texts whose ``shingle_words``-gram sets have at least ``percent``% Jaccard similarity.

    A block has about ``block_size`` slots. A text uses one slot per 1,024 shingles, rounded up.
    """

    shingle_words: int
    percent: int
    block_size: int

    def deal_blocks(self, members: DataFrame) -> DataFrame:
        """Assign a ``block`` to each row of ``cluster``, ``id`` and ``size``.

        Also adds the cluster's member ``count`` and number of ``blocks``.
        """
        total_slots = F.sum(ceil(col("size") / _SHINGLES_PER_SLOT))
        cluster_stats = members.groupBy("cluster").agg(
            count("*").alias("count"),
            ceil(total_slots / self.block_size).alias("blocks"),
        )
        joined_df = salted_join(
            members, cluster_stats, ["cluster"], ["id"], counts=cluster_stats
        )
        return joined_df.withColumn("block", pmod(xxhash64("id"), col("blocks")))

    def components(self, members: DataFrame) -> DataFrame:
        """Map each linked ``id`` to its ``root``, the component's lowest id. Roots get no row.

        ``members`` must be materialised, with the :meth:`deal_blocks` columns and binary ``text``.
        """
        single_block_df = members.where(col("blocks") == 1)
        roots = self._compare(single_block_df.select("cluster", "id", "text")).toDF(
            "id", "root"
        )
        multi_block_df = members.where(col("blocks") > 1)
        return (
            roots
            if multi_block_df.isEmpty()
            else roots.union(self._across_blocks(multi_block_df))
        )

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        is_probe = pmod(xxhash64("id", "cluster"), col("count")) < _NUM_PROBES
        probes = members.where(is_probe).withColumn("party", lit(0))
        edges = self._visit(members.withColumn("parties", lit(1)), probes)
        roots = connected_components(edges).toDF("id", "root")

        remaining_df = self.deal_blocks(
            checkpoint(_exclude_largest_component(members, roots))
        )
        remaining_df = checkpoint(
            remaining_df.withColumnsRenamed({"block": "party", "blocks": "parties"})
        )
        if remaining_df.isEmpty():
            return roots
        probe_block_counts = remaining_df.select("cluster", "parties").distinct()
        targets = salted_join(members, probe_block_counts, ["cluster"], ["id"])
        edges = self._visit(
            targets, members.join(remaining_df.select("id", "party"), "id")
        )
        return connected_components(edges.union(roots)).toDF("id", "root")

    def _visit(self, targets: DataFrame, probes: DataFrame) -> DataFrame:
        """Compare each probe block (``party``) with every target block in the same cluster."""

        def explode_range(count_col: str):
            return explode(sequence(lit(0), col(count_col) - 1))

        target_replicas = targets.select(
            "cluster", "block", explode_range("parties").alias("party"), "id", "text"
        )
        probe_replicas = probes.select(
            "cluster", explode_range("blocks").alias("block"), "party", "id", "text"
        )
        return self._compare(target_replicas.union(probe_replicas))

    def _compare(self, texts: DataFrame) -> DataFrame:
        """Return exact Jaccard edges within groups keyed by all columns but ``id`` and ``text``."""

        def find_edges(group: pa.Table) -> pa.Table:
            ids, rows = np.unique(group["id"].to_numpy(), return_index=True)
            sets = [
                shingle_set(group["text"][row].as_py(), self.shingle_words)
                for row in rows
            ]
            intersection = intersection_sizes(sets)
            sizes = np.array([len(shingles) for shingles in sets])
            roots = np.arange(len(ids))
            union = sizes[:, None] + sizes - intersection
            union_pairs(roots, *np.nonzero(100 * intersection >= self.percent * union))
            return build_root_edges(ids, roots)

        return texts.groupBy(*texts.drop("id", "text").columns).applyInArrow(
            find_edges, EDGE_SCHEMA
        )


def _exclude_largest_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    member_roots = members.join(roots, "id", "left").select(
        "cluster", "id", "size", coalesce("root", "id").alias("root")
    )
    largest_components = checkpoint(
        member_roots.groupBy("cluster", "root")
        .count()
        .groupBy("cluster")
        .agg(
            max_by("root", struct("count", "root")).alias("largest"),
            F.sum("count").alias("count"),
        )
    )
    joined_df = salted_join(
        member_roots, largest_components, ["cluster"], ["id"], counts=largest_components
    )
    return joined_df.where(col("root") != col("largest")).select(
        "cluster", "id", "size"
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_run_start = np.append(True, values[1:] != values[:-1])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    batch_width = max(_MATRIX_CELLS // len(sets), 1)
    last_column = columns.max(initial=-1)
    for start in range(0, last_column + 1, batch_width):
        batch = slice(*np.searchsorted(columns, [start, start + batch_width]))
        incidence = np.zeros(
            (len(sets), min(batch_width, last_column + 1 - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
