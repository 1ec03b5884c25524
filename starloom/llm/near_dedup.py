"""Near-duplicate document clustering by Jaccard similarity of word shingles.

Documents with identical shingle sets are merged first, so exact duplicates cost one row each.
:mod:`starloom.llm.chosen_path` generates candidate pairs from the distinct sets, and
:mod:`starloom.llm.exact_links` verifies them on the full sets. Each cluster is a connected component
of the verified links.

Shingles are compared by 64-bit hash after ASCII lowercasing. A text shorter than the shingle size is
a single shingle. Null or blank texts have no shingles and are never linked. Rows with a null id rank
last, and rows with the same id and text count as one document. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    struct,
    when,
)

from starloom.llm.chosen_path import Forest, MinHasher, find_candidate_links
from starloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    rank_to_doc_id,
    join_documents_deduplicated,
    find_duplicate_keys,
    text_or_empty,
    pack_row,
)
from starloom.llm.exact_links import JaccardVerifier
from starloom.llm.hashing import shingle_set
from starloom.llm.shipping import ship_library
from starloom.operators.graphs import connected_components
from starloom.operators.skew import salted_join
from starloom.runtime import checkpoint

_SKETCH_SCHEMA = (
    "rank long, version long, size long, digest binary, signature binary, bits long"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity meets the ``percent`` threshold.

    There are no false positives. ``recall`` is the minimum probability of finding a pair exactly at
    the threshold; more similar pairs are more likely to be found. ``group_size`` bounds the
    comparisons per task.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9999
    group_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            self.shingle_words > 0 and 10 <= self.percent <= 100 and 0 < self.recall < 1
        ):
            raise ValueError(
                "a shingle needs a word, percent is 10 to 100 and recall below 1"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the cluster, and ``kept`` flags the cluster's first document.
    """
    sketches = _compute_sketches(docs, similarity)
    clusters = checkpoint(
        _cluster_shingle_sets(docs, sketches, find_duplicate_keys(sketches), similarity)
    )
    return salted_join(
        sketches, clusters, ["digest"], DOCUMENT_KEY_COLUMNS, counts=clusters
    ).select(
        rank_to_doc_id(col("rank")).alias("doc_id"),
        col("size").alias("n_shingles"),
        rank_to_doc_id(col("leader.rank")).alias("component_id"),
        (struct(*DOCUMENT_KEY_COLUMNS) == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per near-duplicate cluster, keeping its first document."""
    sketches = _compute_sketches(docs, similarity)
    duplicate_keys = find_duplicate_keys(sketches)
    clusters = _cluster_shingle_sets(docs, sketches, duplicate_keys, similarity)
    representatives = checkpoint(
        clusters.where(col("first") == col("leader")).select("leader.*")
    )
    rows = docs.select(pack_row(), *document_key())
    return join_documents_deduplicated(rows, representatives, duplicate_keys).select(
        "row.*"
    )


def _build_forest(similarity: SimilarityConfig) -> Forest:
    threshold = similarity.percent / 100
    return Forest(threshold, similarity.recall, similarity.group_size, similarity.seed)


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    ship_library(docs.sparkSession)
    sketches = _select_texts(docs).mapInArrow(
        partial(_sketch_batches, similarity), _SKETCH_SCHEMA
    )
    fallback_digest = concat_ws(":", *DOCUMENT_KEY_COLUMNS).cast("binary")
    digest = when(col("size") > 0, col("digest")).otherwise(fallback_digest)
    return checkpoint(sketches.withColumn("digest", digest))


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_hash = MinHasher(_build_forest(similarity))
    for batch in filter(len, batches):
        shingle_sets = (
            shingle_set(text.as_py(), similarity.shingle_words)
            for text in batch["text"]
        )
        rows = [
            (len(shingles), xxhash.xxh3_128_digest(shingles), *min_hash(shingles))
            for shingles in shingle_sets
        ]
        columns = [
            *batch.select(DOCUMENT_KEY_COLUMNS).columns,
            *map(pa.array, zip(*rows)),
        ]
        yield pa.record_batch(
            columns, [*DOCUMENT_KEY_COLUMNS, "size", "digest", "signature", "bits"]
        )


def _cluster_shingle_sets(
    docs: DataFrame,
    sketches: DataFrame,
    duplicate_keys: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Cluster the distinct shingle sets.

    Return each set's ``digest``, row ``count``, ``first`` document and cluster representative
    (``leader``).
    """
    sketch_aggs = (
        any_value(name).alias(name) for name in ("size", "signature", "bits")
    )
    shingle_sets = checkpoint(
        sketches.groupBy("digest")
        .agg(
            count("*").alias("count"),
            F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("first"),
            *sketch_aggs
        )
        .withColumn("id", monotonically_increasing_id())
    )
    candidate_links = find_candidate_links(
        shingle_sets.where(col("size") > 0), _build_forest(similarity)
    )
    clusters = _add_root_rows(connected_components(candidate_links)).toDF(
        "id", "cluster"
    )
    candidates = checkpoint(
        shingle_sets.join(clusters, "id").select("cluster", "id", "size", "first.*")
    )

    verifier = JaccardVerifier(
        similarity.shingle_words, similarity.percent, similarity.group_size
    )
    members = join_documents_deduplicated(
        _select_texts(docs), verifier.deal_blocks(candidates), duplicate_keys
    )
    components = _add_root_rows(checkpoint(verifier.components(checkpoint(members))))

    linked_sets = checkpoint(shingle_sets.select("id", "first").join(components, "id"))
    representatives = linked_sets.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = salted_join(linked_sets, representatives, ["root"], ["id"]).select(
        "id", "leader"
    )
    representative = coalesce("leader", "first").alias("leader")
    return shingle_sets.join(assignments, "id", "left").select(
        "digest", "count", "first", representative
    )


def _add_root_rows(components: DataFrame) -> DataFrame:
    """Return the (``id``, ``root``) pairs plus a row mapping each root to itself."""
    root_rows = components.select("root").distinct().select("root", "root")
    return components.union(root_rows).toDF("id", "root")
