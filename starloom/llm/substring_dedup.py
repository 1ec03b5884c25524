"""Exact substring deduplication using digests of content-defined chunks.

:mod:`starloom.llm.chunking` splits texts into chunks of a few words. Chunks that small recur by
chance in a large corpus, so each is hashed together with enough following chunks to reach
``min_bytes``. The first occurrence of a digest is kept and all later ones are removed, within and
across documents. Only exact duplicates of at least ``min_bytes`` are removed, and every duplicate
of at least :attr:`ChunkingConfig.guaranteed_bytes` is detected regardless of its offset. A few
words may remain at either end of a duplicate.

Each batch is deduplicated locally first, so a passage sends at most one row per batch to its
digest's shuffle partition, however many documents contain it.

Null, empty and short texts are returned unchanged. See :func:`starloom.llm.corpus.document_key`
for document ordering and the handling of duplicate rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    rank,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
    zip_with,
)

from starloom.functions.binding import let
from starloom.llm.chunking import GEAR_BYTES, find_chunk_boundaries
from starloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_documents,
    find_duplicate_keys,
    unpack_row,
    pack_row,
)
from starloom.llm.shipping import ship_library

_DIGEST_COLUMNS = ["digest_head", "digest_tail"]
_OCCURRENCES_SCHEMA = (
    "digest_head long, digest_tail int, rank long, version long, start int, end int"
)
_SPANS_TYPE = "array<struct<start int, end int>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum duplicate length and maximum chunk size. Chunks average half the maximum."""

    min_bytes: int = 128
    max_chunk_bytes: int = 56

    def __post_init__(self):
        if self.min_bytes < 1 or self.max_chunk_bytes < 4:
            raise ValueError(
                "a repeat needs a byte, and a chunk room for any character"
            )

    @property
    def guaranteed_bytes(self) -> int:
        """Minimum length at which a duplicate is guaranteed to be detected."""
        return GEAR_BYTES + self.min_bytes + 2 * self.max_chunk_bytes


def dedup_substrings(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return every row with its deduplicated ``text``, ``removed_bytes`` and removed ``spans``.

    Spans are UTF-8 byte offsets into the original text, with an exclusive end.
    """
    text = col("row.text")
    deduped_text = let(
        text.cast("binary"), lambda encoded: _remove_spans(encoded, col("spans"))
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    keyed_docs = docs.select(pack_row(), *document_key())
    return unpack_row(
        join_documents(
            keyed_docs,
            find_duplicate_spans(docs, chunking),
            find_duplicate_keys(keyed_docs),
            "left",
        ),
        text=when(col("spans").isNull(), text).otherwise(deduped_text),
        removed_bytes=zeroifnull(removed_bytes).cast("long"),
        spans=coalesce("spans", array().cast(_SPANS_TYPE)),
    )


def find_duplicate_spans(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the key and sorted, disjoint ``spans`` of each document that has duplicate text."""
    ship_library(docs.sparkSession)
    texts = docs.select(*document_key(), col("text").cast("binary"))
    occurrences = texts.where(length("text") >= chunking.min_bytes).mapInArrow(
        partial(_iter_chunk_occurrences, chunking), _OCCURRENCES_SCHEMA
    )
    occurrence_rank = rank().over(
        Window.partitionBy(*_DIGEST_COLUMNS).orderBy(*DOCUMENT_KEY_COLUMNS, "start")
    )
    flagged = occurrences.withColumn(
        "repeat", col("digest_tail").isNull() | (occurrence_rank > 1)
    )

    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flagged.where("repeat")
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _iter_chunk_occurrences(
    chunking: ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk. In-batch duplicates get a null digest tail and an arbitrary head."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS]
        )
        keys, row_indices = np.unique(keys, axis=0, return_index=True)
        doc_chunks = [
            _digest_chunks(batch["text"][i].as_py(), chunking) for i in row_indices
        ]
        ranks, versions = np.repeat(
            keys.T, [len(starts) for starts, *_ in doc_chunks], axis=1
        )
        starts, ends, heads, tails = map(np.concatenate, zip(*doc_chunks))

        sort_order = np.argsort(heads, kind="stable")
        prev_idx = sort_order[:-1]
        curr_idx = sort_order[1:]
        is_duplicate = np.zeros(len(sort_order), bool)
        is_duplicate[curr_idx] = (heads[curr_idx] == heads[prev_idx]) & (
            tails[curr_idx] == tails[prev_idx]
        )
        heads[is_duplicate] = ranks[is_duplicate] ^ versions[is_duplicate]
        columns = [
            heads,
            pa.array(tails, mask=is_duplicate),
            ranks,
            versions,
            starts,
            ends,
        ]
        yield pa.record_batch(
            columns, [*_DIGEST_COLUMNS, *DOCUMENT_KEY_COLUMNS, "start", "end"]
        )


def _digest_chunks(text: bytes, chunking: ChunkingConfig) -> tuple[np.ndarray, ...]:
    """Return start, end and 96-bit digest of the shortest run of chunks reaching ``min_bytes`` from each boundary."""
    boundaries = find_chunk_boundaries(text, chunking.max_chunk_bytes).astype(np.int32)
    starts = boundaries[boundaries <= len(text) - chunking.min_bytes]
    ends = boundaries[np.searchsorted(boundaries, starts + chunking.min_bytes)]
    if ends[-1] < len(text):
        starts, ends = np.concatenate([starts, starts[-1:]]), np.concatenate(
            [ends, boundaries[-1:]]
        )
    raw_digests = (
        xxhash.xxh3_128_digest(text[start:end])
        for start, end in zip(starts.data, ends.data)
    )
    digests = np.fromiter(raw_digests, "S16", len(starts)).view("<i8")
    return starts, ends, digests[::2], digests[1::2].astype(np.int32)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")
