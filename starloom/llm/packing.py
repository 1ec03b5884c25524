"""Packing of token ids into fixed-length training sequences.

Documents are hash-partitioned into groups of a few megabytes, which also shuffles them. Each group is
tokenized and packed into one matrix using best-fit decreasing. Only documents longer than a sequence
are split, and no tokens are dropped. The result does not depend on the input's partitioning.

Each document ends with the end-of-text token, which is also used for padding. A null or empty text
produces only that token. Every row is packed, including duplicates and rows with a null id. Empty
input produces empty output.

Each output row is one row of a matrix:

- ``matrix`` and ``row`` identify it;
- ``input_ids`` holds the token ids, and ``position_ids`` restart at 0 in each segment. Both are
  little-endian unsigned integers, 16-bit if the values fit and 32-bit otherwise;
- ``cu_seqlens`` holds the cumulative segment lengths, from 0 to ``n_tokens``;
- ``doc_ids`` and ``doc_offsets`` hold each segment's document id and token offset in that document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.best_fit import best_fit_decreasing
from starloom.llm.corpus import document_key, text_or_empty
from starloom.llm.shipping import ship_library
from starloom.llm.tokenizer import Tokenizer
from starloom.runtime import get_shuffle_partitions

_ROW_BYTES = 64
_SEQUENCE_SCHEMA = pa.schema(
    {
        "matrix": pa.int32(),
        "row": pa.int64(),
        "n_tokens": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the sequence length in tokens and the target group size in bytes of text."""

    sequence_length: int = 2048
    group_bytes: int = 4 * 2**20
    seed: int = 0

    def __post_init__(self):
        if min(self.sequence_length, self.group_bytes) < 1:
            raise ValueError("sequences and groups must not be empty")


def pack_tokens(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize all documents and pack them into fixed-length sequences."""
    ship_library(docs.sparkSession)
    text = make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    total_bytes = docs.agg(F.sum(length(text) + _ROW_BYTES)).first()[0] or 1
    doc_hash = xxhash64(lit(config.seed), *document_key())
    num_groups = ceil(total_bytes / config.group_bytes)
    matrix_id = pmod(doc_hash, lit(num_groups)).cast("int").alias("matrix")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for documents in _split_by_bytes(batches, 2 * config.group_bytes):
            sequences = _pack_sequences(
                documents, broadcast_tokenizer.value, config.sequence_length
            )
            rows = [
                {"matrix": key[0], "row": i, **sequence}
                for i, sequence in enumerate(sequences, row_offset)
            ]
            row_offset += len(rows)
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    return (
        docs.select(matrix_id, col("doc_id").cast("long"), text)
        .repartitionById(
            min(num_groups, get_shuffle_partitions(docs.sparkSession)), "matrix"
        )
        .groupBy("matrix")
        .applyInArrow(pack_group, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def write_packed(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    config: PackingConfig = PackingConfig(),
) -> None:
    """Write packed sequences as Parquet to a new directory. Each file holds complete matrices."""
    pack_tokens(docs, tokenizer, config).write.parquet(output_dir, compression="zstd")


def as_matrix(rows: Iterable[bytes], sequence_length: int) -> np.ndarray:
    """Decode stored ``input_ids`` or ``position_ids`` into a 2D array for a data loader."""
    return np.stack(
        [np.frombuffer(row, f"<u{len(row) // sequence_length}") for row in rows]
    )


class _Segment(NamedTuple):
    doc_id: int | None
    offset: int
    ids: np.ndarray


def _split_by_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[list[tuple]]:
    """Yield a group's (id, text) pairs in chunks. Only oversized groups produce multiple chunks."""
    chunk, chunk_bytes = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            if chunk_bytes >= max_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
            chunk.append((doc_id, text))
            chunk_bytes += len(text) + _ROW_BYTES
    yield chunk


def _pack_sequences(
    documents: list[tuple], tokenizer: Tokenizer, sequence_length: int
) -> Iterator[dict]:
    doc_ids, texts = zip(*sorted(documents, key=lambda doc: (doc[0] is None, doc)))
    eot_token = np.array([tokenizer.end_of_text], tokenizer.dtype)
    tokenized_docs = (
        np.concatenate([ids, eot_token]) for ids in tokenizer.encode(list(texts))
    )
    segments = [
        _Segment(doc_id, offset, ids[offset : offset + sequence_length])
        for doc_id, ids in zip(doc_ids, tokenized_docs)
        for offset in range(0, len(ids), sequence_length)
    ]
    position_range = np.arange(
        sequence_length, dtype="<u2" if sequence_length <= 2**16 else "<u4"
    )
    for segment_indices in best_fit_decreasing(
        [len(segment.ids) for segment in segments], sequence_length
    ):
        segment_doc_ids, offsets, ids = zip(
            *(segments[index] for index in segment_indices)
        )
        cu_seqlens = list(accumulate(map(len, ids), initial=0))
        pad_length = sequence_length - cu_seqlens[-1]
        position_ids = b"".join(position_range[: len(token_ids)] for token_ids in ids)
        yield {
            "n_tokens": cu_seqlens[-1],
            "input_ids": b"".join(ids) + eot_token.tobytes() * pad_length,
            "position_ids": position_ids + bytes(position_range.itemsize * pad_length),
            "cu_seqlens": cu_seqlens,
            "doc_ids": segment_doc_ids,
            "doc_offsets": offsets,
        }
