"""Line-level deduplication by aligning each document with earlier overlapping documents.

1. Hash every line and every line window. A window is the shortest run of lines that meets the
   minimum block length, starting or ending at a given line.
2. Pair each window found in an earlier document with a partner: the page where the whole window
   first occurs. There is no frequency cap, and n copies produce n - 1 pairs.
3. Align the line hashes of each page pair, including adjacent pages, using patience diff. This keeps
   each pair cheap regardless of document length. Remove common blocks that meet the minimum length
   from the later document, along with any shared windows that the alignment misses.

A line is removed if and only if it is in a sufficiently long run of lines that also appears in an
earlier document. Paging and alignment only affect how removed lines are reported as blocks.

Lines are split on line feeds and trimmed. Lines and windows are compared by length and 64-bit hash.
The first document containing a line always keeps it. Blocks repeated only within one document are
kept. Null and empty texts are returned unchanged. For document ordering and duplicate row handling,
see :func:`starloom.llm.corpus.document_key`.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.functions.binding import let
from starloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    rank_to_doc_id,
    join_documents,
    text_or_empty,
    unpack_row,
    pack_row,
)
from starloom.llm.patience import find_blocks_by_min_weight
from starloom.llm.shipping import ship_library
from starloom.llm.stretches import Span, hash_line_windows, remove_nested_spans
from starloom.operators.skew import salted_join
from starloom.runtime import checkpoint

_BLOCKS_SCHEMA = "array<struct<start int, end int, source_doc_id long>>"
_PAGE_LINES = 128


def dedup_lines(docs: DataFrame, min_block_chars: int = 50) -> DataFrame:
    """Return every row with its deduplicated ``text``, ``n_removed_lines`` and removed ``blocks``.

    Each block has a zero-based start line, an exclusive end line and the id of the document it
    duplicates. Blocks may overlap.
    """
    if min_block_chars < 1:
        raise ValueError("a block must have at least one character")
    ship_library(docs.sparkSession)
    hashed_docs = checkpoint(
        docs.select(*document_key(), _hash_lines())
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(count("*").alias("count"), any_value("lines").alias("lines"))
    )
    duplicate_keys = hashed_docs.select(*DOCUMENT_KEY_COLUMNS, "count").where(
        col("count") > 1
    )
    page_lines = max(_PAGE_LINES, min_block_chars)
    page_pairs = checkpoint(
        _find_overlapping_pages(hashed_docs, page_lines, min_block_chars)
    )
    pages = _build_pages_with_neighbours(hashed_docs, page_lines)
    block = struct(
        "start", "end", rank_to_doc_id(col("partner.rank")).alias("source_doc_id")
    )
    partner_pages = pages.select("page", "lines").toDF("partner", "earlier")
    aligned = inline(
        _make_alignment_udf(min_block_chars)(
            "lines", "earlier", "first_line", "stretches"
        )
    )
    blocks = (
        salted_join(page_pairs, partner_pages, ["partner"], ["page"])
        .join(pages, "page")
        .select("page.*", "partner", aligned)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_set(block)).alias("blocks"))
    )
    removed_indices = _line_numbers(col("blocks"))
    text = col("row.text")
    deduped_text = let(
        split(text, "\n"), lambda lines: _remove_lines(lines, removed_indices)
    )
    return unpack_row(
        join_documents(
            docs.select(pack_row(), *document_key()), blocks, duplicate_keys, "left"
        ),
        text=when(col("blocks").isNull(), text).otherwise(deduped_text),
        n_removed_lines=zeroifnull(array_size(removed_indices)).cast("long"),
        blocks=coalesce("blocks", array().cast(_BLOCKS_SCHEMA)),
    )


def _hash_lines() -> Column:
    def hash_line(line: Column) -> Column:
        return struct(xxhash64(line).alias("hash"), length(line).alias("chars"))

    lines = split(text_or_empty(), "\n")
    trimmed = transform(lines, lambda line: btrim(line, lit(" \t\v\f\r")))
    return transform(trimmed, hash_line).alias("lines")


def _page_key(line_number: Column, page_lines: int) -> Column:
    """Build the key of the page containing a line: the document key plus the page number."""
    return struct(
        *DOCUMENT_KEY_COLUMNS, floor(line_number / page_lines).alias("number")
    ).alias("page")


def _build_pages_with_neighbours(hashed_docs: DataFrame, page_lines: int) -> DataFrame:
    """Return each ``page`` with its own and adjacent pages' ``lines``, starting at ``first_line``."""
    page_starts = explode(sequence(lit(0), size("lines") - 1, lit(page_lines)))
    first_line = greatest(col("top") - page_lines, lit(0))
    return hashed_docs.withColumn("top", page_starts).select(
        _page_key(col("top"), page_lines),
        first_line.alias("first_line"),
        F.slice("lines", first_line + 1, 3 * page_lines).alias("lines"),
    )


def _find_overlapping_pages(
    hashed_docs: DataFrame, page_lines: int, min_chars: int
) -> DataFrame:
    """Pair each ``page`` with each earlier ``partner`` page where its line windows first occur.

    ``stretches`` lists those windows. A window belongs to the page on which it starts.
    """
    doc_windows = hashed_docs.select(
        *DOCUMENT_KEY_COLUMNS, inline(_make_line_window_udf(min_chars)("lines"))
    )
    windows = doc_windows.withColumn("page", _page_key(col("start"), page_lines)).drop(
        *DOCUMENT_KEY_COLUMNS
    )
    first_occurrences = checkpoint(
        windows.groupBy("hash", "chars")
        .agg(count("*").alias("count"), F.min("page").alias("partner"))
        .where(col("count") > 1)
    )
    return (
        salted_join(
            windows,
            first_occurrences,
            ["hash", "chars"],
            ["page"],
            counts=first_occurrences,
        )
        .where(col("partner").dropFields("number") < col("page").dropFields("number"))
        .groupBy("page", "partner")
        .agg(collect_list(struct("start", "end")).alias("stretches"))
    )


def _make_line_window_udf(min_chars: int):
    """Create a UDF that computes the hashed line windows of each document."""
    fields = {
        "start": pa.int32(),
        "end": pa.int32(),
        "hash": pa.int64(),
        "chars": pa.int32(),
    }

    @arrow_udf("array<struct<start int, end int, hash long, chars int>>")
    def hash_windows(documents: pa.Array) -> pa.Array:
        windows = [
            hash_line_windows(_as_tuples(lines), min_chars) for lines in documents
        ]
        return pa.array(windows, pa.list_(pa.struct(fields)))

    return hash_windows


def _make_alignment_udf(min_chars: int):
    """Create a UDF that returns the later page's common blocks of at least ``min_chars`` characters.

    The alignment may match a window's lines elsewhere, and blank lines may extend a window beyond
    the pages. Shared windows not contained in an aligned block are therefore also returned as blocks.
    """
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    def find_blocks(
        lines: list, earlier_lines: list, offset: int, shared_windows: list[Span]
    ) -> list[Span]:
        aligned = find_blocks_by_min_weight(
            lines, earlier_lines, [chars for _, chars in lines], min_chars
        )
        return remove_nested_spans(
            [(offset + start, offset + end) for start, end in aligned] + shared_windows
        )

    @arrow_udf("array<struct<start int, end int>>")
    def align_pages(
        later: pa.Array, earlier: pa.Array, offsets: pa.Array, shared_windows: pa.Array
    ) -> pa.Array:
        pages = map(_as_tuples, later), map(_as_tuples, earlier)
        blocks = map(
            find_blocks, *pages, offsets.to_pylist(), map(_as_tuples, shared_windows)
        )
        return pa.array(list(blocks), spans_type)

    return align_pages


def _as_tuples(structs: pa.ListScalar) -> list[tuple[int, int]]:
    return list(zip(*(field.to_numpy().tolist() for field in structs.values.flatten())))


def _line_numbers(blocks: Column) -> Column:
    """Return the distinct line numbers covered by sorted blocks.

    Overlaps can be long, so each block skips the lines covered by the previous one.
    """

    def expand_block(block: Column, index: Column) -> Column:
        start = greatest(block["start"], get(blocks, index - 1)["end"])
        last = block["end"] - 1
        return sequence(least(start, last), last)

    return array_distinct(flatten(transform(blocks, expand_block)))


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(kept_indices, lambda index: get(lines, index)), "\n")
