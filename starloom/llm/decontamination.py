"""Detect benchmark contamination in documents.

A SimHash fingerprint is computed for every document window of roughly an item's length. Window
widths grow geometrically (3, 5, 8, 12, 18, ...), so a few passes cover all item lengths. An item
is indexed by all its windows at the two largest widths within 90% of its length. Multi-index
Hamming search finds every document window within the radius of an item window. Each hit is
expanded to the item's length, trimmed of non-matching ends, and verified by exact weighted Jaccard
similarity over word shingles. Shingles that occur in more items get lower weights, so benchmark
boilerplate contributes little.

Words are lowercased runs of letters and digits, so an item is always found regardless of case,
spacing and punctuation. Edited or truncated items are found if they fall within the radius.

The benchmark is broadcast in size-bounded parts, each of which adds one pass over every text.
Documents are never shuffled, and each row is checked independently of other rows and of its id.
Null and empty texts are uncontaminated. Items shorter than one shingle never match, and duplicate
items count once.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from starloom.llm.corpus import WORD_PATTERN, text_or_empty
from starloom.llm.hashing import HashedWords, hash_words
from starloom.llm.shipping import ship_library
from starloom.llm.simhash import HammingIndex, compute_window_fingerprints
from starloom.operators.ordered import scan, sum_before
from starloom.operators.skew import join_lookup
from starloom.runtime import checkpoint

_MAX_SLICE_BYTES = 48 * 1024
_MAX_SLICE_WORDS = 16 * 1024
_MATCHES_SCHEMA = "array<struct<item_id long, similarity double, start int, end int>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for the Hamming candidate search and the similarity threshold for a match.

    Search time grows with benchmark size and with ``radius // blocks``. For large suites, a radius
    of 5 with 3 blocks is much faster. A broadcast part holds up to ``part_words`` words plus one
    item.
    """

    radius: int = 7
    blocks: int = 4
    shingle_words: int = 3
    min_similarity: float = 0.5
    part_words: int = 500_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the best match per item found.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Match offsets are in code points.
    """
    matches_df = docs.select(
        "doc_id", _build_matches_column(benchmark, config).alias("matches")
    )
    return matches_df.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows that contain a benchmark item."""
    return docs.where(size(_build_matches_column(benchmark, config)) == 0)


def _build_matches_column(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Column:
    """Build an expression that lists the benchmark matches in the ``text`` column."""
    ship_library(benchmark.sparkSession)
    items = _weight_benchmark_items(benchmark, config)
    parts = sorted(part for (part,) in items.select("part").distinct().collect())
    sc = benchmark.sparkSession.sparkContext

    def build_part_matches(part: int) -> Column:
        rows = items.where(col("part") == part).orderBy("item").collect()
        part_items = [
            _BenchmarkItem(row.item.item_id, row.item.words, row.weights)
            for row in rows
        ]
        broadcast_index = sc.broadcast(_BenchmarkIndex(part_items, config))

        @arrow_udf(_MATCHES_SCHEMA)
        def find_items(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(broadcast_index.value.search(texts)), pa.list_(_MATCH_ARROW_TYPE)
            )

        return find_items(_replace_non_word_chars())

    return sort_array(
        concat(array().cast(_MATCHES_SCHEMA), *map(build_part_matches, parts))
    )


def _replace_non_word_chars() -> Column:
    """Replace every non-word character in ``text`` with a space."""
    return regexp_replace(text_or_empty(), r"[^a-z \p{L}\p{M}\p{N}]", " ")


def _weight_benchmark_items(
    benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return each ``item`` (id and words) with its shingle ``weights`` and broadcast ``part``."""

    @arrow_udf("string")
    def lowercase_for_search(texts: pa.Array) -> pa.Array:
        return pc.utf8_lower(texts)

    width = config.shingle_words
    words = regexp_extract_all(
        lowercase_for_search(_replace_non_word_chars()), lit(WORD_PATTERN), 0
    ).alias("words")
    item_id = col("item_id").cast("long").alias("item_id")
    items = checkpoint(
        benchmark.select(struct(item_id, words).alias("item"))
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    ).where(size("item.words") >= width)
    starts = sequence(lit(1), size("item.words") - (width - 1))
    shingles = transform(
        starts, lambda pos: array_join(F.slice("item.words", pos, width), " ")
    )
    item_shingles = items.select(
        "number", explode(array_distinct(shingles)).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + log(count("*")))).alias("weight")
    )
    item_weights = (
        join_lookup(item_shingles, weights, ["shingle"])
        .groupBy("number")
        .agg(
            map_from_entries(collect_list(struct("shingle", "weight"))).alias("weights")
        )
    )
    items_with_offsets = scan(
        items.join(item_weights, "number"),
        [],
        ["number"],
        before=sum_before(size("item.words")),
    )
    return items_with_offsets.withColumn(
        "part", floor(col("before") / config.part_words)
    )


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[str]
    weights: dict[str, float]

    @property
    def window_widths(self) -> list[int]:
        widths = [min(3, len(self.words))]
        while (next_width := ceil(1.5 * widths[-1])) <= 0.9 * len(self.words):
            widths.append(next_width)
        return widths[-2:]

    def compare(self, words: list[str], width: int) -> tuple[float, int, int]:
        """Return (similarity, start, end) for the word span from first to last shared shingle.

        Shingles missing from the item get the full weight of 1.
        """
        shingles = [
            " ".join(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        match_positions = [
            pos for pos, shingle in enumerate(shingles) if shingle in self.weights
        ]
        if not match_positions:
            return 0.0, 0, 0
        span_shingles = set(shingles[match_positions[0] : match_positions[-1] + 1])
        shared_weights = [
            weight
            for shingle, weight in self.weights.items()
            if shingle in span_shingles
        ]
        union_weight = (
            sum(self.weights.values()) + len(span_shingles) - len(shared_weights)
        )
        return (
            round(sum(shared_weights) / union_weight, 9),
            match_positions[0],
            match_positions[-1] + width,
        )


class _BenchmarkIndex:
    """Fingerprint index over benchmark items, with one Hamming index per window width."""

    def __init__(self, items: Sequence[_BenchmarkItem], config: DecontaminationConfig):
        self._items, self._screening = items, config
        fingerprints_by_width = defaultdict(list)
        self._origins = defaultdict(list)
        for item_idx, item in enumerate(items):
            starts, ends, hashes = hash_words(" ".join(item.words).encode())
            for width, fingerprints in compute_window_fingerprints(
                hashes, ends - starts, item.window_widths
            ):
                fingerprints_by_width[width].append(fingerprints)
                self._origins[width] += [
                    (item_idx, offset) for offset in range(len(fingerprints))
                ]
        self._indexes = {
            width: HammingIndex(
                np.concatenate(fingerprints), config.radius, config.blocks
            )
            for width, fingerprints in fingerprints_by_width.items()
        }

    def search(self, texts: pa.Array) -> Iterator[list[tuple]]:
        """Yield the matches for each text. Short texts are batched for efficient vectorisation."""
        texts = pc.utf8_lower(texts).cast(pa.large_binary())
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _MAX_SLICE_BYTES
        for _, batch in groupby(
            zip(batch_ids.tolist(), texts), key=lambda pair: pair[0]
        ):
            yield from self._search_together([text.as_py() for _, text in batch])

    def _search_together(self, texts: list[bytes]) -> list[list[tuple]]:
        joined = b" ".join(texts)
        words = hash_words(joined)
        byte_offsets = list(accumulate((len(text) + 1 for text in texts), initial=0))
        word_offsets = np.searchsorted(words.starts, byte_offsets).tolist()
        candidates = set()
        for window_start, width, item_idx, offset in self._near_windows(words):
            text_idx = bisect_right(word_offsets, window_start) - 1
            if window_start + width <= word_offsets[text_idx + 1]:
                end = min(
                    window_start - offset + len(self._items[item_idx].words),
                    word_offsets[text_idx + 1],
                )
                candidates.add(
                    (
                        text_idx,
                        item_idx,
                        max(window_start - offset, word_offsets[text_idx]),
                        end,
                    )
                )

        best_matches = {}
        shingle_words = self._screening.shingle_words
        for text_idx, item_idx, first_word, end in sorted(candidates):
            candidate_words = (
                joined[words.starts[first_word] : words.ends[end - 1]].decode().split()
            )
            similarity, start, stop = self._items[item_idx].compare(
                candidate_words, shingle_words
            )
            if similarity > best_matches.get((text_idx, item_idx), (0,))[0]:
                span = slice(
                    words.starts[first_word + start], words.ends[first_word + stop - 1]
                )
                best_matches[text_idx, item_idx] = similarity, span

        matches = [[] for _ in texts]
        for (text_idx, item_idx), (similarity, span) in best_matches.items():
            if similarity >= self._screening.min_similarity:
                start = len(joined[byte_offsets[text_idx] : span.start].decode())
                end = start + len(joined[span].decode())
                matches[text_idx].append(
                    (self._items[item_idx].item_id, similarity, start, end)
                )
        return matches

    def _near_windows(self, words: HashedWords) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start word, width, item index, item offset) for each window within the radius."""
        widths = list(self._indexes)
        word_bytes = words.ends - words.starts
        for start in range(0, len(word_bytes), _MAX_SLICE_WORDS):
            batch = slice(start, start + _MAX_SLICE_WORDS + max(widths) - 1)
            for width, fingerprints in compute_window_fingerprints(
                words.hashes[batch], word_bytes[batch], widths
            ):
                for window_idx, entry_idx in self._indexes[width].search(fingerprints):
                    yield start + window_idx, width, *self._origins[width][entry_idx]
