"""Sliding-window SimHash fingerprints and exact Hamming-distance search."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from starloom.llm.hashing import concatenated_ranges

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
# A word's contribution to each bit counter, centred on 1.5. Short words have weight 1, others 3.
_BIT_WEIGHTS = np.concatenate([1 + _BYTE_BITS, 3 * _BYTE_BITS])
_SHORT_WORD_BYTES = 3
_MAX_TABLE_BITS = 20


def compute_window_fingerprints(
    hashes: np.ndarray, word_byte_lengths: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width that fits the input, with the 64-bit SimHash of every window of that width.

    Short words are down-weighted because they tend to be frequent and would make all windows look
    similar. Bit counters are differences of prefix sums, so overflow in the sums is harmless.
    """
    counter_dtype = np.min_scalar_type(3 * max(widths))
    weights = _BIT_WEIGHTS.astype(counter_dtype).view(np.uint64)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    weight_indices = np.add(
        hash_bytes, np.where(word_byte_lengths > _SHORT_WORD_BYTES, 256, 0), order="C"
    )
    prefix_sums = np.zeros((8, len(hashes) + 1, weights.shape[1]), np.uint64)
    np.cumsum(weights.take(weight_indices, axis=0), axis=1, out=prefix_sums[:, 1:])
    for width in (width for width in widths if width <= len(hashes)):
        counters = (prefix_sums[:, width:] - prefix_sums[:, :-width]).view(
            counter_dtype
        )
        packed = np.packbits(counters > 3 * width // 2).reshape(8, -1)
        yield width, np.stack(packed, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Finds all fingerprints within a Hamming radius by multi-index hashing (Norouzi et al., 2012).

    Fingerprints are split into blocks. Two that differ in at most ``radius`` bits differ in at most
    ``radius // blocks`` bits of some block, so each block's table indexes a fingerprint under every
    value within that distance of its own block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        block_bits = min(64 // blocks, _MAX_TABLE_BITS)
        self._mask = (1 << block_bits) - 1
        bit_flips = (
            c
            for n in range(radius // blocks + 1)
            for c in combinations(range(block_bits), n)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in positions) for positions in bit_flips]
        )
        self._tables = []
        for shift in range(0, blocks * block_bits, block_bits):
            keys = (self._block(fingerprints, shift)[:, None] ^ flip_masks).ravel()
            offsets = np.cumsum(
                np.bincount(keys + 1, minlength=(1 << block_bits) + 1), dtype=np.int32
            )
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((shift, offsets[1:] > offsets[:-1], offsets, entries))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for shift, is_occupied, offsets, entries in self._tables:
            keys = self._block(queries, shift)
            hits = np.flatnonzero(is_occupied.take(keys))
            starts = offsets[keys[hits]]
            counts = offsets[keys[hits] + 1] - starts
            query_ids = np.repeat(hits, counts)
            candidate_ids = entries[concatenated_ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(queries[query_ids] ^ self._fingerprints[candidate_ids])
                <= self._radius
            )
            pairs.update(
                zip(
                    query_ids[within_radius].tolist(),
                    candidate_ids[within_radius].tolist(),
                )
            )
        return pairs

    def _block(self, fingerprints: np.ndarray, shift: int) -> np.ndarray:
        return (fingerprints.view(np.int64) >> shift) & self._mask
