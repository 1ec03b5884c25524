"""Content-defined chunking with a gear rolling hash.

A boundary is placed wherever the hash of the last 16 bytes is the minimum of a sliding window.
Unlike a bitmask test, this limits chunk length without making each boundary depend on the previous
one, so an insertion affects only nearby boundaries.
"""

import numpy as np

from starloom.llm.hashing import random_constants

GEAR_BYTES = 16
_GEAR = random_constants(256, seed=1).astype(np.uint16)
# Split before whitespace if the window has any, and never inside a UTF-8 character.
_BOUNDARY_PENALTY = np.array(
    [
        0 if bytes([byte]).isspace() else 2 if 0x80 <= byte < 0xC0 else 1
        for byte in range(256)
    ],
    np.uint16,
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR[byte]`` at every byte by doubling the window four times."""
    hashes = _GEAR.take(data)
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


def find_chunk_boundaries(text: bytes, max_chunk_bytes: int) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries, including 0 and ``len(text)``.

    Only a run of one repeated byte can produce a chunk longer than ``max_chunk_bytes``.
    """
    if len(text) <= max_chunk_bytes:
        return np.array([0, len(text)])
    data = np.frombuffer(text, np.uint8)
    cost = gear_hashes(data) >> 2 | _BOUNDARY_PENALTY.take(data) << 14
    padding = np.zeros(max_chunk_bytes - 1, np.uint16)
    minima = np.concatenate(
        [padding, _sliding_extremum(np.minimum, cost, max_chunk_bytes), padding]
    )
    is_minimum = _sliding_extremum(np.maximum, minima, max_chunk_bytes) == cost
    inner_boundaries = np.flatnonzero(is_minimum[1:] & (cost[1:] != cost[:-1])) + 1
    return np.concatenate([[0], inner_boundaries, [len(text)]])


def _sliding_extremum(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values
