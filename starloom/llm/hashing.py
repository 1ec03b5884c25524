"""Hashing the words and shingles of a text with array operations, inside a task."""

from typing import NamedTuple

import numpy as np
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The byte range and 64-bit hash of each word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, by the last step of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_constants(count: int, seed: int) -> np.ndarray:
    """Random 64-bit numbers that are the same on every machine."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * _GOLDEN_RATIO
    )


def hash_words(text: bytes) -> HashedWords:
    """The runs of bytes between ASCII white space."""
    in_word = np.frombuffer((b" " + text + b" ").translate(_IS_WORD_BYTE), np.bool_)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    # The eight bytes from every position as one number: two of them spell out most words.
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    heads = eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * _GOLDEN_RATIO)
    long = np.flatnonzero(lengths > 8)
    hashes[long] = mix64(hashes[long] ^ eights[ends[long] - 8])
    for word in long[lengths[long] > 16]:
        hashes[word] = xxhash.xxh3_64_intdigest(text[starts[word] : ends[word]])
    return HashedWords(starts, ends, hashes)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The sorted, distinct hashes of all runs of ``width`` words, with A to Z in lower case.

    Fewer words make one shingle, and no words make none.
    """
    words = hash_words(text.lower()).hashes
    if not len(words):
        return words
    count = max(len(words) - width + 1, 1)
    shingles = words[:count]
    for offset in range(1, min(width, len(words))):
        shingles = mix64(shingles * _GOLDEN_RATIO + words[offset : offset + count])
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of each range in turn: starts [7, 2] and lengths [2, 1] give [7, 8, 2]."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())
