"""Batch tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from starloom.llm.hashing import concatenated_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1
]
_CACHED_WORDS, _CACHED_WORD_CHARS = 2**19, 32
_MAX_RUN_LENGTH = 20_000


class Tokenizer:
    """BPE tokenizer that loads Base64 tokens and their ranks, by default from ``TOKENIZER_DIR``.

    The end-of-text token is the first id after the vocabulary. Encoding is lossless. Token ids
    match standard BPE, except that a run of over 20,000 characters without a word boundary is
    encoded in chunks, because merging takes quadratic time.
    """

    def __init__(self, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, vocab_path.read_bytes().splitlines())
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self.end_of_text = max(self.ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, encoding each distinct word only once."""
        joined = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        boundaries = _find_word_boundaries(np.frombuffer(joined, np.uint8), text_ends)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(joined)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        encoded = list(
            map(self._encode_word, words.dictionary.to_numpy(zero_copy_only=False))
        )

        counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.dtype.itemsize
        )
        word_indices = words.indices.to_numpy()
        token_indices = concatenated_ranges(
            (np.cumsum(counts) - counts)[word_indices], counts[word_indices]
        )
        token_ids = np.frombuffer(b"".join(encoded), self.dtype)[token_indices]
        token_offsets = np.append(0, np.cumsum(counts[word_indices]))
        return np.split(
            token_ids, token_offsets[np.searchsorted(boundaries, text_ends[:-1])]
        )

    @cached_property
    def _encode_word(self) -> Callable[[str], bytes]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def bpe_encode(word: str) -> bytes:
            return np.array(encoding.encode_ordinary(word), self.dtype).tobytes()

        def encode_in_chunks(word: str) -> bytes:
            starts = range(0, len(word), _MAX_RUN_LENGTH)
            return b"".join(
                bpe_encode(word[start : start + _MAX_RUN_LENGTH]) for start in starts
            )

        encode_cached = lru_cache(_CACHED_WORDS)(bpe_encode)
        return lambda word: (
            encode_cached if len(word) <= _CACHED_WORD_CHARS else encode_in_chunks
        )(word)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encode_word"
        }


def _find_word_boundaries(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Return offsets that no token crosses: between texts and before whitespace following a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[multibyte_ends - 1].astype(np.uint16) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, _WIDE_SPACE_ENDINGS)] + 1] = False
    is_boundary[0] = is_boundary[text_ends] = True
    return np.flatnonzero(is_boundary)
