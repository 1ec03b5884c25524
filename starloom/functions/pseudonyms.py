"""Five methods for pseudonymising a person's name.

The output is pseudonymised, not anonymised: hashes are unsalted, and ``mask`` and ``vendedor``
expose parts of the name.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    length,
    lit,
    lpad,
    md5,
    repeat,
    sha2,
    size,
    substring,
    transform,
    try_element_at,
    when,
)

from starloom.functions.binding import let
from starloom.functions.text import strip, words

log = logging.getLogger(__name__)

_NUM_BUCKETS = 10_000


def _hash_name(name: Column) -> Column:
    """Return a truncated SHA-256 hash: ``Rui Lima`` becomes ``b902964c5fed6e63``."""
    return substring(sha2(name, 256), 1, 16)


def _mask_name(name: Column) -> Column:
    """Mask a name.

    ``João`` becomes ``J**o``, and ``Ana Maria de Sá`` becomes ``A*** Maria d*** S***``.
    """
    return let(
        words(name),
        lambda parts: when(size(parts) > 1, _mask_words(parts)).otherwise(
            _mask_word(name)
        ),
    )


def _mask_word(word: Column) -> Column:
    mask = repeat(lit("*"), greatest(length(word) - 2, lit(1)))
    last_char = when(length(word) > 2, substring(word, -1, 1))
    return concat_ws("", substring(word, 1, 1), mask, last_char)


def _mask_words(parts: Column) -> Column:
    middle = transform(
        F.slice(parts, 2, greatest(size(parts) - 2, lit(0))),
        lambda word: when(length(word) > 3, word).otherwise(_initial(word, "***")),
    )
    first, last = (
        _initial(try_element_at(parts, lit(index)), "***") for index in (1, -1)
    )
    return concat_ws(" ", first, middle, last)


def _initials(name: Column) -> Column:
    """Abbreviate a name to its initials: ``Ana de Sá`` becomes ``A. d. S.``."""
    return array_join(transform(words(name), lambda word: _initial(word, ".")), " ")


def _generic_label(name: Column) -> Column:
    """Build a label from the name's hash bucket: ``Rui Lima`` becomes ``Vendedor_4260``."""
    return concat(lit("Vendedor_"), _hash_bucket(name))


def _role_label(name: Column) -> Column:
    """``Ana Maria Souza`` becomes ``VENDEDOR Maria``, and ``Ana Sá`` becomes ``VENDEDOR_2122``.

    The word shown is the first one longer than two letters among the middle words, or the second
    word of two.
    """
    parts = words(name)
    candidates = F.slice(parts, 2, greatest(size(parts) - 2, lit(1)))
    selected_word = get(F.filter(candidates, lambda word: length(word) > 2), 0)
    return coalesce(
        concat(lit("VENDEDOR "), selected_word),
        concat(lit("VENDEDOR_"), _hash_bucket(name)),
    )


def _initial(word: Column, suffix: str) -> Column:
    return concat(substring(word, 1, 1), lit(suffix))


def _hash_bucket(name: Column) -> Column:
    """Return the MD5 modulo 10,000 as four digits, summing 32-bit chunks to avoid long overflow."""
    digest = md5(name)
    weighted_chunks = (
        conv(substring(digest, start + 1, 8), 16, 10).cast("long")
        * pow(16, 24 - start, _NUM_BUCKETS)
        for start in range(0, 32, 8)
    )
    return lpad((sum(weighted_chunks) % _NUM_BUCKETS).cast("string"), 4, "0")


METHODS: dict[str, Callable[[Column], Column]] = {
    "hash": _hash_name,
    "mask": _mask_name,
    "initials": _initials,
    "generic": _generic_label,
    "vendedor": _role_label,
}


def pseudonym(name: Column, method: str) -> Column:
    """Pseudonymise a name, leaving nulls and blanks unchanged. Unknown methods use ``hash``."""
    if method not in METHODS:
        log.warning("unknown pseudonym method %r; hashing instead", method)
    pseudonymise = METHODS.get(method, _hash_name)
    return let(
        strip(name),
        lambda stripped: when(stripped != "", pseudonymise(stripped)).otherwise(name),
    )
