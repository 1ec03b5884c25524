"""Find all string pairs at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from starloom.operators.skew import explode_sequence, join_lookup

BLOCK_SIZE = 64


def find_one_edit_pairs(
    df: DataFrame, key: str, text_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find pairs of strings that differ by exactly one insertion, deletion or substitution.

    Returns ``id_a``, ``id_b``, ``text_a`` and ``text_b``, with ``text_a`` < ``text_b``. Each string
    is hashed once per position with that character deleted. A substitution matches on both hash and
    position; an insertion matches a deletion hash to the hash of the other, unmodified string. The
    joins therefore produce only matches, rather than every pair in a bucket.
    """
    entries = df.select(key, text_col).toDF("id", "text")
    deletions, originals = _compute_deletion_hashes(entries, block_size)
    # Force a sort-merge join: size estimates ignore the explode and would trigger a broadcast.
    deletions = deletions.hint("merge")
    substitutions = deletions.join(
        deletions.withColumnRenamed("id", "other"), ["hash", "at"]
    )
    insertions = deletions.join(originals.withColumnRenamed("id", "other"), "hash")
    pairs = (
        substitutions.where(col("id") < col("other"))
        .unionByName(insertions)
        .select("id", "other")
        .distinct()
    )
    for id_col in ("id", "other"):
        text_lookup = entries.select("id", struct("text", "id")).toDF(
            id_col, f"{id_col}_entry"
        )
        pairs = join_lookup(pairs, text_lookup, [id_col], "inner")
    first = least("id_entry", "other_entry")
    second = greatest("id_entry", "other_entry")
    return pairs.where(levenshtein(first["text"], second["text"], 1) == 1).select(
        first["id"].alias("id_a"),
        second["id"].alias("id_b"),
        first["text"].alias("text_a"),
        second["text"].alias("text_b"),
    )


def _compute_deletion_hashes(
    entries: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return hashes of each string's single-character deletions and of the unmodified string.

    Positions are processed in blocks, with ``at`` giving the position within the block. The text
    around each block is hashed once, which avoids copying a long string once per character.
    """
    text = col("text")
    block_text = col("middle")
    position = col("at")
    blocks = explode_sequence(
        entries, floor(length(text) / block_size).cast("int") + 1, "block"
    )
    start = (col("block") - 1) * block_size

    def extract_blocks(width: int) -> DataFrame:
        context_hash = xxhash64(left(text, start), substr(text, start + width + 1))
        substring = substr(text, start + 1, lit(width))
        return blocks.select(
            "id", context_hash.alias("around"), substring.alias("middle")
        )

    deletions = (
        extract_blocks(block_size)
        .where(block_text != "")
        .withColumn("at", explode(sequence(lit(1), length(block_text))))
        .select(
            "id",
            position,
            xxhash64("around", _delete_char_at(block_text, position)).alias("hash"),
        )
    )
    return deletions, extract_blocks(block_size - 1).select(
        "id", xxhash64("around", block_text).alias("hash")
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return concat(left(text, position - 1), substr(text, position + 1))
