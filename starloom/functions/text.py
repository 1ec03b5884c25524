"""Whitespace handling, tokenisation and tax ID normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
)

# Unicode White_Space plus the separators U+001C to U+001F. Excludes zero-width spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean(text: Column) -> Column:
    """Normalise text for the warehouse: strip whitespace and replace null with an empty string."""
    return coalesce(strip(text), lit(""))


def words(text: Column) -> Column:
    """Split text into words on whitespace. Unlike ``split``, this compiles its pattern once."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def normalise_name(stripped_name: Column) -> Column:
    """Lowercase an already stripped name and collapse whitespace for matching, keeping accents."""
    return regexp_replace(lower(stripped_name), f"[{WHITE_SPACE}]+", " ")


def tax_number(tax_id: Column) -> Column:
    """Normalise a tax ID to 11 digits (individual) or 14 (company); null for any other length.

    Placeholders made of one repeated digit also return null. Check digits are not validated.
    """
    digits = regexp_replace(tax_id, "[^0-9]", "")
    return regexp_substr(digits, lit(r"^(?!(.)\1*$)(?:.{11}|.{14})$"))


def compose_description(required: Column, *optional: Column) -> Column:
    """Concatenate parts with spaces, returning null if the required part is null.

    A null optional part is treated as an empty string, so its separator is kept.
    """
    suffixes = (concat(lit(" "), coalesce(part, lit(""))) for part in optional)
    return concat(required, *suffixes)
