"""Helpers for building small test corpora from randomly generated text."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row rank version size key count words lines id digest shard slot spans matches blob group "
    "draw copy extra turn kept fail_bits matrix found _salt a.b"
).split()


def random_text(rng: Random, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that texts share no phrases."""
    letters = "abcdefghilmnoprstuéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return (id, text, source) rows with nulls, blank or long text, and duplicate texts or ids."""
    rng = Random(0)
    duplicate_text, shared_text, null_id_text = (random_text(rng, 60) for _ in range(3))
    return [
        (-(2**63), None, "a"),
        (-5, "", None),
        (-4, " \t\r\n\v\f\n", "a"),
        (
            -3,
            "\U0001d49c \x1f\x00 \N{NO-BREAK SPACE}\N{LINE SEPARATOR} İ <|endoftext|>",
            "é",
        ),
        (-2, "\n".join(random_text(rng, 30) for _ in range(2000)), "\U0001d49c"),
        (-1, "z" * 50_000, "￿"),
        (10**6, duplicate_text, "a"),
        (10**6, duplicate_text, "a"),
        (10**6, random_text(rng, 50), "b"),
        (10**6 + 1, shared_text, None),
        (None, shared_text, None),
        (None, null_id_text, "b"),
        (None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    extra_columns.append(create_map(lit(1), lit(2)).alias("unhashable"))
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(3)
        .select("*", *extra_columns)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_sql_on_documents(data_dir: str, query: str):
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        path = Path(data_dir, "documents.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view("documents")
        return connection.sql(query).to_arrow_table()
