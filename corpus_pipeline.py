"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
See the operator modules for null, empty and duplicate row handling. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.corpus import read_table
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.mixing import mix_sources
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.packing import pack_tokens
from starloom.llm.quality import drop_low_quality
from starloom.llm.queries import TRAINING_MIXTURE
from starloom.llm.tokenizer import Tokenizer
from starloom.runtime import scratch_folder
from starloom.sources.files import write_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality policy, including null and empty ones."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first row of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, TRAINING_MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token IDs into sequences of length 2,048."""
    return pack_tokens(docs, Tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output to the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_folder(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
