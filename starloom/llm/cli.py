"""Command-line interface for running the corpus operators on Parquet datasets."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starloom.llm import quality
from starloom.llm.decontamination import DecontaminationConfig, drop_contaminated
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import MixtureConfig, mix_sources, named_weights
from starloom.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from starloom.llm.packing import PackingConfig, write_packed
from starloom.llm.pii import redact_pii, build_starter_examples, train_detector
from starloom.llm.secret_scan import BlobScanCache
from starloom.llm.sharding import ShardingConfig, write_shards
from starloom.llm.substring_dedup import ChunkingConfig, dedup_substrings
from starloom.llm.tokenizer import Tokenizer
from starloom.session import build_session


def _filter_quality(docs: DataFrame, output: str) -> None:
    """Keep the documents that the prose policy accepts."""
    quality.drop_low_quality(docs).write.parquet(output)


def _quality_ledger(docs: DataFrame, output: str) -> None:
    """Store every document's measurements and failed rules, and show what each rule costs."""
    ablations = quality.compute_rule_ablations(
        quality.write_quality_metrics(docs, output)
    )
    ablations.orderBy("policy_version", "rule").show(100, truncate=False)


def _dedup_lines(docs: DataFrame, output: str, **options) -> None:
    """Delete the blocks of lines that a document shares with an earlier one."""
    dedup_lines(docs, **options).write.parquet(output)


def _dedup_passages(docs: DataFrame, output: str, **options) -> None:
    """Delete the passages that occurred before."""
    dedup_substrings(docs, ChunkingConfig(**options)).write.parquet(output)


def _dedup_documents(docs: DataFrame, output: str, **options) -> None:
    """Keep the first of each group of near duplicates."""
    drop_near_duplicates(docs, SimilarityConfig(**options)).write.parquet(output)


def _decontaminate(docs: DataFrame, output: str, benchmark: str, **options) -> None:
    """Keep the documents that hold no item of a benchmark."""
    benchmark_df = docs.sparkSession.read.parquet(benchmark)
    drop_contaminated(
        docs, benchmark_df, DecontaminationConfig(**options)
    ).write.parquet(output)


def _redact(docs: DataFrame, output: str, examples: str | None = None) -> None:
    """Replace personal data by marks, after training on labelled examples or the starter set."""
    spark = docs.sparkSession
    training_df = (
        spark.read.parquet(examples) if examples else build_starter_examples(spark)
    )
    redact_pii(docs, train_detector(training_df)).write.parquet(output)


def _scan_secrets(docs: DataFrame, output: str, ledger: str, **options) -> None:
    """Report the secrets of every row, scanning only what the ledger has not seen."""
    BlobScanCache(docs.sparkSession, ledger).scan(docs, **options).write.parquet(output)


def _mix(docs: DataFrame, output: str, weights: list[str], **options) -> None:
    """Mix the named sources to their weights."""
    pairs = (weight.rsplit("=", 1) for weight in weights)
    source_weights = named_weights({source: float(weight) for source, weight in pairs})
    mix_sources(docs, MixtureConfig(source_weights, **options)).write.parquet(output)


def _shard(docs: DataFrame, output: str, **options) -> None:
    """Write shards of nearly equal bytes."""
    write_shards(docs, ShardingConfig(**options), output)


def _pack(
    docs: DataFrame, output: str, vocabulary: str | None = None, **options
) -> None:
    """Write token ids, packed into sequences of one length."""
    write_packed(docs, Tokenizer(vocabulary), output, PackingConfig(**options))


# Maps each command to its handler and the argparse specs of its arguments besides input and output.
COMMANDS: dict[str, tuple[Callable[..., None], dict[str, dict]]] = {
    "filter-quality": (_filter_quality, {}),
    "quality-ledger": (_quality_ledger, {}),
    "dedup-lines": (_dedup_lines, {"--min-block-chars": {"type": int}}),
    "dedup-passages": (_dedup_passages, {"--min-bytes": {"type": int}}),
    "dedup-documents": (
        _dedup_documents,
        {
            "--shingle-words": {"type": int},
            "--percent": {"type": int},
            "--recall": {"type": float},
        },
    ),
    "decontaminate": (
        _decontaminate,
        {
            "benchmark": {"help": "a table of item_id and text"},
            "--radius": {"type": int},
            "--blocks": {"type": int},
            "--min-similarity": {"type": float},
        },
    ),
    "redact": (_redact, {"--examples": {"help": "a table of text and spans"}}),
    "scan-secrets": (
        _scan_secrets,
        {
            "ledger": {"help": "a folder kept between runs"},
            "--path-columns": {"nargs": "+"},
        },
    ),
    "mix": (
        _mix,
        {
            "weights": {"nargs": "+", "metavar": "SOURCE=WEIGHT"},
            "--total-words": {"type": int},
            "--max-epochs": {"type": int},
        },
    ),
    "shard": (_shard, {"shards": {"type": int}}),
    "pack": (
        _pack,
        {"--vocabulary": {"help": "a rank file"}, "--sequence-length": {"type": int}},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Omitted options use the operator's defaults."""
    parser = argparse.ArgumentParser(
        prog="starloom.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("documents", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for flag, options in arguments.items():
            subparser.add_argument(flag, **options)
    args = vars(parser.parse_args(argv))
    handler = args.pop("run")
    input_path = args.pop("documents")
    handler(build_session().read.parquet(input_path), **args)
