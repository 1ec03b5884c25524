"""Spark runtime utilities: shared scratch space, checkpointing, caching and concurrent jobs."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit, zeroifnull
from pyspark.sql.types import ArrayType, StructType

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return _reset_inflated_size_estimate(rows.checkpoint())


def _reset_inflated_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Reset the plan's size estimate if it is unrealistically large.

    A checkpoint inherits its plan's estimate, and a join's estimate is the product of its input
    sizes. In a loop, the number of digits multiplies with each iteration until big-integer
    arithmetic dominates query planning.
    """
    spark = checkpointed_df.sparkSession
    plan = checkpointed_df._jdf.queryExecution().logical()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    jdf = spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False)
    return DataFrame(jdf, spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines projected expressions into filters, but not generator output.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def collect_sums(rows: DataFrame, /, **exprs: Column) -> dict[str, int]:
    """Sum each integer expression without a final shuffle, returning 0 for empty input.

    The sums are observed in the job's final stage, where retried tasks are counted only once.
    """
    observation = Observation()
    totals = (zeroifnull(F.sum(name)).alias(name) for name in exprs)
    projected_df = rows.select(*(expr.alias(name) for name, expr in exprs.items()))
    projected_df.observe(observation, *totals).write.format("noop").mode(
        "append"
    ).save()
    return observation.get


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    parsed = from_json(lit(json.dumps(records)), ArrayType(struct))
    return (
        spark.range(1, numPartitions=1).select(inline(parsed)).where(lit(bool(records)))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, wait for all, and raise the first error in step order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
