"""Sessionise activity using an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, pmod, unix_micros


def merge_sessions(
    pieces: DataFrame, key: str, gap: timedelta, counts: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``session_start`` to ``session_end``) at most ``gap`` apart.

    An input row may be a single event or an existing session, so late events can merge sessions.
    Intervals that start in the same time bucket of length ``gap`` always share a session and are
    pre-aggregated. The window then sees one row per key and bucket, regardless of event volume.
    """
    start = col("session_start")
    gap_micros = gap // timedelta(microseconds=1)
    agg_exprs = (
        F.min(start).alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in counts),
    )
    time_bucket = unix_micros(start) - pmod(unix_micros(start), gap_micros)
    window = Window.partitionBy(key).orderBy(start)
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros(start) - unix_micros(prev_max_end)
    return (
        pieces.groupBy(key, time_bucket.alias("_slot"))
        .agg(*agg_exprs)
        .withColumn("_opens", idle_micros > gap_micros)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
