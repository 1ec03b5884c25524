"""As-of (point-in-time) joins against a history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starloom.operators.ordered import last_before, scan


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time_col: str,
    *,
    strictly_before: bool = False,
    ties: Sequence[str] = (),
    name: str = "matched",
) -> DataFrame:
    """Add a struct holding the latest history record for each row's key, at or before its time.

    The struct is null if nothing matches. For equal times, the record with the highest ``ties``
    values is used. Both tables are unioned into one timeline to avoid joining each row to the full
    history of its key.
    """
    payload = struct(*(column for column in history.columns if column not in on))
    entries = history.dropna(subset=[*on, time_col]).select(
        *on, time_col, payload.alias("_entry")
    )
    timeline = df.unionByName(entries, allowMissingColumns=True)
    entry = col("_entry")
    source_order = entry.isNotNull() if strictly_before else entry.isNull()
    order_by = [time_col, source_order, *(entry[column] for column in ties)]
    matched = scan(timeline, on, order_by, **{name: last_before(entry)})
    return matched.where(entry.isNull()).drop("_entry")
