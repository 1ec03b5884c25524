"""Apply inserts, updates and deletes to a table snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.operators.pruning import anti_join_keys


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert changes into the snapshot and remove keys flagged as ``deleted``.

    ``changes`` must have one row per key, which replaces all snapshot rows for that key. Columns
    that exist only in ``changes`` are null on unchanged rows.
    """
    unchanged = anti_join_keys(snapshot, changes.select(*key))
    upserts = changes.where(~col("deleted")).drop("deleted")
    return unchanged.unionByName(upserts, allowMissingColumns=True)
