"""Write streams to warehouse tables with exactly-once semantics.

Spark replays a micro-batch if the job stopped before the batch was committed. To make writes
idempotent, each table commits the stream's latest batch id together with that batch's rows, and
skips the batch if it is replayed.

Jobs keep their state in tables rather than in Spark's state store. Changes arrive days late and
product keys never expire, so a watermark would drop data and a state store without one would grow
unbounded. A table also allows a hot key to be split across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.operators.pruning import within_span
from starloom.sources.files import VersionedDocument
from starloom.warehouse.table import Table, Warehouse

# Compact a stream's folders in a partition into one once there are this many. For tables that
# merge, a full rewrite to drop superseded rows waits for this many compacted folders per partition.
COMPACT_AFTER_FOLDERS = 32


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream, with helpers for idempotent writes."""

    rows: DataFrame
    stream_id: str
    number: int

    def spread_rows(self) -> DataFrame:
        """Repartition across all cores, for expensive per-row work on input with few partitions."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        needs_repartition = self.rows.rdd.getNumPartitions() < parallelism
        return self.rows.repartition(parallelism) if needs_repartition else self.rows

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to the table."""
        return table.notes.get(self.stream_id, {}).get("batch") == self.number

    def append(
        self, table: Table, rows: DataFrame, notes: Mapping | None = None
    ) -> DataFrame:
        """Append rows unless this batch is already committed, and return the rows it wrote."""
        if not self.is_in(table):
            uncompacted = self._compact(table)
            staged = table.stage(rows)
            folders = list(staged.folders)
            commit_info = {
                "batch": self.number,
                "folders": folders,
                "loose": uncompacted + folders,
            }
            table.append(staged, {**(notes or {}), self.stream_id: commit_info})
        return table.read_folders(self._own_folders(table))

    def append_unseen(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Deduplicate by key, then append and return the rows whose key is not yet in the table.

        The last key column should increase over time, like an offset. Only row groups within the
        batch's range of that column, per value of the other key columns, are scanned.
        """
        new_rows = rows.dropDuplicates(list(key))
        if table.folders() and not self.is_in(table):
            existing_rows = table.read().where(within_span(rows, key[-1], per=key[:-1]))
            new_rows = new_rows.join(existing_rows, list(key), "left_anti")
        return self.append(table, new_rows, notes)

    def earlier_rows(self, table: Table) -> DataFrame:
        """Return the table's rows from before this batch."""
        excluded = self._own_folders(table) if self.is_in(table) else []
        return table.read_folders(
            [folder for folder in table.folders() if folder not in excluded]
        )

    def _compact(self, table: Table) -> list[str]:
        """Compact partitions at the threshold and return the stream's uncompacted folders."""
        uncompacted = set(table.notes.get(self.stream_id, {}).get("loose", ()))
        if len(uncompacted) < COMPACT_AFTER_FOLDERS:
            return sorted(uncompacted)
        table.compact(uncompacted, COMPACT_AFTER_FOLDERS)
        if table.spec.merge:
            table.compact(set(table.folders()) - uncompacted, COMPACT_AFTER_FOLDERS)
        return sorted(uncompacted.intersection(table.folders()))

    def _own_folders(self, table: Table) -> list[str]:
        return table.notes[self.stream_id]["folders"]


def consume(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], object],
    *,
    every: str | None = None,
    from_beginning: bool = False,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint for ``name``.

    Returns once all input available at startup is processed. If ``every`` sets a trigger interval,
    such as "1 minute", the query keeps running instead. ``from_beginning`` starts a new checkpoint.
    """
    stream_dir = f"{warehouse.root}/_streams/{name}"
    generations = VersionedDocument(warehouse.spark, f"{stream_dir}/starts")
    generation, _ = generations.load()
    if from_beginning:
        generation += 1
        generations.save(generation, {})

    # The query id has the same lifetime as its batch ids, but is only known once the query starts.
    stream_id: Future[str] = Future()
    writer = stream.writeStream.foreachBatch(
        lambda rows, batch_id: process_batch(
            MicroBatch(rows, stream_id.result(), batch_id)
        )
    )
    run(
        writer,
        f"{stream_dir}/position-{generation}",
        every,
        on_start=stream_id.set_result,
    )


def run(
    writer: DataStreamWriter,
    position: str,
    every: str | None = None,
    on_start: Callable[[str], None] = lambda query_id: None,
) -> None:
    """Start a query checkpointed at ``position``, await termination and propagate any failure."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.option("checkpointLocation", position).trigger(**trigger).start()
    try:
        on_start(query.id)
        query.awaitTermination()
    finally:
        query.stop()
