"""Decode CDC envelope topics into a persisted, typed change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.plans.envelopes import DECODED_SCHEMA, decode_envelopes
from starloom.runtime import cached, run_concurrently
from starloom.sources.operational import FolderSource
from starloom.sources.schemas import RECORD_KEY
from starloom.streaming.runner import MicroBatch, consume
from starloom.streaming.topics import rejects_table
from starloom.warehouse.table import TableSpec, Warehouse


class EnvelopeLog:
    """A deduplicated log of valid changes, plus a table of rejected records and their reasons."""

    def __init__(self, warehouse: Warehouse, name: str = "mudancas_vendas"):
        self.warehouse, self.name = warehouse, name
        schema = f"topic string, msg_partition int, msg_offset bigint, {DECODED_SCHEMA}"
        self.changes = warehouse.create(TableSpec(name, schema, sort_by=RECORD_KEY))
        self.rejects = warehouse.create(rejects_table(name))

    def follow(self, records: DataFrame, *, every: str | None = None) -> None:
        """Decode a stream of records, resuming from the checkpoint."""
        consume(records, self.warehouse, self.name, self.store, every=every)

    def store(self, batch: MicroBatch) -> DataFrame:
        """Decode and write one micro-batch, and return its new valid changes."""
        is_valid = col("status") == "ok"
        with cached(decode_envelopes(batch.spread_rows())) as decoded:
            rejected = decoded.where(~is_valid).withColumnRenamed("status", "reason")
            changes, _ = run_concurrently(
                self.warehouse.spark,
                lambda: batch.append_unseen(
                    self.changes, decoded.where(is_valid), RECORD_KEY
                ),
                lambda: batch.append_unseen(self.rejects, rejected, RECORD_KEY),
            )
        return changes

    def read_outcomes(self) -> DataFrame:
        """Return every record's ``status``, with the decoded change for ``ok`` records."""
        changes = self.changes.read()
        change_columns = changes.drop(*RECORD_KEY).columns
        rejected = self.rejects.read().select(
            *RECORD_KEY, col("reason").alias("status")
        )
        accepted = changes.select(
            *RECORD_KEY, lit("ok").alias("status"), *change_columns
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)


def cdc_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoding outcome of every CDC envelope in a source directory."""
    log = EnvelopeLog(Warehouse.scratch(spark))
    log.follow(FolderSource(spark, data_dir).stream("vendas_envelopes"))
    return log.read_outcomes()
