"""Schema evolution for schemaless topics that add fields or change field types.

Each record's fields are stored as text in a single map column. A separate catalogue table counts
the value types observed for each field. On read, each field is cast to the narrowest type that fits
all its values, so data files are never rewritten and the number of fields is unbounded.
"""

import re
import unicodedata
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_filter,
    map_zip_with,
    struct,
    transform_values,
    when,
)

from starloom.functions.json_objects import (
    parse_all_fields,
    parse_text_map,
    json_scalar_text,
    json_value_type,
)
from starloom.operators.skew import salted_join
from starloom.plans.documents import DOCUMENT_TOPIC
from starloom.runtime import cached, run_concurrently, with_columns_once
from starloom.sources.brokers import Broker
from starloom.sources.schemas import RECORD_KEY
from starloom.streaming.runner import MicroBatch, consume
from starloom.streaming.topics import rejects_table
from starloom.streaming.totals import totals_table
from starloom.warehouse.table import TableSpec, Warehouse

TYPES = {
    "flag": "boolean",
    "integer": "bigint",
    "decimal": "decimal(38,10)",
    "text": "string",
}
_RECORD_COLUMNS = (*RECORD_KEY, "msg_time", "msg_key")


@dataclass(frozen=True)
class EvolvingTable:
    """Stores the top-level fields of records from one or more topics, omitting JSON nulls."""

    warehouse: Warehouse
    name: str = "produtos_tipados"

    def follow(
        self, broker: Broker, topic: str = DOCUMENT_TOPIC, *, every: str | None = None
    ) -> None:
        """Append the topic's JSON objects, update the field catalogue and reject other payloads."""
        records = self.warehouse.create(self._records)
        counts = self.warehouse.create(self._counts)
        rejects = self.warehouse.create(rejects_table(self.name))
        payload = col("msg_value")
        is_object = col("fields").isNotNull()

        def process_batch(batch: MicroBatch) -> None:
            non_tombstones = batch.rows.where(payload.isNotNull())
            with cached(
                with_columns_once(non_tombstones, fields=_parse_fields(payload))
            ) as parsed:
                rejected = parsed.where(~is_object).withColumn(
                    "reason", lit("bad_json")
                )
                new_records, _ = run_concurrently(
                    self.warehouse.spark,
                    lambda: batch.append_unseen(
                        records, parsed.where(is_object), RECORD_KEY
                    ),
                    lambda: batch.append_unseen(rejects, rejected, RECORD_KEY),
                )
            kind = col("value.kind")
            kind_indicators = (
                (kind == name).cast("long").alias(f"n_{name}") for name in TYPES
            )
            entries = new_records.select(explode("fields").alias("field", "value"))
            batch.append(counts, entries.select("field", *kind_indicators))

        stream_name = f"{self.name}@{topic}"
        consume(
            broker.subscribe(topic),
            self.warehouse,
            stream_name,
            process_batch,
            every=every,
        )

    def catalogue(self) -> DataFrame:
        """Return each ``field`` with its counts per type, total ``records`` and inferred ``kind``.

        A mix of integers and decimals widens to decimal; any other mix widens to text.
        """
        total = sum(col(f"n_{kind}") for kind in TYPES)
        kind = (
            when(col("n_flag") == total, "flag")
            .when(col("n_integer") == total, "integer")
            .when(col("n_integer") + col("n_decimal") == total, "decimal")
            .otherwise("text")
        )
        return self.warehouse.read(self._counts).withColumns(
            {"records": total, "kind": kind}
        )

    def commonest_fields(self, limit: int) -> list[str]:
        """Return the names of the most frequent fields, for choosing which columns to read."""
        ranked = self.catalogue().orderBy(desc("records"), "field")
        return [row.field for row in ranked.take(limit)]

    def read(self, fields: Sequence[str]) -> DataFrame:
        """Return all records with ``fields`` as typed columns and the rest in ``other_fields``."""
        selected = self.catalogue().where(col("field").isin(list(fields)))
        kind_by_field = dict(selected.select("field", "kind").collect())
        columns = {}
        for field in fields:
            name = _unique_column_name(
                field, {*_RECORD_COLUMNS, "other_fields", *columns}
            )
            text = col("fields")[field]["text"]
            columns[name] = text.cast(TYPES[kind_by_field.get(field, "text")]).alias(
                name
            )
        remaining = map_filter("fields", lambda field, _: ~field.isin(list(fields)))
        texts = transform_values(remaining, lambda _, value: value["text"]).alias(
            "other_fields"
        )
        return self.warehouse.read(self._records).select(
            *_RECORD_COLUMNS, *columns.values(), texts
        )

    def read_values(self) -> DataFrame:
        """Return one row per record and field, with the value in the column for its ``kind``."""
        entry = explode("fields").alias("field", "value")
        entries = self.warehouse.read(self._records).select(*RECORD_KEY, entry)
        field_stats = self.catalogue().select(
            "field", "kind", col("records").alias("count")
        )
        text = col("value.text")
        typed_columns = (
            when(col("kind") == kind, text).cast(data_type).alias(f"{kind}_value")
            for kind, data_type in TYPES.items()
        )
        joined = salted_join(
            entries, field_stats, ["field"], RECORD_KEY, counts=field_stats
        )
        return joined.select(*RECORD_KEY, "field", "kind", *typed_columns)

    @property
    def _records(self) -> TableSpec:
        return TableSpec(
            self.name,
            "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, "
            "msg_key string, fields map<string, struct<kind string, text string>>",
            sort_by=RECORD_KEY,
        )

    @property
    def _counts(self) -> TableSpec:
        count_columns = ", ".join(f"n_{kind} bigint" for kind in TYPES)
        return totals_table(
            f"{self.name}_campos", f"field string, {count_columns}", ("field",)
        )


def _parse_fields(document: Column) -> Column:
    """Map each field to its narrowest type and text; null if the input is not one JSON object."""

    def build_entry(_: Column, member: Column, json_text: Column) -> Column:
        is_nested = json_value_type(member).isin("array", "object")
        text = when(is_nested, json_text).otherwise(json_scalar_text(member))
        return struct(_infer_narrowest_type(member).alias("kind"), text.alias("text"))

    entries = map_zip_with(
        parse_all_fields(document), parse_text_map(document), build_entry
    )
    return map_filter(entries, lambda _, value: value["text"].isNotNull())


def _infer_narrowest_type(member: Column) -> Column:
    """Infer the narrowest lossless type. Nested values and oversized numbers remain JSON text."""
    return (
        when(member.isin("true", "false"), "flag")
        .when(member.rlike("^-?[0-9]{1,18}$"), "integer")
        .when(member.rlike(r"^-?[0-9]{1,28}(\.[0-9]{1,10})?$"), "decimal")
        .otherwise("text")
    )


def _unique_column_name(field: str, used_names: Collection[str]) -> str:
    """Return a unique lowercase ASCII name, e.g. ``custo_2`` for ``CUSTO`` if ``custo`` exists."""
    ascii_name = (
        unicodedata.normalize("NFKD", field).encode("ascii", "ignore").decode().lower()
    )
    base = "_".join(re.findall("[a-z0-9]+", ascii_name)) or "field"
    candidates = (
        base,
        *(f"{base}_{suffix}" for suffix in range(2, len(used_names) + 2)),
    )
    return next(name for name in candidates if name not in used_names)
