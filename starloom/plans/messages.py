"""Encode catalogue rows as keyed JSON messages and decode broker records into typed rows."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    format_string,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

from starloom.functions.dates import parse_epoch_seconds
from starloom.functions.json_objects import (
    json_string_value,
    json_scalar_text,
    parse_fields,
)
from starloom.functions.numbers import zero_if_null, parse_amount, parse_id
from starloom.operators.merging import latest_per_key
from starloom.runtime import with_columns_once
from starloom.sources.schemas import RECORD_KEY

PRODUCT_FIELDS = ("descricao", "unidade", "custo")
# A product's latest record is the one that sorts highest on these columns.
PRECEDENCE_COLUMNS = ("_version", "msg_offset", "msg_partition")


@dataclass(frozen=True)
class ProductFeed:
    """A topic of product messages and its target table.

    ``version_field`` orders a product's messages: ``_version`` holds a number, and ``data_carga`` a
    timestamp in one of several formats. Messages without it fall back to the broker timestamp.
    """

    topic: str
    table: str
    key_field: str = "codigo"
    version_field: Literal["_version", "data_carga"] = "_version"


VERSIONED_PRODUCTS = ProductFeed("dim_produto_topic", "dim_produto_por_versao")
TIMED_PRODUCTS = ProductFeed("dim_produto", "dim_produto_por_carga", "id", "data_carga")


def encode_products(catalogue: DataFrame, key_field: str = "codigo") -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` to catalogue rows. Nulls are serialised as JSON nulls."""
    value = struct(col("id").alias(key_field), *PRODUCT_FIELDS)
    return catalogue.withColumns(
        {
            "msg_key": format_string(f'{{"{key_field}": %d}}', "id"),
            "msg_value": to_json(value, {"ignoreNullFields": "false"}),
        }
    )


def decode_products(records: DataFrame, feed: ProductFeed) -> DataFrame:
    """Add typed product columns to the feed's records, and a rejection ``reason`` to invalid ones.

    The reason is ``bad_json`` if the value is not a single JSON object, ``no_key`` if neither the
    value nor the record key has a product id, and ``bad_field`` if a field is present but cannot be
    parsed. Missing text defaults to an empty string and a missing cost to 0. Tombstones are dropped
    because products are never deleted.
    """
    key_field = feed.key_field
    version_field = feed.version_field
    feed_records = records.where(
        (col("topic") == feed.topic) & col("msg_value").isNotNull()
    )
    json_fields = parse_fields(
        col("msg_value"), [key_field, version_field, *PRODUCT_FIELDS]
    )
    raw_fields = col("_sent")
    parse_version = parse_id if version_field == "_version" else parse_epoch_seconds
    payload_key = parse_id(json_scalar_text(raw_fields[key_field]))
    typed_columns = {
        key_field: when(
            raw_fields[key_field].isNull(), _parse_record_key(key_field)
        ).otherwise(payload_key),
        version_field: parse_version(json_scalar_text(raw_fields[version_field])),
        "descricao": json_string_value(raw_fields["descricao"]),
        "unidade": json_string_value(raw_fields["unidade"]),
        "custo": parse_amount(json_scalar_text(raw_fields["custo"])),
    }
    decoded = with_columns_once(
        with_columns_once(feed_records, _sent=json_fields), **typed_columns
    )

    parse_failures = array(
        *(raw_fields[name].isNotNull() & col(name).isNull() for name in typed_columns)
    )
    reason = (
        when(raw_fields.isNull(), "bad_json")
        .when(raw_fields[key_field].isNull() & col(key_field).isNull(), "no_key")
        .when(array_contains(parse_failures, True), "bad_field")
    )
    broker_time = unix_seconds("msg_time")
    effective_version = coalesce(version_field, broker_time)
    return decoded.select(
        *records.columns,
        key_field,
        coalesce("descricao", lit("")).alias("descricao"),
        coalesce("unidade", lit("")).alias("unidade"),
        zero_if_null(col("custo")).alias("custo"),
        effective_version.alias("_version"),
        timestamp_seconds(
            effective_version if version_field == "data_carga" else broker_time
        ).alias("data_carga"),
        reason.alias("reason"),
    )


def _parse_record_key(key_field: str) -> Column:
    """Parse the product id from the record key, which is either plain digits or a JSON object."""
    record_key = col("msg_key")
    json_id = parse_fields(record_key, [key_field])[key_field]
    return coalesce(parse_id(record_key), parse_id(json_scalar_text(json_id)))


def get_valid_products(records: DataFrame, feed: ProductFeed) -> DataFrame:
    """Return the feed's valid records as typed rows. Redelivered records are not deduplicated."""
    valid_records = decode_products(records, feed).where(col("reason").isNull())
    return valid_records.select(
        feed.key_field, *PRODUCT_FIELDS, "data_carga", *PRECEDENCE_COLUMNS
    )


def get_latest_products(records: DataFrame, feed: ProductFeed) -> DataFrame:
    """Return the latest record per product ``id``, i.e. the state after consuming the full feed."""
    latest_records = latest_per_key(
        get_valid_products(records, feed), [feed.key_field], PRECEDENCE_COLUMNS
    )
    return latest_records.select(col(feed.key_field).alias("id"), *PRODUCT_FIELDS)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same broker record."""
    return records.dropDuplicates(list(RECORD_KEY))
