"""Decode the JSON envelopes that a CDC connector emits for orders and order lines.

An envelope contains ``op``, the ``before`` and ``after`` row images, and a ``source`` with the
table name, commit time and two LSNs. It may be wrapped in the ``payload`` of another object. Column
names are case-insensitive, timestamps are epoch milliseconds, and decimals are numbers or Base64.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    struct,
    timestamp_add,
    timestamp_millis,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starloom.functions.dates import year_start
from starloom.functions.json_objects import (
    json_string_value,
    parse_fields,
    parse_nested_fields,
    parse_nested_fields_ignore_case,
)
from starloom.functions.numbers import parse_exact, parse_unscaled
from starloom.plans.changes import ORDER_LINES, ORDERS
from starloom.runtime import with_columns_once

_METADATA_FIELDS = ("tabela", "op", "commit_lsn", "change_lsn")
_VALUES_SCHEMA = (
    "commit_time timestamp, pedido bigint, item int, cliente bigint, vendedor bigint, "
    "data_venda timestamp_ntz, desconto decimal(12,2), sku bigint, qtd decimal(10,4), "
    "preco decimal(10,4), frete decimal(12,2)"
)
DECODED_SCHEMA = (
    f"{', '.join(f'{name} string' for name in _METADATA_FIELDS)}, {_VALUES_SCHEMA}"
)
# Sort key for decoded changes. Offset, partition and topic break ties between duplicate changes.
POSITION_TYPE = (
    "struct<commit_lsn string, change_lsn string, msg_offset bigint, msg_partition int, "
    "topic string>"
)

_ENVELOPE_FIELDS = ("op", "before", "after", "source")
_LSN_PATTERN = r"\A[0-9a-f]{8}:[0-9a-f]{8}:[0-9a-f]{4}\z"
# The years 1 to 9999 in epoch milliseconds.
_TIME_RANGE = -62_135_596_800_000, 253_402_300_799_999


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Add ``status`` and the ``DECODED_SCHEMA`` columns to records. Tombstones are dropped.

    The status is the first match among ``bad_json``, ``bad_table``, ``bad_op``, ``bad_lsn``,
    ``no_key``, ``bad_field`` (a value cannot be cast losslessly) and ``ok``. The decoded columns
    are null unless it is ``ok``. They hold the after image, or the before image for a delete.
    """
    schema = StructType.fromDDL(_VALUES_SCHEMA)
    extracted = _extract_envelope_fields(
        records.dropna(subset=["msg_value"]), schema.names[1:]
    )
    typed = with_columns_once(
        extracted,
        **{
            field.name: _parse_field(col("_sent")[field.name], field.dataType)
            for field in schema
        },
    )
    validated = with_columns_once(typed, status=_validation_status(schema.names))
    is_valid = col("status") == "ok"
    decoded_columns = (
        when(is_valid, col(name)).alias(name)
        for name in (*_METADATA_FIELDS, *schema.names)
    )
    return validated.select(*records.columns, "status", *decoded_columns)


def to_change_log(decoded: DataFrame) -> DataFrame:
    """Convert decoded changes to the replicas' input schema, with a ``POSITION_TYPE`` ``lsn``."""
    position = struct(
        "commit_lsn", "change_lsn", "msg_offset", "msg_partition", "topic"
    )
    row_image = struct(*ORDERS.values, *ORDER_LINES.values)
    return decoded.select(
        position.alias("lsn"),
        "tabela",
        "op",
        *ORDER_LINES.key,
        row_image.alias("depois"),
    )


def _extract_envelope_fields(records: DataFrame, columns: list[str]) -> DataFrame:
    """Parse the nested envelope into metadata columns and a ``_sent`` struct of raw values."""
    outer = col("_outer")
    envelope = col("_envelope")
    source = col("_source")
    json_fields = parse_fields(col("msg_value"), [*_ENVELOPE_FIELDS, "payload"])
    inner = coalesce(
        parse_nested_fields(outer["payload"], _ENVELOPE_FIELDS),
        outer.dropFields("payload"),
    )
    unwrapped = with_columns_once(
        with_columns_once(records, _outer=json_fields), _envelope=inner
    )
    op = json_string_value(envelope["op"])
    row_image = when(op == "d", envelope["before"]).otherwise(envelope["after"])
    parsed = with_columns_once(
        unwrapped,
        _source=parse_nested_fields(
            envelope["source"], ["table", "commit_lsn", "change_lsn", "ts_ms"]
        ),
        _row=parse_nested_fields_ignore_case(row_image, columns),
    )
    return parsed.withColumns(
        {
            "op": op,
            "tabela": lower(json_string_value(source["table"])),
            "commit_lsn": lower(json_string_value(source["commit_lsn"])),
            "change_lsn": lower(json_string_value(source["change_lsn"])),
            "_sent": col("_row").withField("commit_time", source["ts_ms"]),
        }
    )


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    """Parse a raw JSON value as ``data_type``, returning null if it cannot be cast losslessly."""
    if isinstance(data_type, DecimalType):
        encoded = json_string_value(raw_value)
        return coalesce(
            parse_exact(raw_value, data_type), parse_unscaled(encoded, data_type)
        )
    integer = when(raw_value.rlike(r"\A-?[0-9]+\z"), raw_value).try_cast("long")
    millis = when(integer.between(*_TIME_RANGE), integer)
    if isinstance(data_type, TimestampType):
        return timestamp_millis(millis)
    if isinstance(data_type, TimestampNTZType):
        return timestamp_add("MILLISECOND", millis, year_start(1970))
    return integer.try_cast(data_type)


def _validation_status(value_columns: list[str]) -> Column:
    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    raw_fields = col("_sent")
    table = col("tabela")
    op = col("op")
    is_snapshot = (op == "r") & col("_source.change_lsn").isNull()
    has_valid_lsn = col("commit_lsn").rlike(_LSN_PATTERN) & (
        is_snapshot | col("change_lsn").rlike(_LSN_PATTERN)
    )
    is_key_missing = raw_fields["pedido"].isNull() | (
        (table == ORDER_LINES.name) & raw_fields["item"].isNull()
    )
    has_invalid_field = reduce(
        or_,
        (raw_fields[name].isNotNull() & col(name).isNull() for name in value_columns),
    )
    return (
        when(col("_envelope").isNull(), "bad_json")
        .when(is_false_or_null(table.isin(ORDERS.name, ORDER_LINES.name)), "bad_table")
        .when(is_false_or_null(op.isin("c", "r", "u", "d")), "bad_op")
        .when(is_false_or_null(has_valid_lsn), "bad_lsn")
        .when(is_key_missing, "no_key")
        .when(has_invalid_field, "bad_field")
        .otherwise("ok")
    )
