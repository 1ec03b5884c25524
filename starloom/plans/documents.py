"""Validate schemaless JSON documents or parse them into typed product rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, map_keys, trim, when

from starloom.functions.json_objects import (
    parse_text_map,
    json_string_value,
    json_scalar_text,
    parse_fields,
)
from starloom.functions.numbers import is_number, zero_if_null, parse_amount, parse_id
from starloom.functions.text import clean
from starloom.plans.messages import PRODUCT_FIELDS, deduplicate_records
from starloom.runtime import with_columns_once
from starloom.sources.operational import FolderSource

DOCUMENT_TOPIC = "produto_documentos"


def validate_documents(records: DataFrame) -> DataFrame:
    """Add ``document`` and ``field_count``, plus a rejection ``reason`` if it is not a JSON object.

    The document is the raw message text, so no data is lost. Tombstones are dropped.
    """
    value = col("msg_value")
    with_field_count = with_columns_once(
        records.where(value.isNotNull()),
        field_count=array_size(map_keys(parse_text_map(value))),
    )
    reason = when(col("field_count").isNull(), "bad_json")
    return with_field_count.withColumns({"document": value, "reason": reason})


def parse_product_documents(records: DataFrame) -> DataFrame:
    """Parse each document into a cleaned product row. Rows with invalid fields are kept.

    ``cost_status`` distinguishes a valid cost (``ok``) from a ``missing`` or ``invalid`` one, which
    defaults to 0, and from an ``overflow``, which is null.
    """
    json_fields = parse_fields(col("msg_value"), ["id", *PRODUCT_FIELDS])
    raw_fields = col("_sent")
    documents = with_columns_once(
        deduplicate_records(records), _sent=json_fields
    ).where(raw_fields.isNotNull())
    cost_text = trim(json_scalar_text(raw_fields["custo"]))
    cost_status = (
        when(cost_text.isNull(), "missing")
        .when(col("_cost").isNotNull(), "ok")
        .when(is_number(cost_text), "overflow")
        .otherwise("invalid")
    )
    return documents.withColumn("_cost", parse_amount(cost_text)).select(
        "msg_partition",
        "msg_offset",
        parse_id(json_scalar_text(raw_fields["id"])).alias("id"),
        clean(json_string_value(raw_fields["descricao"])).alias("descricao"),
        clean(json_string_value(raw_fields["unidade"])).alias("unidade"),
        when(cost_status != "overflow", zero_if_null(col("_cost"))).alias("custo"),
        cost_status.alias("cost_status"),
    )


def product_documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document topic from ``data_dir`` and apply :func:`parse_product_documents`."""
    records = FolderSource(spark, data_dir)["produto_mensagens"]
    return parse_product_documents(records.where(col("topic") == DOCUMENT_TOPIC))
