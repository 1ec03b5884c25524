"""Entity resolution across customer and supplier ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lit,
    posexplode,
    size,
    when,
)

from starloom.functions.text import normalise_name, tax_number, words
from starloom.operators.graphs import connected_components
from starloom.operators.near_matches import find_one_edit_pairs
from starloom.operators.skew import join_lookup
from starloom.plans import dimensions
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource


def find_shared_tax_numbers(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return tax numbers shared by customers and suppliers, with each side's count and lowest id."""

    def aggregate_by_tax_number(
        parties: DataFrame, id_col: str, role: str
    ) -> DataFrame:
        tax_numbers = parties.select(
            id_col, tax_number(col("cpf_cnpj")).alias("tax_number")
        ).dropna()
        return tax_numbers.groupBy("tax_number").agg(
            count("*").alias(f"{role}_count"), F.min(id_col).alias(f"first_{role}")
        )

    joined = aggregate_by_tax_number(customers, "id_cliente", "customer").join(
        aggregate_by_tax_number(suppliers, "id_fornecedor", "supplier"), "tax_number"
    )
    return joined.select(
        "tax_number",
        "customer_count",
        "supplier_count",
        "first_customer",
        "first_supplier",
    )


def cluster_customer_identities(customers: DataFrame, min_words: int = 3) -> DataFrame:
    """Cluster customers into connected components by shared tax number or legal name.

    Names of under ``min_words`` words are too common to match on. Each customer is linked only to
    the lowest id with the same match key, so a high-frequency key adds just one edge per customer.
    """
    name = col("razao_social")
    match_keys = array(
        tax_number(col("cpf_cnpj")),
        when(size(words(name)) >= min_words, normalise_name(name)),
    )
    nodes = checkpoint(
        customers.select(col("id_cliente").alias("node"), match_keys.alias("clues"))
    )
    node_keys = nodes.select("node", posexplode("clues").alias("kind", "clue")).dropna()
    key_stats = node_keys.groupBy("kind", "clue").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    edges = join_lookup(
        node_keys, key_stats.where(col("n") > 1), ["kind", "clue"], "inner"
    )

    components = connected_components(edges.select("node", "first"))
    cluster_sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    assignments = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return join_lookup(assignments, cluster_sizes, ["root"]).select(
        col("node").alias("id_cliente"),
        col("root").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def find_name_typos(customers: DataFrame, min_length: int = 12) -> DataFrame:
    """Return pairs of legal names at edit distance 1, each with its lowest customer id."""
    names = (
        customers.groupBy(normalise_name(col("razao_social")).alias("name"))
        .agg(F.min("id_cliente").alias("id_cliente"))
        .where(length("name") >= min_length)
    )
    pairs = find_one_edit_pairs(checkpoint(names), "id_cliente", "name")
    return pairs.withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"})


def customer_supplier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_shared_tax_numbers` on the source tables in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    return find_shared_tax_numbers(
        dimensions.customers(source), dimensions.suppliers(source)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`cluster_customer_identities` on the source tables in ``data_dir``."""
    return cluster_customer_identities(
        dimensions.customers(FolderSource(spark, data_dir))
    )


def customer_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_name_typos` on the source tables in ``data_dir``."""
    return find_name_typos(dimensions.customers(FolderSource(spark, data_dir)))
