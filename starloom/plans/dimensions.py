"""Dimension tables built from master data, cleaned and deduplicated to one row per id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starloom.functions.numbers import zero_if_null
from starloom.functions.pseudonyms import pseudonym
from starloom.functions.text import compose_description
from starloom.operators.cleaning import clean_master_data, get_min_text_candidates
from starloom.operators.pseudonymise import suffix_duplicate_labels
from starloom.operators.skew import join_lookup
from starloom.sources.operational import Source

DEFAULT_PSEUDONYM = "vendedor"

_SUPPLIER_COLUMN_MAPPING = {
    "fornecedor": "id_fornecedor",
    "cpfcnpj": "cpf_cnpj",
    "razaosocial": "razao_social",
    "nomefantasia": "nome_fantasia",
}


def customers(source: Source) -> DataFrame:
    """Build the customer dimension: id, tax id, trade name and legal name."""
    return clean_master_data(source["cliente"], "id_cliente")


def suppliers(source: Source) -> DataFrame:
    """Build the supplier dimension: id, tax id, legal name, trade name and phone."""
    return clean_master_data(
        source["fornecedores"].withColumnsRenamed(_SUPPLIER_COLUMN_MAPPING),
        "id_fornecedor",
    )


def product_groups(source: Source) -> DataFrame:
    """Build the product group dimension: id and name."""
    return clean_master_data(source["grupos"].toDF("id", "descricao"), "id")


def employees(source: Source) -> DataFrame:
    """Return all employees an order can reference, with their real names."""
    return clean_master_data(
        source["funcionario"].toDF("id_vendedor", "nome"), "id_vendedor"
    )


def salespeople(source: Source, method: str = DEFAULT_PSEUDONYM) -> DataFrame:
    """Pseudonymise employees: ``label`` is the output of ``method``, made unique in ``nome``."""
    label = pseudonym(col("nome"), method).alias("label")
    pseudonymised = employees(source).select("id_vendedor", label)
    return suffix_duplicate_labels(pseudonymised, "label", "id_vendedor", into="nome")


def catalogue(source: Source) -> DataFrame:
    """Return the raw description, unit and cost of each SKU that matches a product.

    Duplicate product, colour or unit ids fan out the joins, giving a SKU one row per combination.
    """
    return _build_sku_descriptions(
        source["skus"], source["produtos"], source["cores"], source["unidades"]
    )


def products(source: Source) -> DataFrame:
    """Build the product dimension: the first catalogue row for each SKU, cleaned.

    Rows with duplicate ids are reduced before the joins to those that could rank first. Otherwise,
    a product with many rows and many SKUs would cause a many-to-many join explosion.
    """
    description_col = "descricao_fiscal"
    parents = source["produtos"]
    name_candidates = get_min_text_candidates(parents, "produto", description_col)
    null_name_rows = parents.where(col(description_col).isNull()).distinct()
    colours = get_min_text_candidates(
        source["cores"].fillna({description_col: ""}), "cor", description_col
    )
    units = source["unidades"].groupBy("unidade").agg(F.min("sigla").alias("sigla"))
    sku_descriptions = _build_sku_descriptions(
        source["skus"], name_candidates.unionByName(null_name_rows), colours, units
    )
    return clean_master_data(sku_descriptions, "id").withColumn(
        "custo", zero_if_null(col("custo"))
    )


def count_catalogue_copies(source: Source) -> DataFrame:
    """Count each SKU's catalogue rows as ``copies``, without materialising the join fan-out."""
    skus = source["skus"].withColumn("copies", lit(1).cast("long"))
    for table, join_key, join_type in (
        ("produtos", "produto", "inner"),
        ("cores", "cor", "left"),
        ("unidades", "unidade", "left"),
    ):
        joined = join_lookup(
            skus, source[table].groupBy(join_key).count(), [join_key], join_type
        )
        copies = col("copies") * coalesce("count", lit(1))
        skus = joined.withColumn("copies", copies).drop("count")
    return skus.select("sku", "copies")


def _build_sku_descriptions(
    skus: DataFrame, parents: DataFrame, colours: DataFrame, units: DataFrame
) -> DataFrame:
    parents = parents.select("produto", col("descricao_fiscal").alias("product_name"))
    colours = colours.select("cor", col("descricao_fiscal").alias("colour_name"))
    joined = join_lookup(skus, parents, ["produto"], "inner")
    joined = join_lookup(join_lookup(joined, colours, ["cor"]), units, ["unidade"])
    description = compose_description(
        *map(col, ("product_name", "colour_name", "tamanho"))
    )
    return joined.select(
        col("sku").alias("id"),
        description.alias("descricao"),
        col("sigla").alias("unidade"),
        "custo",
    )
