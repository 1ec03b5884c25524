"""Reports that compare pseudonymisation methods for the salesperson dimension."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.pseudonyms import METHODS
from starloom.operators.pseudonymise import build_collision_report
from starloom.plans.dimensions import employees, salespeople
from starloom.sources.operational import FolderSource


def pseudonym_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace employee names with short hashes, which collide only for identical names."""
    return salespeople(FolderSource(spark, data_dir), "hash")


def pseudonym_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask employee names with asterisks."""
    return salespeople(FolderSource(spark, data_dir), "mask")


def pseudonym_initials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace employee names with their initials."""
    return salespeople(FolderSource(spark, data_dir), "initials")


def pseudonym_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each employee name with one of 10,000 generic labels."""
    return salespeople(FolderSource(spark, data_dir), "generic")


def pseudonym_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace employee names with a role and a middle name, as in the salesperson dimension."""
    return salespeople(FolderSource(spark, data_dir), "vendedor")


def pseudonym_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee pseudonym collisions for each method."""
    return build_collision_report(
        employees(FolderSource(spark, data_dir)), "nome", list(METHODS)
    )
