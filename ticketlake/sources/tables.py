"""Readers for stored tables and landed search pages."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.schemas import LANDED_PAGE_COLUMNS, LANDED_PAGE_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed search pages read with the fixed page schema, never inferred."""
    return spark.read.schema(LANDED_PAGE_SCHEMA).parquet(path).select(*LANDED_PAGE_COLUMNS)
