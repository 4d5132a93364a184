"""Exports and typed loads of staged tables. Each query writes under ``target``, then reads and returns the output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklight.inputs import open_tables
from stocklight.sinks import export
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.tables import STAGED_ENTITIES


def export_delimited(
    spark: SparkSession,
    folder: str,
    table: str = "product_descriptions",
    target: str | None = None,
) -> DataFrame:
    """Export a table as pipe-delimited files with a header, and read its rows back."""
    df = open_tables(spark, folder)[table]
    path = export.export_delimited(df, Warehouse(spark, target), f"EXPORT_{table}")
    return export.read_delimited(spark, path, df.schema)


def export_sanitized(
    spark: SparkSession,
    folder: str,
    table: str = "product_descriptions",
    target: str | None = None,
) -> DataFrame:
    """Export a table with exactly one line per row, and read the lines back."""
    path = export.export_sanitized(
        open_tables(spark, folder)[table], Warehouse(spark, target), f"EXPORT_{table}"
    )
    return spark.read.text(path).toDF("line")


def export_chunked(
    spark: SparkSession,
    folder: str,
    table: str = "sales_order_items",
    chunk_rows: int = export.CHUNK_ROWS,
    target: str | None = None,
) -> DataFrame:
    """Export a large table in chunks for parallel loading, and read back each line with its chunk's file name."""
    df = open_tables(spark, folder)[table]
    path = export.export_chunked(
        df, Warehouse(spark, target), f"EXPORT_{table}", chunk_rows
    )
    return (
        spark.read.text(path)
        .select("value", "_metadata.file_name")
        .toDF("line", "chunk")
    )
