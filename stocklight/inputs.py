"""Input table resolution for queries."""

from pyspark.sql import SparkSession

from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.tables import ExtractFolder
from stocklight.staging.load import StagingArea
from stocklight.storage import Folder


def open_tables(spark: SparkSession, folder: str) -> ExtractFolder | StagingArea:
    """Open ``folder`` as an extract if it contains any ``<name>.parquet``, else as a warehouse loaded by ``build``."""
    if any(name.endswith(".parquet") for name in Folder(spark, str(folder)).children()):
        return ExtractFolder(spark, folder)
    return StagingArea(Warehouse(spark, folder))
