"""Queries for inspecting the raw data in an extract folder or a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from stocklight.inputs import open_tables
from stocklight.operators.keyed import paginate_by_keyset
from stocklight.sources.entities import SALES_ITEM
from stocklight.sources.pages import (
    explode_records,
    parse_responses,
    deduplicate_responses,
)


def odata_page_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record of the deduplicated landed pages as a JSON string, with its source page and position."""
    records = explode_records(
        parse_responses(deduplicate_responses(open_tables(spark, folder).pages()))
    )
    return records.withColumn("record", to_json("record"))
