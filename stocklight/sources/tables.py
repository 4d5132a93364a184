"""Storage-independent access to the staged tables that the models read."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stocklight.sources import entities
from stocklight.sources.hierarchy import (
    LINES_SCHEMA,
    build_level2_mapping,
    parse_hierarchy_lines,
)
from stocklight.sources.pages import PAGE_SCHEMA
from stocklight.storage import read_parquet_column_names

STAGED_ENTITIES = {
    "products": entities.PRODUCT,
    "product_descriptions": entities.PRODUCT_DESCRIPTION,
    "product_sales_delivery": entities.PRODUCT_SALES_DELIVERY,
    "plant_stock": entities.STOCK,
    "sales_orders": entities.SALES_ORDER,
    "sales_order_items": entities.SALES_ITEM,
    "sales_schedule_lines": entities.SALES_LINE,
    "purchase_order_items": entities.PURCHASE_ITEM,
    "purchase_schedule_lines": entities.PURCHASE_LINE,
    "inbound_delivery_items": entities.INBOUND_DELIVERY,
}


class MissingColumnError(LookupError):
    """A required input column is missing. Reading it as null would silently change available-to-promise results."""


def require_columns(table: str, required: Iterable[str], actual: Iterable[str]) -> None:
    if missing := sorted(set(required) - {name.lower() for name in actual}):
        raise MissingColumnError(f"{table} lacks the columns {missing}.")


class StagedTables(ABC):
    """Provides the product hierarchy and the tables in ``STAGED_ENTITIES``, e.g. ``tables["plant_stock"]``."""

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame: ...

    @abstractmethod
    def hierarchy_mapping(self) -> DataFrame:
        """Return the level-2 codes and names of the product hierarchy."""

    def by_name(self, names: Iterable[str] = STAGED_ENTITIES) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}


class ExtractFolder(StagedTables):
    """Reads staged tables, landed pages and hierarchy CSV lines from a folder with one ``<name>.parquet`` for each."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, STAGED_ENTITIES[name].schema)

    def hierarchy_mapping(self) -> DataFrame:
        return build_level2_mapping(self.hierarchy())

    def hierarchy(self) -> DataFrame:
        return parse_hierarchy_lines(self._read("hierarchy_csv_lines", LINES_SCHEMA))

    def pages(self) -> DataFrame:
        return self._read("odata_pages", PAGE_SCHEMA)

    def partner_pages(self) -> DataFrame:
        return self._read("partner_pages", PAGE_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(f"{self._path}/{name}.parquet")
        if files := df._jdf.inputFiles():
            require_columns(
                name,
                df.columns,
                read_parquet_column_names(self._spark, unquote(files[0])),
            )
        return df
