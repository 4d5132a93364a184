"""Load and merge queries over the landed pages of an extract folder or a warehouse.

Tables are written under ``target`` (a new scratch folder by default), and results are read back from there. Each
``stage_`` query returns the table's declared columns; the table itself also retains any additional source fields.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stocklight import clock
from stocklight.inputs import open_tables
from stocklight.operators.columns import drop_protocol_columns
from stocklight.operators.decoding import DURATION_SUFFIX, decode_dates_by_content
from stocklight.operators.joins import union_by_name
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.entities import (
    PRODUCT,
    PROFIT_CENTER,
    PROFIT_CENTER_TEXT,
    column_name,
)
from stocklight.sources.pages import DELTA, FULL, read_entity
from stocklight.staging import changes, extracts
from stocklight.staging.extracts import Extract
from stocklight.staging.load import load_staging, summarize_staging
from stocklight.storage import materialize

PRODUCT_HISTORY = "HIST_Product"

_PURCHASING_SCHEMA = (
    "table_name string, purchase_order string, purchase_order_item string, material string, plant string,"
    " storage_location string, is_completely_delivered boolean, goods_receipt_is_expected boolean,"
    " schedule_line string, schedule_line_delivery_date timestamp_ntz, schedule_line_order_quantity string,"
    " schedule_line_committed_quantity string"
)
_BILLING_HEADER_SCHEMA = (
    "billing_document string, sales_organization string, sold_to_party string, billing_document_date timestamp_ntz,"
    " creation_date timestamp_ntz, creation_time_seconds bigint, creation_date_time timestamp_ntz,"
    " last_change_date_time string, billing_document_is_cancelled boolean, transaction_currency string,"
    " fixed_value_date timestamp_ntz"
)
_BILLING_ITEM_SCHEMA = (
    "billing_document string, billing_document_item string, sales_document string, sales_document_item string,"
    " material string, plant string, billing_quantity string, net_amount string, profit_center string,"
    " creation_date timestamp_ntz, creation_time_seconds bigint, creation_date_time timestamp_ntz"
)


def staging_full_load(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] | None = None,
    strict: bool = False,
    load_id: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load all staging tables, or the named ones, and report their sizes. Reuse ``load_id`` to resume a load."""
    selected_extracts = extracts.get_extracts_by_name(tables)
    warehouse = Warehouse(spark, target)
    load_staging(
        open_tables(spark, folder).pages(),
        warehouse,
        selected_extracts,
        strict,
        load_id,
    )
    return summarize_staging(
        warehouse, [extract.table for extract in selected_extracts]
    )


def stage_product(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str] = tuple(PRODUCT.fields),
    target: str | None = None,
) -> DataFrame:
    """Stage the product master with only the listed fields and its key."""
    extract = extracts.PRODUCTS.selecting(fields)
    declared_columns = [
        column_name(field) for field in extract.fields if field in PRODUCT.fields
    ]
    return _stage_extract(spark, folder, extract, target).select(*declared_columns)


def stage_product_description(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the product descriptions in all languages."""
    return _stage_extract(spark, folder, extracts.DESCRIPTIONS, target)


def stage_product_sales_delivery(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage each product's settings per sales organization and channel."""
    return _stage_extract(spark, folder, extracts.SALES_DELIVERY, target)


def stage_sales_order(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the order headers of the company's sales organizations."""
    return _stage_extract(spark, folder, extracts.SALES_ORDERS, target)


def stage_sales_order_item(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the order items of all sales organizations."""
    return _stage_extract(spark, folder, extracts.SALES_ITEMS, target)


def stage_sales_schedule(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage all sales schedule lines."""
    return _stage_extract(spark, folder, extracts.SALES_LINES, target)


def stage_billing_header(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the billing headers of the company's sales organizations and return their main columns."""
    headers = _stage_extract(spark, folder, extracts.BILLING_HEADERS, target)
    return headers.drop(
        "exchange_rate_date", "fixed_value_date", "dunning_area", "county"
    )


def stage_billing_item(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage deduplicated billing items, keeping the first record per key."""
    return _stage_extract(spark, folder, extracts.BILLING_ITEMS, target)


def stage_stock(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the stock of all plants."""
    return _stage_extract(spark, folder, extracts.ALL_STOCK, target)


def stage_stock_by_plant(
    spark: SparkSession,
    folder: str,
    plants: Sequence[str] = extracts.PLANTS,
    target: str | None = None,
) -> DataFrame:
    """Stage the stock of the listed plants as input to the inventory model."""
    return _stage_extract(
        spark, folder, extracts.build_plant_stock_extract(plants), target
    )


def stage_inbound_delivery(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the inbound delivery items."""
    return _stage_extract(spark, folder, extracts.INBOUND_DELIVERIES, target)


def stage_purchase_item(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the purchase order items."""
    return _stage_extract(spark, folder, extracts.PURCHASE_ITEMS, target)


def stage_purchase_schedule(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the purchase schedule lines."""
    return _stage_extract(spark, folder, extracts.PURCHASE_LINES, target)


def purchasing_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage only the purchase items and their schedule lines, and return the union of both tables."""
    purchasing_extracts = [extracts.PURCHASE_ITEMS, extracts.PURCHASE_LINES]
    warehouse = Warehouse(spark, target)
    load_staging(open_tables(spark, folder).pages(), warehouse, purchasing_extracts)
    key_renames = {
        "purchasing_document": "purchase_order",
        "purchasing_document_item": "purchase_order_item",
    }
    combined_df = union_by_name(
        extract.entity.conform(warehouse.read(extract.table))
        .withColumnsRenamed(key_renames)
        .withColumn("table_name", lit(extract.table))
        for extract in purchasing_extracts
    )
    return combined_df.to(StructType.fromDDL(_PURCHASING_SCHEMA))


def product_incremental_extract(
    spark: SparkSession, folder: str, last_run: datetime | None = None
) -> DataFrame:
    """Return the product records that changed after the last run."""
    return changes.read_changed_products(
        open_tables(spark, folder).pages(), last_run or clock.last_run()
    )


def product_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert product changes into the product table and return each product with its merge action."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse(spark, target)
    existing_df = warehouse.read_or_create(extracts.PRODUCTS.table, tables["products"])
    merged_df = materialize(
        changes.upsert_products(
            existing_df, read_entity(tables.pages(), DELTA, PRODUCT)
        )
    )
    warehouse.replace(extracts.PRODUCTS.table, merged_df.drop("action"))
    return merged_df.select(
        "product",
        *changes.TRACKED_COLUMNS,
        "last_changed_by_user",
        changes.CHANGE_TIME,
        "action",
    )


def product_change_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's type, group and deletion flag."""
    tables = open_tables(spark, folder)
    history = changes.build_product_history(
        tables["products"], read_entity(tables.pages(), DELTA, PRODUCT)
    )
    return Warehouse(spark, target).replace(PRODUCT_HISTORY, history)


def stock_keyed_replace(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replace the existing stock rows for each re-extracted (material, plant) key."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse(spark, target)
    existing_df = warehouse.read_or_create(
        extracts.PLANT_STOCK.table, tables["plant_stock"]
    )
    merged_df = changes.replace_stock(
        existing_df, changes.get_latest_stock_readings(tables.pages())
    )
    warehouse.replace(extracts.PLANT_STOCK.table, merged_df.drop("origin"))
    return merged_df


def _stage_extract(
    spark: SparkSession, folder: str, extract: Extract, target: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    load_staging(open_tables(spark, folder).pages(), warehouse, [extract])
    return extract.entity.conform(warehouse.read(extract.table))


def _write_detail_tables(
    dfs: dict[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write each DataFrame to its ``DTL_<name>`` table. DataFrames with no columns are returned unwritten."""
    return {
        name: warehouse.replace(f"DTL_{name}", df) if df.columns else df
        for name, df in dfs.items()
    }


def _conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select exactly the columns in ``schema_ddl``, adding missing ones as null and casting to the declared types."""
    schema = StructType.fromDDL(schema_ddl)
    padded_df = df.withColumns(
        {field.name: lit(None) for field in schema if field.name not in df.columns}
    )
    return padded_df.select(
        *[
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )
