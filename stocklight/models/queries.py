"""Queries that run the models against an extract folder or a warehouse.

A query that persists its result overwrites the table under ``target`` (a new scratch folder by default) and returns
the stored rows. ``as_of=None`` means today.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklight.inputs import open_tables
from stocklight.models import (
    billing,
    calendar,
    inventory,
    mart,
    names,
    products,
    purchasing,
    sales,
)
from stocklight.session import run_concurrently
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.entities import (
    BILLING_HEADER,
    BILLING_ITEM,
    CUSTOMER,
    PRODUCT,
    PROFIT_CENTER_TEXT,
)
from stocklight.sources.pages import FULL, read_entity
from stocklight.staging.extracts import BILLING_HEADERS, BILLING_ITEMS


def availability(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the available-to-promise (ATP) quantities by material, plant and storage location."""
    return Warehouse(spark, target).replace(
        names.MART, mart.build_mart_from_staging(open_tables(spark, folder), as_of)
    )


def inventory_position(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write stock by type and storage location, allocating inbound stock without a location to a target location."""
    stock = open_tables(spark, folder)["plant_stock"]
    return Warehouse(spark, target).replace(
        names.INVENTORY, inventory.build_inventory_position(stock)
    )


def sales_demand(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the requested, ordered, confirmed, delivered and open quantities of unrejected sales items by location."""
    tables = open_tables(spark, folder)
    demand = sales.aggregate_sales_demand(
        tables["sales_order_items"], tables["sales_schedule_lines"]
    )
    return Warehouse(spark, target).replace(names.SALES, demand)


def future_demand(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the open sales order quantity requested for delivery on or after ``as_of``, by location."""
    tables = open_tables(spark, folder)
    return sales.future_demand(
        tables["sales_orders"], tables["sales_order_items"], as_of
    )


def purchase_supply(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the ordered, committed and expected quantities of open purchase items by location."""
    tables = open_tables(spark, folder)
    supply = purchasing.aggregate_purchase_supply(
        tables["purchase_order_items"], tables["purchase_schedule_lines"], as_of
    )
    return Warehouse(spark, target).replace(names.PURCHASE_ORDERS, supply)


def product_dimension(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension with English description, group, type, hierarchy code and level-2 name."""
    return Warehouse(spark, target).replace(
        names.PRODUCTS,
        mart.build_product_dimension_from_staging(open_tables(spark, folder)),
    )


def product_master(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the staged product table to the warehouse unchanged."""
    return Warehouse(spark, target).replace(
        names.PRODUCT_MASTER, open_tables(spark, folder)["products"]
    )


def hierarchy_mapping(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the level-2 codes and names from the product hierarchy file."""
    return Warehouse(spark, target).replace(
        names.HIERARCHY, open_tables(spark, folder).hierarchy_mapping()
    )


def hierarchy_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three-level product hierarchy tree with the material count of each node's subtree."""
    tables = open_tables(spark, folder)
    return products.build_hierarchy_tree(
        tables.hierarchy(), tables["products"], tables["product_sales_delivery"]
    )


def billing_mart(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write billing items from the landed full feed with header, fiscal year, customer, group and profit center."""
    tables = open_tables(spark, folder)
    pages = tables.pages()
    readers = {
        "items": lambda: BILLING_ITEMS.read(pages, list(BILLING_ITEM.fields)),
        "headers": lambda: BILLING_HEADERS.read(pages, list(BILLING_HEADER.fields)),
        "customers": lambda: read_entity(
            tables.partner_pages(), FULL, CUSTOMER, ["Customer", "CustomerName"]
        ),
        "products": lambda: read_entity(
            pages, FULL, PRODUCT, ["Product", "ProductGroup"]
        ),
        "center_texts": lambda: read_entity(pages, FULL, PROFIT_CENTER_TEXT),
    }
    return Warehouse(spark, target).replace(
        names.BILLING_MART,
        billing.build_billing_mart(**run_concurrently(spark, readers)),
    )


def date_dimension(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the fiscal calendar, then return it joined with the number of sales orders created on each date."""
    dates = Warehouse(spark, target).replace(
        names.CALENDAR, calendar.build_date_dimension(spark)
    )
    orders = open_tables(spark, folder)["sales_orders"]
    return calendar.with_daily_counts(dates, orders, "creation_date", "order_count")


def stock_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock underlying the inventory position, before stock without a location is allocated or dropped."""
    return inventory.pivot_stock_by_type(open_tables(spark, folder)["plant_stock"])


def sales_item_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return item-level sales demand with scheduled, confirmed and delivered quantities."""
    tables = open_tables(spark, folder)
    return sales.compute_item_progress(
        tables["sales_order_items"], tables["sales_schedule_lines"]
    )


def future_order_items(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return item-level future demand with each order's requested date and delivery status."""
    tables = open_tables(spark, folder)
    return sales.get_future_items(
        tables["sales_orders"], tables["sales_order_items"], as_of
    )


def purchase_supply_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase supply at schedule line level with location, due date and expected quantity."""
    tables = open_tables(spark, folder)
    return purchasing.get_purchase_lines_with_location(
        tables["purchase_order_items"], tables["purchase_schedule_lines"]
    )


def chosen_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hierarchy code that the models use for each product with sales settings."""
    return products.chosen_hierarchy(
        open_tables(spark, folder)["product_sales_delivery"]
    )
