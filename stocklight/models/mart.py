"""The availability mart: available-to-promise (ATP) quantities for each material and storage location."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocklight.functions.quantities import TOTAL_TYPE, zero_if_null
from stocklight.models import LOCATION_KEY
from stocklight.models.inventory import build_inventory_position
from stocklight.models.products import build_product_dimension
from stocklight.models.purchasing import aggregate_purchase_supply
from stocklight.models.sales import (
    aggregate_sales_and_future_demand,
    aggregate_sales_demand,
)
from stocklight.sources.tables import StagedTables

# Maps upstream measure names to mart column names.
_MART_COLUMN_RENAMES = {
    "valuate_free_stock": "unrestricted_stock",
    "inventory_stock_type_04": "in_transfer_stock",
    "inbound_shipping_qty": "ib_shipping_notification",
    "schedule_line_order_quantity": "sales_order_qty",
    "confd_order_qty_by_matl_avail_check": "confirmed_sales_order_qty",
    "delivered_qty_in_order_qty_unit": "delivered_sales_order_qty",
    "open_confd_deliv_qty_in_ord_qty_unit": "open_confirmed_sales_order_qty",
    "purchase_order_qty_ordered": "purchase_order_ordered_qty",
    "purchase_order_qty_committed": "purchase_order_committed_qty",
    "purchase_order_qty_atp": "purchase_order_qty",
}
_STOCK_COLUMNS = (
    "total_on_hand",
    "unrestricted_stock",
    "blocked_stock",
    "in_transfer_stock",
    "stock_in_quality_inspection",
    "ib_shipping_notification",
)
_SALES_COLUMNS = (
    "requested_quantity",
    "sales_order_qty",
    "confirmed_sales_order_qty",
    "delivered_sales_order_qty",
    "open_confirmed_sales_order_qty",
    "sales_order_item_count",
)
_PURCHASE_COLUMNS = (
    "purchase_order_ordered_qty",
    "purchase_order_committed_qty",
    "purchase_order_qty",
    "future_purchase_order_qty",
)


class OrderTotals(NamedTuple):
    """Sales and purchase orders aggregated by location key. Neither depends on stock or product data."""

    demand: DataFrame
    supply: DataFrame


def compute_stock_balance(
    inventory: DataFrame, sales: DataFrame, supply: DataFrame
) -> DataFrame:
    """Join demand and supply to each inventory row and compute the available-to-promise quantities.

    ``cum_atp`` is unrestricted stock minus open confirmed demand, and ``atp_with_po`` adds the expected purchases;
    both can be negative. Missing sales measures stay null, while missing purchase measures default to zero. Demand and
    supply with no matching inventory row are dropped. All three inputs are unique per location key (plus base unit for
    inventory).
    """
    cum_atp = zero_if_null("unrestricted_stock") - zero_if_null(
        "open_confirmed_sales_order_qty"
    )
    return (
        inventory.join(sales, LOCATION_KEY, "left")
        .join(supply, LOCATION_KEY, "left")
        .withColumnsRenamed(_MART_COLUMN_RENAMES)
        .withColumns(
            {name: zero_if_null(name).cast(TOTAL_TYPE) for name in _PURCHASE_COLUMNS}
            | {"cum_atp": cum_atp.cast(TOTAL_TYPE)}
        )
        .withColumn(
            "atp_with_po", (col("cum_atp") + col("purchase_order_qty")).cast(TOTAL_TYPE)
        )
    )


def build_availability_mart(
    inventory: DataFrame,
    sales: DataFrame,
    future_demand: DataFrame,
    supply: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Enrich the stock balance with future demand and product attributes. Materials with several product rows fan out."""
    return _assemble_mart(
        inventory.join(future_demand, LOCATION_KEY, "left"), sales, supply, products
    )


def build_stock_balance_from_staging(tables: StagedTables) -> DataFrame:
    """Build the stock balance from the staged tables: the mart's quantities, one row per location key and base unit."""
    return compute_stock_balance(
        build_inventory_position(tables["plant_stock"]),
        aggregate_sales_demand(
            tables["sales_order_items"], tables["sales_schedule_lines"]
        ),
        aggregate_purchase_supply(
            tables["purchase_order_items"], tables["purchase_schedule_lines"]
        ),
    ).drop("future_purchase_order_qty")


def build_product_dimension_from_staging(tables: StagedTables) -> DataFrame:
    """Build the product dimension from the staged tables."""
    return build_product_dimension(
        tables["products"],
        tables["product_descriptions"],
        tables["product_sales_delivery"],
        tables.hierarchy_mapping(),
    )


def compute_order_totals(
    tables: StagedTables, as_of: date | None = None
) -> OrderTotals:
    """Aggregate the mart's demand and supply by location key from the staged tables."""
    items = tables["sales_order_items"]
    schedule_lines = tables["sales_schedule_lines"]
    demand = aggregate_sales_and_future_demand(
        tables["sales_orders"], items, schedule_lines, as_of
    )
    supply = aggregate_purchase_supply(
        tables["purchase_order_items"], tables["purchase_schedule_lines"], as_of
    )
    return OrderTotals(demand, supply)


def build_mart_from_staging(
    tables: StagedTables, as_of: date | None = None, totals: OrderTotals | None = None
) -> DataFrame:
    """Build the mart from the staged tables in a single query plan, without materializing intermediate models.

    Pass precomputed ``totals`` for the same ``as_of`` date to skip reading sales and purchase orders.
    """
    inventory = build_inventory_position(tables["plant_stock"])
    demand, supply = totals or compute_order_totals(tables, as_of)
    return _assemble_mart(
        inventory, demand, supply, build_product_dimension_from_staging(tables)
    )


def _assemble_mart(
    inventory: DataFrame, demand: DataFrame, supply: DataFrame, products: DataFrame
) -> DataFrame:
    balance = compute_stock_balance(inventory, demand, supply).select(
        *LOCATION_KEY,
        "material_base_unit",
        *_STOCK_COLUMNS,
        *_SALES_COLUMNS,
        zero_if_null("future_requested_qty")
        .cast(TOTAL_TYPE)
        .alias("future_requested_qty"),
        *_PURCHASE_COLUMNS,
        "cum_atp",
        "atp_with_po",
        col("atp_with_po").alias("estimated_atp"),
    )
    mart = balance.join(products, "material", "left")
    return mart.withMetadata(
        "future_purchase_order_qty", supply.schema["future_purchase_order_qty"].metadata
    )
