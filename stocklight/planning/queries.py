"""Planning queries over an extract folder or a warehouse. ``as_of=None`` means today."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklight.inputs import open_tables
from stocklight.models.mart import build_stock_balance_from_staging
from stocklight.planning import pegging, promising, replenishment, shortages, structures


def time_phased_atp(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compute each location's projected balance and available-to-promise quantity by date."""
    tables = open_tables(spark, folder)
    return promising.compute_time_phased_atp(
        tables["plant_stock"],
        tables["sales_order_items"],
        tables["sales_schedule_lines"],
        tables["purchase_order_items"],
        tables["purchase_schedule_lines"],
        as_of,
    )


def backorder_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each location's free stock to its open order lines and report backorder quantities."""
    tables = open_tables(spark, folder)
    return promising.allocate_stock(
        tables["plant_stock"],
        tables["sales_order_items"],
        tables["sales_schedule_lines"],
    )


def order_promise_dates(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compute the earliest promise date for each open order line and flag confirmed dates that cannot be met."""
    tables = open_tables(spark, folder)
    supply = promising.build_supply_curve(
        tables["plant_stock"],
        tables["purchase_order_items"],
        tables["purchase_schedule_lines"],
        as_of,
    )
    return promising.compute_promise_dates(
        tables["sales_order_items"], tables["sales_schedule_lines"], supply
    )


def supply_pegging(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Peg stock and purchase lines to open sales lines in FIFO order and report uncovered demand."""
    tables = open_tables(spark, folder)
    supply = pegging.build_supply_queue(
        tables["plant_stock"],
        tables["purchase_order_items"],
        tables["purchase_schedule_lines"],
        as_of,
    )
    return pegging.peg_supply(
        tables["sales_order_items"], tables["sales_schedule_lines"], supply
    )


def shortage_ranking(
    spark: SparkSession, folder: str, per_plant: int = shortages.SHORTAGES_PER_PLANT
) -> DataFrame:
    """Rank the largest shortages in each plant."""
    return shortages.rank_shortages(
        build_stock_balance_from_staging(open_tables(spark, folder)), per_plant
    )


def stock_transfer_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Propose transfers from plants with surplus stock to plants with a shortage of the same material."""
    return shortages.propose_transfers(
        build_stock_balance_from_staging(open_tables(spark, folder))
    )


def product_family_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate availability across products linked by replacement to identify possible substitutions."""
    tables = open_tables(spark, folder)
    return shortages.compute_family_availability(
        build_stock_balance_from_staging(tables),
        structures.find_product_families(tables["products"]),
    )


def product_succession(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each product's replacement chain back to the original product."""
    return structures.trace_product_succession(open_tables(spark, folder)["products"])


def sales_kit_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales item's root item, depth and rolled-up value in its kit hierarchy."""
    return structures.build_kit_structure(
        open_tables(spark, folder)["sales_order_items"]
    )


def days_of_supply(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compute days of supply per material and plant at the recent order rate, flagging slow-moving and dead stock."""
    tables = open_tables(spark, folder)
    orders = tables["sales_orders"]
    items = tables["sales_order_items"]
    return replenishment.days_of_supply(tables["plant_stock"], orders, items, as_of)


def reorder_points(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compute safety stock and reorder points per material and plant."""
    tables = open_tables(spark, folder)
    orders = tables["sales_orders"]
    items = tables["sales_order_items"]
    return replenishment.compute_reorder_points(
        orders, items, tables["purchase_order_items"], as_of
    )


def surplus_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Find open purchase lines that exceed open demand net of free stock and could be deferred."""
    tables = open_tables(spark, folder)
    return replenishment.find_surplus_purchases(
        tables["plant_stock"],
        tables["sales_order_items"],
        tables["sales_schedule_lines"],
        tables["purchase_order_items"],
        tables["purchase_schedule_lines"],
    )


def purchase_net_of_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each open purchase item's outstanding quantity net of receipts, which the mart does not deduct."""
    tables = open_tables(spark, folder)
    return replenishment.compute_purchases_net_of_receipts(
        tables["purchase_order_items"],
        tables["purchase_schedule_lines"],
        tables["inbound_delivery_items"],
    )
