"""Report queries over an extract folder or a warehouse. ``as_of=None`` means today."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklight.clock import months_ago
from stocklight.functions.fiscal import FISCAL_START_MONTH
from stocklight.inputs import open_tables
from stocklight.models.mart import build_stock_balance_from_staging
from stocklight.reports import availability, purchasing, sales, sketches, stock
from stocklight.sinks.warehouse import Warehouse
from stocklight.staging.extracts import BILLING_HEADERS, BILLING_ITEMS

CUSTOMER_SKETCHES = "SKETCH_Customers"


def availability_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return availability totals by plant and level-2 product group, with subtotals and a grand total per unit."""
    tables = open_tables(spark, folder)
    return availability.build_availability_rollup(
        build_stock_balance_from_staging(tables),
        tables["products"],
        tables["product_sales_delivery"],
    )


def order_fill_rate(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return ordered, confirmed and delivered quantities and the fill rate, by plant and fiscal month."""
    tables = open_tables(spark, folder)
    return sales.fill_rate(
        tables["sales_order_items"], tables["sales_schedule_lines"], as_of
    )


def order_backlog_by_organization(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the open and overdue order backlog by sales organization and plant."""
    tables = open_tables(spark, folder)
    items = tables["sales_order_items"]
    lines = tables["sales_schedule_lines"]
    return sales.compute_order_backlog(tables["sales_orders"], items, lines, as_of)


def billing_revenue_by_fiscal_period(spark: SparkSession, folder: str) -> DataFrame:
    """Sum billed revenue in the landed full feed by organization and fiscal month, with YTD and prior-year amounts."""
    pages = open_tables(spark, folder).pages()
    header_fields = [
        "BillingDocumentDate",
        "BillingDocumentIsCancelled",
        "TransactionCurrency",
    ]
    headers = replace(BILLING_HEADERS, first_record_per_key=True).read(
        pages, header_fields
    )
    return sales.aggregate_revenue_by_fiscal_period(
        headers, BILLING_ITEMS.read(pages, ["NetAmount"])
    )


def abc_xyz_classes(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Classify materials by order value share and demand variability. Defaults to the previous fiscal year."""
    tables = open_tables(spark, folder)
    year = year or months_ago(FISCAL_START_MONTH - 1).year - 1
    return sales.classify_abc_xyz(
        tables["sales_orders"], tables["sales_order_items"], year
    )


def overdue_purchase_aging(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return aging by plant and supplier for the open purchase lines that the mart counts as supply."""
    tables = open_tables(spark, folder)
    return purchasing.compute_purchase_aging(
        tables["purchase_order_items"], tables["purchase_schedule_lines"], as_of
    )


def stock_aging_valuation(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the age and value of on-hand stock, allocated to receipts on a FIFO basis."""
    tables = open_tables(spark, folder)
    deliveries = tables["inbound_delivery_items"]
    return stock.compute_stock_aging(
        tables["plant_stock"], deliveries, tables["purchase_order_items"], as_of
    )


def supplier_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery delay statistics per supplier and fiscal year."""
    tables = open_tables(spark, folder)
    return purchasing.compute_supplier_punctuality(
        tables["purchase_order_items"],
        tables["purchase_schedule_lines"],
        tables["inbound_delivery_items"],
    )


def approx_active_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct ordering customers per plant and period from monthly sketches written under ``target``."""
    tables = open_tables(spark, folder)
    monthly_sketches = sketches.build_customer_sketches(
        tables["sales_orders"], tables["sales_order_items"]
    )
    return sketches.estimate_active_customers(
        Warehouse(spark, target).replace(CUSTOMER_SKETCHES, monthly_sketches)
    )


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lead time from order entry to confirmed delivery, per plant."""
    tables = open_tables(spark, folder)
    items = tables["sales_order_items"]
    lines = tables["sales_schedule_lines"]
    return sketches.estimate_lead_time_quantiles(tables["sales_orders"], items, lines)


def approx_heavy_materials(
    spark: SparkSession, folder: str, per_plant: int = sketches.TOP_MATERIALS
) -> DataFrame:
    """Return the most frequently ordered materials per plant, with a bounded count error."""
    return sketches.find_top_materials(
        open_tables(spark, folder)["sales_order_items"], per_plant
    )
