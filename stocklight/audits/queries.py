"""Audit queries over an extract folder or a warehouse. Audits that persist tables write them under ``target``."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocklight.audits import integrity, products, stock
from stocklight.audits.pages import profile_date_columns, profile_fields
from stocklight.inputs import open_tables
from stocklight.models.inventory import build_inventory_position
from stocklight.models.mart import build_product_dimension_from_staging
from stocklight.models.purchasing import aggregate_purchase_supply
from stocklight.models.sales import aggregate_sales_demand
from stocklight.session import run_concurrently
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources import pages
from stocklight.sources.tables import STAGED_ENTITIES
from stocklight.staging import extracts
from stocklight.staging.changes import get_latest_stock_readings
from stocklight.staging.scans import compute_scan_completeness
from stocklight.storage import materialize

QUARANTINED_RESPONSES = "AUDIT_FailedResponses"
VALID_ITEMS = "VALID_SalesOrderItem"
QUARANTINED_ITEMS = "AUDIT_FaultySalesOrderItem"


def page_envelope_check(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Classify each landed response as data, end of data or a failure type, and quarantine failures in full."""
    parsed = pages.parse_responses(
        open_tables(spark, folder).pages(), pages.EMPTY_STRUCT_TYPE
    )
    responses = materialize(pages.drop_successful_bodies(parsed).drop("records"))
    failures = pages.failed_responses(responses).filter(
        col("verdict") != pages.TREATED_AS_END
    )
    Warehouse(spark, target).replace(QUARANTINED_RESPONSES, failures)
    return responses.select("page_id", "entity", "verdict", "record_count")


def scan_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each paginated scan is complete and, if not, which page to resume from."""
    return compute_scan_completeness(
        pages.parse_responses(
            open_tables(spark, folder).pages(), pages.EMPTY_STRUCT_TYPE
        )
    )


def flatten_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each flattened field is present in each entity set to detect schema drift."""
    with pages.ParsedPages(open_tables(spark, folder).pages()) as parsed:
        return materialize(profile_fields(parsed.records()))


def detect_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the full feed's date columns from their values and count the values parsing would lose."""
    full_feed = open_tables(spark, folder).pages().filter(col("feed") == pages.FULL)
    return profile_date_columns(
        pages.explode_records(
            pages.parse_responses(pages.deduplicate_responses(full_feed))
        )
    )


def audit_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row and distinct key counts per staging table; duplicate keys would cause fan-out in the models."""
    keys = {name: entity.key_columns for name, entity in STAGED_ENTITIES.items()}
    return integrity.check_key_uniqueness(open_tables(spark, folder).by_name(), keys)


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows, which the models drop or leave unmatched."""
    return integrity.check_referential_integrity(open_tables(spark, folder).by_name())


def audit_hierarchy_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List the level-2 hierarchy codes in use and their names to identify codes missing from the mapping file."""
    return products.check_hierarchy_coverage(
        build_product_dimension_from_staging(open_tables(spark, folder))
    )


def audit_hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with conflicting hierarchy codes across sales organizations."""
    return products.find_hierarchy_conflicts(
        open_tables(spark, folder)["product_sales_delivery"]
    )


def audit_mart_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find materials whose mart rows fan out due to duplicate product data, with the cause and overstated stock."""
    tables = open_tables(spark, folder)
    return products.find_mart_fanout(
        tables["products"],
        tables["product_descriptions"],
        tables["product_sales_delivery"],
        tables.hierarchy_mapping(),
        build_inventory_position(tables["plant_stock"]),
    )


def inbound_reallocation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each pool of unlocated inbound stock is credited once, credited multiple times or lost."""
    return stock.audit_inbound_reallocation(open_tables(spark, folder)["plant_stock"])


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the source's stock total with the mart's on-hand total."""
    return stock.reconcile_stock_totals(open_tables(spark, folder)["plant_stock"])


def unstocked_demand_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Find open demand and supply excluded from the mart because their location has no stock row."""
    tables = open_tables(spark, folder)
    return stock.find_unstocked_demand_supply(
        tables["plant_stock"],
        aggregate_sales_demand(
            tables["sales_order_items"], tables["sales_schedule_lines"]
        ),
        aggregate_purchase_supply(
            tables["purchase_order_items"], tables["purchase_schedule_lines"]
        ),
    )


def audit_unit_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find mart rows whose availability deducts demand ordered in a different unit of measure than the stock."""
    tables = open_tables(spark, folder)
    items = tables["sales_order_items"]
    schedule_lines = tables["sales_schedule_lines"]
    return stock.find_unit_mismatches(
        build_inventory_position(tables["plant_stock"]), items, schedule_lines
    )


def stock_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows added, removed or changed between the staged stock and the latest stock readings."""
    tables = open_tables(spark, folder)
    return stock.diff_stock_snapshot(
        tables["plant_stock"], get_latest_stock_readings(tables.pages())
    )


def inbound_stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile inbound stock with announced deliveries that are not yet fully received."""
    tables = open_tables(spark, folder)
    return stock.find_inbound_mismatches(
        tables["plant_stock"], tables["inbound_delivery_items"]
    )
