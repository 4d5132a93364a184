"""Pipelines that read an extract folder or a warehouse and write to ``target``. ``as_of=None`` means today."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stocklight.catalog import run_queries
from stocklight.functions.quantities import sum_or_zero
from stocklight.inputs import open_tables
from stocklight.operators.joins import union_by_name
from stocklight.plans.build import (
    ALL_MODELS,
    build_from_pages,
    build_models,
    build_summary,
)
from stocklight.plans.refresh import refresh_mart
from stocklight.session import run_concurrently
from stocklight.sinks.warehouse import Warehouse
from stocklight.staging.live import land_pages

# Maps each post-build query to the measure that is summed for its control total.
DAILY_REVIEWS = {
    "shortage_ranking": "atp_with_po",
    "backorder_allocation": "backorder_qty",
    "purchase_net_of_receipts": "outstanding_qty",
    "order_backlog_by_organization": "overdue_qty",
    "audit_references": "orphan_rows",
    "audit_hierarchy_coverage": "material_count",
}
_REVIEW_COLUMNS = ("query_name", "row_count", "control_total")


def model_build(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    models: Sequence[str] = ALL_MODELS,
    build_id: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build and write the given models (all by default), and report their sizes and control totals."""
    warehouse = Warehouse(spark, target)
    build_models(open_tables(spark, folder), warehouse, as_of, models, build_id)
    return build_summary(warehouse, models)


def availability_from_pages(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    strict: bool = False,
    run_id: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from landed pages and the hierarchy file to staging tables, models and the mart."""
    tables = open_tables(spark, folder)
    return build_from_pages(
        tables.pages(),
        tables.hierarchy(),
        Warehouse(spark, target),
        as_of,
        strict,
        run_id,
    )


def availability_incremental_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally refresh the mart for materials whose stock or product data changed, building it first if needed."""
    tables = open_tables(spark, folder)
    return refresh_mart(tables, tables.pages(), Warehouse(spark, target), as_of)


def warehouse_query_run(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Land pages, build the warehouse, write the daily review results to RESULT_ tables and report their totals."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse(spark, target)
    build_from_pages(
        land_pages(tables.pages(), warehouse), tables.hierarchy(), warehouse, as_of
    )
    results = run_queries(spark, warehouse.root.path, DAILY_REVIEWS, as_of)
    write_tasks = {
        name: partial(warehouse.replace, f"RESULT_{name}", df)
        for name, df in results.items()
    }
    return union_by_name(
        result_table.agg(lit(name), count("*"), sum_or_zero(DAILY_REVIEWS[name])).toDF(
            *_REVIEW_COLUMNS
        )
        for name, result_table in run_concurrently(spark, write_tasks).items()
    )
