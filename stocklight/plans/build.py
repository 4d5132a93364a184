"""Build and write the models, either from staging tables or end to end from landed pages."""

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from stocklight.functions.quantities import TOTAL_TYPE, sum_or_zero
from stocklight.models import names
from stocklight.models.calendar import build_date_dimension
from stocklight.models.inventory import build_inventory_position
from stocklight.models.mart import (
    build_availability_mart,
    build_product_dimension_from_staging,
)
from stocklight.models.purchasing import is_built_for, aggregate_purchase_supply
from stocklight.models.sales import OPEN_QUANTITY, future_demand, aggregate_sales_demand
from stocklight.operators.joins import union_by_name
from stocklight.operators.profile import row_counts
from stocklight.session import run_concurrently
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.hierarchy import build_level2_mapping
from stocklight.sources.tables import StagedTables
from stocklight.staging import extracts as standard
from stocklight.staging.extracts import Extract
from stocklight.staging.load import StagingArea, load_staging

log = logging.getLogger(__name__)

# Maps each model to the measure that is summed for its control total.
CONTROL_MEASURES = {
    names.PRODUCT_MASTER: None,
    names.PRODUCTS: None,
    names.INVENTORY: "total_on_hand",
    names.SALES: OPEN_QUANTITY,
    names.PURCHASE_ORDERS: "purchase_order_qty_atp",
    names.MART: "atp_with_po",
}
ALL_MODELS = tuple(CONTROL_MEASURES)

# The upstream warehouse tables that each model reads.
_MODEL_DEPENDENCIES = {
    names.PRODUCT_MASTER: [standard.PRODUCTS.table],
    names.PRODUCTS: [
        standard.PRODUCTS.table,
        standard.DESCRIPTIONS.table,
        standard.SALES_DELIVERY.table,
    ],
    names.INVENTORY: [standard.PLANT_STOCK.table],
    names.SALES: [standard.SALES_ITEMS.table, standard.SALES_LINES.table],
    names.PURCHASE_ORDERS: [
        standard.PURCHASE_ITEMS.table,
        standard.PURCHASE_LINES.table,
    ],
    names.MART: [
        names.PRODUCTS,
        names.INVENTORY,
        names.SALES,
        names.PURCHASE_ORDERS,
        standard.SALES_ORDERS.table,
    ],
}


def build_models(
    tables: StagedTables,
    warehouse: Warehouse,
    as_of: date | None = None,
    models: Sequence[str] = ALL_MODELS,
    build_id: str | None = None,
) -> list[str]:
    """Build the given models (intermediate models concurrently, then the mart) and return the names of those written.

    If a model fails, its existing table is preserved and the mart is skipped. Rerunning with the same
    ``build_id`` builds only the remaining models.
    """
    if unknown := [name for name in models if name not in ALL_MODELS]:
        raise ValueError(f"Unknown models {unknown}; choose from {list(ALL_MODELS)}.")
    build_id = build_id or uuid.uuid4().hex
    builders: dict[str, Callable[[], DataFrame]] = {
        names.PRODUCT_MASTER: lambda: tables["products"],
        names.PRODUCTS: lambda: build_product_dimension_from_staging(tables),
        names.INVENTORY: lambda: build_inventory_position(tables["plant_stock"]),
        names.SALES: lambda: aggregate_sales_demand(
            tables["sales_order_items"], tables["sales_schedule_lines"]
        ),
        names.PURCHASE_ORDERS: lambda: aggregate_purchase_supply(
            tables["purchase_order_items"], tables["purchase_schedule_lines"], as_of
        ),
        names.MART: lambda: build_availability_mart(
            warehouse.read(names.INVENTORY),
            warehouse.read(names.SALES),
            future_demand(tables["sales_orders"], tables["sales_order_items"], as_of),
            warehouse.read(names.PURCHASE_ORDERS),
            warehouse.read(names.PRODUCTS),
        ),
    }

    def write_model(name: str) -> None:
        warehouse.replace(name, builders[name](), build_id)
        log.info("Build %s replaced %s.", build_id, name)

    pending = [
        name
        for name in ALL_MODELS
        if name in models and not warehouse.has_part(name, build_id)
    ]
    run_concurrently(
        warehouse.spark,
        {name: partial(write_model, name) for name in pending if name != names.MART},
    )
    if names.MART in pending:
        write_model(names.MART)
    return pending


def build_summary(
    warehouse: Warehouse, models: Sequence[str] = ALL_MODELS
) -> DataFrame:
    """Return the row count, column count and control total of each model table."""

    def summarize_model(name: str) -> DataFrame:
        df = warehouse.read(name)
        control_measure = CONTROL_MEASURES[name]
        return df.agg(
            lit(name).alias("model_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            (
                sum_or_zero(control_measure)
                if control_measure
                else lit(None).cast(TOTAL_TYPE)
            ).alias("control_total"),
        )

    return union_by_name(map(summarize_model, models))


def build_from_pages(
    pages: DataFrame,
    hierarchy: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Write the staging tables, hierarchy lookup and calendar, then build all models and return the mart table.

    ``hierarchy`` contains the rows of the hierarchy file. Reusing ``run_id`` resumes an interrupted run.
    """
    load_tasks = {
        "staging": lambda: load_staging(
            pages, warehouse, strict=strict, load_id=run_id
        ),
        "file": lambda: warehouse.replace(names.HIERARCHY_FILE, hierarchy),
        "lookup": lambda: warehouse.replace(
            names.HIERARCHY, build_level2_mapping(hierarchy)
        ),
        "calendar": lambda: warehouse.replace(
            names.CALENDAR, build_date_dimension(warehouse.spark)
        ),
    }
    run_concurrently(warehouse.spark, load_tasks)
    build_models(StagingArea(warehouse), warehouse, as_of, build_id=run_id)
    return warehouse.read(names.MART)


def refresh_warehouse(
    warehouse: Warehouse,
    extracts: Sequence[Extract],
    as_of: date | None = None,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Restage only ``extracts`` from an existing warehouse's landed pages and rebuild their downstream models.

    Purchase supply built for a date other than ``as_of`` is also rebuilt, so the mart never mixes as-of dates.
    Return a ``replaced`` flag and before/after row counts and control totals for each staging table and model.
    """
    stats_before = _compute_table_stats(warehouse).toDF(
        "table_name", "rows_before", "total_before"
    )
    written_tables = load_staging(
        warehouse.read(names.LANDED_PAGES), warehouse, extracts, strict, run_id
    )
    stale_tables = {extract.table for extract in extracts}
    if not is_built_for(warehouse.read(names.PURCHASE_ORDERS), as_of):
        stale_tables.add(names.PURCHASE_ORDERS)
    for model, dependencies in _MODEL_DEPENDENCIES.items():
        if stale_tables.intersection(dependencies):
            stale_tables.add(model)
    written_tables += build_models(
        StagingArea(warehouse),
        warehouse,
        as_of,
        list(stale_tables & set(ALL_MODELS)),
        run_id,
    )
    comparison = stats_before.join(
        _compute_table_stats(warehouse).toDF("table_name", "rows_after", "total_after"),
        "table_name",
    )
    is_replaced = col("table_name").isin(written_tables).alias("replaced")
    return comparison.select(
        "table_name",
        is_replaced,
        "rows_before",
        "rows_after",
        "total_before",
        "total_after",
    )


def _compute_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return current row counts and control totals. Later writes go to new files, so they do not affect the result."""
    staging_counts = row_counts(
        warehouse.read_all(extract.table for extract in standard.ALL_EXTRACTS),
        "model_name",
    )
    return union_by_name(
        [staging_counts, build_summary(warehouse).drop("column_count")]
    )
