"""Incremental refresh of the stored mart, limited to the materials in the change feed."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, rtrim

from stocklight.functions.codes import all_non_blank
from stocklight.models import LOCATION_KEY
from stocklight.models.mart import (
    OrderTotals,
    build_mart_from_staging,
    compute_order_totals,
)
from stocklight.models.names import MART
from stocklight.models.purchasing import is_built_for
from stocklight.operators.joins import lookup
from stocklight.operators.keyed import replace_groups
from stocklight.session import run_concurrently
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.entities import PRODUCT
from stocklight.sources.pages import DELTA, read_entity
from stocklight.sources.tables import StagedTables
from stocklight.staging.changes import (
    get_latest_stock_readings,
    replace_stock,
    upsert_products,
)
from stocklight.storage import materialize

# The material key column of each mart input that has one.
_MATERIAL_COLUMNS = {
    "products": "product",
    "product_descriptions": "product",
    "product_sales_delivery": "product",
    "plant_stock": "material",
    "sales_order_items": "material",
    "purchase_order_items": "material",
}
# Filtered lazily, because a run with precomputed order totals never reads these tables.
_ORDER_ITEMS = ("sales_order_items", "purchase_order_items")


class ChangedMaterials(StagedTables):
    """Staged tables with the changes in ``pages`` applied, filtered to the changed materials.

    Each mart row depends on a single material, so a mart built from these tables contains exactly the rows to replace.
    The filtered tables are materialized so that Spark has accurate size statistics when choosing join strategies.
    """

    def __init__(self, staged: StagedTables, pages: DataFrame):
        self._staged = staged
        feed_jobs = {
            "stock": lambda: materialize(get_latest_stock_readings(pages)),
            "products": lambda: materialize(read_entity(pages, DELTA, PRODUCT)),
        }
        self._readings, self._product_changes = run_concurrently(
            pages.sparkSession, feed_jobs
        ).values()
        changed_keys = self._readings.select(rtrim("material")).union(
            self._product_changes.select(rtrim("product"))
        )
        self._materials = materialize(changed_keys.toDF("_changed").dropna().distinct())
        filter_jobs = {
            name: partial(self._cut_down, name)
            for name in _MATERIAL_COLUMNS
            if name not in _ORDER_ITEMS
        }
        self._tables = run_concurrently(pages.sparkSession, filter_jobs)

    def __getitem__(self, name: str) -> DataFrame:
        if name in _ORDER_ITEMS and name not in self._tables:
            self._tables[name] = self._cut_down(name)
        return self._tables[name] if name in self._tables else self._staged[name]

    def hierarchy_mapping(self) -> DataFrame:
        return self._staged.hierarchy_mapping()

    def materials(self) -> DataFrame:
        """Return the distinct ``material`` keys in the change feed."""
        return self._materials.toDF("material")

    def marked(self, mart: DataFrame) -> DataFrame:
        """Add a ``refreshed`` flag that is true for rows whose material is in the change feed."""
        flags = self.materials().withColumn("refreshed", lit(True))
        return lookup(mart, flags, ["material"]).fillna({"refreshed": False})

    def _cut_down(self, name: str) -> DataFrame:
        df = self._of_changed(self._staged[name], _MATERIAL_COLUMNS[name])
        if name == "plant_stock":
            df = replace_stock(df, self._readings).drop("origin")
        elif name == "products":
            matched_products = lookup(
                df,
                self._product_changes.select("product").distinct(),
                ["product"],
                "left_semi",
            )
            df = replace_groups(
                df,
                upsert_products(matched_products, self._product_changes).drop("action"),
                ["product"],
            )
        return materialize(df)

    def _of_changed(self, df: DataFrame, material_column: str) -> DataFrame:
        keyed_df = df.withColumn("_changed", rtrim(material_column))
        return lookup(keyed_df, self._materials, ["_changed"], "left_semi").drop(
            "_changed"
        )


def refresh_mart(
    tables: StagedTables,
    pages: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
) -> DataFrame:
    """Replace the mart rows for materials changed in ``pages`` and return the mart with a ``refreshed`` flag.

    Only those rows are recomputed and written; locations may be added or removed. If the mart is missing or was built
    for a date other than ``as_of``, it is first fully rebuilt from ``tables``. The changes never affect orders, so the
    refresh then reuses the order totals from that build.
    """

    def build_if_needed() -> OrderTotals | None:
        if warehouse.parts(MART) and is_built_for(warehouse.read(MART), as_of):
            return None
        write_jobs = {
            name: partial(_materialize_bucketed_by_location, df)
            for name, df in compute_order_totals(tables, as_of)._asdict().items()
        }
        stored_totals = OrderTotals(**run_concurrently(warehouse.spark, write_jobs))
        warehouse.replace(MART, build_mart_from_staging(tables, as_of, stored_totals))
        return stored_totals

    setup_jobs = {
        "mart": build_if_needed,
        "changed": lambda: ChangedMaterials(tables, pages),
    }
    totals, changed = run_concurrently(warehouse.spark, setup_jobs).values()
    return changed.marked(
        warehouse.replace_keys(
            MART, changed.materials(), build_mart_from_staging(changed, as_of, totals)
        )
    )


def _materialize_bucketed_by_location(totals: DataFrame) -> DataFrame:
    """Write totals with a valid location key to a bucketed scratch table, so joins need not shuffle them again."""
    valid_totals = totals.filter(
        all_non_blank("storage_location") & isnotnull("material") & isnotnull("plant")
    )
    bucketed_totals = Warehouse(totals.sparkSession).read_or_create(
        "totals", valid_totals, bucket_by=LOCATION_KEY
    )
    # Restore the column metadata dropped by the catalog, as it holds the as-of date of the supply totals.
    return bucketed_totals.to(totals.schema.toNullable())
