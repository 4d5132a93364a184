"""Apply the change feed to staged products and stock."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    rtrim,
    struct,
    when,
)

from stocklight.operators.columns import append_key_columns
from stocklight.operators.joins import lookup, union_by_name
from stocklight.operators.keyed import last_per_key, replace_groups
from stocklight.operators.running import running_max, running_min
from stocklight.sources.entities import PRODUCT, STOCK, column_name
from stocklight.sources.pages import DELTA, read_entity
from stocklight.sources.scopes import ChangedAfter
from stocklight.storage import materialize

CHANGE_TIME = "last_change_date_time"
TRACKED_COLUMNS = ["product_type", "product_group", "is_marked_for_deletion"]
# Staged rows have a null page_id and nulls sort first, so change records take precedence when timestamps tie.
VERSION_ORDER = [CHANGE_TIME, "page_id", "position"]

_MATERIAL_PLANT_KEYS = {"_material": "material", "_plant": "plant"}


def read_changed_products(
    pages: DataFrame, last_run: datetime, fields: Sequence[str] = tuple(PRODUCT.fields)
) -> DataFrame:
    """Read all product records in the change feed that are strictly after ``last_run``, without merging them."""
    scope = ChangedAfter("LastChangeDateTime", last_run)
    output_fields = append_key_columns(fields, PRODUCT.key)
    records = read_entity(
        pages, DELTA, PRODUCT, append_key_columns(output_fields, [scope.field])
    )
    return records.filter(scope.holds(col(CHANGE_TIME))).select(
        *map(column_name, output_fields)
    )


def upsert_products(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each product with its upsert ``action``: inserted, updated or kept.

    Timestamp ties between staged versions are broken by column values, so the result never depends on row order.
    """
    tiebreakers = dict.fromkeys(
        [*TRACKED_COLUMNS, "last_changed_by_user", *PRODUCT.columns]
    )
    is_change = isnotnull("page_id")
    latest = max_by(
        struct(*PRODUCT.columns, is_change.alias("is_change")),
        struct(*VERSION_ORDER, *tiebreakers),
    )
    products = _union_versions(staged, changes).groupBy("product")
    merged = products.agg(
        latest.alias("newest"), bool_and(is_change).alias("is_new")
    ).select("newest.*", "is_new")
    action = (
        when(col("is_new"), "inserted")
        .when(col("is_change"), "updated")
        .otherwise("kept")
    )
    return merged.select(*PRODUCT.columns, action.alias("action"))


def build_product_history(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the tracked product columns. Late-arriving versions are ordered by change time."""
    timestamped = (
        _union_versions(staged, changes)
        .select("product", *VERSION_ORDER, *TRACKED_COLUMNS)
        .dropna(subset=CHANGE_TIME)
    )
    versions = last_per_key(
        timestamped, ["product", CHANGE_TIME], ["page_id", "position", *TRACKED_COLUMNS]
    ).select(
        "product",
        col(CHANGE_TIME).alias("valid_from"),
        struct(CHANGE_TIME, struct(*TRACKED_COLUMNS).alias("state")).alias("version"),
    )
    # The running max of earlier versions gives the previous version, and the running min of later starts gives valid_to.
    # Unlike lag and lead, these aggregates handle skew by splitting products that have very many versions.
    with_previous = running_max(
        versions, ["product"], ["valid_from"], "version", "previous", inclusive=False
    )
    starts = with_previous.filter("NOT version.state <=> previous.state").select(
        "product", "valid_from", "version.state.*"
    )
    periods = running_min(
        starts,
        ["product"],
        [desc("valid_from")],
        "valid_from",
        "valid_to",
        inclusive=False,
    )
    is_current = isnull("valid_to").alias("is_current")
    return periods.select(
        "product", "valid_from", "valid_to", *TRACKED_COLUMNS, is_current
    )


def get_latest_stock_readings(pages: DataFrame) -> DataFrame:
    """Return the stock rows from the latest scan of each material and plant in the change feed."""
    readings = materialize(
        _with_material_plant_keys(
            read_entity(pages, DELTA, STOCK).select(*STOCK.columns, "scan_id")
        )
    )
    latest_scans = readings.groupBy(*_MATERIAL_PLANT_KEYS).agg(
        F.max("scan_id").alias("scan_id")
    )
    return lookup(
        readings, latest_scans, [*_MATERIAL_PLANT_KEYS, "scan_id"], "left_semi"
    ).select(*STOCK.columns)


def replace_stock(staged: DataFrame, readings: DataFrame) -> DataFrame:
    """Replace all stock rows for each material and plant in ``readings``, tagging every row with its ``origin``."""
    existing = _with_material_plant_keys(
        staged.select(*STOCK.columns, lit("staged").alias("origin"))
    )
    updates = _with_material_plant_keys(readings.withColumn("origin", lit("delta")))
    return replace_groups(existing, updates, list(_MATERIAL_PLANT_KEYS)).drop(
        *_MATERIAL_PLANT_KEYS
    )


def _union_versions(staged: DataFrame, changes: DataFrame) -> DataFrame:
    return union_by_name([staged.select(*PRODUCT.columns), changes]).filter(
        isnotnull("product")
    )


def _with_material_plant_keys(stock: DataFrame) -> DataFrame:
    return stock.withColumns(
        {key: rtrim(name) for key, name in _MATERIAL_PLANT_KEYS.items()}
    )
