"""Ingest full extracts and product changes from the live service into the landing table."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stocklight.models.names import LANDED_PAGES
from stocklight.operators.columns import append_key_columns
from stocklight.session import run_concurrently
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources import entities
from stocklight.sources.keyset import (
    Key,
    even_borders,
    ranges_between,
    ranges_per_value,
)
from stocklight.sources.pages import DELTA
from stocklight.sources.scopes import ChangedAfter, OneOf
from stocklight.sources.service import Scan, Transport, probe_key_boundaries, pull_pages
from stocklight.staging.extracts import ALL_EXTRACTS, Extract

PAGE_SIZE_PER_PLANT = 2_000

# Response bodies range from bytes to megabytes, so row groups are capped by size. Readers decode thousands of rows at
# once unless row groups are smaller, but they also fetch each group's indexes, which outweigh the data in tiny groups.
_PARQUET_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 * 1024 * 1024,
    # Check the size after every row, since a small response does not predict the size of the next one.
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    # The cap counts compressed bytes. Snappy without a dictionary compresses text at most 22x, bounding decoded size.
    "compression": "snappy",
    "parquet.enable.dictionary#body": "false",
}


def plan_scans(
    extracts: Sequence[Extract], boundaries: Mapping[str, Sequence[Key]]
) -> list[Scan]:
    """Plan scans that fetch every record required by ``extracts`` exactly once.

    Each entity set is split at its key ``boundaries`` and at any values listed in its scope. If extracts of the same
    entity set differ in scope or fields, a superset is fetched and the staging load filters it for each extract.
    """
    scans = []
    for entity in {
        extract.entity.name: extract.entity for extract in extracts
    }.values():
        entity_extracts = [
            extract for extract in extracts if extract.entity.name == entity.name
        ]
        scopes = {e.scope for e in entity_extracts}
        field_lists = [e.fields for e in entity_extracts]
        scope = scopes.pop() if len(scopes) == 1 else None
        fields = (
            append_key_columns(sum(field_lists, ()), entity.key)
            if all(field_lists)
            else ()
        )
        split_keys = boundaries.get(entity.name, ())
        if isinstance(scope, OneOf):
            key_ranges = ranges_per_value(scope.field, scope.values, split_keys)
            scans += [
                Scan(entity, key_range, None, fields, PAGE_SIZE_PER_PLANT)
                for key_range in key_ranges
            ]
        else:
            scans += [
                Scan(entity, key_range, scope, fields)
                for key_range in ranges_between(split_keys)
            ]
    return scans


def plan_key_boundaries(
    transport: Transport,
    warehouse: Warehouse,
    extracts: Sequence[Extract],
    num_ranges: int,
) -> dict[str, list[Key]]:
    """Return key boundaries that split each entity set into about ``num_ranges`` equally sized ranges.

    Boundaries come from the previous load when available, since count and skip requests are expensive for the service.
    """

    def compute_boundaries(extract: Extract) -> list[Key]:
        if warehouse.parts(extract.table):
            previous_df = extract.entity.conform(warehouse.read(extract.table))
            return even_borders(previous_df, extract.entity.key_columns, num_ranges)
        return probe_key_boundaries(transport, extract.entity, num_ranges)

    return run_concurrently(
        warehouse.spark,
        {e.entity.name: partial(compute_boundaries, e) for e in extracts},
    )


def land_full_extract(
    transport: Transport,
    warehouse: Warehouse,
    extracts: Sequence[Extract] = ALL_EXTRACTS,
    boundaries: Mapping[str, Sequence[Key]] | None = None,
) -> DataFrame:
    """Overwrite the landed pages (full and delta) of the entity sets in ``extracts`` and return all landed pages.

    Pages of other entity sets are retained. If any request fails permanently, the table is unchanged. ``boundaries``
    maps each entity set name to the keys at which it is split across tasks.
    """
    spark = warehouse.spark
    entity_names = sorted({extract.entity.name for extract in extracts})
    # Also cover existing tables that share an entity set; landing only part of it would drop rows on their next load.
    other_extracts = [
        other
        for other in ALL_EXTRACTS
        if all(other.table != extract.table for extract in extracts)
    ]
    overlapping_extracts = [
        e
        for e in other_extracts
        if e.entity.name in entity_names and warehouse.parts(e.table)
    ]
    scans = plan_scans([*overlapping_extracts, *extracts], boundaries or {})
    max_retained_scan_id = None
    if warehouse.parts(LANDED_PAGES):
        retained_pages = warehouse.read(LANDED_PAGES).filter(
            ~col("entity").isin(entity_names)
        )
        max_retained_scan_id = retained_pages.agg(F.max("scan_id")).first()[0]
    pages = pull_pages(
        spark, transport, scans, first_scan_id=(max_retained_scan_id or 0) + 1
    )
    if max_retained_scan_id is None:
        return warehouse.replace(LANDED_PAGES, pages, **_PARQUET_ROW_GROUP_OPTIONS)
    return land_pages(pages, warehouse, entity_names)


def land_pages(
    pages: DataFrame, warehouse: Warehouse, entity_names: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the landing table, or only the named entity sets, with ``pages`` and return all landed pages.

    New page and scan IDs must not collide with those of the retained pages.
    """
    if entity_names is not None:
        pages = pages.filter(col("entity").isin(list(entity_names)))
    if entity_names is None or not warehouse.parts(LANDED_PAGES):
        return warehouse.replace(LANDED_PAGES, pages, **_PARQUET_ROW_GROUP_OPTIONS)
    keys_to_replace = warehouse.spark.tvf.explode(lit(list(entity_names))).toDF(
        "entity"
    )
    return warehouse.replace_keys(
        LANDED_PAGES, keys_to_replace, pages, **_PARQUET_ROW_GROUP_OPTIONS
    )


def land_product_changes(
    transport: Transport,
    warehouse: Warehouse,
    last_run: datetime,
    boundaries: Sequence[Key] = (),
    product: entities.Entity = entities.PRODUCT,
) -> DataFrame:
    """Append products changed after ``last_run`` to the delta feed in ``LANDED_PAGES`` and return all landed pages."""
    scope = ChangedAfter("LastChangeDateTime", last_run)
    scans = [
        Scan(product, key_range, scope, tuple(product.fields))
        for key_range in ranges_between(boundaries)
    ]
    last_scan_id = warehouse.read(LANDED_PAGES).agg(F.max("scan_id")).first()[0] or 0
    pages = pull_pages(warehouse.spark, transport, scans, DELTA, last_scan_id + 1)
    warehouse.append(LANDED_PAGES, pages, **_PARQUET_ROW_GROUP_OPTIONS)
    return warehouse.read(LANDED_PAGES)
