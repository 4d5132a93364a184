"""Job entry points for external systems: the live service, a hierarchy file, incoming files and a database.

Credentials are read from environment variables so they never appear on the command line.
"""

import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stocklight.models.names import LANDED_PAGES
from stocklight.plans.build import build_from_pages, refresh_warehouse
from stocklight.sinks.database import Database
from stocklight.sinks.publish import publish_tables
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.hierarchy import read_hierarchy_file
from stocklight.sources.pages import EMPTY_STRUCT_TYPE, PAGE_SCHEMA, parse_responses
from stocklight.sources.service import TIMEOUT_SECONDS, HttpTransport
from stocklight.sources.tables import STAGED_ENTITIES
from stocklight.staging.details import DETAIL_EXTRACTS, PARTNER_EXTRACTS
from stocklight.staging.extracts import PRODUCTS, get_extracts_by_name
from stocklight.staging.live import (
    land_full_extract,
    land_product_changes,
    plan_key_boundaries,
)
from stocklight.staging.load import StagingArea
from stocklight.staging.scans import compute_scan_completeness
from stocklight.streaming.live_table import read_file_stream
from stocklight.streaming.pages import BillingItems, LatestProducts
from stocklight.streaming.receipts import ReceiptMatches
from stocklight.streaming.sales import LiveAvailability, OrderIntake

# Stream name -> (live table class, streaming source folders, static staging tables).
STREAMS = {
    "billing": (BillingItems, ["odata_pages"], []),
    "products": (LatestProducts, ["odata_pages"], []),
    "order_intake": (OrderIntake, ["sales_orders"], []),
    "availability": (
        LiveAvailability,
        ["sales_schedule_lines"],
        ["plant_stock", "sales_order_items"],
    ),
    "receipts": (
        ReceiptMatches,
        ["purchase_schedule_lines", "inbound_delivery_items"],
        [],
    ),
}


def land(
    spark: SparkSession,
    service_url: str,
    target: str,
    tables: Sequence[str] | None = None,
    with_details: bool = False,
    changed_after: datetime | None = None,
    ranges: int = 16,
    parameters: Sequence[str] = (),
    timeout: int = TIMEOUT_SECONDS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Land all tables, the named tables or only changed products, using SERVICE_USER and SERVICE_PASSWORD.

    A ``keys`` entry such as A_Product=Product,Client overrides the pagination key of that entity set.
    """
    query_params, key_overrides = (
        dict(setting.split("=", 1) for setting in settings)
        for settings in (parameters, keys)
    )
    transport = HttpTransport(
        service_url,
        os.environ["SERVICE_USER"],
        os.environ["SERVICE_PASSWORD"],
        query_params,
        timeout,
    )
    warehouse = Warehouse(spark, target)
    detail_extracts = [*DETAIL_EXTRACTS, *PARTNER_EXTRACTS] if with_details else []
    extracts = [
        (
            replace(
                e, entity=e.entity.keyed_by(key_overrides[e.entity.name].split(","))
            )
            if e.entity.name in key_overrides
            else e
        )
        for e in (
            [PRODUCTS]
            if changed_after
            else get_extracts_by_name(tables) + detail_extracts
        )
    ]
    key_boundaries = plan_key_boundaries(transport, warehouse, extracts, ranges)
    if changed_after:
        [product_entity] = (extract.entity for extract in extracts)
        pages = land_product_changes(
            transport,
            warehouse,
            changed_after,
            key_boundaries[product_entity.name],
            product_entity,
        )
    else:
        pages = land_full_extract(transport, warehouse, extracts, key_boundaries)
    return compute_scan_completeness(parse_responses(pages, EMPTY_STRUCT_TYPE))


def build(
    spark: SparkSession,
    hierarchy_file: str,
    target: str,
    as_of: date | None = None,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Stage the landed pages and build the calendar, the hierarchy lookup, all models and the mart."""
    warehouse = Warehouse(spark, target)
    hierarchy = read_hierarchy_file(spark, hierarchy_file)
    return build_from_pages(
        warehouse.read(LANDED_PAGES), hierarchy, warehouse, as_of, strict, run_id
    )


def refresh(
    spark: SparkSession,
    target: str,
    tables: Sequence[str],
    as_of: date | None = None,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Restage the named tables or entity sets and rebuild only their downstream models."""
    return refresh_warehouse(
        Warehouse(spark, target), get_extracts_by_name(tables), as_of, strict, run_id
    )


def publish(
    spark: SparkSession,
    table: str,
    target: str,
    jdbc_url: str,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite a database table with a warehouse table, using DATABASE_USER and DATABASE_PASSWORD if set."""
    df = Warehouse(spark, target).read(table)
    Database.at(jdbc_url).replace_table(f"{schema}.{table}" if schema else table, df)
    return df


def publish_staging(
    spark: SparkSession,
    target: str,
    jdbc_url: str,
    tables: Sequence[str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite and verify all or the named staging tables in a database, deriving column widths from column names."""
    warehouse = Warehouse(spark, target)
    staging_tables = warehouse.read_all(
        extract.table for extract in get_extracts_by_name(tables)
    )
    return publish_tables(staging_tables, Database.at(jdbc_url), warehouse, schema)


def follow(
    spark: SparkSession,
    stream: str,
    arrivals: str,
    target: str,
    every: str | None = None,
) -> DataFrame:
    """Stream incoming files into a live table, reading from one folder per source table."""
    if stream not in STREAMS:
        raise ValueError(f"Unknown stream {stream}; choose from {list(STREAMS)}.")
    table_cls, streaming_tables, static_tables = STREAMS[stream]
    warehouse = Warehouse(spark, target)
    schemas = {name: entity.schema for name, entity in STAGED_ENTITIES.items()} | {
        "odata_pages": PAGE_SCHEMA
    }
    sources = [
        read_file_stream(spark, f"{arrivals}/{name}", schemas[name])
        for name in streaming_tables
    ]
    table = table_cls(warehouse, every)
    table.follow(
        *sources, *StagingArea(warehouse).by_name(static_tables).values()
    ).awaitTermination()
    return table.read()
