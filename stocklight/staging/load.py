"""Staging load: parse the pages of a full extract, clean and cast the records, and overwrite the staging tables."""

import logging
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampNTZType

from stocklight.models.names import HIERARCHY, HIERARCHY_FILE, LANDED_PAGES
from stocklight.operators.columns import column, deduplicate_column_names
from stocklight.operators.decoding import decode_dates
from stocklight.operators.flatten import Field, discover_fields, flatten
from stocklight.operators.joins import union_by_name
from stocklight.operators.profile import row_counts
from stocklight.session import run_concurrently
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.entities import column_name
from stocklight.sources.pages import FULL, ParsedPages, failed_responses, select_pages
from stocklight.sources.tables import StagedTables, require_columns
from stocklight.staging import extracts as standard
from stocklight.staging.extracts import ALL_EXTRACTS, Extract
from stocklight.staging.scans import compute_scan_completeness
from stocklight.storage import MaterializedFrame

log = logging.getLogger(__name__)

FAILED_RESPONSES = "LOAD_FailedResponses"
INCOMPLETE_SCANS = "LOAD_IncompleteScans"
# Column metadata key for the service field that a staged column was derived from.
SOURCE_FIELD = "source_field"
# Column metadata key for declared columns that are absent from every record, since the service omits null fields.
UNSENT_COLUMNS = "unsent_columns"

# Maps each model input to the extract that defines its staging table.
MODEL_INPUTS = {
    "products": standard.PRODUCTS,
    "product_descriptions": standard.DESCRIPTIONS,
    "product_sales_delivery": standard.SALES_DELIVERY,
    "plant_stock": standard.PLANT_STOCK,
    "sales_orders": standard.SALES_ORDERS,
    "sales_order_items": standard.SALES_ITEMS,
    "sales_schedule_lines": standard.SALES_LINES,
    "purchase_order_items": standard.PURCHASE_ITEMS,
    "purchase_schedule_lines": standard.PURCHASE_LINES,
    "inbound_delivery_items": standard.INBOUND_DELIVERIES,
}


class IncompleteScanError(RuntimeError):
    """Raised in strict mode when a scan is unfinished or missing a page, or an entity set has no scans."""


class StagingArea(StagedTables):
    """Provides the staging tables, conformed to the schemas the models expect, and their raw inputs."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def __getitem__(self, name: str) -> DataFrame:
        extract = MODEL_INPUTS[name]
        staged_df = self._warehouse.read(extract.table)
        omitted_columns = [
            name
            for field in staged_df.schema
            for name in field.metadata.get(UNSENT_COLUMNS, [])
        ]
        require_columns(
            extract.table,
            extract.entity.columns,
            [*staged_df.columns, *omitted_columns],
        )
        return extract.entity.conform(staged_df)

    def hierarchy_mapping(self) -> DataFrame:
        return self._warehouse.read(HIERARCHY)

    def hierarchy(self) -> DataFrame:
        return self._warehouse.read(HIERARCHY_FILE)

    def pages(self) -> DataFrame:
        return self._warehouse.read(LANDED_PAGES)

    partner_pages = pages


def load_staging(
    pages: DataFrame,
    warehouse: Warehouse,
    extracts: Sequence[Extract] = ALL_EXTRACTS,
    strict: bool = False,
    load_id: str | None = None,
) -> list[str]:
    """Overwrite the tables of ``extracts`` from the full feed in ``pages`` and return the names of the tables written.

    Response bodies are parsed once, and fields for all tables are discovered in a single pass. ``FAILED_RESPONSES``
    and ``INCOMPLETE_SCANS`` record the issues from each entity set's latest load. With ``strict``, a scan that is
    unfinished or missing a page aborts the load before any staging table changes. An entity set with no scans counts
    as incomplete and never truncates an existing table. Each table records the ``load_id`` that wrote it, so rerunning
    an interrupted load with the same ID writes only the remaining tables.
    """
    load_id = load_id or uuid.uuid4().hex
    pending = [
        extract
        for extract in extracts
        if not warehouse.has_part(extract.table, load_id)
    ]
    if not pending:
        return []
    entity_names = sorted({extract.entity.name for extract in pending})
    in_current_load = col("entity").isin(entity_names)

    def write_audit_table(table: str, issues_df: DataFrame) -> None:
        if warehouse.parts(table):
            issues_df = issues_df.unionByName(
                warehouse.read(table).filter(~in_current_load)
            )
        warehouse.replace(table, issues_df, load_id)

    with ExitStack() as stack:
        parsed = stack.enter_context(
            ParsedPages(
                select_pages(pages, FULL, [extract.entity for extract in pending])
            )
        )
        responses = parsed.responses()
        missing_entities = sorted(set(entity_names) - parsed.entities())
        loadable = [
            e
            for e in pending
            if e.entity.name not in missing_entities or not warehouse.parts(e.table)
        ]
        prepare_tasks = {
            "tables": lambda: (
                _build_staging_tables(parsed.records(), loadable, stack)
                if loadable
                else {}
            ),
            "failures": lambda: write_audit_table(
                FAILED_RESPONSES, failed_responses(responses)
            ),
            "scans": lambda: write_audit_table(
                INCOMPLETE_SCANS, _find_incomplete_scans(responses, missing_entities)
            ),
        }
        tables = run_concurrently(warehouse.spark, prepare_tasks)["tables"]
        if strict and (
            incomplete_count := warehouse.read(INCOMPLETE_SCANS)
            .filter(in_current_load)
            .count()
        ):
            raise IncompleteScanError(
                f"{incomplete_count} scans are missing or unfinished; see {INCOMPLETE_SCANS}."
            )
        write_tasks = {
            name: partial(warehouse.replace, name, df, load_id)
            for name, df in tables.items()
        }
        run_concurrently(warehouse.spark, write_tasks)
    log.info(
        "Load %s replaced %s; see %s and %s.",
        load_id,
        ", ".join(tables),
        FAILED_RESPONSES,
        INCOMPLETE_SCANS,
    )
    return list(tables)


def summarize_staging(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return the row, source field and timestamp column counts of each staging table."""
    dfs = warehouse.read_all(tables)
    source_fields = {
        name: [field for field in df.schema if SOURCE_FIELD in field.metadata]
        for name, df in dfs.items()
    }
    return row_counts(
        dfs,
        "table_name",
        column_count={name: len(fields) for name, fields in source_fields.items()},
        timestamp_columns={
            name: sum(f.dataType == TimestampNTZType() for f in fields)
            for name, fields in source_fields.items()
        },
    )


def _find_incomplete_scans(
    responses: DataFrame, missing_entities: Sequence[str]
) -> DataFrame:
    """Return scans that are unfinished or missing a page, plus a row with a null scan ID per missing entity set."""
    incomplete_df = compute_scan_completeness(responses).filter(~col("is_complete"))
    placeholder_df = responses.sparkSession.range(1).selectExpr(
        "false AS is_complete", "1 AS resume_page_no"
    )
    return union_by_name(
        [
            incomplete_df,
            *(placeholder_df.withColumn("entity", lit(e)) for e in missing_entities),
        ]
    )


def _build_staging_tables(
    records: DataFrame, extracts: Sequence[Extract], stack: ExitStack
) -> dict[str, DataFrame]:
    """Build the staging DataFrame for each extract, keyed by table name.

    Deduplication requires a shuffle, so its output is materialized between field discovery and the write. Files are
    used instead of a cache because they are read in bounded splits, while a task reads a cached partition in full.
    """
    filtered = {extract.table: extract.keep(records) for extract in extracts}
    for extract in extracts:
        if extract.first_record_per_key:
            filtered[extract.table] = stack.enter_context(
                MaterializedFrame(filtered[extract.table])
            ).frame
    fields_by_table = discover_fields(
        union_by_name(filtered.values()), "table_name", keep_protocol=False
    )
    return {
        e.table: _build_staging_table(
            e, filtered[e.table], fields_by_table.get(e.table, [])
        )
        for e in extracts
    }


def _build_staging_table(
    extract: Extract, records: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Flatten records into one decoded snake_case column per field, or use the declared schema if there are none."""
    fields = extract.arrange(fields)
    if not fields:
        return extract.entity.conform(records.select())
    flat_df = flatten(records, fields)
    decoded_df = decode_dates(
        flat_df,
        [name for name, field in zip(flat_df.columns, fields) if field.holds_dates],
    )
    staged_names = deduplicate_column_names(map(column_name, flat_df.columns))
    omitted = [
        name
        for name in map(column_name, extract.fields or extract.entity.fields)
        if name not in staged_names
    ]
    return decoded_df.select(
        *[
            column(name).alias(
                staged_name,
                metadata={SOURCE_FIELD: field.name, UNSENT_COLUMNS: omitted},
            )
            for name, staged_name, field in zip(flat_df.columns, staged_names, fields)
        ]
    )
