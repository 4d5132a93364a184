"""Streaming tests that write input files, process all available data, then stop and resume from the checkpoint."""

import uuid
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from stocklight.models.inventory import STOCK_QUANTITY
from stocklight.models.sales import OPEN_QUANTITY
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources import entities
from stocklight.sources.entities import BILLING_ITEM, PRODUCT
from stocklight.sources.pages import PAGE_SCHEMA
from stocklight.streaming.live_table import read_file_stream
from stocklight.streaming.pages import (
    BillingItems,
    FailedBillingResponses,
    LatestProducts,
)
from stocklight.streaming.receipts import ReceiptMatches
from stocklight.streaming.sales import LiveAvailability, OrderIntake
from tests.builders import (
    build_arrow_table,
    collect_by_key,
    build_odata_envelope,
    build_page_table,
    build_response,
    collect_row_counts,
    staged,
)


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends a Parquet file to a staged table and returns the table's stream."""

    def land_rows(entity, columns, *rows):
        folder = tmp_path / entity.name
        folder.mkdir(exist_ok=True)
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            build_arrow_table(entity, records), folder / f"{uuid.uuid4().hex}.parquet"
        )
        return read_file_stream(spark, str(folder), entity.schema)

    return land_rows


@pytest.fixture
def arrive_pages(spark, tmp_path):
    def land_responses(first_id, *responses):
        folder = tmp_path / "pages"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            build_page_table(responses, first_id), folder / f"{first_id}.parquet"
        )
        return read_file_stream(spark, str(folder), PAGE_SCHEMA)

    return land_responses


def test_late_retry_of_earlier_page_replaces_billing_item(warehouse, arrive_pages):
    def build_billing_response(amount, page_no):
        return build_response(
            BILLING_ITEM,
            build_odata_envelope({"BillingDocument": "1", "NetAmount": amount}),
            page_no,
        )

    items = BillingItems(warehouse)
    items.follow(
        arrive_pages(
            1,
            build_response(BILLING_ITEM, "busy", status=503),
            build_billing_response("2.00", 2),
        )
    ).awaitTermination()
    assert collect_by_key(items.read(), "billing_document", "net_amount") == {
        "1": "2.00"
    }
    items.follow(
        arrive_pages(
            3, build_billing_response("1.00", 1), build_billing_response("9.00", 1)
        )
    ).awaitTermination()
    assert collect_by_key(
        items.read(), "billing_document", "net_amount", "page_id"
    ) == {"1": ("1.00", 3)}
    assert collect_by_key(
        FailedBillingResponses(warehouse).read(), "page_id", "body"
    ) == {1: "busy"}


def test_stale_or_duplicate_versions_do_not_overwrite_latest_or_double_count(
    warehouse, arrive_pages
):
    def build_delta_response(*versions):
        records = [
            {"Product": "P", "Division": d, "LastChangeDateTime": t and f"/Date({t})/"}
            for t, d in versions
        ]
        return build_response(PRODUCT, build_odata_envelope(*records), feed="delta")

    products = LatestProducts(warehouse, compact_after=1)
    products.follow(
        arrive_pages(5, build_delta_response((20, "first"), (20, "later in the page")))
    ).awaitTermination()
    products.follow(
        arrive_pages(
            1,
            build_delta_response((20, "lower page id"), (10, "old"), (None, "undated")),
        )
    ).awaitTermination()
    assert collect_by_key(products.read(), "product", "division", "version_count") == {
        "P": ("later in the page", 2)
    }
    assert len(warehouse.parts(products.name)) == 1


def test_late_orders_update_windows_exactly_once_on_batch_replay(
    settings, warehouse, arrive
):
    class FailingOrderIntake(OrderIntake):
        def add(self, rows, batch_id):
            super().add(rows, batch_id)
            raise RuntimeError("stopped before the commit")

    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    columns = (
        "sales_organization sold_to_party overall_total_delivery_status creation_date"
    )
    intake = OrderIntake(warehouse)
    intake.follow(
        arrive(
            entities.SALES_ORDER, columns, ("O", "C", "A", datetime(2025, 3, 10, 23))
        )
    ).awaitTermination()

    late_orders = [
        ("O ", "C ", "C", datetime(2025, 3, 4)),
        ("O", "", "B", datetime(2025, 3, 4)),
        ("O", "D", "A", None),
    ]
    orders_stream = arrive(entities.SALES_ORDER, columns, *late_orders)
    with pytest.raises(Exception, match="stopped before the commit"):
        FailingOrderIntake(warehouse).follow(orders_stream).awaitTermination()
    intake.follow(orders_stream).awaitTermination()

    windows = collect_by_key(
        intake.read(), "window_start", "order_count", "open_orders", "customer_count"
    )
    assert Counter(windows.values()) == {(2, 1, 1): 6, (3, 2, 1): 1, (1, 1, 1): 6}
    assert windows[date(2025, 3, 4)] == (3, 2, 1)


def test_add_raises_when_table_is_ahead_of_checkpoint(spark, warehouse):
    table = FailedBillingResponses(warehouse)
    table.add(spark.range(1), 7)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.add(spark.range(1), 0)


def test_duplicate_schedule_line_reduces_availability_once(spark, warehouse, arrive):
    stock_columns = (
        f"material plant storage_location inventory_stock_type {STOCK_QUANTITY}"
    )
    stock_df = staged(
        spark,
        entities.STOCK,
        stock_columns,
        ("M", "P", "busy", "01", "9"),
        ("M", "P", "idle", "01", "1"),
    )
    item_columns = (
        "sales_order sales_order_item material production_plant storage_location"
    )
    duplicate_item = ("1", "1", "M", "P", "busy")
    unstocked_item = ("2", "1", "M", "P", "bare")
    items_df = staged(
        spark,
        entities.SALES_ITEM,
        item_columns,
        duplicate_item,
        duplicate_item,
        unstocked_item,
    )
    columns = f"sales_order sales_order_item schedule_line {OPEN_QUANTITY}"
    table = LiveAvailability(warehouse)

    def process_batch(*lines):
        table.follow(
            arrive(entities.SALES_LINE, columns, *lines), stock_df, items_df
        ).awaitTermination()
        return collect_by_key(
            table.read(), "storage_location", "line_count", "available_qty"
        )

    assert process_batch(("1", "1", "1", "4"), ("2", "1", "1", "4")) == {
        "busy": (1, 5),
        "idle": (0, 1),
    }
    assert process_batch(
        ("1", "1", "1", "4"), ("1", "1", "2", "7"), ("1", "1", "3", None)
    ) == {"busy": (3, -2), "idle": (0, 1)}


def test_batch_shuffles_lines_twice_without_reshuffling_stored_items(
    spark, warehouse, arrive, shuffled_rows
):
    stock_df = staged(
        spark, entities.STOCK, "material plant storage_location", ("M", "P", "L")
    )
    item_columns = (
        "sales_order sales_order_item material production_plant storage_location"
    )
    items_df = staged(
        spark,
        entities.SALES_ITEM,
        item_columns,
        *[(f"{n:04}", "1", "M", "P", "L") for n in range(9_000)],
    )
    columns = f"sales_order sales_order_item schedule_line {OPEN_QUANTITY}"

    def process_batch(schedule_line):
        lines_stream = arrive(
            entities.SALES_LINE,
            columns,
            *[(f"{n:04}", "1", schedule_line, "2") for n in range(0, 9_000, 9)],
        )
        LiveAvailability(Warehouse(spark, warehouse.root.path)).follow(
            lines_stream, stock_df, items_df
        ).awaitTermination()

    assert shuffled_rows(lambda: process_batch("1")) < 9_000 + 2_100
    assert shuffled_rows(lambda: process_batch("2")) < 2_100
    assert collect_by_key(
        LiveAvailability(warehouse).read(), "material", "line_count", "open_qty"
    ) == {"M": (2_000, 4_000)}


def test_null_keys_never_match_and_multi_location_item_counts_at_each_location(
    spark, warehouse, arrive
):
    stock_df = staged(
        spark,
        entities.STOCK,
        "material plant storage_location",
        *[("M", "P", name) for name in "ABC"],
    )
    item_columns = (
        "sales_order sales_order_item storage_location material production_plant"
    )
    item_locations = [
        ("1", "1", "A"),
        ("1", "1", "A "),
        ("1", "1", "B"),
        ("1", None, "C"),
        (None, "1", "C"),
        ("2", "1", None),
    ]
    items_df = staged(
        spark,
        entities.SALES_ITEM,
        item_columns,
        *[(*item_location, "M", "P") for item_location in item_locations],
    )
    columns = f"sales_order sales_order_item schedule_line {OPEN_QUANTITY}"
    table = LiveAvailability(warehouse)

    def process_batch(*lines):
        table.follow(
            arrive(entities.SALES_LINE, columns, *lines), stock_df, items_df
        ).awaitTermination()
        return collect_by_key(table.read(), "storage_location", "open_qty")

    assert (
        process_batch()
        == process_batch((None, "1", "1", "5"))
        == {"A": 0, "B": 0, "C": 0}
    )
    assert process_batch(
        ("1", "1", None, "4"), ("1", None, "1", "6"), ("2", "1", "1", "7")
    ) == {"A": 4, "B": 4, "C": 0}


def test_receipts_match_schedule_lines_regardless_of_arrival_order(warehouse, arrive):
    line_columns = "purchasing_document purchasing_document_item schedule_line schedule_line_delivery_date"
    receipt_columns = (
        "reference_sd_document reference_sd_document_item goods_movement_status"
        " delivery_document delivery_document_item product_availability_date"
    )
    table = ReceiptMatches(warehouse, compact_after=1)

    def process_batch(lines, receipts):
        line_rows = [
            (order, "1", "1", day and datetime(2025, 3, day)) for order, day in lines
        ]
        receipt_rows = [
            (order, "1", "C ", order, str(day), datetime(2025, 3, day, 23))
            for order, day in receipts
        ]
        table.follow(
            arrive(entities.PURCHASE_LINE, line_columns, *line_rows),
            arrive(entities.INBOUND_DELIVERY, receipt_columns, *receipt_rows),
        ).awaitTermination()
        return collect_row_counts(table.read(), "purchasing_document", "delay_days")

    assert process_batch([("A", 10), ("C", None)], [("B", 12)]) == Counter(
        [("A", None), ("C", None)]
    )
    updated_matches = process_batch(
        [("A", 10), ("B", 10)], [("A", 6), ("A", 7), ("A", 20), ("A", 21), ("B", 12)]
    )
    assert updated_matches == Counter([("A", -3), ("A", 10), ("B", 2), ("C", None)])
    assert len(warehouse.parts(table.name)) == 2 and not warehouse.superseded(
        table.name
    )
