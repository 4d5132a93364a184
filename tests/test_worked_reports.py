"""Test reports against hand-calculated examples covering boundary values, ties and nulls."""

from decimal import Decimal

from stocklight.reports import queries
from stocklight.sources.entities import BILLING_HEADER, BILLING_ITEM
from tests import worked
from tests.worked import (
    day,
    build_inbound_delivery_rows,
    item,
    line,
    moment,
    order,
    build_open_sales_item_rows,
    page,
    purchase,
    build_purchase_line_rows,
    stock,
)

# Offset in days from the extract date to 1 April, the start of its fiscal year.
APRIL_DAY_OFFSET = -183


def test_availability_rollup_groups_by_unit_and_distinguishes_null_keys_from_subtotals(
    answer,
):
    result = answer(
        queries.availability_rollup,
        worked.product("M")
        + worked.product("M", product_type="X")
        + worked.build_product_sales_delivery_rows("M", "410100001"),
        stock("5")
        + stock("-2", plant=None)
        + stock("1", "N", kind="07")
        + stock("7", unit="KG"),
    )
    assert [row[:1] + row[2:] for row in result if row[1] == "PC"] == [
        ("all", None, None, 2, 1, 4, 3, 3),
        ("group", None, None, 1, 0, 1, 0, 0),
        ("group", None, "410100", 1, 1, 3, 3, 3),
        ("plant", None, None, 1, 1, -2, -2, -2),
        ("plant", "P", None, 2, 0, 6, 5, 5),
        ("plant_group", None, "410100", 1, 1, -2, -2, -2),
        ("plant_group", "P", None, 1, 0, 1, 0, 0),
        ("plant_group", "P", "410100", 1, 0, 5, 5, 5),
    ]


def test_fill_rate_groups_by_fiscal_period_and_counts_requested_date_as_on_time(answer):
    def build_requested_line(
        position, days, confirmed, ordered_qty=None, delivered_qty=None
    ):
        quantities = {
            "schedule_line_order_quantity": ordered_qty,
            "delivered_qty_in_order_qty_unit": delivered_qty,
        }
        return line(
            "1",
            None,
            confirmed,
            position,
            requested_delivery_date=moment(days),
            **quantities
        )

    result = answer(
        queries.order_fill_rate,
        item("1")
        + build_requested_line("1", APRIL_DAY_OFFSET, APRIL_DAY_OFFSET + 0.9, "6", "2")
        * 2
        + build_requested_line("2", APRIL_DAY_OFFSET, None, "2"),
        build_requested_line("3", APRIL_DAY_OFFSET - 1, APRIL_DAY_OFFSET)
        + build_requested_line("4", 0, 0, "9", "9"),
    )
    assert result == [
        ("P", 2024, 12, 1, 0, 0, 0, None, 0.0),
        ("P", 2025, 1, 2, 8, 0, 2, 0.25, 0.5),
    ]


def test_backlog_counts_only_past_dates_as_overdue_and_includes_items_without_header(
    answer,
):
    result = answer(
        queries.order_backlog_by_organization,
        order("1")
        + build_open_sales_item_rows("1", "2", confirmed=-1) * 2
        + line("1", "3", 0, "2")
        + line("1", "0", -9, "3"),
        build_open_sales_item_rows("2", "4")
        + build_open_sales_item_rows("3", "5", confirmed=-1, rejected="Z"),
    )
    assert result == [
        (None, "P", "PC", 1, 1, 4, 0, None),
        ("7500", "P", "PC", 1, 2, 5, 2, day(-1)),
    ]


def test_billing_revenue_computes_fiscal_year_to_date_and_prior_year_amounts(answer):
    invoices = [
        ("1", APRIL_DAY_OFFSET - 365, None),
        ("2", APRIL_DAY_OFFSET, False),
        ("3", APRIL_DAY_OFFSET + 30, False),
        ("4", APRIL_DAY_OFFSET, True),
        ("4", APRIL_DAY_OFFSET, False),
    ]
    header_fields = (
        "BillingDocument",
        "BillingDocumentDate",
        "BillingDocumentIsCancelled",
        "SalesOrganization",
    )
    headers = [
        dict(
            zip(
                header_fields,
                (invoice_id, worked.format_odata_date(days), is_cancelled, "7500"),
            )
        )
        for invoice_id, days, is_cancelled in invoices
    ]
    amounts = [
        ("1", "a", "1"),
        ("2", "a", "2"),
        ("2", "a", "90"),
        ("2", "b", None),
        ("3", "a", "4"),
        ("4", "a", "8"),
    ]
    items = [
        dict(zip(("BillingDocument", "BillingDocumentItem", "NetAmount"), row))
        for row in amounts
    ]
    result = answer(
        queries.billing_revenue_by_fiscal_period,
        page(BILLING_HEADER, *headers),
        page(BILLING_ITEM, *items),
    )
    assert [row[2:] for row in result] == [
        (2024, 1, 1, 1, 1, None),
        (2025, 1, 1, 2, 2, 1),
        (2025, 2, 1, 4, 6, None),
    ]


def test_purchase_aging_buckets_lines_and_rounds_after_summing(answer):
    schedule_lines = [
        build_purchase_line_rows("1", "1", due, str(due))
        for due in (None, 0, -1, -30, -31, -90, -91, -365, -366)
    ]
    closed_order_rows = purchase("2", delivered=None) + build_purchase_line_rows(
        "2", "1"
    )
    result = answer(
        queries.overdue_purchase_aging,
        purchase("1", price="0.005"),
        *schedule_lines,
        closed_order_rows
    )
    expected_counts = {
        "1_30": 2,
        "31_90": 2,
        "91_365": 2,
        "not_due": 1,
        "over_365": 1,
        "undated": 1,
    }
    assert result == [
        ("P", None, bucket, count, 1, Decimal("0.01"))
        for bucket, count in expected_counts.items()
    ]


def test_supplier_performance_measures_delay_from_first_due_date_to_first_receipt(
    answer,
):
    received_orders = [
        purchase(order_id, supplier="S")
        + build_purchase_line_rows(order_id, "1", APRIL_DAY_OFFSET)
        + build_inbound_delivery_rows(
            order_id, "1", APRIL_DAY_OFFSET + delay, of=order_id
        )
        for order_id, delay in zip("1234", (-2, 0, 1, 9))
    ]
    ignored_rows = (
        build_purchase_line_rows("4", "1", 0, "2")
        + build_inbound_delivery_rows("x", "1", 0, of="4")
        + build_inbound_delivery_rows("y", "1", -900, "B", of="4")
    )
    assert answer(
        queries.supplier_delivery_performance, *received_orders, ignored_rows
    ) == [("S", 2025, 4, 2, 2.0, 0.5, 9)]


def test_stock_aging_allocates_to_latest_receipts_and_marks_remainder_untraced(answer):
    result = answer(
        queries.stock_aging_valuation,
        stock("6")
        + stock("1", kind="07")
        + stock("9", kind="10")
        + purchase("1", price="1.005") * 2,
        build_inbound_delivery_rows("a", "1", -1, of="1") * 2
        + build_inbound_delivery_rows("b", "2", -30)
        + build_inbound_delivery_rows("c", "5", -31, of="1"),
        build_inbound_delivery_rows("d", "9", -366, of="1")
        + build_inbound_delivery_rows("e", "9", 0)
        + build_inbound_delivery_rows("f", "9", -2, status="B"),
        stock("4", "N") + build_inbound_delivery_rows("g", "1", -366, material="N"),
    )
    assert result == [
        ("M", "P", "1_30", 3, 2, Decimal("1.01")),
        ("M", "P", "31_90", 4, 0, Decimal("4.02")),
        ("N", "P", "over_365", 1, 1, 0),
        ("N", "P", "untraced", 3, 3, 0),
    ]
