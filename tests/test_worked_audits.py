"""Test audits against hand-calculated examples covering boundary values, ties and nulls."""

from datetime import datetime

from stocklight.audits import queries
from stocklight.sources.entities import (
    BILLING_HEADER,
    BILLING_ITEM,
    PRODUCT,
    SALES_LINE,
    STOCK,
)
from tests import worked
from tests.worked import (
    day,
    build_inbound_delivery_rows,
    item,
    order,
    build_open_sales_item_rows,
    page,
    build_product_sales_delivery_rows,
    product,
    purchase,
    build_purchase_line_rows,
    stock,
)


def test_key_uniqueness_trims_keys_and_counts_duplicates_conflicts_and_nulls(answer):
    products = (
        product("A") * 2 + product("B") + product("B ", division="1") + product("b")
    )
    result = {
        row[0]: row[1:]
        for row in answer(
            queries.audit_key_uniqueness, products, stock("1"), order("1")
        )
    }
    assert result["products"] == (5, 0, 3, 2, 1, False)
    assert result["plant_stock"] == (1, 1, 0, 0, 0, False)
    assert (result["sales_orders"], result["sales_order_items"]) == (
        (1, 0, 1, 0, 0, True),
        (0, 0, 0, 0, 0, True),
    )


def test_reference_audit_counts_blank_and_orphaned_foreign_keys(answer):
    stock_rows = [stock("1", material) for material in ("M ", "m", "m", "X", " ")]
    result = {
        row[:2]: row[2:]
        for row in answer(
            queries.audit_references, product("M") * 2, *stock_rows, item("1")
        )
    }
    assert len(result) == 7 and result["plant_stock", "products"] == (5, 1, 3, 2)
    assert result["sales_order_items", "sales_orders"] == (1, 0, 1, 1)
    assert result["inbound_delivery_items", "purchase_order_items"] == (0, 0, 0, 0)


def test_hierarchy_coverage_lists_all_names_for_each_used_code(answer):
    codes = {"A": "410100001", "B": "410100", "C": "999999001", "D": "41", "E": " "}
    result = answer(
        queries.audit_hierarchy_coverage,
        *[
            product(name) + build_product_sales_delivery_rows(name, code)
            for name, code in codes.items()
        ],
        product("F") + worked.description("A", "text") * 2,
        worked.hierarchy("410100;TOOLS", "410100;Tools", "420000;UNUSED"),
    )
    assert result == [
        (None, None, 1),
        ("", None, 1),
        ("41", None, 1),
        ("410100", "TOOLS", 2),
        ("410100", "Tools", 2),
        ("999999", None, 1),
    ]


def test_hierarchy_conflict_reports_selected_and_majority_codes(answer):
    result = answer(
        queries.audit_hierarchy_conflicts,
        build_product_sales_delivery_rows("A", "100000001") * 3
        + build_product_sales_delivery_rows("A", "100000002", "2")
        + build_product_sales_delivery_rows("A", "100000002 ", "3"),
        build_product_sales_delivery_rows("A", "200000001", "4")
        + build_product_sales_delivery_rows("A", "200000001", "5"),
        build_product_sales_delivery_rows("B", "100000001")
        + build_product_sales_delivery_rows("B", "", "2"),
    )
    assert result == [("A", 3, 2, "100000001", "100000002")]


def test_mart_fanout_multiplies_join_cardinalities(answer):
    result = answer(
        queries.audit_mart_fanout,
        product("M") * 2
        + product("M", product_type="X")
        + worked.description("M", "text") * 3,
        worked.description("M", "Text", "DE") + stock("2") + stock("5", location="K"),
        product("N")
        + build_product_sales_delivery_rows("N", "410100")
        + worked.hierarchy("410100;A", "410100;B")
        + product("O"),
    )
    assert result == [("M", 6, 2, 3, 1, 10, 35), ("N", 2, 1, 1, 2, 0, 0)]


def test_unit_mismatch_counts_only_demand_in_different_unit(answer):
    demand = (
        build_open_sales_item_rows("1", "2")
        + build_open_sales_item_rows("2", "3", unit="KG")
        + build_open_sales_item_rows("3", "4", unit=None)
        + build_open_sales_item_rows("4", "5", material="N")
    )
    assert answer(
        queries.audit_unit_mismatches, stock("1"), stock("1", "N"), demand
    ) == [("M", "P", "L", "PC", 9, 7)]


def test_stock_reconciliation_balances_including_rounding(answer):
    result = answer(
        queries.stock_reconciliation,
        stock("2.500") * 2 + stock("-0.500", location=" "),
        stock("4.250", kind=None) + stock("8", kind="") + stock(None),
    )
    assert result == [("P", "PC", 16.75, 0.25, -1, 6, 4, 8)]


def test_inbound_stock_is_reconciled_with_unreceived_deliveries(answer):
    result = answer(
        queries.inbound_stock_reconciliation,
        stock("1.250", kind="10", location=None) * 2
        + build_inbound_delivery_rows("a", "1", 5, "A") * 2
        + build_inbound_delivery_rows("b", "9", 1, "C"),
        stock("3", "N", kind="10")
        + build_inbound_delivery_rows("c", "3", 2, "B", material="N"),
        build_inbound_delivery_rows("d", "2", None, "B", material="O"),
    )
    assert result == [("M", "P", 2.5, 1, 1.5, day(5)), ("O", "P", 0, 2, -2, None)]


def test_field_profile_counts_populated_null_and_missing_values(answer):
    result = answer(
        queries.flatten_field_census,
        page(PRODUCT, {"A": "", "__metadata": {"uri": []}}, {"A": None}, {"a": 1}),
    )
    assert [row[2:] for row in result] == [
        ("A", 1, 1, 1, False),
        ("__metadata.uri", 1, 0, 2, True),
        ("a", 1, 0, 2, False),
    ]


def test_date_detection_requires_more_than_80_percent_dates(answer):
    at_threshold = ["/Date(1)/"] * 4 + ["", None]
    above_threshold = [
        "/Date(1000+0060)/",
        "/Date(2000)/",
        "/Date(3000)/",
        "/Date(-1)/",
        "/Date(253402300800000)/",
        "x",
    ]
    records = [
        {"ADate": a_value, "B": b_value, "C": [1]}
        for a_value, b_value in zip(at_threshold, above_threshold)
    ]
    assert [
        row[1:] for row in answer(queries.detect_date_columns, page(PRODUCT, *records))
    ] == [
        ("ADate", 5, 4, False, 0, None),
        ("B", 6, 5, True, 3, datetime(1970, 1, 1, 0, 0, 1)),
    ]


def test_inbound_reallocation_is_classified_as_moved_multiplied_or_lost(answer):
    result = answer(
        queries.inbound_reallocation_audit,
        *[stock("1.500", material, location="", kind="10") * 2 for material in "ABC"],
        stock("1", "A", kind="03")
        + stock("1", "C")
        + stock("1", "C", location="K")
        + stock("1", "D"),
        *[
            stock("1", "B", location=location, unit=unit)
            for location, unit in (("A00", "PC"), ("B00", "PC"), ("B00", None))
        ],
    )
    assert result == [
        ("A", "P", 4, 1, "L", 1, "moved"),
        ("B", "P", 4, 3, "B00", 2, "multiplied"),
        ("C", "P", 4, 2, None, 0, "lost"),
    ]


def test_unstocked_demand_and_supply_get_first_matching_reason(answer):
    result = answer(
        queries.unstocked_demand_supply,
        stock("0")
        + build_open_sales_item_rows("1", "1")
        + build_open_sales_item_rows("2", "2", location="K")
        + build_open_sales_item_rows("3", "3", location=""),
        build_open_sales_item_rows("4", "4", plant=None, location=None)
        + build_open_sales_item_rows("5", "0", material="O"),
        purchase("1", "N") + build_purchase_line_rows("1", "5"),
    )
    assert result == [
        ("M", None, None, 4, 0, "blank_key"),
        ("M", "P", "", 3, 0, "blank_location"),
        ("M", "P", "K", 2, 0, "other_location"),
        ("N", "P", "L", 0, 5, "not_stocked"),
    ]


def test_snapshot_diff_uses_only_latest_snapshot_per_material(answer):
    def build_snapshot_page(**quantities):
        values = (
            ("M", "P", location, None, None, "01", "PC", qty)
            for location, qty in quantities.items()
        )
        return page(
            STOCK, *[dict(zip(STOCK.fields, row)) for row in values], feed="delta"
        )

    staged_stock = [stock("2", location=location) for location in "ABC"]
    result = answer(
        queries.stock_snapshot_diff,
        *staged_stock,
        stock("1", "N"),
        build_snapshot_page(Z="9"),
        build_snapshot_page(A="2.000", B="2.5", D=None),
    )
    assert [(row[2], *row[5:]) for row in result] == [
        ("B", 2, 2.5, 0.5, "changed"),
        ("C", 2, None, -2, "removed"),
        ("D", None, 0, 0, "added"),
    ]
