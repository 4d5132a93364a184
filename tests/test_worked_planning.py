"""Test planning queries against hand-calculated examples covering boundary values, ties and nulls."""

import math

import pytest

from stocklight.planning import queries
from tests.worked import (
    day,
    build_inbound_delivery_rows,
    item,
    order,
    build_open_sales_item_rows,
    product,
    purchase,
    build_purchase_line_rows,
    stock,
)


def test_shortage_ranking_orders_by_severity_and_counts_shortages_beyond_limit(answer):
    result = answer(
        queries.shortage_ranking,
        *[
            stock("1", material)
            + build_open_sales_item_rows(material, qty, material=material)
            for material, qty in zip("BACZ", ("6", "8", "2", "1"))
        ],
        purchase("1", "A") + build_purchase_line_rows("1", "2"),
        stock("-1", plant=None),
        per_plant=2,
    )
    assert result == [
        (None, 1, "M", "L", "PC", -1, 0, -1, 1),
        ("P", 1, "A", "L", "PC", -7, 2, -5, 3),
        ("P", 2, "B", "L", "PC", -5, 0, -5, 3),
    ]


def test_family_availability_groups_by_retired_product_id_and_treats_zero_as_covered(
    answer,
):
    result = answer(
        queries.product_family_availability,
        product("B", product_old_id="A")
        + product("C", product_old_id="A ")
        + product("D", product_old_id=""),
        stock("3", "B")
        + stock("-4", "C")
        + stock("1", "C", location="K")
        + stock("-1", "D")
        + stock("2", "E"),
    )
    assert result == [
        ("A", "P", "PC", 2, 1, 0, True),
        ("D", "P", "PC", 1, 1, -1, False),
        ("E", "P", "PC", 1, 0, 2, False),
    ]


def test_product_succession_selects_smallest_valid_predecessor_and_flags_cycles(answer):
    edges = [
        ("A", "0"),
        ("B", "A"),
        ("C", "B "),
        ("D", "C"),
        ("D", "B"),
        ("D", "0"),
        ("X", "X"),
        ("Y", "X"),
    ]
    assert answer(
        queries.product_succession,
        *[product(product_id, product_old_id=old_id) for product_id, old_id in edges],
    ) == [
        ("A", None, "A", 0, False),
        ("B", "A", "A", 1, False),
        ("C", "B", "A", 2, False),
        ("D", "B", "A", 2, False),
        ("X", "X", None, None, True),
        ("Y", "X", None, None, True),
    ]


def test_sales_kit_structure_aggregates_descendants_within_each_order(answer):
    rows = [
        ("1", "a", "000000", "1"),
        ("1", "b", "a", None),
        *[("1", "c", "b", "4")] * 2,
        ("2", "c", "b", "8"),
    ]
    items = [
        item(order_id, position=position, higher_level_item=parent, net_amount=amount)
        for order_id, position, parent, amount in rows
    ]
    assert answer(
        queries.sales_kit_structure, *items, item("3", higher_level_item="1")
    ) == [
        ("1", "a", "a", 0, 3, 5, False),
        ("1", "b", "a", 1, 2, 4, False),
        ("1", "c", "a", 2, 1, 4, False),
        ("2", "c", "c", 0, 1, 8, False),
        ("3", "1", None, None, None, None, True),
    ]


def test_days_of_supply_classifies_stock_at_date_and_quantity_boundaries(answer):
    orders = {
        "A": (-90, "5"),
        "B": (-1, "4"),
        "C": (-91, "9"),
        "D": (-365, "9"),
        "E": (-366, "9"),
        "F": (0, "9"),
    }
    rows = [
        stock("10", material)
        + order(material, days)
        + item(material, qty, material) * 2
        for material, (days, qty) in orders.items()
    ]
    assert answer(
        queries.days_of_supply,
        *rows,
        stock("0", "G"),
        item("B", "9", "B", position="2", rejected="Z"),
    ) == [
        ("A", "P", 10, day(-90), 5, 180.0, "active"),
        ("B", "P", 10, day(-1), 4, 225.0, "slow"),
        ("C", "P", 10, day(-91), 0, None, "slow"),
        ("D", "P", 10, day(-365), 0, None, "slow"),
        ("E", "P", 10, day(-366), 0, None, "dead"),
        ("F", "P", 10, None, 0, None, "dead"),
    ]


def test_reorder_points_include_zero_demand_days_and_ignore_invalid_lead_times(answer):
    [with_lead_time, without_lead_time] = answer(
        queries.reorder_points,
        *[order(str(days), days) + item(str(days), "365") for days in (-366, -365, 0)],
        item("-365", "730", "N", position="2"),
        *[
            purchase(str(days), planned_delivery_duration_in_days=days)
            for days in (0, 8, 8, -1, None)
        ],
    )
    stddev = math.sqrt(364)
    assert with_lead_time == pytest.approx(
        ("M", "P", 1, stddev, 4, 3.3 * stddev, 4 + 3.3 * stddev)
    )
    assert without_lead_time == pytest.approx(
        ("N", "P", 2, 2 * stddev, None, None, None)
    )


def test_surplus_purchases_returns_latest_lines_exceeding_demand(answer):
    schedule_lines = [
        build_purchase_line_rows("1", qty, due, position)
        for position, qty, due in (("1", "4", None), ("2", "3", 1), ("3", "5", 2))
    ]
    assert answer(
        queries.surplus_purchases,
        stock("2"),
        build_open_sales_item_rows("1", "7"),
        purchase("1"),
        *schedule_lines,
    ) == [
        ("1", "1", "1", "M", "P", None, 4, 4),
        ("1", "1", "3", "M", "P", day(2), 5, 3),
    ]


def test_net_purchases_deduct_received_and_announced_quantities_and_clamp_at_zero(
    answer,
):
    result = answer(
        queries.purchase_net_of_receipts,
        purchase("1")
        + build_purchase_line_rows("1", "9", committed="6")
        + build_purchase_line_rows("1", "4", position="2", committed="0"),
        build_inbound_delivery_rows("a", "3", of="1") * 2
        + build_inbound_delivery_rows("b", "2", status="B", of="1"),
        build_inbound_delivery_rows("c", "5", status="X", of="1"),
        purchase("2")
        + build_inbound_delivery_rows("d", "1", of="2")
        + purchase("3", delivered=None),
    )
    assert result == [
        ("1", "1", "M", "P", 10, 3, 2, 7, 5),
        ("2", "1", "M", "P", 0, 1, 0, 0, 0),
    ]


def test_supply_pegging_allocates_stock_first_then_purchases_in_order(answer):
    result = answer(
        queries.supply_pegging,
        build_open_sales_item_rows("1", "4")
        + build_open_sales_item_rows("2", "3", confirmed=-1) * 2
        + build_open_sales_item_rows("3", "4", confirmed=2)
        + build_open_sales_item_rows("4", "1", material="N"),
        stock("3") + stock("-2", "N") + purchase("9"),
        build_purchase_line_rows("9", "5", due=30)
        + build_purchase_line_rows("9", "1", due=-5, position="2"),
    )
    assert [(row[0], row[5], *row[8:]) for row in result] == [
        ("1", "purchase", "1", day(30), 2),
        ("1", "uncovered", None, None, 2),
        ("2", "stock", None, day(0), 3),
        ("3", "purchase", "1", day(30), 3),
        ("3", "purchase", "2", day(0), 1),
        ("4", "uncovered", None, None, 1),
    ]
