"""Test the set-based planning jobs against the equivalent sequential business rules."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest

from stocklight.models.inventory import STOCK_QUANTITY
from stocklight.models.sales import OPEN_QUANTITY
from stocklight.planning.promising import (
    allocate_stock,
    compute_promise_dates,
    build_supply_curve,
    compute_time_phased_atp,
)
from stocklight.planning.shortages import propose_transfers
from stocklight.sources import entities
from tests.builders import collect_by_key, collect_row_counts, staged

REFERENCE_DATETIME = datetime(2025, 10, 1)
AS_OF = REFERENCE_DATETIME.date()


def offset_reference_datetime(days):
    return None if days is None else REFERENCE_DATETIME + timedelta(days=days)


@pytest.fixture
def stock(spark):
    columns = f"material plant storage_location inventory_stock_type {STOCK_QUANTITY}"
    return staged(spark, entities.STOCK, columns, ("M", "P", "L", "01", "5"))


@pytest.fixture
def orders(spark):
    """Build sales item and schedule line DataFrames from (order, priority, days to confirmed date, open qty) rows."""
    rows = [
        ("1", "02", -3, "4"),
        ("2", "01", 5, "3"),
        ("3", "", 20, "4"),
        ("4", "02", None, "2"),
    ]
    item_columns = "sales_order sales_order_item material production_plant storage_location delivery_priority"
    line_columns = f"sales_order sales_order_item schedule_line confirmed_delivery_date {OPEN_QUANTITY}"
    return (
        staged(
            spark,
            entities.SALES_ITEM,
            item_columns,
            *[(order, "1", "M", "P", "L", priority) for order, priority, _, _ in rows],
        ),
        staged(
            spark,
            entities.SALES_LINE,
            line_columns,
            *[
                (order, "1", "1", offset_reference_datetime(days), qty)
                for order, _, days, qty in rows
            ],
        ),
    )


@pytest.fixture
def purchases(spark):
    item_columns = "purchase_order purchase_order_item material plant storage_location is_completely_delivered"
    line_columns = "purchasing_document purchasing_document_item schedule_line schedule_line_delivery_date"
    line = ("9", "1", "1", offset_reference_datetime(10), "6")
    return (
        staged(
            spark,
            entities.PURCHASE_ITEM,
            item_columns,
            ("9", "1", "M", "P", "L", False),
        ),
        staged(
            spark,
            entities.PURCHASE_LINE,
            f"{line_columns} schedule_line_order_quantity",
            line,
        ),
    )


def test_stock_is_allocated_by_priority_then_date(stock, orders):
    allocation = collect_by_key(
        allocate_stock(stock, *orders), "sales_order", "allocated_qty", "backorder_qty"
    )
    assert allocation == {"2": (3, 0), "1": (2, 2), "4": (0, 2), "3": (0, 4)}


def test_promise_date_is_first_date_supply_covers_cumulative_demand(
    stock, orders, purchases
):
    promise_dates_df = compute_promise_dates(
        *orders, build_supply_curve(stock, *purchases, AS_OF)
    )
    assert collect_by_key(
        promise_dates_df, "sales_order", "cumulative_demand", "promise_date", "at_risk"
    ) == {
        "1": (4, AS_OF, True),
        "2": (7, date(2025, 10, 11), True),
        "3": (11, date(2025, 10, 11), False),
        "4": (13, None, True),
    }


def test_time_phased_atp_reserves_surplus_for_later_demand(stock, orders, purchases):
    atp_df = compute_time_phased_atp(stock, *orders, *purchases, AS_OF)
    assert collect_by_key(atp_df, "due_date", "projected_qty", "promisable_qty") == {
        AS_OF: (-1, 0),
        date(2025, 10, 6): (-4, 0),
        date(2025, 10, 11): (2, 0),
        date(2025, 10, 21): (-2, 0),
    }


def test_transfers_match_greedy_per_unit_allocation(spark):
    rng = random.Random(5)
    atp = {
        material: {plant: rng.randint(-4, 4) for plant in "ABCDEF"}
        for material in range(60)
    }
    expected = Counter()
    for material, atp_by_plant in atp.items():
        sorted_plants = sorted(
            atp_by_plant, key=lambda plant: (-abs(atp_by_plant[plant]), plant)
        )
        surplus_units = [
            plant for plant in sorted_plants for _ in range(atp_by_plant[plant])
        ]
        shortage_units = [
            plant for plant in sorted_plants for _ in range(-atp_by_plant[plant])
        ]
        expected.update(
            (material, "PC", source, target)
            for source, target in zip(surplus_units, shortage_units)
        )

    balance_rows = [
        {
            "material": material,
            "material_base_unit": "PC",
            "plant": plant,
            "cum_atp": qty,
            "atp_with_po": qty,
        }
        for material, atp_by_plant in atp.items()
        for plant, qty in atp_by_plant.items()
    ]
    transfers_df = propose_transfers(
        spark.createDataFrame(pa.Table.from_pylist(balance_rows))
    )
    assert collect_row_counts(transfers_df) == Counter(
        (*route, qty) for route, qty in expected.items()
    )
