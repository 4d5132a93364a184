from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from stocklight.models.calendar import build_date_dimension
from stocklight.models.inventory import (
    STOCK_MEASURES,
    STOCK_QUANTITY,
    build_inventory_position,
)
from stocklight.models.mart import (
    build_mart_from_staging,
    build_product_dimension_from_staging,
)
from stocklight.models.purchasing import aggregate_purchase_supply
from stocklight.models.sales import (
    SCHEDULE_MEASURES,
    future_demand,
    aggregate_sales_demand,
)
from stocklight.sources import entities
from stocklight.sources.hierarchy import build_level2_mapping, read_hierarchy_file
from tests.awkward import HIERARCHY_LINES
from tests.builders import StubTables, collect_by_key, collect_row_counts, staged

AS_OF = date(2025, 10, 1)


def stock(spark, *rows):
    """Create a stock DataFrame for material M from (plant, location, stock type, quantity[, unit]) rows."""
    columns = f"material plant storage_location inventory_stock_type {STOCK_QUANTITY} material_base_unit"
    return staged(
        spark, entities.STOCK, columns, *[("M", *row, "PC")[:6] for row in rows]
    )


def create_sales_items_df(spark, *rows):
    columns = "material sales_order_item sales_order production_plant storage_location requested_quantity"
    rows = [("M", "10", *row, None)[:7] for row in rows]
    return staged(
        spark, entities.SALES_ITEM, f"{columns} sales_document_rjcn_reason", *rows
    )


def create_sales_lines_df(spark, *rows):
    columns = " ".join(
        ["sales_order_item", "sales_order", "schedule_line", *SCHEDULE_MEASURES]
    )
    return staged(spark, entities.SALES_LINE, columns, *[("10", *row) for row in rows])


def create_purchase_items_df(spark, *rows):
    columns = "material purchase_order_item purchase_order plant storage_location is_completely_delivered"
    return staged(
        spark, entities.PURCHASE_ITEM, columns, *[("M", "10", *row) for row in rows]
    )


def create_purchase_lines_df(spark, *rows):
    columns = (
        "purchasing_document_item purchasing_document schedule_line_delivery_date"
        " schedule_line_order_quantity schedule_line_committed_quantity"
    )
    return staged(
        spark, entities.PURCHASE_LINE, columns, *[("10", *row) for row in rows]
    )


def test_mart_computes_atp_for_one_material_across_four_plants(spark):
    # Per location: unrestricted stock, sales item count, ordered/confirmed/delivered/open sales qty, purchase qty.
    inputs_by_location = {
        ("7500", "DE94"): (2, 2, 2, 2, 2, 0, 0),
        ("750B", "DE02"): (1, 4, 5, 4, 3, 1, 3),
        ("7510", "FR00"): (0, 5, 5, 5, 4, 1, 4),
        ("7520", "UK2V"): (0, 0, 0, 0, 0, 0, 0),
        ("7520", "UK30"): (0, 1, 1, 1, 1, 0, 0),
        ("7520", "UK00"): (0, 6, 6, 6, 5, 1, 1),
    }
    stock_rows = [
        ("750B", "", "10", "3"),
        ("7510", None, "10", "2"),
        ("7520", " ", "10", "1"),
    ]
    sales_items = []
    sales_lines = []
    purchase_items = []
    purchase_lines = []
    for (plant, location), (
        unrestricted,
        item_count,
        ordered,
        confirmed,
        delivered,
        open_qty,
        purchase_qty,
    ) in inputs_by_location.items():
        stock_rows.append((plant, location, "01", str(unrestricted)))
        sales_items += [
            (
                f"{location}{n}",
                plant,
                location,
                str(1 if n else ordered - item_count + 1),
            )
            for n in range(item_count)
        ]
        sales_lines.append(
            (f"{location}0", "1", *map(str, (ordered, confirmed, delivered, open_qty)))
        )
        purchase_items.append((location, plant, location, not purchase_qty))
        purchase_lines.append((location, None, str(purchase_qty), "0"))
    tables = StubTables(
        spark,
        plant_stock=stock(spark, *stock_rows),
        sales_order_items=create_sales_items_df(spark, *sales_items),
        sales_schedule_lines=create_sales_lines_df(spark, *sales_lines),
        purchase_order_items=create_purchase_items_df(spark, *purchase_items),
        purchase_schedule_lines=create_purchase_lines_df(spark, *purchase_lines),
    )
    measures = [
        "ib_shipping_notification",
        "requested_quantity",
        "sales_order_item_count",
        "purchase_order_qty",
    ]
    assert collect_by_key(
        build_mart_from_staging(tables, AS_OF),
        "storage_location",
        *measures,
        "cum_atp",
        "atp_with_po",
        "estimated_atp",
    ) == {
        "DE94": (0, 2, 2, 0, 2, 2, 2),
        "DE02": (3, 5, 4, 3, 0, 3, 3),
        "FR00": (2, 5, 5, 4, -1, 3, 3),
        "UK2V": (0, None, None, 0, 0, 0, 0),
        "UK30": (0, 1, 1, 0, 0, 0, 0),
        "UK00": (1, 6, 6, 1, -1, 0, 0),
    }


def test_stock_is_rounded_per_row_and_only_null_type_counts_as_blank(spark):
    rows = [("01", "0.500"), ("01", "0.500"), (None, "5"), ("", "5"), ("03", "5")]
    position = build_inventory_position(
        stock(spark, *[("P", "AA00", *row) for row in rows])
    ).first()
    assert [position[measure] for measure in STOCK_MEASURES.values()] == [
        2,
        0,
        0,
        0,
        0,
        0,
        0,
        5,
    ]
    assert position.total_on_hand == 2


def test_unassigned_inbound_stock_is_allocated_to_sole_location_or_max_main_location(
    spark,
):
    expected_by_plant = {
        "only location": {("AA30", "PC"): 3},
        "main locations": {("AA00", "PC"): 0, ("BB00", "PC"): 3, ("CC30", "PC"): 0},
        "main location in two units": {("AA00", "PC"): 3, ("AA00", "EA"): 3},
        "other location in two units": {("AA30", "PC"): 0, ("AA30", "EA"): 0},
        "no main location": {("AA30", "PC"): 0, ("AA94", "PC"): 0},
        "no location": {},
        None: {("AA00", "PC"): 0},
    }
    unassigned_rows = [
        (plant, blank, "10", "1")
        for plant in expected_by_plant
        for blank in (None, "", "  ")
    ]
    assigned_rows = [
        (plant, location, "01", "9", unit)
        for plant, allocations in expected_by_plant.items()
        for location, unit in allocations
    ]
    position_df = build_inventory_position(
        stock(spark, *unassigned_rows, *assigned_rows)
    )
    assert collect_row_counts(
        position_df,
        "plant",
        "storage_location",
        "material_base_unit",
        "inbound_shipping_qty",
    ) == Counter(
        (plant, *key, inbound_qty)
        for plant, allocations in expected_by_plant.items()
        for key, inbound_qty in allocations.items()
    )


def test_sales_demand_avoids_schedule_line_fanout_but_counts_duplicate_items(spark):
    items_df = create_sales_items_df(
        spark,
        ("1", "P", "two lines", "5"),
        ("2", "P", "no line", None, " "),
        *[("3", "P", "copied", "1", "")] * 2,
        ("4", "P", "rejected", "1", "Z1"),
    )
    lines_df = create_sales_lines_df(
        spark,
        *[
            (order, line, "2", "2", None, "1")
            for order, line in ["11", "12", "31", "41", "91"]
        ],
    )
    measures = ["requested_quantity", *SCHEDULE_MEASURES, "sales_order_item_count"]
    assert collect_by_key(
        aggregate_sales_demand(items_df, lines_df), "storage_location", *measures
    ) == {
        "two lines": (5, 4, 4, 0, 2, 1),
        "no line": (None, 0, 0, 0, 0, 1),
        "copied": (2, 4, 4, 0, 2, 2),
    }


def test_future_demand_includes_as_of_date_and_requires_open_header(spark):
    today = datetime(2025, 10, 1)
    late_yesterday = datetime(2025, 9, 30, 23, 59)
    headers = [
        ("1", today, "A"),
        ("2", today, "B "),
        ("3", today, "C"),
        ("4", late_yesterday, "A"),
        ("5", None, "A"),
    ]
    columns = "sales_order requested_delivery_date overall_total_delivery_status"
    items_df = create_sales_items_df(
        spark, *[(order, "P", order, "1") for order in "123456"]
    )
    demand_df = future_demand(
        staged(spark, entities.SALES_ORDER, columns, *headers), items_df, AS_OF
    )
    assert collect_by_key(demand_df, "storage_location", "future_requested_qty") == {
        "1": 1,
        "2": 1,
    }


def test_supply_prefers_committed_quantity_and_includes_overdue_lines(spark):
    delivered_by_order = {"1": False, "2": True, "3": None, "without lines": False}
    items_df = create_purchase_items_df(
        spark,
        *[(order, "P", order, flag) for order, flag in delivered_by_order.items()],
    )
    schedule = [
        (datetime(2025, 9, 30), "10", "0"),
        (datetime(2025, 10, 1), "10", "4"),
        (None, "10", None),
    ]
    lines_df = create_purchase_lines_df(
        spark, *[(order, *line) for order in "123" for line in schedule]
    )
    assert collect_row_counts(aggregate_purchase_supply(items_df, lines_df, AS_OF)) == {
        ("M", "P", "1", 30, 4, 4, 24): 1
    }


def test_mart_matches_padded_join_keys_keeps_decimals_and_requires_stock_row(spark):
    tables = StubTables(
        spark,
        plant_stock=stock(spark, ("P", "AA00", "01", "1")),
        sales_order_items=create_sales_items_df(
            spark, ("1", "P", "AA00 ", "1"), ("2", "P", "aa00", "1")
        ),
        sales_schedule_lines=create_sales_lines_df(
            spark, *[(order, "1", "1", "1", "0", "0.125") for order in "12"]
        ),
    )
    assert collect_row_counts(
        build_mart_from_staging(tables), "storage_location", "cum_atp"
    ) == {("AA00", Decimal("0.875")): 1}


def test_product_dimension_uses_min_non_empty_hierarchy_and_fans_out_by_description(
    spark,
):
    hierarchy_rows = [
        ("A", ""),
        ("A", "750002001"),
        ("A", "750001001"),
        ("B", ""),
        ("B", None),
        ("C", "999999001"),
    ]
    description_rows = [("A", "EN", "one"), ("A ", "EN", "two"), ("B", "en", "three")]
    tables = StubTables(
        spark,
        mapping=[("750001", "First"), (None, "No code")],
        products=staged(spark, entities.PRODUCT, "product", *zip("AABCD")),
        product_descriptions=staged(
            spark,
            entities.PRODUCT_DESCRIPTION,
            "product language_code product_description",
            *description_rows,
        ),
        product_sales_delivery=staged(
            spark,
            entities.PRODUCT_SALES_DELIVERY,
            "product product_hierarchy",
            *hierarchy_rows,
        ),
    )
    assert collect_row_counts(
        build_product_dimension_from_staging(tables).drop(
            "material_group_code", "product_type"
        )
    ) == Counter(
        [
            ("A", "one", "750001001", "First"),
            ("A", "two", "750001001", "First"),
            ("B", None, "", None),
            ("C", None, "999999001", None),
            ("D", None, None, None),
        ]
    )


def test_non_numeric_stock_quantity_raises(spark):
    with pytest.raises(Exception, match="is not a number: abc"):
        build_inventory_position(stock(spark, ("P", "AA00", "03", "abc"))).collect()


def test_hierarchy_mapping_preserves_leading_zeros_quotes_and_name_variants(
    spark, tmp_path
):
    path = tmp_path / "hierarchy.csv"
    path.write_text("\n".join(HIERARCHY_LINES), encoding="utf-8")
    assert list(
        map(
            tuple, build_level2_mapping(read_hierarchy_file(spark, str(path))).collect()
        )
    ) == [
        ("041090", None),
        ("410100", "TOOLS"),
        ("410100", "Tools "),
        ("410198", 'ROPES; 3" CHAINS'),
        (None, "NO CODE"),
    ]


def test_date_dimension_row_count_and_attributes(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Santiago"})
    attributes = [
        "date",
        "day_of_week",
        "week_of_year",
        "day_name",
        "month_name",
        "is_weekend",
        "fiscal_year",
    ]
    rows_by_date = collect_by_key(
        build_date_dimension(spark), "date_short", *attributes
    )
    assert len(rows_by_date) == 7671
    assert rows_by_date[date(2021, 1, 1)] == (
        datetime(2021, 1, 1),
        4,
        53,
        "Friday",
        "January",
        0,
        2020,
    )
    assert rows_by_date[date(2024, 3, 31)] == (
        datetime(2024, 3, 31),
        6,
        13,
        "Sunday",
        "March",
        1,
        2023,
    )
    assert rows_by_date[date(2024, 9, 8)] == (
        datetime(2024, 9, 8),
        6,
        36,
        "Sunday",
        "September",
        1,
        2024,
    )
