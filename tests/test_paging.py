import base64
import io
import json

import pyarrow as pa
import pytest

from stocklight.sources import service
from stocklight.sources.entities import BILLING_ITEM, PRODUCT, SALES_ITEM, STOCK
from stocklight.sources.service import Scan, pull_pages
from stocklight.staging import extracts, live
from tests.builders import build_odata_envelope

FIELDS = ["SalesOrder", "SalesOrderItem", "ProductionPlant"]
COLUMNS = ["sales_order", "sales_order_item", "production_plant"]
SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
# One order has most of the items, so page and key range boundaries fall within that order.
ROWS = sorted(
    (order, f"{item:03d}", "PQ"[item % 2])
    for order, item_count in zip("ABC", (2, 40, 3))
    for item in range(item_count)
)


def get_page_rows(key_range, page_size, skip=0, rows=ROWS):
    """Return up to seven rows in the key range, simulating a server-side page limit. Nulls sort first."""

    def to_sort_key(key):
        return [(part is not None, part) for part in key]

    def is_in_range(row):
        start = to_sort_key(key_range.after)
        end = to_sort_key(key_range.through)
        meets_lower_bound = (
            not start
            or row[: len(start)] > start
            or (key_range.resumed and row[: len(start)] == start)
        )
        return meets_lower_bound and row[: len(end)] <= end

    records = [
        dict(zip(FIELDS, row))
        for row in sorted(rows, key=to_sort_key)
        if is_in_range(to_sort_key(row))
    ]
    field_filter = key_range.having
    return [
        record
        for record in records
        if not field_filter or record[field_filter[0]] == field_filter[1]
    ][skip : skip + min(page_size, 7)]


def fetch_page_table(key_range, page_size):
    return pa.Table.from_pylist(get_page_rows(key_range, page_size))


def build_page_body(scan):
    return build_odata_envelope(
        *get_page_rows(scan.key_range, scan.page_size, scan.skip)
    )


def test_stock_is_scanned_per_plant_unless_full_scan_is_required():
    plant_scans = live.plan_scans([extracts.PLANT_STOCK], {})
    assert [scan.key_range.having for scan in plant_scans] == [
        ("Plant", plant) for plant in extracts.PLANTS
    ]
    assert {scan.page_size for scan in plant_scans} == {2000}
    assert live.plan_scans([extracts.PLANT_STOCK, extracts.ALL_STOCK], {}) == [
        Scan(STOCK)
    ]


def test_initial_extract_queries_service_for_key_boundaries(warehouse):
    def fake_fetch_products(scan):
        options = scan.query_options()
        assert (options["$top"], options["$select"]) == ("1", "Product")
        inline_count = (
            {"__count": "30000"} if options.get("$inlinecount") == "allpages" else {}
        )
        return json.dumps(
            {
                "d": {
                    **inline_count,
                    "results": [{"Product": options.get("$skip", "0").zfill(5)}],
                }
            }
        )

    def get_boundaries(num_ranges):
        return live.plan_key_boundaries(
            fake_fetch_products, warehouse, [extracts.PRODUCTS], num_ranges
        )[PRODUCT.name]

    assert get_boundaries(3) == [("09999",), ("19999",)]
    assert len(get_boundaries(1000)) == 5


@pytest.mark.parametrize(
    "entity, body",
    [
        (PRODUCT, "{}"),
        (STOCK, "<html>"),
        (STOCK, json.dumps({"error": "denied"})),
    ],
)
def test_invalid_response_fails_extract(spark, entity, body):
    with pytest.raises(Exception, match=f"{entity.name} answered"):
        pull_pages(spark, lambda scan: body, [Scan(entity)]).collect()


def test_missing_envelope_ends_lenient_scan_without_error(spark):
    assert pull_pages(spark, lambda scan: "{}", [Scan(STOCK)]).count() == 1
