"""Row builders for hand-calculated test cases. All values are synthetic.

Each builder returns a list of (table name, row) pairs. Rows default to material M, plant P and storage
location L. Dates are specified as day offsets from the extract date.
"""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from stocklight.models.inventory import STOCK_QUANTITY
from stocklight.models.sales import OPEN_QUANTITY
from stocklight.sources.tables import STAGED_ENTITIES
from tests.awkward import HIERARCHY_LINES, REFERENCE_DATETIME
from tests.builders import (
    build_arrow_table,
    build_odata_envelope,
    build_page_table,
    build_response,
)


def moment(day_offset):
    return (
        None if day_offset is None else REFERENCE_DATETIME + timedelta(days=day_offset)
    )


def day(day_offset):
    return moment(day_offset).date()


def format_odata_date(day_offset):
    return f"/Date({(moment(day_offset) - REFERENCE_DATETIME.replace(1970, 1, 1)) // timedelta(milliseconds=1)})/"


def product(product_id, **extra_fields):
    return [("products", {"product": product_id, **extra_fields})]


def description(product_id, text, language="EN"):
    return [
        (
            "product_descriptions",
            {
                "product": product_id,
                "language_code": language,
                "product_description": text,
            },
        )
    ]


def build_product_sales_delivery_rows(product_id, hierarchy_code, organization="O"):
    keys = {
        "product": product_id,
        "product_sales_org": organization,
        "product_distribution_chnl": "C",
    }
    return [("product_sales_delivery", keys | {"product_hierarchy": hierarchy_code})]


def hierarchy(*lines):
    return [("hierarchy", line) for line in lines]


def stock(qty, material="M", plant="P", location="L", kind="01", unit="PC"):
    stock_keys = {"material": material, "plant": plant, "storage_location": location}
    return [
        (
            "plant_stock",
            stock_keys
            | {
                "inventory_stock_type": kind,
                "material_base_unit": unit,
                STOCK_QUANTITY: qty,
            },
        )
    ]


def order(order_id, created=None, organization="7500"):
    return [
        (
            "sales_orders",
            {
                "sales_order": order_id,
                "sales_organization": organization,
                "creation_date": moment(created),
            },
        )
    ]


def item(
    order_id,
    qty=None,
    material="M",
    plant="P",
    location="L",
    position="1",
    unit="PC",
    rejected=None,
    **extra_fields,
):
    keys = {"sales_order": order_id, "sales_order_item": position}
    stock_keys = {
        "material": material,
        "production_plant": plant,
        "storage_location": location,
    }
    attributes = {
        "requested_quantity": qty,
        "requested_quantity_unit": unit,
        "sales_document_rjcn_reason": rejected,
    }
    return [("sales_order_items", keys | stock_keys | attributes | extra_fields)]


def line(order_id, open_qty=None, confirmed=None, position="1", **extra_fields):
    keys = {"sales_order": order_id, "sales_order_item": "1", "schedule_line": position}
    return [
        (
            "sales_schedule_lines",
            keys
            | {OPEN_QUANTITY: open_qty, "confirmed_delivery_date": moment(confirmed)}
            | extra_fields,
        )
    ]


def build_open_sales_item_rows(order_id, open_qty, confirmed=None, **item_kwargs):
    """Build rows for a sales order item with one open schedule line."""
    return item(order_id, **item_kwargs) + line(order_id, open_qty, confirmed)


def purchase(
    order_id,
    material="M",
    plant="P",
    location="L",
    delivered=False,
    price=None,
    **extra_fields,
):
    keys = {"purchase_order": order_id, "purchase_order_item": "1"}
    stock_keys = {"material": material, "plant": plant, "storage_location": location}
    return [
        (
            "purchase_order_items",
            keys
            | stock_keys
            | {"is_completely_delivered": delivered, "net_price_amount": price}
            | extra_fields,
        )
    ]


def build_purchase_line_rows(order_id, qty, due=None, position="1", committed=None):
    keys = {
        "purchasing_document": order_id,
        "purchasing_document_item": "1",
        "schedule_line": position,
    }
    quantities = {
        "schedule_line_order_quantity": qty,
        "schedule_line_committed_quantity": committed,
    }
    return [
        (
            "purchase_schedule_lines",
            keys | quantities | {"schedule_line_delivery_date": moment(due)},
        )
    ]


def build_inbound_delivery_rows(
    delivery_id, qty, arrival=None, status="C", of=None, material="M"
):
    keys = {"delivery_document": delivery_id, "delivery_document_item": "1"}
    foreign_keys = {
        "reference_sd_document": of,
        "reference_sd_document_item": "1",
        "material": material,
        "plant": "P",
    }
    attributes = {
        "actual_delivery_quantity": qty,
        "product_availability_date": moment(arrival),
        "goods_movement_status": status,
    }
    return [("inbound_delivery_items", keys | foreign_keys | attributes)]


def page(entity, *records, feed="full", table="odata_pages"):
    """Build an OData page row. Each page is written as a separate scan, with scan IDs in input order."""
    return [(table, build_response(entity, build_odata_envelope(*records), feed=feed))]


def write_extract(output_dir, *row_lists):
    def get_table_rows(table_name):
        return [row for rows in row_lists for table, row in rows if table == table_name]

    for table_name, entity in STAGED_ENTITIES.items():
        pq.write_table(
            build_arrow_table(entity, get_table_rows(table_name)),
            output_dir / f"{table_name}.parquet",
        )
    for table_name in ("odata_pages", "partner_pages"):
        scans = [
            row | {"scan_id": scan_id}
            for scan_id, row in enumerate(get_table_rows(table_name))
        ]
        pq.write_table(build_page_table(scans), output_dir / f"{table_name}.parquet")
    lines = [HIERARCHY_LINES[0], *get_table_rows("hierarchy")]
    pq.write_table(
        pa.table({"line_no": range(len(lines)), "line_text": lines}),
        output_dir / "hierarchy_csv_lines.parquet",
    )
    return str(output_dir)
