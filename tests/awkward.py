"""Generate a synthetic extract dense in edge cases: nulls, blanks, padding, ties, duplicates and malformed pages.

Values are sampled from small pools to force key collisions and to put dates on the boundaries that the queries use.
"""

import random
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from stocklight.sources import entities
from stocklight.sources.entities import FieldKind
from stocklight.sources.tables import STAGED_ENTITIES
from tests.builders import (
    build_arrow_table,
    build_odata_envelope,
    build_page_table,
    build_response,
)

REFERENCE_DATETIME = datetime(2025, 10, 1)
BLANK_VALUES = ["", "  ", None]
MATERIALS = (
    ["M0"] * 8
    + [f"M{number}" for number in range(12)]
    + ["M1 ", "M2  ", "m1", "É1", "😀", "Ａ", "", " "]
)
DOCUMENT_NUMBERS = [f"{10**9 + offset:010d}" for offset in range(-10, 30)]
ITEM_NUMBERS = [f"{number:06d}" for number in range(0, 60, 10)]
DAY_OFFSETS = [
    -549,
    -548,
    -400,
    -366,
    -365,
    -184,
    -183,
    -120,
    -91,
    -90,
    -31,
    -30,
    -4,
    -3,
    -1,
    0,
    0,
    1,
    2,
    7,
    10,
    11,
    45,
]
TEXT_VALUES = [
    "plain",
    " padded ",
    'a "quote"',
    "a|b",
    "two\r\nlines",
    "tab\tand\\",
    "#1",
    "é😀",
    "x" * 1001,
    *BLANK_VALUES,
]

VALUES_BY_KIND = {
    FieldKind.NUMBER: DOCUMENT_NUMBERS + [None],
    FieldKind.CODE: ["A", "A ", "a", "B", "C", *BLANK_VALUES],
    FieldKind.TEXT: TEXT_VALUES,
    FieldKind.QUANTITY: [
        "0.000",
        "0.500",
        "-0.500",
        "1",
        "1",
        "2.500",
        "2.500",
        "3.125",
        "-4.000",
        "7",
        "90.000",
        None,
    ],
    FieldKind.TIMESTAMP: [
        REFERENCE_DATETIME + timedelta(days=day, hours=hour)
        for day in DAY_OFFSETS
        for hour in (0, 23)
    ]
    + [None] * 6,
    FieldKind.FLAG: [False, False, True, None],
    FieldKind.INTEGER: [-1, 0, 7, 30, None],
    FieldKind.FLOAT: [0.0, 2.5, None],
}
VALUES_BY_COLUMN_GROUP = {
    "material product product_old_id": MATERIALS + [None],
    "plant production_plant": [
        "7500",
        "7500",
        "7500 ",
        "750B",
        "7510",
        "9000",
        *BLANK_VALUES,
    ],
    "storage_location": ["AA00", "AA00 ", "BB00", "AA30", *BLANK_VALUES],
    "inventory_stock_type": [
        "01",
        "01",
        "01 ",
        "02",
        "03",
        "04",
        "05",
        "06",
        "07",
        "10",
        "10",
        "blank",
        *BLANK_VALUES,
    ],
    "material_base_unit requested_quantity_unit": [
        "PC",
        "PC",
        "PC",
        "PC ",
        "EA",
        "",
        None,
    ],
    "language_code": ["EN", "EN ", "en", "DE"],
    "product_hierarchy": [
        "410100001",
        "410100002 ",
        "041090001",
        "410198",
        "999999001",
        "410",
        *BLANK_VALUES,
    ],
    "sales_organization": ["7499", "7500", "7500 ", "750B", "7599", "7600"],
    "sales_document_rjcn_reason": ["Z1", "\t", *BLANK_VALUES, *BLANK_VALUES],
    "goods_movement_status": ["A", "B ", "C", "C", "C ", "c", None],
    "schedule_line": ["0001", "0002", "0003", "0004"],
    "sales_order_item purchase_order_item purchasing_document_item delivery_document_item": ITEM_NUMBERS,
    "higher_level_item reference_sd_document_item billing_document_item sales_document_item": ITEM_NUMBERS
    + BLANK_VALUES,
}
VALUES_BY_COLUMN = {
    name: pool
    for names, pool in VALUES_BY_COLUMN_GROUP.items()
    for name in names.split()
}
ROW_COUNTS = {
    "A_Product": 30,
    "A_ProductDescription": 30,
    "A_ProductSalesDelivery": 50,
    "A_ProfitCenter": 12,
}
EXACT_DUPLICATE_ENTITY_PREFIXES = ("A_SalesOrder", "A_Purchase", "A_InbDelivery")

# Synthetic response bodies and dates, deliberately malformed.
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[1]",
    '{"d":{}}',
    '{"D":{"results":[]}}',
    '{"d":{"results":{}}}',
    build_odata_envelope() + "x",
]
BAD_DATES = [
    "",
    "n/a",
    "/Date()/",
    "/Date(-86400000)/",
    "/Date(999999999999999)/",
    "2024-02-30",
    "2024-03-01T10:00:00",
]
HIERARCHY_LINES = [
    "PH2Number;PH2Name;PH3Number;PH3Name;PH4Number;PH4Name",
    "410100;TOOLS;410100001;A;410100001001;B",
    "410100;Tools ;410100001;A;410100001002;C",
    "",
    '410198;"ROPES; 3"" CHAINS";;;;',
    "041090;;1;2;3;4",
    "041090",
    ";NO CODE",
]


def write_edge_case_extract(output_dir, seed, num_rows=400):
    rng = random.Random(seed)
    for name, entity in STAGED_ENTITIES.items():
        pq.write_table(
            build_arrow_table(entity, _generate_rows(rng, entity, num_rows)),
            output_dir / f"{name}.parquet",
        )
    lines = {
        "line_no": range(5, 5 + len(HIERARCHY_LINES)),
        "line_text": HIERARCHY_LINES,
    }
    pq.write_table(pa.table(lines)[::-1], output_dir / "hierarchy_csv_lines.parquet")

    unstaged = [
        entities.BILLING_HEADER,
        entities.BILLING_ITEM,
        entities.PROFIT_CENTER,
        entities.PROFIT_CENTER_TEXT,
    ]
    scans = [
        ("full", entity, num_rows)
        for entity in [*STAGED_ENTITIES.values(), *unstaged, entities.BILLING_ITEM]
    ]
    scans += [
        ("delta", entity, num_rows // 60)
        for entity in [entities.PRODUCT, entities.STOCK] * 3
    ]
    responses = [
        row
        for scan_id, scan in enumerate(scans)
        for row in _generate_scan_responses(rng, scan_id, *scan)
    ]
    rng.shuffle(responses)
    pq.write_table(build_page_table(responses), output_dir / "odata_pages.parquet")

    partners = [entities.COMPANY_CODE, entities.BUSINESS_PARTNER, entities.CUSTOMER]
    responses = [
        row
        for scan_id, entity in enumerate(partners)
        for row in _generate_scan_responses(rng, scan_id, "full", entity, 50)
    ]
    pq.write_table(build_page_table(responses), output_dir / "partner_pages.parquet")


def _generate_rows(rng, entity, num_rows):
    exact_duplicates_only = entity.name.startswith(EXACT_DUPLICATE_ENTITY_PREFIXES)
    key_columns = ["material"] if entity is entities.STOCK else entity.key_columns
    non_null_columns = key_columns if entity in STAGED_ENTITIES.values() else []

    def sample_value(name, kind):
        return rng.choice(
            [
                v
                for v in VALUES_BY_COLUMN.get(name, VALUES_BY_KIND[kind])
                if v is not None or name not in non_null_columns
            ]
        )

    row_count = min(ROW_COUNTS.get(entity.name, num_rows), num_rows)
    rows = [
        {name: sample_value(name, kind) for name, kind in entity.columns.items()}
        for _ in range(row_count)
    ]
    if exact_duplicates_only:
        rows = list(
            {
                tuple(row[name] for name in non_null_columns): row for row in rows
            }.values()
        )
    return (
        rows
        if entity is entities.SALES_ORDER
        else rows + rng.sample(rows, len(rows) // 5)
    )


def _build_api_record(rng, entity, row):
    record = {"__metadata": {"uri": "u"}, "to_Other": {"__deferred": {"uri": "u"}}}
    for (field, kind), value in zip(entity.fields.items(), row.values()):
        if kind is FieldKind.TIMESTAMP and value:
            millis = (value - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            is_malformed = rng.random() < (0.5 if field == "ExchangeRateDate" else 0.15)
            value = rng.choice(
                BAD_DATES
                if is_malformed
                else [f"/Date({millis})/", f"/Date({millis}+0060)/"]
            )
        elif field == "CreationTime":
            value = rng.choice(["PT13H05M09S", "PT00H00M00S", "PT", "13:05", None])
        if value is not None or rng.random() < 0.5:
            record[field] = value
    if rng.random() < 0.1 and entity is not entities.PRODUCT:
        record["Extra"] = rng.choice(
            [None, 1, "one", [1], {}, {"a": {"b": {"c": {"d": True}}}}]
        )
    return record


def _generate_scan_responses(rng, scan_id, feed, entity, num_rows):
    rows = _generate_rows(rng, entity, num_rows)
    records = [_build_api_record(rng, entity, row) for row in rows]
    if entity.name.startswith(EXACT_DUPLICATE_ENTITY_PREFIXES):
        records = [records[rows.index(row)] for row in rows]
    for page_no in count(1):
        page_size = rng.randint(1, 40)
        page, records = records[:page_size], records[page_size:]
        attempts = [
            (0.95, 200, build_odata_envelope(*page)),
            (0.2, 200, build_odata_envelope(*page[1:])),
            (0.2, rng.choice([500, None]), build_odata_envelope(*page)),
            (0.4, 200, rng.choice([*BAD_BODIES, build_odata_envelope(*page)[:-2]])),
        ]
        for probability, status, body in attempts:
            if rng.random() < probability:
                yield build_response(entity, body, page_no, scan_id, status, feed)
        if not page:
            return
