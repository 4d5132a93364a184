import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error, variant_get

from stocklight.definitions import resolve_sql_definition
from stocklight.sinks.warehouse import MissingTableError, Warehouse
from stocklight.sources.entities import (
    BILLING_ITEM,
    PRODUCT,
    SALES_ITEM,
    SALES_ORDER,
    STOCK,
)
from stocklight.sources.pages import FULL, ParsedPages, parse_responses, read_entity
from stocklight.sources.queries import odata_page_decode
from stocklight.staging import changes, extracts, queries
from stocklight.staging.load import (
    FAILED_RESPONSES,
    INCOMPLETE_SCANS,
    IncompleteScanError,
    StagingArea,
    load_staging,
    summarize_staging,
)
from tests.builders import (
    collect_by_key,
    build_odata_envelope,
    create_pages_df,
    build_response,
    collect_row_counts,
)
from tests.compare import run_sql

PRODUCT_RECORD = {"Product": "P1"}


def test_parse_responses_assigns_verdict_and_record_count(spark):
    # The malformed bodies are synthetic test data.
    cases = [
        (PRODUCT, 200, build_odata_envelope(PRODUCT_RECORD, PRODUCT_RECORD), "data", 2),
        (PRODUCT, 200, f" {build_odata_envelope()}\n", "end", 0),
        (PRODUCT, 500, build_odata_envelope(PRODUCT_RECORD), "http_error", None),
        (PRODUCT, None, None, "http_error", None),
        (PRODUCT, 200, None, "malformed", None),
        (PRODUCT, 200, build_odata_envelope(PRODUCT_RECORD)[:-1], "malformed", None),
        (PRODUCT, 200, build_odata_envelope(PRODUCT_RECORD) + "]", "malformed", None),
        (PRODUCT, 200, build_odata_envelope(PRODUCT_RECORD) * 2, "malformed", None),
        (
            PRODUCT,
            200,
            f"{build_odata_envelope(PRODUCT_RECORD)},{build_odata_envelope(PRODUCT_RECORD)}",
            "malformed",
            None,
        ),
        (
            PRODUCT,
            200,
            build_odata_envelope(PRODUCT_RECORD).replace('"', "'"),
            "malformed",
            None,
        ),
        (PRODUCT, 200, f"[{build_odata_envelope(PRODUCT_RECORD)}]", "malformed", None),
        (PRODUCT, 200, '{"d":{"Results":[]}}', "envelope_missing", None),
        (BILLING_ITEM, 200, '{"d":{"results":"[]"}}', "envelope_missing", None),
        (STOCK, 200, '{"d":{}}', "treated_as_end", None),
    ]
    pages_df = create_pages_df(
        spark,
        *[
            build_response(entity, body, status=status)
            for entity, status, body, _, _ in cases
        ],
    )
    verdicts = collect_by_key(
        parse_responses(pages_df), "page_id", "verdict", "record_count"
    )
    assert verdicts == {
        page_id: case[3:] for page_id, case in enumerate(cases, start=1)
    }


def test_duplicate_json_field_does_not_drop_records(spark, warehouse):
    pages_df = create_pages_df(
        spark,
        build_response(
            PRODUCT,
            '{"d":{"results":[{"Product":"old","Product":"new"},{"Product":"P2"}]}}',
        ),
    )
    assert collect_row_counts(parse_responses(pages_df), "verdict") == {("data",): 1}
    load_staging(pages_df, warehouse, [extracts.PRODUCTS])
    assert collect_row_counts(warehouse.read(extracts.PRODUCTS.table)) == {
        ("new",): 1,
        ("P2",): 1,
    }


def test_both_readers_use_first_valid_response_per_page(spark):
    pages_df = create_pages_df(
        spark,
        build_response(PRODUCT, "<html>"),
        build_response(
            PRODUCT, build_odata_envelope({"Product": "second page"}), page_no=2
        ),
        build_response(
            PRODUCT, build_odata_envelope({"Product": "retry"}, {"Product": "retry"})
        ),
        build_response(PRODUCT, build_odata_envelope({"Product": "delivered again"})),
        build_response(PRODUCT, build_odata_envelope(), page_no=3),
        build_response(
            PRODUCT, build_odata_envelope({"Product": "after the end"}), page_no=3
        ),
    )
    expected = {("retry",): 2, ("second page",): 1}
    assert (
        collect_row_counts(read_entity(pages_df, FULL, PRODUCT), "product") == expected
    )
    assert (
        collect_row_counts(
            ParsedPages(pages_df).records(),
            variant_get("record", "$.Product", "string"),
        )
        == expected
    )


def test_decoded_records_match_source_records(spark, awkward_extract):
    def index_by_position(table):
        return {
            (row["page_id"], row["position"]): json.loads(row["record"])
            for row in table.to_pylist()
        }

    expected = run_sql(resolve_sql_definition("page_records"), awkward_extract)
    assert index_by_position(
        odata_page_decode(spark, awkward_extract).toArrow()
    ) == index_by_position(expected)


def test_load_infers_schema_from_all_source_fields(spark, warehouse):
    common = {
        "__metadata": {"uri": "u"},
        "to_Text": {"__deferred": {"uri": "u"}},
        "Material": "007 ",
    }
    first = {
        "Flag": True,
        "Count": 1,
        "Rate": 1,
        "Mixed": 1,
        "Seen": "/Date(0)/",
        "Never": None,
        "Batch": "B",
    }
    second = {
        "Rate": 2.5,
        "Mixed": "x",
        "batch": "b",
        "It's": "",
        "A": {"B": {"C": {"D": {"E": [1]}}}},
        "Hollow": {},
    }
    pages_df = create_pages_df(
        spark,
        build_response(STOCK, build_odata_envelope(common | first, common | second)),
    )
    load_staging(pages_df, warehouse, [extracts.ALL_STOCK])
    stored_df = Warehouse(spark, warehouse.root.path).read(extracts.ALL_STOCK.table)
    assert stored_df.orderBy("rate").toArrow().to_pydict() == {
        "material": ["007 ", "007 "],
        "batch": ["B", None],
        "batch_2": [None, "b"],
        "flag": [True, None],
        "count": [1, None],
        "rate": [1.0, 2.5],
        "mixed": ["1", "x"],
        "seen": [datetime(1970, 1, 1), None],
        "never": [None, None],
        "it_s": [None, ""],
        "a_b_c_d_e": [None, "[1]"],
    }


def test_non_object_records_become_null_rows_and_irregular_field_names_become_columns(
    spark, warehouse
):
    pages_df = create_pages_df(
        spark,
        build_response(
            STOCK,
            build_odata_envelope(
                None, 1, [], {}, {"Material": "M", "": 1, "a b,c`[d]'\"": 2}
            ),
        ),
    )
    load_staging(pages_df, warehouse, [extracts.ALL_STOCK])
    assert collect_row_counts(warehouse.read(extracts.ALL_STOCK.table)) == {
        (None, None, None): 4,
        ("M", 1, 2): 1,
    }
    assert collect_row_counts(read_entity(pages_df, FULL, STOCK), "material") == {
        (None,): 4,
        ("M",): 1,
    }


def test_staging_area_conforms_tables_to_declared_schema(spark, warehouse):
    headers = [
        {"SalesOrganization": "7500", "CreationDate": text}
        for text in ("/Date(0)/", "unknown")
    ]
    selected_extracts = [extracts.SALES_ORDERS, extracts.SALES_ITEMS]
    load_staging(
        create_pages_df(
            spark, build_response(SALES_ORDER, build_odata_envelope(*headers))
        ),
        warehouse,
        selected_extracts,
    )
    summary_df = summarize_staging(
        warehouse, [extract.table for extract in selected_extracts]
    )
    assert collect_row_counts(summary_df) == Counter(
        [("STG_SalesOrder", 2, 2, 0), ("STG_SalesOrderItem", 0, 0, 0)]
    )
    assert collect_row_counts(
        StagingArea(warehouse)["sales_orders"], "creation_date"
    ) == {(datetime(1970, 1, 1),): 1, (None,): 1}
    assert StagingArea(warehouse)["sales_order_items"].columns == list(
        SALES_ITEM.columns
    )


def test_field_selection_adds_key_and_plant_filter_allows_plants_without_stock(
    spark, warehouse
):
    pages_df = create_pages_df(
        spark,
        build_response(
            PRODUCT,
            build_odata_envelope(
                PRODUCT_RECORD | {"ProductType": "T", "Division": "D"}
            ),
        ),
        build_response(
            STOCK,
            build_odata_envelope({"Plant": "1"}, {"Plant": "1 "}, {"Plant": "2"}),
            scan_id=2,
        ),
    )
    load_staging(
        pages_df,
        warehouse,
        [
            extracts.PRODUCTS.selecting(["ProductType"]),
            extracts.build_plant_stock_extract(["1", "9"]),
        ],
    )
    assert warehouse.read("STG_Product").first().asDict() == {
        "product_type": "T",
        "product": "P1",
    }
    assert collect_row_counts(warehouse.read("STG_MaterialStockPlant")) == {("1",): 1}


def test_strict_load_reports_missing_page_without_writing_staging_tables(
    spark, warehouse
):
    pages_df = create_pages_df(
        spark,
        build_response(PRODUCT, build_odata_envelope(PRODUCT_RECORD)),
        build_response(PRODUCT, "busy", page_no=2, status=503),
        build_response(PRODUCT, build_odata_envelope(), page_no=3),
    )
    with pytest.raises(IncompleteScanError):
        load_staging(pages_df, warehouse, [extracts.PRODUCTS], strict=True)
    assert collect_row_counts(warehouse.read(FAILED_RESPONSES), "verdict", "body") == {
        ("http_error", "busy"): 1
    }
    assert collect_by_key(
        warehouse.read(INCOMPLETE_SCANS), "scan_id", "resume_page_no"
    ) == {1: 2}
    assert not warehouse.parts("STG_Product")


def test_entity_set_without_pages_is_incomplete_and_does_not_truncate_table(
    spark, warehouse
):
    load_staging(
        create_pages_df(
            spark,
            build_response(
                PRODUCT, build_odata_envelope(PRODUCT_RECORD | {"Unlisted": 1})
            ),
        ),
        warehouse,
        [extracts.PRODUCTS],
    )
    stock_pages_df = create_pages_df(
        spark, build_response(STOCK, build_odata_envelope())
    )
    with pytest.raises(IncompleteScanError):
        load_staging(
            stock_pages_df,
            warehouse,
            [extracts.PRODUCTS, extracts.ALL_STOCK],
            strict=True,
        )
    assert load_staging(stock_pages_df, warehouse, [extracts.PRODUCTS]) == []
    assert collect_row_counts(
        warehouse.read(INCOMPLETE_SCANS), "entity", "scan_id"
    ) == {(PRODUCT.name, None): 1}
    assert collect_row_counts(warehouse.read("STG_Product")) == {("P1",): 1}


def test_restart_writes_only_missing_tables(spark, warehouse):
    class FailingStockWarehouse(Warehouse):
        def replace(self, name, frame, label=""):
            failing_df = frame.withColumn(
                "boom", raise_error("disk full").cast("string")
            )
            return super().replace(
                name, failing_df if name == "STG_MaterialStock" else frame, label
            )

    pages_df = create_pages_df(
        spark,
        build_response(PRODUCT, "busy", status=503),
        build_response(PRODUCT, build_odata_envelope(PRODUCT_RECORD)),
        build_response(STOCK, build_odata_envelope({"Plant": "1"}), scan_id=2),
    )
    selected_extracts = [extracts.PRODUCTS, extracts.ALL_STOCK]
    with pytest.raises(Exception, match="disk full"):
        load_staging(
            pages_df,
            FailingStockWarehouse(spark, warehouse.root.path),
            selected_extracts,
            load_id="night",
        )
    with pytest.raises(MissingTableError):
        warehouse.read("STG_MaterialStock")
    committed_parts = warehouse.parts("STG_Product")

    assert load_staging(pages_df, warehouse, selected_extracts, load_id="night") == [
        "STG_MaterialStock"
    ]
    assert load_staging(pages_df, warehouse, selected_extracts, load_id="night") == []
    assert warehouse.parts("STG_Product") == committed_parts
    assert (
        warehouse.read("STG_MaterialStock").count()
        == warehouse.read(FAILED_RESPONSES).count()
        == 1
    )


def test_incremental_read_excludes_change_at_last_run_timestamp(spark):
    change_times = {
        "before": "/Date(999)/",
        "at": "/Date(1000)/",
        "after": "/Date(1001)/",
        "undated": None,
    }
    records = [
        {"Product": name, "Division": "D", "LastChangeDateTime": time}
        for name, time in change_times.items()
    ]
    pages_df = create_pages_df(
        spark, build_response(PRODUCT, build_odata_envelope(*records), feed="delta")
    )
    assert collect_row_counts(
        changes.read_changed_products(
            pages_df, datetime(1970, 1, 1, 0, 0, 1), ["Division"]
        )
    ) == {("D", "after"): 1}


@pytest.mark.parametrize(
    "merge, table",
    [
        (queries.product_upsert, "STG_Product"),
        (queries.stock_keyed_replace, "STG_MaterialStockPlant"),
    ],
)
def test_merge_is_idempotent(spark, awkward_extract, warehouse, merge, table):
    merge(spark, awkward_extract, target=warehouse.root.path)
    first_run_counts = collect_row_counts(warehouse.read(table))
    merge(spark, awkward_extract, target=warehouse.root.path)
    assert collect_row_counts(warehouse.read(table)) == first_run_counts
    assert not {"action", "origin"} & set(warehouse.read(table).columns)
