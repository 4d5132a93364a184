"""Test detail datasets, master data and typed tables against hand-calculated examples."""

import pytest

from stocklight.models import queries as models
from stocklight.sources import entities
from stocklight.sources.entities import (
    BILLING_HEADER,
    BILLING_ITEM,
    PRODUCT,
    PROFIT_CENTER_TEXT,
)
from stocklight.sources.hierarchy import (
    LINES_SCHEMA,
    parse_hierarchy_lines,
    read_hierarchy_file,
)
from stocklight.staging import queries as staging
from tests import worked
from tests.builders import collect_row_counts
from tests.worked import (
    day,
    moment,
    page,
    build_product_sales_delivery_rows,
    product,
    format_odata_date,
    write_extract,
)

INVOICE = {
    "BillingDocument": "1",
    "SalesOrganization": "7500",
    "SoldToParty": "C ",
    "BillingDocumentIsCancelled": None,
}


def test_change_history_merges_unchanged_versions_and_orders_late_arrivals_by_timestamp(
    answer,
):
    versions = [(3, "A"), (2, "B"), (1, "lost"), (1, "B"), (0, "A"), (None, "undated")]
    changes = [
        {
            "Product": "M",
            "ProductType": product_type,
            "LastChangeDateTime": days if days is None else format_odata_date(days),
        }
        for days, product_type in versions
    ]
    staged_rows = product(
        "M", product_type="outranked", last_change_date_time=moment(0)
    )
    result = answer(
        staging.product_change_history,
        staged_rows,
        page(PRODUCT, *changes, feed="delta"),
    )
    assert [(*row[1:4], row[6]) for row in result] == [
        (moment(0), moment(1), "A", False),
        (moment(1), moment(3), "B", False),
        (moment(3), None, "A", True),
    ]


def test_billing_mart_uses_first_lookup_match_and_never_matches_blank_join_keys(answer):
    billing_items = [
        ("1 ", "a", "M ", "X", "2.5"),
        ("1", "b", "", "Y", None),
        ("2", "a", "M", "X", "1"),
    ]
    item_fields = (
        "BillingDocument",
        "BillingDocumentItem",
        "Material",
        "ProfitCenter",
        "NetAmount",
    )
    profit_center_texts = [
        ("X", "DE", "Erste"),
        ("X", "EN", "First"),
        ("X", "EN", "Second"),
        ("Y", "en", "Lower"),
    ]
    result = answer(
        models.billing_mart,
        page(
            BILLING_HEADER,
            INVOICE | {"BillingDocumentDate": format_odata_date(-184)},
            INVOICE | {"SoldToParty": "D"},
        ),
        page(BILLING_ITEM, *[dict(zip(item_fields, row)) for row in billing_items]),
        page(
            PRODUCT,
            *[
                {"Product": product_id, "ProductGroup": group}
                for product_id, group in (("M", "G"), ("M", "H"), ("", "I"))
            ],
        ),
        page(
            PROFIT_CENTER_TEXT,
            *[dict(zip(PROFIT_CENTER_TEXT.fields, row)) for row in profit_center_texts],
        ),
        page(
            entities.CUSTOMER,
            *[{"Customer": "C", "CustomerName": name} for name in ("Old ", "New")],
            table="partner_pages",
        ),
    )
    expected_header = (day(-184), 2024, "7500", "C ", "Old ")
    assert result == [
        (
            "1",
            "b",
            *expected_header,
            "",
            None,
            None,
            "Y",
            None,
            False,
            None,
            None,
            None,
        ),
        (
            "1 ",
            "a",
            *expected_header,
            "M ",
            "G",
            None,
            "X",
            "First",
            False,
            None,
            None,
            2.5,
        ),
    ]


def test_hierarchy_tree_counts_materials_at_every_level(answer):
    result = answer(
        models.hierarchy_tree,
        worked.hierarchy(
            "010000;A;010000001;B;010000001001;C",
            "010000;A;010000001;b;;",
            ";;020000001;;;",
        ),
        product("M") * 2
        + build_product_sales_delivery_rows("M", "010000001001")
        + product("N")
        + build_product_sales_delivery_rows("N", "010000002"),
        build_product_sales_delivery_rows("no product", "010000001001"),
    )
    assert result == [
        (2, "010000", "A", None, 2),
        (3, "010000001", "B", "010000", 1),
        (3, "010000001", "b", "010000", 1),
        (3, "020000001", None, None, 0),
        (4, "010000001001", "C", "010000001", 1),
    ]


def test_hierarchy_columns_are_resolved_by_name_for_file_and_table_sources(
    spark, tmp_path
):
    def read_from_file(lines):
        (path := tmp_path / f"{len(lines[0])}.csv").write_text("\n".join(lines))
        return read_hierarchy_file(spark, str(path))

    def read_from_table(lines):
        return parse_hierarchy_lines(
            spark.createDataFrame(list(enumerate(lines)), LINES_SCHEMA)
        )

    header = 'PH4Name;Remark;"PH2Name";PH2Number;PH3Number;PH3Name;PH4Number'
    for reader in (read_from_file, read_from_table):
        assert collect_row_counts(reader([header, "d;x;a;01;2;b;3"])) == {
            ("01", "a", "2", "b", "3", "d"): 1
        }
        with pytest.raises(ValueError, match=r"lacks \['PH4Number'\]"):
            reader([header.removesuffix(";PH4Number")])
