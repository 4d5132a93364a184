import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stocklight import jobs
from stocklight.catalog import discover_all_queries
from stocklight.cli import main
from stocklight.definitions import resolve_sql_definition
from stocklight.models import names
from stocklight.models.names import LANDED_PAGES
from stocklight.sources.tables import MissingColumnError
from stocklight.staging import extracts
from tests.awkward import HIERARCHY_LINES
from tests.builders import build_odata_envelope, collect_row_counts
from tests.compare import assert_same_table, run_sql


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_all_queries()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_query(spark, awkward_extract, tmp_path):
    for as_of in ("2025-10-01", "2030-01-01"):
        main(
            [
                "future_demand",
                awkward_extract,
                "--as-of",
                as_of,
                "--output",
                str(tmp_path / as_of),
            ]
        )
    assert_same_table(
        pq.read_table(tmp_path / "2025-10-01"),
        run_sql(resolve_sql_definition("future_demand"), awkward_extract),
    )
    assert pq.read_table(tmp_path / "2030-01-01").num_rows == 0


def test_land_reads_credentials_from_environment(spark, warehouse, monkeypatch):
    transport_calls = []

    def create_fake_transport(*args):
        transport_calls.append(args)
        return lambda scan: '{"d":{"__count":"0","results":[]}}'

    # The URL and credentials are dummy test values.
    monkeypatch.setenv("SERVICE_USER", "reader")
    monkeypatch.setenv("SERVICE_PASSWORD", "not-a-secret")
    monkeypatch.setattr(jobs, "HttpTransport", create_fake_transport)
    main(
        [
            "land",
            "https://erp.invalid",
            warehouse.root.path,
            "--with-details",
            "--parameters",
            "client=100",
        ]
    )
    assert transport_calls == [
        ("https://erp.invalid", "reader", "not-a-secret", {"client": "100"}, 180)
    ]
    assert len(collect_row_counts(warehouse.read(LANDED_PAGES), "entity")) == 17


def test_end_to_end_land_build_query_partial_refresh_and_publish(
    spark, warehouse, tmp_path, monkeypatch
):
    material_location = {
        "Material": "M",
        "Plant": "7500",
        "ProductionPlant": "7500",
        "StorageLocation": "L",
    }
    sales_key = {"SalesOrder": "1", "SalesOrderItem": "1"}
    purchase_key = {"PurchaseOrder": "1", "PurchaseOrderItem": "1"}
    records = {
        "A_MatlStkInAcctMod": material_location
        | {"InventoryStockType": "01", "MatlWrhsStkQtyInMatlBaseUnit": "2"},
        "A_SalesOrderItem": sales_key | material_location,
        "A_SalesOrderScheduleLine": sales_key | {"OpenConfdDelivQtyInOrdQtyUnit": "9"},
        "A_PurchaseOrderItem": purchase_key
        | material_location
        | {"IsCompletelyDelivered": False},
    }

    def build_response(scan):
        page_records = (
            [records[scan.entity.name]]
            if scan.entity.name in records and not scan.key_range.after
            else []
        )
        return build_odata_envelope(*page_records).replace(
            '{"results"', '{"__count": "1", "results"'
        )

    def run_command(*command):
        main([*command, "--output", str(tmp_path / command[0])])
        return spark.read.parquet(str(tmp_path / command[0]))

    # The URL and credentials are dummy test values.
    monkeypatch.setenv("SERVICE_USER", "reader")
    monkeypatch.setenv("SERVICE_PASSWORD", "not-a-secret")
    monkeypatch.setattr(jobs, "HttpTransport", lambda *args: build_response)
    (hierarchy_path := tmp_path / "hierarchy.csv").write_text(HIERARCHY_LINES[0])
    main(["land", "https://erp.invalid", warehouse_dir := warehouse.root.path])
    main(["build", str(hierarchy_path), warehouse_dir, "--strict"])
    assert collect_row_counts(
        run_command("shortage_ranking", warehouse_dir), "material", "atp_with_po"
    ) == {("M", -7): 1}
    assert collect_row_counts(
        run_command("order_backlog_by_organization", warehouse_dir), "open_qty"
    ) == {(9,): 1}
    assert collect_row_counts(
        run_command("audit_references", warehouse_dir), "orphan_rows"
    ) == {(1,): 4, (0,): 3}

    schedule_line = {
        "PurchasingDocument": "1",
        "PurchasingDocumentItem": "1",
        "ScheduleLineOrderQuantity": "3",
    }
    records |= {"A_PurchaseOrderScheduleLine": schedule_line, "A_MatlStkInAcctMod": {}}
    purchase_tables = [extracts.PURCHASE_ITEMS.table, extracts.PURCHASE_LINES.table]
    other_table_parts = {
        e.table: warehouse.parts(e.table)
        for e in extracts.ALL_EXTRACTS
        if e.table not in purchase_tables
    }
    main(["land", "https://erp.invalid", warehouse_dir, "--tables", *purchase_tables])
    replaced_tables = collect_row_counts(
        run_command("refresh", warehouse_dir, *purchase_tables, "--strict").filter(
            "replaced"
        ),
        "table_name",
    )
    assert set(replaced_tables) == set(
        zip([*purchase_tables, names.PURCHASE_ORDERS, names.MART])
    )
    assert {
        table: warehouse.parts(table) for table in other_table_parts
    } == other_table_parts
    assert collect_row_counts(warehouse.read(names.MART), "atp_with_po") == {(-4,): 1}
    assert set(
        collect_row_counts(warehouse.read(LANDED_PAGES), "page_id").values()
    ) == {1}
    assert collect_row_counts(
        run_command("build", str(hierarchy_path), warehouse_dir, "--strict"),
        "atp_with_po",
    ) == {(-4,): 1}

    published_df = run_command(
        "publish_staging",
        warehouse_dir,
        "jdbc:derby:memory:staging;create=true",
        "--tables",
        *purchase_tables,
    )
    assert set(collect_row_counts(published_df, "table_name", "loaded_rows")) == {
        (table, 1) for table in purchase_tables
    }

    sales_lines_table = extracts.SALES_LINES.table
    warehouse.replace(
        sales_lines_table,
        warehouse.read(sales_lines_table).drop("open_confd_deliv_qty_in_ord_qty_unit"),
    )
    with pytest.raises(MissingColumnError, match="open_confd"):
        main(["shortage_ranking", warehouse_dir])


def test_follow_processes_available_stream_data_and_exits(
    spark, awkward_extract, warehouse, tmp_path, capsys
):
    (tmp_path / "odata_pages").mkdir()
    shutil.copy(Path(awkward_extract) / "odata_pages.parquet", tmp_path / "odata_pages")
    main(["follow", "products", str(tmp_path), warehouse.root.path])
    assert "version_count" in capsys.readouterr().out
