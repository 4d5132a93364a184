import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stocklight.models import names
from stocklight.models.inventory import STOCK_QUANTITY
from stocklight.models.queries import availability
from stocklight.plans import queries
from stocklight.plans.build import ALL_MODELS, build_models
from stocklight.sinks.warehouse import MissingTableError
from stocklight.sources.entities import STOCK
from stocklight.sources.pages import DELTA, FULL, select_pages
from stocklight.sources.tables import MissingColumnError
from tests import worked
from tests.builders import StubTables, collect_by_key, collect_row_counts, staged


def create_tables_with_free_stock(spark, quantity):
    columns = f"material plant storage_location inventory_stock_type {STOCK_QUANTITY}"
    return StubTables(
        spark,
        plant_stock=staged(spark, STOCK, columns, ("M", "P", "L", "01", quantity)),
    )


def build_stock_record(location, quantity):
    location_key = {"Material": "M", "Plant": "P", "StorageLocation": location}
    return location_key | {
        "InventoryStockType": "01",
        "MatlWrhsStkQtyInMatlBaseUnit": quantity,
    }


def test_failed_model_keeps_existing_table_and_blocks_mart_until_retry(
    spark, warehouse
):
    assert build_models(create_tables_with_free_stock(spark, "1"), warehouse) == list(
        ALL_MODELS
    )
    with pytest.raises(Exception, match="is not a number"):
        build_models(
            create_tables_with_free_stock(spark, "two"), warehouse, build_id="second"
        )
    assert warehouse.read(names.INVENTORY).first().total_on_hand == 1
    assert not warehouse.has_part(names.MART, "second")

    assert build_models(
        create_tables_with_free_stock(spark, "2"), warehouse, build_id="second"
    ) == [names.INVENTORY, names.MART]
    assert warehouse.read(names.MART).first().cum_atp == 2


def test_builds_only_selected_models(spark, warehouse):
    tables = create_tables_with_free_stock(spark, "1")
    build_models(tables, warehouse, models=[names.INVENTORY])
    assert warehouse.root.children() == [names.INVENTORY]
    with pytest.raises(MissingTableError, match=names.SALES):
        build_models(tables, warehouse, models=[names.MART])
    with pytest.raises(ValueError, match="INT_Nothing"):
        build_models(tables, warehouse, models=["INT_Nothing"])


def test_missing_table_or_column_fails_build(spark, awkward_extract, tmp_path):
    stock_table = pq.read_table(Path(awkward_extract) / "plant_stock.parquet")
    pq.write_table(
        stock_table.drop_columns("inventory_stock_type"),
        tmp_path / "plant_stock.parquet",
    )
    shutil.copy(Path(awkward_extract) / "sales_order_items.parquet", tmp_path)
    with pytest.raises(MissingColumnError, match="inventory_stock_type"):
        queries.model_build(spark, str(tmp_path), models=[names.INVENTORY])
    with pytest.raises(MissingColumnError, match="inventory_stock_type"):
        availability(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="sales_schedule_lines"):
        queries.model_build(spark, str(tmp_path), models=[names.SALES])


def test_incremental_refresh_is_idempotent_and_writes_only_changed_rows(
    spark, small_extract, warehouse
):
    full_build_df = availability(spark, small_extract, target=warehouse.root.path)
    first_refresh_df, second_refresh_df = (
        queries.availability_incremental_refresh(
            spark, small_extract, target=warehouse.root.path
        )
        for _ in range(2)
    )
    assert set(collect_row_counts(first_refresh_df, "refreshed")) == {(True,), (False,)}
    assert collect_row_counts(second_refresh_df) == collect_row_counts(first_refresh_df)
    stored_df = warehouse.read(names.MART)
    assert stored_df.columns == full_build_df.columns and set(
        full_build_df.inputFiles()
    ) < set(stored_df.inputFiles())
    written_df = spark.read.parquet(warehouse.parts(names.MART)[-1].folder.path)
    assert collect_row_counts(written_df) == collect_row_counts(
        second_refresh_df.filter("refreshed").drop("refreshed")
    )


def test_initial_refresh_aggregates_orders_once(answer, shuffled_rows):
    open_items = [worked.build_open_sales_item_rows(str(i), "2") for i in range(2_000)]
    stock_rows = worked.stock("1") + worked.page(
        STOCK, build_stock_record("L", "5"), feed=DELTA
    )
    assert (
        shuffled_rows(
            lambda: answer(
                queries.availability_incremental_refresh, *open_items, stock_rows
            )
        )
        < 6_200
    )


def test_initial_and_later_refreshes_match_for_new_locations_duplicates_and_null_keys(
    spark, warehouse, tmp_path
):
    folder = worked.write_extract(
        tmp_path,
        worked.stock("9")
        + worked.stock("4", "N")
        + worked.page(STOCK, build_stock_record("new", "50"), feed=DELTA),
        worked.item("hot", location="new") * 30
        + worked.line("hot", "1")
        + worked.build_open_sales_item_rows("2", "3", material="N") * 2,
        worked.build_open_sales_item_rows(None, "7", location="new ")
        + worked.build_open_sales_item_rows("3", "7", location=None)
        + worked.build_open_sales_item_rows("4", "7"),
        worked.purchase("9", location="new")
        + worked.build_purchase_line_rows("9", "5"),
    )
    columns = ("storage_location", "sales_order_item_count", "atp_with_po", "refreshed")
    for _ in range(2):
        mart_df = queries.availability_incremental_refresh(
            spark, folder, target=warehouse.root.path
        )
        assert collect_by_key(mart_df, "material", *columns) == {
            "M": ("new", 31, 25, True),
            "N": ("L", 2, -8, False),
        }
    assert not warehouse.superseded(names.MART)


def test_refresh_without_orders_returns_stock(answer):
    delta_page = worked.page(STOCK, build_stock_record("L", "5"), feed=DELTA)
    [row] = answer(queries.availability_incremental_refresh, delta_page)
    assert row[:3] == ("M", "P", "L") and row[4] == 5


def test_refresh_does_not_mix_as_of_dates(spark, small_extract, warehouse):
    future_columns = ["future_requested_qty", "future_purchase_order_qty"]
    assert (
        len(
            collect_row_counts(
                availability(spark, small_extract, target=warehouse.root.path),
                *future_columns,
            )
        )
        > 1
    )
    refreshed_df = queries.availability_incremental_refresh(
        spark, small_extract, date(2040, 1, 1), warehouse.root.path
    )
    assert set(collect_row_counts(refreshed_df, *future_columns)) == {(0, 0)}


def test_landed_page_scan_reads_fewer_bytes_than_raw_payload(spark, answer, warehouse):
    pages = [
        worked.page(STOCK, {"Material": f"M{i}", "Plant": "7500"}) for i in range(3_200)
    ]
    reviews = answer(queries.warehouse_query_run, *pages, target=warehouse.root.path)
    assert [name for name, *_ in reviews] == sorted(queries.DAILY_REVIEWS)

    storage_stats = (
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        .getGlobalStorageStatistics()
        .get("file")
    )
    bytes_read_before = storage_stats.getLong("bytesRead")
    bodies = [
        row.body
        for row in select_pages(
            warehouse.read(names.LANDED_PAGES), FULL, [STOCK]
        ).collect()
    ]
    assert len(bodies) == len(pages)
    assert (
        0
        < storage_stats.getLong("bytesRead") - bytes_read_before
        < sum(map(len, bodies))
    )
