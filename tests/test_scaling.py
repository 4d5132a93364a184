"""Test physical plan properties that results on small datasets would not reveal."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, parse_json, spark_partition_id

from stocklight.audits.queries import detect_date_columns
from stocklight.models.mart import build_mart_from_staging
from stocklight.models.names import LANDED_PAGES
from stocklight.models.sales import aggregate_sales_demand
from stocklight.operators import flatten
from stocklight.operators.joins import (
    repartition_and_deduplicate,
    skew_join,
    join_distinct,
    lookup,
    build_key_range_filter,
)
from stocklight.operators.keyed import top_per_key
from stocklight.operators.running import running_sum
from stocklight.planning.queries import supply_pegging
from stocklight.sinks.warehouse import Warehouse
from stocklight.sources.entities import BILLING_ITEM, PRODUCT, SALES_ITEM, SALES_LINE
from stocklight.sources.pages import DELTA, FULL, read_entity
from stocklight.sources.queries import odata_page_decode
from stocklight.sources.tables import ExtractFolder
from stocklight.staging.extracts import BILLING_ITEMS
from stocklight.staging.live import land_pages
from stocklight.staging.load import load_staging
from tests import worked
from tests.builders import (
    collect_by_key,
    build_odata_envelope,
    create_pages_df,
    build_response,
    collect_row_counts,
)


@pytest.fixture
def plan_of(settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df, mode=None):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_huge(settings):
    """Simulate large tables by disabling auto-broadcast and lowering the skew threshold to a few kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16kb",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16kb",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def hot_rows(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, -1, id % 5000)) AS key"
    )


def create_filler_pages_df(spark, page_count, body_expr):
    """Create a single-partition DataFrame of pages with synthetic bodies."""
    ids_df = spark.range(page_count, numPartitions=1).toDF("page_id")
    return ids_df.withColumns(
        {"feed": lit(FULL), "entity": lit(PRODUCT.name), "body": expr(body_expr)}
    )


def get_latest_landing_row_groups(warehouse):
    [file] = Path(warehouse.parts(LANDED_PAGES)[-1].folder.path).glob("*.parquet")
    footer = pq.read_metadata(file)
    return [footer.row_group(index) for index in range(footer.num_row_groups)]


def test_mart_plan_is_jvm_only_with_pushdown_and_column_pruning(
    spark, small_extract, as_if_huge, plan_of
):
    plan = plan_of(build_mart_from_staging(ExtractFolder(spark, small_extract)))
    assert not re.search(
        "Python|Cartesian|NestedLoop|Broadcast|rangepartitioning", plan
    )
    assert "GreaterThanOrEqual(requested_delivery_date" in plan
    assert "EqualTo(is_completely_delivered" in plan
    assert "sales_order_item_text" not in plan


def test_read_entity_pushes_down_filters_and_parses_once(spark, small_extract, plan_of):
    plan = plan_of(
        read_entity(ExtractFolder(spark, small_extract).pages(), DELTA, PRODUCT).filter(
            "product > 'M'"
        )
    )
    assert "EqualTo(feed,delta), EqualTo(entity,A_Product)" in plan
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize("query", [odata_page_decode, detect_date_columns])
def test_no_page_payload_is_shuffled(spark, small_extract, as_if_huge, plan_of, query):
    plan = plan_of(query(spark, small_extract), "formatted")
    assert not any(
        re.search("record|body", columns)
        for columns in re.findall(r"Exchange\nInput (.*)", plan)
    )
    assert len(re.findall(r"Exchange\n", plan)) <= 1


def test_lookup_against_own_aggregate_splits_skewed_partition(
    as_if_huge, hot_rows, plan_of
):
    total_df = lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"]).agg(
        F.sum(col("id") * col("count"))
    )
    total_df.collect()
    assert "skew=true" in plan_of(total_df)


def test_running_sum_distributes_hot_key_across_tasks(as_if_huge, hot_rows):
    running_sum_df = running_sum(hot_rows, ["key"], ["id"], "id", "so_far")
    stored_df = running_sum_df.sparkSession.read.parquet(*running_sum_df.inputFiles())
    assert (
        len(collect_row_counts(stored_df.filter("key = '-1'"), "_metadata.file_name"))
        >= 5
    )
    assert running_sum_df.agg(F.max("so_far")).first()[0] == sum(range(0, 90_000, 3))


def test_key_range_filter_is_pushed_down_to_scan(spark, warehouse, plan_of):
    batch_df = spark.range(1_000).filter("id % 500 < 3")
    filtered_df = warehouse.replace("t", spark.range(1_000)).filter(
        build_key_range_filter(batch_df, "id", 2)
    )
    assert "GreaterThanOrEqual(id,500)" in plan_of(filtered_df)
    assert filtered_df.count() == 6


def test_hot_key_duplicates_are_dropped_before_shuffle(hot_rows, shuffled_rows):
    df = hot_rows.selectExpr("nullif(key, '-1') AS key", "id % 2 AS value")
    deduplicated_df = repartition_and_deduplicate(df, ["key"])
    assert shuffled_rows(deduplicated_df.collect) < 61_000
    assert collect_row_counts(deduplicated_df) == collect_row_counts(df.distinct())
    assert repartition_and_deduplicate(df.filter("value < 0"), ["key"]).isEmpty()


@pytest.mark.parametrize(
    "first_stored_by, size", [(["id"], 500), (["id"], 0), ([], 500)]
)
def test_bucketed_read_joins_correctly_regardless_of_stored_layout(
    spark, settings, as_if_huge, tmp_path, first_stored_by, size
):
    root = tmp_path / "it's 100% here"
    Warehouse(spark, root).read_or_create(
        "t", spark.range(size), bucket_by=first_stored_by
    )
    settings({"spark.sql.shuffle.partitions": "5"})
    stored_df = Warehouse(spark, root).read_or_create(
        "t", spark.range(1), bucket_by=["id"]
    )
    assert collect_row_counts(
        stored_df.join(spark.range(0, 900, 3), "id")
    ) == collect_row_counts(spark.range(0, size, 3))
    assert not spark.catalog.listTables()


def test_join_distinct_shuffles_once_with_nulls_duplicates_and_skew(
    hot_rows, shuffled_rows
):
    left_df = hot_rows.selectExpr(
        "nullif(key, '7') AS key", "if(key = '-1' OR id < 20000, NULL, id) AS line"
    )
    right_df = hot_rows.filter("id < 15000").selectExpr(
        "nullif(key, '7') AS key", "nullif(id % 3, 1) AS place"
    )
    joined_df = join_distinct(left_df, right_df, ["key"])
    assert shuffled_rows(joined_df.collect) < 71_000
    assert collect_row_counts(joined_df) == collect_row_counts(
        left_df.distinct().join(right_df.distinct(), "key")
    )


def test_pegging_shuffles_lines_at_most_four_times_and_items_once(
    answer, shuffled_rows
):
    demand = [
        worked.build_open_sales_item_rows(str(n), "2", material=f"M{n % 50}")
        for n in range(1_000)
    ]
    assert (
        shuffled_rows(lambda: answer(supply_pegging, *demand, worked.stock("5", "M1")))
        < 5_100
    )


def test_pegging_handles_skewed_material_with_aligned_demand_and_supply_boundaries(
    answer, as_if_huge
):
    demand = [worked.build_open_sales_item_rows(f"{n:03}", "2") for n in range(301)]
    supply = [
        worked.build_purchase_line_rows("9", "4", position=f"{n:03}")
        for n in range(150)
    ]
    edge_cases = (
        worked.build_open_sales_item_rows(None, "1")
        + worked.build_open_sales_item_rows("A", None)
        + worked.build_open_sales_item_rows("B", "1", material=None)
        + demand[0]
    )
    result = answer(
        supply_pegging,
        *demand,
        edge_cases,
        worked.purchase("9") * 2,
        *supply,
        supply[0],
    )
    covered = [(f"{n:03}", f"{n // 2:03}", 2) for n in range(300)]
    assert [(row[0], row[8], row[10]) for row in result] == [*covered, ("300", None, 2)]
    assert answer(supply_pegging) == []


def test_top_per_key_applies_limit_before_shuffle(hot_rows, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(top_per_key(hot_rows, ["key"], ["id"], 20)),
    )


def test_demand_join_avoids_fanout_with_duplicates_on_both_sides(spark, as_if_huge):
    duplicates_df = spark.range(200_000).selectExpr(
        "'1' AS sales_order", "'1' AS sales_order_item"
    )
    lines_df = SALES_LINE.conform(
        duplicates_df.withColumn("schedule_line_order_quantity", lit("1"))
    )
    assert (
        aggregate_sales_demand(SALES_ITEM.conform(duplicates_df), lines_df)
        .first()
        .schedule_line_order_quantity
        == 200_000**2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_without_aqe(spark, settings, how):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN named_struct('n', 0L) WHEN 1 THEN named_struct('n', id) END AS key"
    skewed_df = spark.range(9_000, numPartitions=8).selectExpr("id", key_expr)
    lookup_df = spark.range(6_000).selectExpr(
        "named_struct('n', id) AS key", "-id AS value"
    )
    joined_df = skew_join(skewed_df, lookup_df, ["key"], 9_000, how, hub_rows=100)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(collect_row_counts(joined_df.select(spark_partition_id())).values()) < 1_000
    )


def test_field_discovery_needs_no_extra_pass_for_deferred_links(spark, monkeypatch):
    depths, original_members = [], flatten.members
    monkeypatch.setattr(
        flatten,
        "members",
        lambda *args: depths.append(args[2]) or original_members(*args),
    )

    def discover_field_names(record):
        records_df = spark.range(1).select(
            "id", parse_json(lit(record)).alias("record")
        )
        return [
            field.name
            for field in flatten.discover_fields(records_df, "id", keep_protocol=False)[
                0
            ]
        ]

    assert discover_field_names(
        '{"A": 1, "__metadata": {"uri": "x"}, "to_B": {"__deferred": {"uri": "y"}}}'
    ) == ["A"]
    assert depths == [1]
    assert discover_field_names(
        '{"to_B": {"__deferred": {}, "C": 2}, "D": {"E": 3}, "F": {}}'
    ) == ["D.E", "to_B.C"]


def test_small_pages_share_row_group_in_full_and_partial_loads(spark, warehouse):
    pages_df = create_filler_pages_df(spark, 3_200, "sha2(string(page_id), 512)")
    for entity_names in (None, [PRODUCT.name]):
        assert collect_row_counts(
            land_pages(pages_df, warehouse, entity_names)
        ) == collect_row_counts(pages_df)
        assert [
            group.num_rows for group in get_latest_landing_row_groups(warehouse)
        ] == [3_200]


def test_row_group_size_is_bounded_when_large_pages_follow_small_pages(
    spark, warehouse, settings
):
    settings({"spark.sql.parquet.compression.codec": "zstd"})
    land_pages(
        create_filler_pages_df(
            spark, 1_500, "repeat('x', if(page_id < 1000, 1, 500000))"
        ),
        warehouse,
    )
    page_id_stats = [
        group.column(0).statistics for group in get_latest_landing_row_groups(warehouse)
    ]
    large_page_counts = [
        len(range(max(stats.min, 1_000), stats.max + 1)) for stats in page_id_stats
    ]
    assert sum(large_page_counts) == 500
    assert max(large_page_counts) * 500_000 < 100_000_000


def test_deduplicated_records_are_staged_in_splits_regardless_of_shuffle_partition_size(
    spark, warehouse, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    settings(
        {"spark.sql.files.maxPartitionBytes": "16kb", "parquet.block.size": "16384"}
    )
    items = [
        {"BillingDocument": f"D{n}", "BillingDocumentItem": "10", "Material": f"M{n}"}
        for n in range(9_000)
    ]
    duplicates = [item | {"Material": "later", "Note": "later"} for item in items[::3]]
    pages = [
        build_response(BILLING_ITEM, build_odata_envelope(*records), page_no)
        for page_no, records in enumerate([items, duplicates], 1)
    ]
    load_staging(create_pages_df(spark, *pages), warehouse, [BILLING_ITEMS])
    stored_df = warehouse.read(BILLING_ITEMS.table)
    assert collect_by_key(stored_df, "billing_document", "material") == {
        f"D{n}": f"M{n}" for n in range(9_000)
    }
    assert "note" not in stored_df.columns
    assert max(collect_row_counts(stored_df, "_metadata.file_name").values()) < 3_000
