from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from stocklight.definitions import resolve_sql_definition
from stocklight.learning import delivery_risk, forecast, hierarchy, queries, segments
from stocklight.models.sales import filter_created_before
from stocklight.sources.entities import SALES_ITEM, SALES_ORDER
from stocklight.sources.tables import ExtractFolder
from tests.builders import collect_by_key, collect_row_counts, staged
from tests.compare import assert_same_table, run_sql


def assert_non_learned_columns_match_sql(result_df, definition, folder):
    """Assert that the columns not predicted by the model match the reference SQL output."""
    expected = run_sql(resolve_sql_definition(definition), folder)
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    "query, definition, in_range",
    [
        (queries.demand_forecast, "forecast_actuals", "forecast_qty BETWEEN 0 AND 1e6"),
        (
            queries.late_delivery_risk,
            "delivery_outcomes",
            "late_probability BETWEEN 0 AND 1",
        ),
        (
            queries.hierarchy_suggestion,
            "products_to_classify",
            "ifnull(confidence, 0) BETWEEN 0 AND 1",
        ),
        (queries.material_segments, "order_profiles", "segment BETWEEN 0 AND 4"),
    ],
)
def test_models_handle_edge_case_data(
    spark, awkward_extract, query, definition, in_range
):
    result_df = query(spark, awkward_extract)
    assert_non_learned_columns_match_sql(result_df, definition, awkward_extract)
    assert set(collect_row_counts(result_df, expr(in_range))) == {(True,)}


def test_forecast_beats_both_baselines_without_data_leakage(spark, extract, warehouse):
    result_df = queries.demand_forecast(spark, extract, target=warehouse.root.path)
    assert_non_learned_columns_match_sql(result_df, "forecast_actuals", extract)
    metrics = warehouse.read("REPORT_DemandForecast").first()
    absolute_errors = [
        abs(row.forecast_qty - float(row.actual_qty)) for row in result_df.collect()
    ]
    assert metrics.forecast_error == pytest.approx(sum(absolute_errors))
    assert metrics.forecast_error < 0.9 * min(metrics.naive_error, metrics.zero_error)

    tables = ExtractFolder(spark, extract)
    cutoff = date(2025, 7, 1)
    historical_orders_df = filter_created_before(tables["sales_orders"], cutoff)
    history_only_forecast_df = forecast.forecast_demand(
        historical_orders_df, tables["sales_order_items"], cutoff
    )
    assert collect_row_counts(
        history_only_forecast_df.drop("actual_qty")
    ) == collect_row_counts(result_df.drop("actual_qty"))


def test_forecast_uses_full_demand_history(spark):
    headers = [
        (str(month), datetime(2020 + month // 12, month % 12 + 1, 1))
        for month in range(60)
    ]

    def compute_forecast_qty(early_qty):
        rows = [
            (str(month), "1", "M", early_qty if month < 36 else "1")
            for month in range(60)
        ]
        orders_df = staged(spark, SALES_ORDER, "sales_order creation_date", *headers)
        items_df = staged(
            spark,
            SALES_ITEM,
            "sales_order sales_order_item material requested_quantity",
            *rows
        )
        return (
            forecast.forecast_demand(orders_df, items_df, date(2025, 1, 1))
            .first()
            .forecast_qty
        )

    assert (compute_forecast_qty("1"), compute_forecast_qty("7")) == (1, 7)


def test_activity_forecast_applies_seasonality_and_growth():
    assert forecast.forecast_activity({-13: 10, -12: 50, -1: 30}, horizon=2) == [
        150,
        30,
    ]
    assert forecast.forecast_activity({}, horizon=1) == [0]


def test_delivery_risk_beats_baseline_and_is_deterministic(
    spark, settings, extract, warehouse
):
    scores_df = queries.late_delivery_risk(spark, extract, target=warehouse.root.path)
    assert_non_learned_columns_match_sql(scores_df, "delivery_outcomes", extract)
    metrics = warehouse.read("REPORT_LateDelivery").first()
    assert metrics.received_items >= 500
    assert metrics.model_error < 0.9 * metrics.baseline_error
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert collect_row_counts(
        queries.late_delivery_risk(spark, extract)
    ) == collect_row_counts(scores_df)


def test_late_probability_defaults_to_half_without_training_data(
    spark, awkward_extract
):
    table_names = [
        "purchase_order_items",
        "purchase_schedule_lines",
        "inbound_delivery_items",
    ]
    outcomes_df = delivery_risk.delivery_outcomes(
        *ExtractFolder(spark, awkward_extract).by_name(table_names).values()
    )
    model, late_rate = delivery_risk.train_risk_model(outcomes_df, date(2000, 1, 1))
    assert late_rate is None
    assert set(
        collect_row_counts(
            delivery_risk.score_risk(model, outcomes_df, date(2000, 1, 1)),
            "late_probability",
        )
    ) == {(0.5,)}


def test_hierarchy_suggestions_beat_majority_class_baseline(spark, extract, warehouse):
    result_df = queries.hierarchy_suggestion(spark, extract, target=warehouse.root.path)
    assert_non_learned_columns_match_sql(result_df, "products_to_classify", extract)
    metrics = warehouse.read("REPORT_HierarchySuggestion").first()
    is_correct = [
        row.suggested_code == row.current_code
        for row in result_df.collect()
        if row.current_code
    ]
    assert metrics.model_accuracy == pytest.approx(np.mean(is_correct))
    assert metrics.model_accuracy > metrics.baseline_accuracy + 0.3


def test_suggest_codes_uses_highest_confidence_token_ignoring_case(spark):
    code_by_description = {
        "red bolt": "A",
        "blue bolt": "A",
        "big bolt": "A",
        "red rope": "B",
        "blue rope": "B",
    }
    rules_df = hierarchy.learn_word_rules(
        spark.createDataFrame(
            pa.table(
                {
                    "description": list(code_by_description),
                    "current_code": list(code_by_description.values()),
                }
            )
        )
    )
    candidates_df = spark.tvf.explode(lit(["RED ROPE-7", "42"])).selectExpr(
        "col AS product", "col AS description", "string(NULL) AS current_code"
    )
    with_rules_df, without_rules_df = (
        hierarchy.suggest_codes(candidates_df, model)
        for model in (rules_df, rules_df.limit(0))
    )
    assert collect_by_key(with_rules_df, "product", "suggested_code") == {
        "RED ROPE-7": "B",
        "42": "A",
    }
    assert set(
        collect_row_counts(without_rules_df, "suggested_code", "confidence")
    ) == {(None, None)}


def test_segments_are_compact_and_independent_of_partitioning(
    spark, extract, warehouse
):
    result_df = queries.material_segments(spark, extract, target=warehouse.root.path)
    assert_non_learned_columns_match_sql(result_df, "order_profiles", extract)
    data = np.array(result_df.select(*segments.MEASURES, "segment").collect())
    log_features = np.log1p(data[:, :3])
    labels = data[:, 3].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == labels
    ).mean() >= 0.99
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.45 * (
        scaled_features**2
    ).sum()
    segment_sizes = collect_by_key(
        warehouse.read("REPORT_MaterialSegments"), "segment", "materials"
    )
    assert segment_sizes == dict(enumerate(np.bincount(labels)))
    assert collect_row_counts(
        segments.segment_materials(result_df.drop("segment").repartition(7))
    ) == collect_row_counts(result_df)


def test_identical_materials_share_one_segment(spark):
    profiles_df = (
        spark.range(9)
        .selectExpr("string(id)", "3L", "2.5D", "7")
        .toDF("material", *segments.MEASURES)
    )
    assert collect_row_counts(segments.segment_materials(profiles_df), "segment") == {
        (0,): 9
    }


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_PASSES", 1)
    profiles_df = spark.range(99).selectExpr("string(id)", "id", "double(id % 7)", "7")
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.segment_materials(profiles_df.toDF("material", *segments.MEASURES))
