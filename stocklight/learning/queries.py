"""Entry points that run the ML models on an extract folder or a warehouse.

Each writes its output under ``target``, along with a small ``REPORT_`` table of metrics that is also logged.
The default cutoff holds out the most recent complete months for evaluation:
3 for demand, 6 for deliveries, 18 for products.
"""

import logging
import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from stocklight.clock import months_ago
from stocklight.functions.dates import start_of_day
from stocklight.inputs import open_tables
from stocklight.learning import delivery_risk, forecast, hierarchy, segments
from stocklight.sinks.warehouse import Warehouse
from stocklight.storage import materialize

log = logging.getLogger(__name__)


def demand_forecast(
    spark: SparkSession,
    folder: str,
    cutoff: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Forecast three months of order quantity per material, alongside actuals and a naive baseline."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse(spark, target)
    cutoff = cutoff or months_ago(forecast.HORIZON_MONTHS)
    forecasts = forecast.forecast_demand(
        tables["sales_orders"], tables["sales_order_items"], cutoff
    )
    result_df = warehouse.replace("ML_DemandForecast", forecasts)
    _write_report(warehouse, "DemandForecast", forecast.evaluate_forecast(result_df))
    return result_df


def late_delivery_risk(
    spark: SparkSession,
    folder: str,
    cutoff: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Train and save a late-delivery model, then use it to score purchase items due on or after the cutoff."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse(spark, target)
    cutoff = cutoff or months_ago(6)
    outcomes = materialize(
        delivery_risk.delivery_outcomes(
            tables["purchase_order_items"],
            tables["purchase_schedule_lines"],
            tables["inbound_delivery_items"],
        )
    )
    model, late_rate = delivery_risk.train_risk_model(outcomes, cutoff)
    model_path = (warehouse.root / "MODEL_LateDelivery" / uuid.uuid4().hex).path
    model.save(model_path)
    scores = delivery_risk.score_risk(
        LogisticRegressionModel.load(model_path), outcomes, cutoff
    )
    result_df = warehouse.replace("ML_LateDelivery", scores)
    metrics = delivery_risk.evaluate_risk_scores(result_df, late_rate)
    _write_report(
        warehouse, "LateDelivery", metrics.withColumn("model_path", lit(model_path))
    )
    return result_df


def hierarchy_suggestion(
    spark: SparkSession,
    folder: str,
    cutoff: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Suggest a level-2 code from the English description for newer products and products without a code."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse(spark, target)
    cutoff = cutoff or months_ago(18)
    products = materialize(
        hierarchy.get_described_products(
            tables["products"],
            tables["product_descriptions"],
            tables["product_sales_delivery"],
        )
    )
    is_training = (
        isnotnull("current_code") & (col("created") < start_of_day(cutoff))
    ).eqNullSafe(True)
    rules = warehouse.replace(
        "MODEL_HierarchyWords", hierarchy.learn_word_rules(products.filter(is_training))
    )
    result_df = warehouse.replace(
        "ML_HierarchySuggestion",
        hierarchy.suggest_codes(products.filter(~is_training), rules),
    )
    _write_report(
        warehouse,
        "HierarchySuggestion",
        hierarchy.evaluate_suggestions(result_df, rules),
    )
    return result_df


def material_segments(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Cluster materials into five planning segments by order frequency, size and recency."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse(spark, target)
    profiles = segments.order_profiles(
        tables["sales_orders"], tables["sales_order_items"], as_of
    )
    result_df = warehouse.replace(
        "ML_MaterialSegments", segments.segment_materials(profiles)
    )
    _write_report(warehouse, "MaterialSegments", segments.summarize_segments(result_df))
    return result_df


def _write_report(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    for row in warehouse.replace(f"REPORT_{name}", metrics).collect():
        log.info("%s: %s", name, row.asDict())
