"""Predict late delivery of purchase items with logistic regression on features known at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, month

from stocklight.functions.quantities import zero_if_null
from stocklight.models.purchasing import PURCHASE_ITEM_KEY, compute_purchase_timing
from stocklight.operators.joins import union_by_name
from stocklight.storage import materialize

FEATURES = ["supplier", "plant", "planned_delivery_duration_in_days", "due_month"]
# Feature hashing keeps the model size fixed and supports unseen suppliers and plants.
NUM_HASHED_FEATURES = 2**14
# L2 regularization strength: the inverse variance of the zero-mean prior on each category's log-odds.
PRIOR_STRENGTH = 2.0
# Round scores coarsely enough to hide noise from floating-point summation order during training.
SCORE_DIGITS = 6


def delivery_outcomes(
    items: DataFrame, schedule_lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each dated purchase item with its features and the ``is_late`` label, which is null until receipt."""
    timing = compute_purchase_timing(
        items,
        schedule_lines,
        deliveries,
        "supplier",
        "plant",
        "planned_delivery_duration_in_days",
    )
    return timing.withColumns(
        {
            "due_month": month("due_date"),
            "is_late": col("receipt_date") > col("due_date"),
        }
    )


def train_risk_model(
    outcomes: DataFrame, cutoff: date
) -> tuple[LogisticRegressionModel, float | None]:
    """Train on items due and received before ``cutoff``; return the model and the training set's late rate.

    Items with the same features and label are aggregated into one weighted row, so iterations never rescan the items.
    """
    train_df = outcomes.filter(
        (col("due_date") < cutoff) & (col("receipt_date") < cutoff)
    )
    weighted_df = materialize(
        train_df.groupBy(*FEATURES, col("is_late").cast("int").alias("label")).count()
    )
    item_count, late_count = weighted_df.agg(
        zero_if_null(F.sum("count")), F.sum(col("count") * col("label"))
    ).first()
    # One pseudo-observation per class keeps the fit well defined when the training set is empty or single-class.
    smoothing_df = outcomes.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "1L AS count"
    )
    reg_param = PRIOR_STRENGTH / (item_count + 2)
    regression = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    return regression.fit(_hash_features(union_by_name([weighted_df, smoothing_df]))), (
        late_count / item_count if item_count else None
    )


def score_risk(
    model: LogisticRegressionModel, outcomes: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``late_probability`` for each item due on or after ``cutoff``."""
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DIGITS)
    scored_df = model.transform(
        _hash_features(outcomes.filter(col("due_date") >= cutoff))
    )
    return scored_df.select(
        *PURCHASE_ITEM_KEY, "due_date", "is_late", probability.alias("late_probability")
    )


def evaluate_risk_scores(scores: DataFrame, late_rate: float | None) -> DataFrame:
    """Compute the Brier score (MSE) of the model and of a constant ``late_rate`` baseline on received items."""
    label = col("is_late").cast("double")
    return scores.agg(
        count(label).alias("received_items"),
        avg((col("late_probability") - label) ** 2).alias("model_error"),
        avg((lit(late_rate) - label) ** 2).alias("baseline_error"),
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=FEATURES, categoricalCols=FEATURES, numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.setOutputCol("features").transform(df)
