"""Per-plant metrics built from sketches and partial counts, so the final shuffle moves only aggregated data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from stocklight.functions.codes import all_non_blank
from stocklight.functions.fiscal import fiscal_year_start
from stocklight.models.sales import get_distinct_lines, filter_unrejected_items
from stocklight.operators.keyed import top_per_key
from stocklight.sources.entities import SALES_ITEM, SALES_ORDER
from stocklight.storage import materialize

# 2**14 registers give distinct counts a standard error of 0.8%.
CUSTOMER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
TOP_MATERIALS = 20

_CONFIRMED_DATE_COLUMN = "confirmed_delivery_date"


def build_customer_sketches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the ordering ``customers`` per plant and month."""
    headers = SALES_ORDER.normalize(orders).filter(
        all_non_blank("sold_to_party") & isnotnull("creation_date")
    )
    supplying_plants = (
        filter_unrejected_items(items)
        .filter(all_non_blank("plant"))
        .select("sales_order", "plant")
        .distinct()
    )
    return (
        supplying_plants.join(headers, "sales_order")
        .groupBy("plant", trunc("creation_date", "month").alias("month_start"))
        .agg(hll_sketch_agg("sold_to_party", CUSTOMER_SKETCH_BITS).alias("customers"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct customers per plant for each month, each fiscal year and all time."""
    period_starts = {
        "month": col("month_start"),
        "fiscal_year": fiscal_year_start("month_start"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select(
            "plant", "customers", explode(periods).alias("period_kind", "period_start")
        )
        .groupBy("plant", "period_kind", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"))
    )


def estimate_lead_time_quantiles(
    orders: DataFrame, items: DataFrame, lines: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 lead time in days from order entry to confirmed delivery, per plant.

    Headers are joined to items rather than schedule lines to avoid skew: one standing order can account for a large
    share of the lines.
    """
    order_dates = orders.select("sales_order", "creation_date").dropna()
    dated_lines = get_distinct_lines(
        items.join(order_dates, "sales_order"),
        lines,
        ["plant", "creation_date"],
        [_CONFIRMED_DATE_COLUMN],
    )
    dated_lines = dated_lines.filter(
        all_non_blank("plant") & isnotnull(_CONFIRMED_DATE_COLUMN)
    )
    probabilities = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    lead_days = datediff(_CONFIRMED_DATE_COLUMN, "creation_date")
    quantiles = percentile_approx(
        lead_days, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return dated_lines.groupBy("plant").agg(
        count("*").alias("line_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def find_top_materials(items: DataFrame, per_plant: int = TOP_MATERIALS) -> DataFrame:
    """Return the top materials by item row count in each plant, breaking ties by ascending material.

    Counts are exact, because a frequent-items sketch returns too few results for a plant with uniform demand. Items
    are scanned once and pre-aggregated by plant and material before the shuffle.
    """
    plant_materials = SALES_ITEM.normalize(items).selectExpr(
        "production_plant AS plant", "material"
    )
    counts = materialize(
        plant_materials.filter(all_non_blank("plant", "material"))
        .groupBy("plant", "material")
        .count()
    )
    top_materials = top_per_key(
        counts, ["plant"], [desc("count"), "material"], per_plant
    )
    plant_totals = counts.groupBy("plant").agg(F.sum("count").alias("plant_rows"))
    return top_materials.join(plant_totals, "plant").selectExpr(
        "plant", "material", "count AS estimated_rows", "plant_rows"
    )
