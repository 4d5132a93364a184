"""Shortage ranking, inter-plant transfer proposals and product family availability."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    last,
    lead,
    least,
    when,
)

from stocklight.functions.quantities import TOTAL_TYPE, clamp_non_negative, sum_as_type
from stocklight.operators.joins import lookup
from stocklight.operators.keyed import top_per_key
from stocklight.storage import materialize

SHORTAGES_PER_PLANT = 20
_UNIT_COLUMN = "material_base_unit"


def rank_shortages(
    balance: DataFrame, per_plant: int = SHORTAGES_PER_PLANT
) -> DataFrame:
    """Return each plant's largest shortages from the stock balance, with the plant's total shortage count."""
    detail_cols = [
        "material",
        "storage_location",
        _UNIT_COLUMN,
        "cum_atp",
        "purchase_order_qty",
        "atp_with_po",
    ]
    shortages = materialize(
        balance.filter(col("atp_with_po") < 0).select("plant", *detail_cols)
    )
    top_shortages = top_per_key(
        shortages,
        ["plant"],
        ["atp_with_po", "material", "storage_location", _UNIT_COLUMN],
        per_plant,
    )
    counts = shortages.groupBy("plant").agg(count("*").alias("plant_shortages"))
    return lookup(top_shortages, counts, ["plant"]).selectExpr(
        "plant", "rank AS shortage_rank", *detail_cols, "plant_shortages"
    )


def propose_transfers(balance: DataFrame) -> DataFrame:
    """Match plants with a surplus of a material to plants with a shortage, largest quantities first.

    Each surplus and shortage is an interval of cumulative quantity. The segment between two adjacent endpoints maps
    to one source and one destination plant, and its length is the transfer quantity. Each window partition holds one
    row per plant.
    """
    product_key = ["material", _UNIT_COLUMN]
    plant_balances = (
        balance.dropna(subset=["plant", _UNIT_COLUMN])
        .groupBy(*product_key, "plant")
        .agg(
            sum_as_type("cum_atp").alias("without_purchases"),
            sum_as_type("atp_with_po").alias("with_purchases"),
        )
    )
    surplus_qty = clamp_non_negative(least("without_purchases", "with_purchases"))
    shortage_qty = clamp_non_negative(-col("with_purchases"))
    candidates = plant_balances.select(
        *product_key,
        "plant",
        (surplus_qty > 0).alias("gives"),
        (surplus_qty + shortage_qty).alias("qty"),
    ).filter("qty > 0")

    has_surplus = col("gives")
    qty = col("qty")
    end = col("end")
    qty_desc_window = Window.partitionBy(*product_key).orderBy(qty.desc(), "plant")
    cumulative_surplus, cumulative_shortage = (
        F.sum(when(condition, qty)).over(qty_desc_window)
        for condition in (has_surplus, ~has_surplus)
    )
    intervals = candidates.withColumn(
        "end", when(has_surplus, cumulative_surplus).otherwise(cumulative_shortage)
    )

    end_desc_window = Window.partitionBy(*product_key).orderBy(end.desc(), has_surplus)
    transfers = intervals.select(
        *product_key,
        last(when(has_surplus, col("plant")), ignorenulls=True)
        .over(end_desc_window)
        .alias("from_plant"),
        last(when(~has_surplus, col("plant")), ignorenulls=True)
        .over(end_desc_window)
        .alias("to_plant"),
        (end - lead(end, 1, 0).over(end_desc_window))
        .cast(TOTAL_TYPE)
        .alias("transfer_qty"),
    )
    return transfers.dropna().filter(col("transfer_qty") > 0)


def compute_family_availability(balance: DataFrame, families: DataFrame) -> DataFrame:
    """Aggregate availability by product family, plant and unit, flagging families that can cover their shortages."""
    material_atp = balance.groupBy("material", "plant", _UNIT_COLUMN).agg(
        F.sum("atp_with_po").alias("atp")
    )
    return (
        material_atp.join(families, "material", "left")
        .groupBy(
            coalesce("family_id", "material").alias("family_id"), "plant", _UNIT_COLUMN
        )
        .agg(
            count("*").alias("material_count"),
            count_if(col("atp") < 0).alias("short_materials"),
            sum_as_type("atp").alias("family_atp"),
        )
        .withColumn(
            "is_coverable", (col("short_materials") > 0) & (col("family_atp") >= 0)
        )
    )
