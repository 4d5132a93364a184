"""Aging and valuation of on-hand stock."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when

from stocklight.functions.dates import days_before
from stocklight.functions.quantities import QUANTITY, sum_or_zero
from stocklight.models import MATERIAL_PLANT_KEY
from stocklight.models.inventory import aggregate_located_stock
from stocklight.models.purchasing import (
    PURCHASE_ITEM_KEY,
    RECEIVED_STATUS,
    normalize_delivery_items,
)
from stocklight.operators.joins import lookup, union_by_name
from stocklight.operators.running import running_sum
from stocklight.sources.entities import PURCHASE_ITEM


def compute_stock_aging(
    stock: DataFrame,
    deliveries: DataFrame,
    purchase_items: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return stock per material, plant and ``age_bucket``, valued at the purchase prices of its receipts.

    Under FIFO, on-hand stock is allocated to the latest receipts first. Stock in excess of all receipts is
    ``untraced``. Stock with no receipt or price is reported as ``unpriced_qty`` and valued at 0.
    """
    on_hand = (
        aggregate_located_stock(stock, MATERIAL_PLANT_KEY)
        .filter("on_hand_qty > 0")
        .drop("free_stock")
    )
    age_days = days_before("arrival_date", as_of)
    received_qty = col("delivery_qty")
    receipts = (
        normalize_delivery_items(deliveries)
        .filter(
            (col("status") == RECEIVED_STATUS) & (received_qty > 0) & (age_days > 0)
        )
        .distinct()
    )
    newest_first = [
        desc(name)
        for name in ("arrival_date", "delivery_document", "delivery_document_item")
    ]
    cumulative_receipts = running_sum(
        receipts, MATERIAL_PLANT_KEY, newest_first, "delivery_qty", "level"
    )

    remaining_qty = least(
        received_qty, col("on_hand_qty") - (col("level") - received_qty)
    )
    age_bucket = (
        when(age_days <= 30, "1_30")
        .when(age_days <= 90, "31_90")
        .when(age_days <= 365, "91_365")
        .otherwise("over_365")
    )
    prices = (
        PURCHASE_ITEM.normalize(purchase_items)
        .selectExpr(*PURCHASE_ITEM_KEY, "net_price_amount AS price")
        .distinct()
    )
    fifo_layers = lookup(
        cumulative_receipts, on_hand, MATERIAL_PLANT_KEY, "inner"
    ).withColumns({"qty": remaining_qty, "age_bucket": age_bucket})
    priced_layers = lookup(
        fifo_layers.filter("qty > 0"), prices, PURCHASE_ITEM_KEY
    ).select(*MATERIAL_PLANT_KEY, "age_bucket", "qty", "price")

    stock_and_receipts = union_by_name([on_hand, cumulative_receipts]).groupBy(
        *MATERIAL_PLANT_KEY
    )
    untraced_stock = stock_and_receipts.agg(
        (F.max("on_hand_qty") - sum_or_zero(received_qty)).alias("qty")
    ).filter("qty > 0")
    qty, price = col("qty"), col("price")
    return (
        union_by_name(
            [priced_layers, untraced_stock.withColumn("age_bucket", lit("untraced"))]
        )
        .groupBy(*MATERIAL_PLANT_KEY, "age_bucket")
        .agg(
            sum_or_zero(qty).alias("stock_qty"),
            sum_or_zero(when(price.isNull(), qty)).alias("unpriced_qty"),
            sum_or_zero(
                when(price.isNotNull(), qty.cast(QUANTITY) * price), "decimal(28,2)"
            ).alias("stock_value"),
        )
    )
