"""Stream-stream join of goods receipts to purchase schedule lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    floor,
    isnotnull,
    rtrim,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from stocklight.functions.quantities import parse_quantity
from stocklight.models.purchasing import RECEIVED_STATUS
from stocklight.operators.joins import union_by_name
from stocklight.sources.entities import INBOUND_DELIVERY, PURCHASE_LINE
from stocklight.streaming.live_table import LiveTable

# A receipt matches a schedule line if its delay in days is within this inclusive range.
EARLIEST_DELAY, LATEST_DELAY = -3, 10

_LINE_KEY = PURCHASE_LINE.key_columns
_ITEM_KEY = _LINE_KEY[:2]
_RECEIPT_KEY = INBOUND_DELIVERY.key_columns


class ReceiptMatches(LiveTable):
    """Schedule lines left-joined to the receipts in their delivery window.

    Either side may arrive first or arbitrarily late, so there is no watermark and both remain in Spark's join state.
    Lines are written on arrival and matches as they are found; a line is reported as unmatched until it has a match.
    """

    name = "LIVE_ReceiptMatches"
    reduces = False

    def follow(
        self, schedule_lines: DataFrame, deliveries: DataFrame
    ) -> StreamingQuery:
        lines = schedule_lines.select(
            *_LINE_KEY, to_date("schedule_line_delivery_date").alias("due_date")
        )
        receipts = deliveries.filter(
            rtrim("goods_movement_status") == RECEIVED_STATUS
        ).select(
            *_RECEIPT_KEY,
            col("reference_sd_document").alias(_ITEM_KEY[0]),
            col("reference_sd_document_item").alias(_ITEM_KEY[1]),
            to_date("product_availability_date").alias("arrival_date"),
            parse_quantity("actual_delivery_quantity").alias("received_qty"),
        )
        # The join key includes a date bucket as wide as the delivery window. Each window spans at most two buckets,
        # so a standing order's receipts join only to lines with nearby due dates instead of to all of its lines.
        date_buckets = sequence(
            _date_bucket("due_date", EARLIEST_DELAY),
            _date_bucket("due_date", LATEST_DELAY),
        )
        bucketed_lines = lines.dropDuplicates(_LINE_KEY).withColumn(
            "stretch", explode(date_buckets)
        )
        bucketed_receipts = receipts.dropDuplicates(_RECEIPT_KEY).withColumn(
            "stretch", _date_bucket("arrival_date", 0)
        )
        matched_df = (
            bucketed_lines.join(bucketed_receipts, [*_ITEM_KEY, "stretch"])
            .select(
                *_LINE_KEY,
                *_RECEIPT_KEY,
                datediff("arrival_date", "due_date").alias("delay_days"),
                "received_qty",
            )
            .filter(col("delay_days").between(EARLIEST_DELAY, LATEST_DELAY))
        )
        return self._follow(union_by_name([matched_df, lines.select(*_LINE_KEY)]))

    def merge(self, partial_results: DataFrame) -> DataFrame:
        return partial_results

    def read(self) -> DataFrame:
        stored_df = super().read()
        unmatched_df = (
            stored_df.groupBy(*_LINE_KEY)
            .agg(count("delay_days").alias("matches"))
            .filter("matches = 0")
        )
        return union_by_name(
            [stored_df.filter(isnotnull("delay_days")), unmatched_df.select(*_LINE_KEY)]
        )


def _date_bucket(date_col: str, offset_days: int) -> Column:
    return floor(
        (unix_date(date_col) + offset_days) / (LATEST_DELAY - EARLIEST_DELAY + 1)
    )
