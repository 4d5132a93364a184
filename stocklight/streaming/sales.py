"""Streaming tables built from sales order headers and schedule lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from stocklight.functions.codes import all_non_blank
from stocklight.functions.quantities import (
    TOTAL_TYPE,
    WHOLE_TOTAL_TYPE,
    zero_if_null,
    sum_as_type,
    sum_or_zero,
)
from stocklight.models import LOCATION_KEY
from stocklight.models.inventory import aggregate_located_stock
from stocklight.models.sales import (
    SALES_ITEM_KEY,
    SALES_LINE_KEY,
    OPEN_ORDER_STATUSES,
    OPEN_QUANTITY,
    filter_unrejected_items,
)
from stocklight.operators.joins import (
    repartition_and_deduplicate,
    union_by_name,
    build_key_range_filter,
)
from stocklight.sources.entities import SALES_LINE, SALES_ORDER
from stocklight.storage import MaterializedFrame
from stocklight.streaming.live_table import LiveTable

WINDOW_DAYS = 7
_WINDOW_KEY = ["sales_organization", "window_start"]
_BEFORE_FIRST_BATCH = -1


class OrderIntake(LiveTable):
    """Counts of orders, open orders and distinct customers per sales organization over a window that slides daily.

    Orders can be entered months late, so there is no watermark: a late order simply updates its windows. The state
    store holds one entry per window and customer, which keeps the distinct count exact.
    """

    name = "LIVE_OrderIntake"

    def follow(self, orders: DataFrame) -> StreamingQuery:
        order_date = to_date("creation_date")
        window_start = explode(
            array(*[date_sub(order_date, offset) for offset in range(WINDOW_DAYS)])
        )
        windowed_df = (
            SALES_ORDER.normalize(orders)
            .filter(order_date.isNotNull())
            .withColumn("window_start", window_start)
        )
        is_open = col("overall_total_delivery_status").isin(*OPEN_ORDER_STATUSES)
        order_counts = windowed_df.select(
            *_WINDOW_KEY,
            lit(1).alias("order_count"),
            is_open.cast("int").alias("open_orders"),
        )
        distinct_customers = (
            windowed_df.filter(all_non_blank("sold_to_party"))
            .select(*_WINDOW_KEY, "sold_to_party")
            .dropDuplicates()
        )
        return self._follow(
            union_by_name(
                [
                    order_counts,
                    distinct_customers.selectExpr(*_WINDOW_KEY, "1 AS customer_count"),
                ]
            )
        )

    def merge(self, partial_results: DataFrame) -> DataFrame:
        count_cols = ("order_count", "open_orders", "customer_count")
        return partial_results.groupBy(*_WINDOW_KEY).agg(
            *[zero_if_null(F.sum(c)).alias(c) for c in count_cols]
        )


class LiveAvailability(LiveTable):
    """Available quantity per stock location: free stock minus the open quantity of the schedule lines received so far.

    Stock and items are snapshotted on the first run. Items are bucketed and sorted, so each batch reads only those in
    its order key ranges and does not shuffle them. The state store holds every line key, so lines are deduplicated
    no matter how late a duplicate arrives.
    """

    name = "LIVE_Availability"

    def follow(
        self, lines: DataFrame, stock: DataFrame, items: DataFrame
    ) -> StreamingQuery:
        item_table, item_locations = f"{self.name}_Items", filter_unrejected_items(
            items
        ).select(*SALES_ITEM_KEY, *LOCATION_KEY)
        if not self.warehouse.parts(item_table):
            item_locations = repartition_and_deduplicate(item_locations, SALES_ITEM_KEY)
        item_locations = self.warehouse.read_or_create(
            item_table, item_locations, bucket_by=SALES_ITEM_KEY
        )
        if not self.warehouse.parts(self.name):
            opening_stock = aggregate_located_stock(stock, LOCATION_KEY).selectExpr(
                *LOCATION_KEY, "free_stock", "0 AS line_count", "0 AS open_qty"
            )
            self.add(opening_stock, _BEFORE_FIRST_BATCH)

        def write_batch(new_lines: DataFrame, batch_id: int) -> None:
            agg_exprs = [
                count("*").alias("line_count"),
                sum_as_type(OPEN_QUANTITY).alias("open_qty"),
            ]
            with MaterializedFrame(
                new_lines.select(*SALES_ITEM_KEY, OPEN_QUANTITY)
            ) as batch:
                pruned_items = item_locations.filter(
                    build_key_range_filter(batch.frame, "sales_order")
                )
                # The aggregation shuffle also co-partitions the totals with the bucketed items.
                joined_df = pruned_items.join(
                    batch.frame.groupBy(*SALES_ITEM_KEY).agg(*agg_exprs), SALES_ITEM_KEY
                ).drop(*SALES_ITEM_KEY)
                self.add(
                    joined_df.withColumn(
                        "free_stock", lit(None).cast(WHOLE_TOTAL_TYPE)
                    ),
                    batch_id,
                )

        return self._follow(
            SALES_LINE.normalize(lines)
            .select(*SALES_LINE_KEY, OPEN_QUANTITY)
            .dropDuplicates(SALES_LINE_KEY),
            write_batch,
        )

    def merge(self, partial_results: DataFrame) -> DataFrame:
        return partial_results.groupBy(*LOCATION_KEY).agg(
            F.max("free_stock").alias("free_stock"),
            F.sum("line_count").alias("line_count"),
            sum_or_zero("open_qty").alias("open_qty"),
        )

    def read(self) -> DataFrame:
        stock_locations = super().read().filter(isnotnull("free_stock"))
        return stock_locations.withColumn(
            "available_qty", (col("free_stock") - col("open_qty")).cast(TOTAL_TYPE)
        )
