"""Streaming tables built from landed pages. Every successful response is processed, including redeliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from stocklight.operators.joins import union_by_name
from stocklight.operators.keyed import first_per_key
from stocklight.sources.entities import BILLING_ITEM, PRODUCT
from stocklight.sources.pages import (
    DELTA,
    FULL,
    extract_entity_rows,
    failed_responses,
    parse_entity_responses,
    drop_successful_bodies,
)
from stocklight.staging.changes import CHANGE_TIME, VERSION_ORDER
from stocklight.streaming.live_table import LiveTable


class FailedBillingResponses(LiveTable):
    """Dead-letter table for the billing stream, holding each failed response in full with its failure reason."""

    name = "LIVE_FailedBillingResponses"
    reduces = False

    def merge(self, partial_results: DataFrame) -> DataFrame:
        return partial_results


class BillingItems(LiveTable):
    """Billing items deduplicated to the first record in scan order, regardless of arrival time.

    Deduplication happens in ``merge``, so the stream is stateless.
    """

    name = "LIVE_BillingItem"

    def follow(self, pages: DataFrame) -> StreamingQuery:
        dead_letter_table = FailedBillingResponses(self.warehouse)

        def write_batch(responses: DataFrame, batch_id: int) -> None:
            responses.persist()
            try:
                dead_letter_table.add(failed_responses(responses), batch_id)
                self.add(extract_entity_rows(responses, BILLING_ITEM), batch_id)
            finally:
                responses.unpersist()

        return self._follow(
            drop_successful_bodies(parse_entity_responses(pages, FULL, BILLING_ITEM)),
            write_batch,
        )

    def merge(self, partial_results: DataFrame) -> DataFrame:
        return first_per_key(
            partial_results,
            BILLING_ITEM.key_columns,
            ["scan_id", "page_no", "page_id", "position"],
        )


class LatestProducts(LiveTable):
    """The latest version of each changed product, with the number of distinct change timestamps as ``version_count``.

    The state store tracks each (product, change timestamp) pair, so a version is counted only on first arrival.
    """

    name = "LIVE_Product"

    def follow(self, pages: DataFrame) -> StreamingQuery:
        records = extract_entity_rows(
            parse_entity_responses(pages, DELTA, PRODUCT), PRODUCT
        ).filter(isnotnull("product"))
        distinct_versions = (
            records.select("product", CHANGE_TIME).dropna().dropDuplicates()
        )
        return self._follow(
            union_by_name(
                [
                    records,
                    distinct_versions.selectExpr("product", "1L AS version_count"),
                ]
            )
        )

    def merge(self, partial_results: DataFrame) -> DataFrame:
        record = struct(*partial_results.drop("version_count").columns)
        merged_df = partial_results.groupBy("product").agg(
            max_by(record, struct(*VERSION_ORDER)).alias("newest"),
            coalesce(F.sum("version_count"), lit(0)).alias("version_count"),
        )
        return merged_df.select("newest.*", "version_count")
