"""Completeness checks for paginated scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    when,
)


def compute_scan_completeness(responses: DataFrame) -> DataFrame:
    """Return one row per scan in the parsed ``responses`` with its counts, completeness flag and resume page, if any.

    The first missing page is either page 1 or directly follows a fetched page. Each response is therefore exploded
    into its own page number, the next one and 1. Grouping by page number then identifies the missing candidates
    without collecting an entire scan in a single task.
    """
    page_no = col("page_no")
    candidate_page_nos = array_distinct(array(page_no, page_no + 1, lit(1)))
    is_response_page = col("number") == page_no
    is_successful = isnotnull("record_count")
    page_stats = (
        responses.select("*", explode(candidate_page_nos).alias("number"))
        .groupBy("scan_id", "number")
        .agg(
            F.min("entity").alias("entity"),
            count_if(is_response_page).alias("responses"),
            count_if(is_response_page & ~is_successful).alias("failed"),
            min_by(
                "record_count", when(is_response_page & is_successful, col("page_id"))
            ).alias("records"),
        )
    )
    candidate_page_no = col("number")
    record_count = col("records")
    scan_stats = page_stats.groupBy("scan_id").agg(
        F.min("entity").alias("entity"),
        F.sum("responses").alias("responses"),
        F.sum("failed").alias("failed_responses"),
        count(record_count).alias("present_pages"),
        coalesce(F.sum(record_count), lit(0)).alias("record_count"),
        F.min(when(record_count == 0, candidate_page_no)).alias("first_empty"),
        F.min(
            when(record_count.isNull() & (candidate_page_no >= 1), candidate_page_no)
        ).alias("first_missing"),
    )
    is_complete = coalesce(col("first_empty") < col("first_missing"), lit(False))
    return scan_stats.withColumns(
        {
            "is_complete": is_complete,
            "resume_page_no": when(~is_complete, col("first_missing")),
        }
    ).drop("first_empty", "first_missing")
