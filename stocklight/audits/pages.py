"""Data profiling for the records in landed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, translate, when

from stocklight.functions.dates import DATE_PREFIX, service_timestamp
from stocklight.operators.columns import is_protocol_name
from stocklight.operators.decoding import is_mostly_dates
from stocklight.operators.flatten import PATH_SEPARATOR, count_leaves, members


def profile_fields(records: DataFrame) -> DataFrame:
    """Count records where each flattened field is populated, explicitly null or missing, per feed and entity set."""
    group_keys = ["feed", "entity"]
    is_null = col("kind") == "VOID"
    field_stats = (
        count_leaves(records, group_keys)
        .groupBy(*group_keys, translate("path", PATH_SEPARATOR, ".").alias("field"))
        .agg(
            F.sum(when(is_null, 0).otherwise(col("values"))).alias("filled_count"),
            F.sum(when(is_null, col("values")).otherwise(0)).alias("null_count"),
        )
    )
    return (
        field_stats.join(records.groupBy(*group_keys).count(), group_keys)
        .withColumn(
            "absent_count", col("count") - col("filled_count") - col("null_count")
        )
        .withColumn("is_protocol", is_protocol_name(col("field")))
        .drop("count")
    )


def profile_date_columns(records: DataFrame) -> DataFrame:
    """Infer each entity set's top-level date columns from their values and count the values parsing would lose."""
    is_date_like = col("text").startswith(DATE_PREFIX)
    field_stats = (
        members(records, ["entity"], depth=1)
        .withColumn("decoded", when(is_date_like, service_timestamp("text")))
        .groupBy("entity", col("path").alias("field"))
        .agg(
            count_if(~col("kind").isin("VOID", "OBJECT", "ARRAY")).alias("value_count"),
            count_if(is_date_like).alias("date_like_count"),
            count("decoded").alias("decoded_count"),
            F.min("decoded").alias("earliest"),
        )
        .filter(col("value_count") > 0)
    )
    is_converted = is_mostly_dates(col("date_like_count"), col("value_count"))
    return field_stats.select(
        "entity",
        "field",
        "value_count",
        "date_like_count",
        is_converted.alias("is_converted"),
        when(is_converted, col("value_count") - col("decoded_count"))
        .otherwise(0)
        .alias("lost_count"),
        when(is_converted, col("earliest")).alias("earliest"),
    )
