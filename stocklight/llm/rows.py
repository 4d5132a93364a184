"""Row sampling and indexing without shuffling the table into a single partition."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, xxhash64

from stocklight.llm.skew import broadcast_or_salted_join
from stocklight.storage import materialize


def hash_sample(
    df: DataFrame, hash_col: Column, size: int, *tiebreakers: str
) -> DataFrame:
    """Return up to ``size`` rows with the smallest 64-bit hash ``hash_col``, breaking ties by ``tiebreakers``.

    With a plain limit every task would emit ``size`` rows, so the total would grow with the table. Hashes are uniform,
    so rows are first filtered by a precomputed bound that keeps about twice the requested number.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    max_hash = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    return df.filter(hash_col <= max_hash).orderBy(hash_col, *tiebreakers).limit(size)


def add_row_index(df: DataFrame, col_name: str) -> DataFrame:
    """Add a zero-based row index as ``col_name``, ordered by Parquet file and then by position within the file.

    Spark reads the files of a sorted table in arbitrary order. Only the per-file row counts are sorted here, and the
    index does not depend on how files are split across tasks. Input that is not read directly from Parquet is
    materialized first. An existing ``col_name`` column is overwritten.
    """
    try:
        rows_df = _with_file_metadata(df)
    except AnalysisException:
        rows_df = _with_file_metadata(materialize(df))
    file_counts_df = rows_df.groupBy("path", "file").agg(
        (F.max("index") + 1).alias("count")
    )
    offset = F.sum("count").over(Window.orderBy(length("path"), "path")) - col("count")
    joined_df = broadcast_or_salted_join(
        rows_df,
        materialize(file_counts_df.select("file", "count", offset.alias("before"))),
        "file",
        "index",
    )
    return joined_df.select(
        col("row").withField(col_name, col("before") + col("index")).alias("row")
    ).select("row.*")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    rows_df = df.select(
        struct("*"),
        metadata["file_path"],
        xxhash64(metadata["file_path"]),
        metadata["row_index"],
    )
    return rows_df.toDF("row", "path", "file", "index")
