"""Export pipe-delimited UTF-8 files for database bulk loaders.

Each export function writes to the fixed path ``<root>/<name>`` and returns it. Files are staged and moved into place
only after the write completes, so a loader never sees a mix of old and new files, and a failed write leaves the
current export intact. The previous export is kept under ``<root>/_exports`` for a retention job to clean up.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import translate
from pyspark.sql.types import StructType

from stocklight.operators.columns import column, get_string_columns
from stocklight.sinks.warehouse import Warehouse

CHUNK_ROWS = 300_000

_CSV_OPTIONS = {
    "sep": "|",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# By default, Spark trims fields and quotes those that are empty or start with the comment character.
_VERBATIM_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": "",
    "comment": "\n",
}


def export_delimited(df: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Write files with a header. Fields containing a delimiter, quote or line break are quoted to preserve them."""
    return _write_export(
        warehouse,
        name,
        df.write.format("csv").options(
            header=True, **_CSV_OPTIONS, **_VERBATIM_WRITE_OPTIONS
        ),
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by ``export_delimited``. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )


def export_sanitized(
    df: DataFrame, warehouse: Warehouse, name: str, rows_per_file: int = 0
) -> str:
    """Write headerless files for line-based loaders, replacing each CR and LF in a value with a space."""
    sanitized_df = df.withColumns(
        {
            column_name: translate(column(column_name), "\r\n", "  ")
            for column_name in get_string_columns(df)
        }
    )
    writer = sanitized_df.write.format("csv").options(
        maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS, **_VERBATIM_WRITE_OPTIONS
    )
    return _write_export(warehouse, name, writer)


def export_chunked(
    df: DataFrame, warehouse: Warehouse, name: str, chunk_rows: int = CHUNK_ROWS
) -> str:
    """Write sanitized files of at most ``chunk_rows`` lines. Each task splits its own partition, without a shuffle."""
    if chunk_rows < 1:
        raise ValueError("A chunk holds at least one row.")
    return export_sanitized(df, warehouse, name, chunk_rows)


def _write_export(warehouse: Warehouse, name: str, writer: DataFrameWriter) -> str:
    target_folder = warehouse.root / name
    staging_folder = warehouse.root / "_exports" / name / uuid.uuid4().hex
    writer.save((staging_folder / "new").path)
    if target_folder.exists():
        target_folder.move_to(staging_folder / "replaced")
    (staging_folder / "new").move_to(target_folder)
    return target_folder.path
