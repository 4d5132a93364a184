"""Read the product hierarchy file: a ``;``-delimited UTF-8 CSV with a header and three levels of codes and names.

Columns are matched by name in any order, and extra columns are ignored. Codes are strings to preserve leading zeros.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, from_csv

# Required columns, as named in the CSV header.
HIERARCHY_COLUMNS = (
    "PH2Number",
    "PH2Name",
    "PH3Number",
    "PH3Name",
    "PH4Number",
    "PH4Name",
)
LINES_SCHEMA = "line_no bigint, line_text string"
LEVEL2_CODE = "product_hierarchy_level2_code"
LEVEL2_NAME = "product_hierarchy_level2_name"

_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"'}


def read_hierarchy_file(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.options(header=True, encoding="UTF-8", **_CSV_OPTIONS).csv(path)
    _check_header(df.columns)
    return df.select(*HIERARCHY_COLUMNS)


def parse_hierarchy_lines(lines: DataFrame) -> DataFrame:
    """Parse the hierarchy from numbered CSV lines, skipping empty lines. Empty input returns an empty DataFrame."""
    non_empty = lines.select("line_no", "line_text").filter(col("line_text") != "")
    header_no, header = non_empty.orderBy("line_no").first() or (
        0,
        ";".join(HIERARCHY_COLUMNS),
    )
    [names] = csv.reader(
        [header.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")],
        delimiter=_CSV_OPTIONS["sep"],
    )
    _check_header(names)
    fields = from_csv(
        "line_text",
        ", ".join(f"c{index} string" for index in range(len(names))),
        _CSV_OPTIONS,
    )
    records = non_empty.filter(col("line_no") > header_no).select(
        fields.alias("fields")
    )
    return records.select(
        *[col(f"fields.c{names.index(name)}").alias(name) for name in HIERARCHY_COLUMNS]
    )


def build_level2_mapping(hierarchy: DataFrame) -> DataFrame:
    """Return the distinct level-2 code and name pairs, sorted by code."""
    pairs = (
        hierarchy.select("PH2Number", "PH2Name")
        .toDF(LEVEL2_CODE, LEVEL2_NAME)
        .distinct()
    )
    return pairs.orderBy(asc_nulls_last(LEVEL2_CODE), LEVEL2_NAME)


def _check_header(names: Sequence[str]) -> None:
    if missing := [name for name in HIERARCHY_COLUMNS if name not in names]:
        raise ValueError(
            f"The header of the hierarchy file lacks {missing}; it has {list(names)}."
        )
