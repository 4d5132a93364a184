"""Helpers for selecting, renaming and dropping columns. Names are treated literally, including dots."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest

# Substrings that identify OData protocol fields, as opposed to business data.
PROTOCOL_MARKERS = ("__metadata", "__deferred")

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+")


def quote_identifier(name: str) -> str:
    """Quote a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(quote_identifier(name))


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``ReferenceSDDocument`` to ``reference_sd_document``."""
    return _WORD_BOUNDARY.sub("_", name).lower()


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, comparing case-insensitively as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())


def append_key_columns(
    names: Sequence[str], key_columns: Sequence[str]
) -> tuple[str, ...]:
    """Return the column names with any missing key columns appended."""
    return tuple(dict.fromkeys([*names, *key_columns]))


def is_protocol_name(name: Column) -> Column:
    return greatest(*[name.contains(marker) for marker in PROTOCOL_MARKERS])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name, ignoring any that do not exist."""
    to_drop = set(names)
    return df.selectExpr(
        *[quote_identifier(name) for name in df.columns if name not in to_drop]
    )


def drop_protocol_columns(df: DataFrame) -> DataFrame:
    return drop_columns(
        df,
        [
            name
            for name in df.columns
            if any(marker in name for marker in PROTOCOL_MARKERS)
        ],
    )
