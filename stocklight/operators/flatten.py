"""Flatten JSON records from the variant column ``record`` into typed columns.

The schema is inferred by one aggregation over all records. There is no sampling, so a field that occurs in only one
record still gets a column.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    map_keys,
    schema_of_variant,
    size,
    substring_index,
    try_variant_get,
    when,
)

from stocklight.functions.dates import DATE_PREFIX
from stocklight.operators.columns import deduplicate_column_names, is_protocol_name
from stocklight.operators.decoding import is_mostly_dates
from stocklight.storage import materialize

# Separates path segments. Unlike a dot, it does not occur inside field names.
PATH_SEPARATOR = "\x1f"
MAX_FIELDS = 100_000
_INITIAL_DEPTH = 3
_LINK = "LINK"


@dataclass(frozen=True)
class Field:
    """A leaf field of the inferred schema: its path, its data type and whether it contains OData date strings."""

    path: tuple[str, ...]
    data_type: str = "string"
    holds_dates: bool = False
    always_null: bool = False

    @property
    def name(self) -> str:
        return ".".join(self.path)

    def value(self) -> Column:
        if self.always_null:
            return lit(None).cast(self.data_type)
        if not any("'" in segment for segment in self.path):
            return try_variant_get(
                "record",
                "$" + "".join(f"['{segment}']" for segment in self.path),
                self.data_type,
            )
        # Variant paths cannot escape quotes, so fall back to map lookups, which accept any key.
        value = col("record")
        for segment in self.path:
            value = try_variant_get(value, "$", "map<string,variant>")[segment]
        return try_variant_get(value, "$", self.data_type)


def members(
    records: DataFrame, keys: Sequence[str], depth: int, keep_protocol: bool = True
) -> DataFrame:
    """Explode the records into one row per value, expanding nested objects up to ``depth`` levels.

    Each row has ``keys``, the value's ``path``, its ``kind`` (``VOID`` for null, ``STRING``, ``BOOLEAN``,
    ``BIGINT``, ``DECIMAL``, ``DOUBLE``, ``ARRAY``, or ``OBJECT`` if nested deeper) and, for strings, its ``text``.
    If ``keep_protocol`` is false, an unexpanded object that contains only a protocol field has the kind ``LINK``.
    """
    value_map = try_variant_get("value", "$", "map<string,variant>")
    entries = records.select(*keys, col("record").alias("value")).select(
        *keys, explode(value_map).alias("path", "value")
    )
    for level in range(depth):
        if level:
            # Empty objects produce no rows; non-object values pass through unchanged.
            exploded = entries.withColumn("inside", value_map).select(
                "*", explode_outer("inside").alias("step", "inner")
            )
            entries = exploded.filter("step IS NOT NULL OR inside IS NULL").select(
                *keys,
                concat_ws(PATH_SEPARATOR, "path", "step").alias("path"),
                coalesce("inner", "value").alias("value"),
            )
        if not keep_protocol:
            entries = entries.filter(~is_protocol_name(col("path")))
    kind = substring_index(substring_index(schema_of_variant("value"), "<", 1), "(", 1)
    text = when(col("kind") == "STRING", col("value").cast("string"))
    typed = entries.withColumn("kind", kind)
    if not keep_protocol:
        # A link to another entity contains only one protocol field, so it should not trigger a deeper pass.
        is_link = (size(value_map) == 1) & is_protocol_name(get(map_keys(value_map), 0))
        typed = typed.withColumn(
            "kind",
            when((col("kind") == "OBJECT") & is_link, _LINK).otherwise(col("kind")),
        )
    return typed.select(*keys, "path", "kind", text.alias("text"))


def count_leaves(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count all leaf ``values`` and the ``date_like`` ones, grouped by ``keys``, ``path`` and ``kind``."""
    for counts in _iter_counts_by_depth(records, keys, keep_protocol=True):
        materialized = materialize(counts)
        if materialized.filter(col("kind") == "OBJECT").isEmpty():
            break
    return materialized


def discover_fields(
    records: DataFrame, key: str, keep_protocol: bool = True
) -> dict[str, list[Field]]:
    """Infer the record schema for each value of ``key``. Only schema statistics are collected to the driver."""
    for counts in _iter_counts_by_depth(records, [key], keep_protocol):
        leaves = counts.limit(MAX_FIELDS + 1).collect()
        if len(leaves) > MAX_FIELDS:
            raise ValueError(
                f"The records have over {MAX_FIELDS} fields, which is more than tables can hold."
            )
        if all(leaf.kind != "OBJECT" for leaf in leaves):
            break

    fields = defaultdict(list)
    leaves = sorted(leaf for leaf in leaves if leaf.kind != _LINK)
    for (group, path), kind_counts in groupby(
        leaves, key=lambda leaf: (leaf[key], leaf.path)
    ):
        non_null = [leaf for leaf in kind_counts if leaf.kind != "VOID"]
        field = Field(
            path=tuple(path.split(PATH_SEPARATOR)),
            data_type=_infer_common_type({leaf.kind for leaf in non_null}),
            holds_dates=is_mostly_dates(
                sum(leaf.date_like for leaf in non_null),
                sum(leaf.values for leaf in non_null),
            ),
            always_null=not non_null,
        )
        fields[group].append(field)
    return dict(fields)


def flatten(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract one column per field, named by its dotted path. Fields missing from a record are null."""
    return records.select(*[field.value() for field in fields]).toDF(
        *deduplicate_column_names(field.name for field in fields)
    )


def _iter_counts_by_depth(
    records: DataFrame, keys: Sequence[str], keep_protocol: bool
) -> Iterator[DataFrame]:
    """Yield ``members`` counts, doubling the depth each time. Callers stop once no unexpanded objects remain.

    Usually only protocol fields are nested, so the initial depth is 1 when they are excluded.
    """
    depth = _INITIAL_DEPTH if keep_protocol else 1
    while True:
        yield (
            members(records, keys, depth, keep_protocol)
            .groupBy(*keys, "path", "kind")
            .agg(
                count("*").alias("values"),
                count_if(col("text").startswith(DATE_PREFIX)).alias("date_like"),
            )
        )
        depth *= 2


def _infer_common_type(kinds: set[str]) -> str:
    if kinds == {"BOOLEAN"}:
        return "boolean"
    if kinds == {"BIGINT"}:
        return "bigint"
    return "double" if kinds and kinds <= {"BIGINT", "DECIMAL", "DOUBLE"} else "string"
