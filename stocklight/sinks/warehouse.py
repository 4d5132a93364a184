"""Named Parquet tables under a root folder, with atomic overwrites and appends.

Spark's overwrite mode deletes a table before writing the new data, and cannot read from the table it overwrites.
Instead, each write goes to a new numbered folder, ``<root>/<table>/<number>-<kind>-<label>``, and is committed once
Spark writes its ``_SUCCESS`` marker. A table consists of its latest committed ``full`` snapshot and all later parts: a
``more`` part appends rows, and a ``swap`` part replaces all earlier rows matching the keys stored alongside it. Only
one writer per table is supported at a time. Nothing is deleted: ``superseded`` lists what a retention job may remove.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stocklight.operators.joins import lookup
from stocklight.session import run_concurrently, get_shuffle_partitions
from stocklight.storage import Folder, new_scratch_folder

FULL, MORE, SWAP = "full", "more", "swap"
# Each swap adds an anti-join at read time, so the table is compacted after this many.
MAX_SWAPS = 16

_KEYS = "keys"
_BUCKETS = "buckets."
_PART_NAME_PATTERN = re.compile(rf"(\d{{10}})-({FULL}|{MORE}|{SWAP}|{_KEYS})-([\w.-]*)")


class MissingTableError(LookupError):
    """Raised when a table has no committed write."""


@dataclass(frozen=True)
class Part:
    """The output folder of a single write."""

    folder: Folder
    number: int
    kind: str
    label: str


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, which defaults to a new folder in the cluster's shared scratch space."""
        self.spark = spark
        self.root = (
            Folder(spark, str(root)) if root else new_scratch_folder(spark, "warehouse")
        )
        self._written_schemas: dict[str, StructType] = {}

    def replace(
        self, name: str, df: DataFrame, label: str = "", **options: str | int
    ) -> DataFrame:
        """Overwrite the table's schema and rows with ``df``, which may read the table, and return the stored data."""
        path = self.publish(name, df.write.format("parquet").options(**options), label)
        self._written_schemas[path] = df.schema
        return self.spark.read.schema(df.schema).parquet(path)

    def append(
        self, name: str, df: DataFrame, label: str = "", **options: str | int
    ) -> None:
        """Atomically append rows to an existing table. Column names and types must match the table's."""
        self._check_columns(name, df)
        self.publish(name, df.write.format("parquet").options(**options), label, MORE)

    def replace_keys(
        self, name: str, keys: DataFrame, df: DataFrame, **options: str | int
    ) -> DataFrame:
        """Replace all rows matching ``keys`` with ``df``. Other rows are rewritten only during compaction."""
        self._check_columns(name, df)
        if sum(part.kind == SWAP for part in self.parts(name)) >= MAX_SWAPS:
            return self.replace(
                name, _anti_join(self.read(name), keys).unionByName(df), **options
            )
        self.publish(name, keys.write.format("parquet"), kind=_KEYS)
        self.publish(name, df.write.format("parquet").options(**options), kind=SWAP)
        return self.read(name)

    def publish(
        self, name: str, writer: DataFrameWriter, label: str = "", kind: str = FULL
    ) -> str:
        """Write the table's next part with ``writer``, in any file format, and return its path."""
        path = self.next_folder(name, label, kind)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def next_folder(self, name: str, label: str = "", kind: str = FULL) -> str:
        """Return the path for the table's next write. Folders left by failed writes are never reused."""
        next_number = (
            max((part.number for part in self._all_parts(name)), default=0) + 1
        )
        part_name = f"{next_number:010d}-{kind}-{label}"
        if not _PART_NAME_PATTERN.fullmatch(part_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        return (self.root / name / part_name).path

    def read(self, name: str) -> DataFrame:
        parts = self.parts(name)
        if not parts:
            raise MissingTableError(f"There is no table {name} in {self.root.path}.")
        merged_df = None
        schema = self._written_schemas.get(parts[0].folder.path)
        segment_starts = [
            index for index, part in enumerate(parts) if part.kind != MORE
        ]
        for start, stop in pairwise([*segment_starts, len(parts)]):
            paths = [part.folder.path for part in parts[start:stop]]
            df = (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*paths)
            if merged_df is not None:
                keys_folder = (
                    self.root / name / f"{parts[start].number - 1:010d}-{_KEYS}-"
                )
                df = _anti_join(
                    merged_df, self.spark.read.parquet(keys_folder.path)
                ).union(df)
            merged_df, schema = df, df.schema
        return merged_df

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Open several tables concurrently and return them by name."""
        return run_concurrently(
            self.spark, {name: partial(self.read, name) for name in names}
        )

    def read_or_create(
        self, name: str, initial_df: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table, first creating it from ``initial_df`` if it does not exist.

        With ``bucket_by``, which must be the same in every call, the table is created with one sorted bucket per
        shuffle partition. Until the next write, joins on those columns do not need to shuffle or sort it.
        """
        if not bucket_by:
            return (
                self.read(name) if self.parts(name) else self.replace(name, initial_df)
            )
        if not self.parts(name):
            self._write_buckets(name, initial_df, bucket_by)
        return self._read_buckets(name, initial_df.schema, bucket_by)

    def parts(self, name: str) -> list[Part]:
        """Return the table's active committed parts, oldest first, or an empty list if the table does not exist."""
        active_parts = []
        for part in self.newest_first(name):
            active_parts.append(part)
            if part.kind == FULL:
                return active_parts[::-1]
        return []

    def newest_first(self, name: str) -> Iterator[Part]:
        """Iterate over committed data parts, newest first, checking each ``_SUCCESS`` marker lazily."""
        data_parts = (
            part for part in reversed(self._all_parts(name)) if part.kind != _KEYS
        )
        return (part for part in data_parts if (part.folder / "_SUCCESS").exists())

    def has_part(self, name: str, label: str) -> bool:
        """Return whether the table has an active committed part with this label."""
        return any(part.label == label for part in self.parts(name))

    def superseded(self, name: str) -> list[str]:
        """Return the paths of parts older than the latest full snapshot, which new readers never open."""
        active_parts = self.parts(name)
        return [
            part.folder.path
            for part in self._all_parts(name)
            if active_parts and part.number < active_parts[0].number
        ]

    def _write_buckets(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        num_buckets = get_shuffle_partitions(self.spark)
        folder = Folder(self.spark, self.next_folder(name, f"{_BUCKETS}{num_buckets}"))
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with self._catalog_entry() as temp_table:
            writer_with_marker.saveAsTable(
                temp_table, "parquet", path=folder.qualified()
            )

    def _read_buckets(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> DataFrame:
        base_part, *later_parts = self.parts(name)
        if later_parts or not base_part.label.startswith(_BUCKETS):
            return self.read(name)
        # Spark only uses the sort order within buckets when this session setting is enabled.
        self.spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        columns = ", ".join(keys)
        num_buckets = int(base_part.label.removeprefix(_BUCKETS))
        with self._catalog_entry() as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION :folder",
                {"folder": base_part.folder.qualified()},
            )
            return self.spark.table(temp_table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark tracks bucketing only in its catalog.

        The table is dropped on exit, but its files are kept.
        """
        temp_table = f"stocklight_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _check_columns(self, name: str, df: DataFrame) -> None:
        if sorted(df.dtypes) != sorted(stored_dtypes := self.read(name).dtypes):
            raise ValueError(
                f"Cannot append {df.dtypes} to {name}, which has {stored_dtypes}."
            )

    def _all_parts(self, name: str) -> list[Part]:
        table_folder = self.root / name
        matches = filter(
            None, map(_PART_NAME_PATTERN.fullmatch, table_folder.children())
        )
        return [
            Part(table_folder / match[0], int(match[1]), match[2], match[3])
            for match in matches
        ]


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup(df, keys, keys.columns, "left_anti")
