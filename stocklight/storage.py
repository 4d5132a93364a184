"""Utilities for accessing the cluster's shared file system and materializing intermediate results."""

import atexit
import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path, which must not exist yet."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist yet."""
        (file_system, path), (_, new_path) = self._resolve(), target._resolve()
        if target.exists() or not file_system.rename(path, new_path):
            raise OSError(f"Cannot move {self.path} to {target.path}.")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read column names from a Parquet file's footer, avoiding the Spark job that schema inference would trigger."""
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_class.fromPath(
        Folder(spark, path)._resolve()[1], spark._jsc.hadoopConfiguration()
    )
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return [
            field.getName()
            for field in reader.getFileMetaData().getSchema().getFields().toArray()
        ]


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the shared directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="stocklight-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        spark.sparkContext.setCheckpointDir(temp_dir.name)
        root = spark.sparkContext.getCheckpointDir()
    return (
        Folder(spark, root)
        / "stocklight"
        / spark.sparkContext.applicationId
        / f"{prefix}-{uuid.uuid4().hex}"
    )


class MaterializedFrame:
    """A DataFrame written to a dedicated scratch folder and read back as ``frame``.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate sizes for join planning.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        compression: str | None = None,
    ):
        spark = df.sparkSession
        self._folder = new_scratch_folder(spark, "intermediate")
        df.write.parquet(
            self._folder.path, partitionBy=partition_by, compression=compression
        )
        self.frame = spark.read.schema(df.schema).parquet(self._folder.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the materialized files. Call this only after all readers have finished."""
        file_system, path = self._folder._resolve()
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return a DataFrame backed by those files."""
    return MaterializedFrame(df).frame
