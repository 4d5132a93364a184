"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from io import BytesIO
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from stocklight.storage import new_scratch_folder

T = TypeVar("T")

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These settings only affect performance, memory use and convenience; results do not depend on them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # A page or document can be several megabytes, and Spark decodes 4,096 rows per batch by default.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_LIBRARY_ARCHIVE_NAME = "stocklight-library.zip"
_SHIP_LIBRARY_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stocklight").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_local_mode_settings(memory_gb: int, partitions: int) -> dict[str, str]:
    """Return settings for a ``local[n]`` session, with the JVM tuned for throughput rather than short GC pauses."""
    jvm_options = f"-Xms{max(memory_gb // 2, 1)}g -XX:MetaspaceSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    return {
        "spark.driver.memory": f"{memory_gb}g",
        "spark.driver.defaultJavaOptions": jvm_options,
        "spark.sql.shuffle.partitions": str(partitions),
        # Local files are cheap to open, and a few megabytes of compressed pages can keep several cores busy.
        "spark.sql.files.openCostInBytes": "512KB",
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that it need not be installed on them."""
    package_dir = Path(__file__).parent
    with _SHIP_LIBRARY_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(_LIBRARY_ARCHIVE_NAME)
            for path in spark.sparkContext.listFiles
        ):
            return
        with ZipFile(
            buffer := BytesIO(), "w", ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        shared_archive = new_scratch_folder(spark, "library") / _LIBRARY_ARCHIVE_NAME
        shared_archive.write(buffer.getvalue())
        spark.sparkContext.addPyFile(shared_archive.path)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark jobs concurrently, so that small jobs can use cores left idle by large ones.

    All jobs run to completion even if one fails; the first failure in submission order is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
