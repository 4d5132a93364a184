"""Shared streaming components: a file source and a warehouse table that is updated once per micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stocklight.sinks.warehouse import MORE, Warehouse

FILES_PER_BATCH = 1_000
PARTS_BEFORE_COMPACTION = 24


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class LiveTable(ABC):
    """A streaming table that combines the partial results of all micro-batches using ``merge``.

    Each batch writes only its own partial result, so its cost does not grow with the table. If merging reduces the
    row count (``reduces``), the parts are periodically compacted into one. Parts are labelled with their batch ID,
    which makes batch replays idempotent.
    """

    name: str
    reduces = True

    def __init__(
        self,
        warehouse: Warehouse,
        interval: str | None = None,
        compact_after: int = PARTS_BEFORE_COMPACTION,
    ):
        """Trigger every ``interval`` (e.g. ``"5 minutes"``), or process the available data and stop if it is unset."""
        self.warehouse = warehouse
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._compact_after = compact_after

    @abstractmethod
    def merge(self, partial_results: DataFrame) -> DataFrame:
        """Merge partial results, preserving their schema. The operation must be commutative and associative."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self.merge(self.warehouse.read(self.name))

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's partial result unless it has already been committed."""
        last_batch_id = next(
            (int(part.label) for part in self.warehouse.newest_first(self.name)), None
        )
        if last_batch_id is None:
            self.warehouse.replace(self.name, self.merge(batch_df), str(batch_id))
        elif last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.name} is at batch {last_batch_id}, but its checkpoint is at batch {batch_id}."
            )
        elif last_batch_id == batch_id:
            # Force evaluation of the replayed batch, since Spark saves its state only if the rows are computed.
            batch_df.write.format("noop").mode("append").save()
        elif (
            not self.reduces
            or len(self.warehouse.parts(self.name)) < self._compact_after
        ):
            self.warehouse.publish(
                self.name,
                self.merge(batch_df).write.format("parquet"),
                str(batch_id),
                MORE,
            )
        else:
            combined_df = batch_df.unionByName(self.warehouse.read(self.name))
            self.warehouse.replace(self.name, self.merge(combined_df), str(batch_id))

    def _follow(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` (default ``add``) per batch, checkpointing in the table's folder."""
        checkpoint = self.warehouse.root / self.name / "_checkpoint"
        writer = stream.writeStream.foreachBatch(write_batch or self.add).option(
            "checkpointLocation", checkpoint.path
        )
        return writer.trigger(**self._trigger).start()
