"""Base class and helpers for jobs that stream a Parquet directory into batched tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from priceloom.errors import MissingCheckpointError
from priceloom.operators.tables import assign_batch_number
from priceloom.session import session_settings
from priceloom.sources.batches import BatchedTable
from priceloom.sources.locations import Location
from priceloom.sources.workspace import new_work_folder, scratch_space

BYTES_PER_BATCH = 16 * 1024**3

# Input bytes per shuffle partition in a replay. Each partition has to open and commit its own
# state store, so extra partitions add overhead.
BYTES_PER_PARTITION = 32 * 1024**2
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Updates can arrive arbitrarily late, so state is never evicted and must be on disk, not the heap.
# These defaults apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """Processes new files in a source directory and writes its outputs to ``output_dir``.

    After a failure, Spark retries the unfinished batch with the same ID and the same files.
    :meth:`store` must be idempotent, which gives every job exactly-once semantics. ``table`` is
    the last table that it writes each batch to.
    """

    schema: str
    table: BatchedTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def output(
        self,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
    ) -> BatchedTable:
        """Return the named output table under ``output_dir``."""
        path = f"{self.output_dir}/{name}"
        return BatchedTable(
            self.spark, path, merge_fn, key=key, numbers_are_trusted=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of :meth:`prepare`."""
        self.table.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Read the current contents of the job's main output."""
        return self.table.read()

    def start(
        self,
        source_dir: str,
        interval: str | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        With a trigger ``interval`` such as ``"1 minute"``, the job keeps polling for new files.
        Otherwise it processes the available files and stops. ``partitions`` overrides the session's
        shuffle partitions; for a stateful job, the count cannot change after the first run.
        """
        checkpoint = Location(self.spark, self.output_dir) / "_checkpoint"
        if not checkpoint.exists() and self.table.is_started():
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise MissingCheckpointError(
                f"{checkpoint.path} is gone; start in a new output folder"
            )
        reader = self.spark.readStream.schema(self.schema)
        stream_df = reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
            source_dir
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        if partitions:
            settings[_PARTITIONS_SETTING] = str(partitions)
        with session_settings(self.spark, settings):
            return writer.start()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The batch is already written, but Spark only commits state if it is evaluated.
            _force_evaluation(batch_df)
        with scratch_space(self.spark):
            self.store(batch_df, batch_id)


def _force_evaluation(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the block. This also gives Spark size statistics for joins."""
    rows.persist()
    try:
        _force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()


def replay(
    job: StreamJob, history_df: DataFrame, arrival_expr: str, num_deliveries: int = 3
) -> DataFrame:
    """Replay ``history_df`` through a new job in ``arrival_expr`` order and return the result.

    The job stops after each delivery and resumes from its checkpoint for the next, just as it
    would under a scheduler.
    """
    work_dir = Location(job.spark, new_work_folder(job.spark, "replay"))
    staging_dir = work_dir / "waiting"
    source_dir = work_dir / "delivered"
    batched_df = history_df.withColumn(
        "delivery", assign_batch_number(history_df, arrival_expr, num_deliveries)
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir.path)
    if not staging_dir.contains("delivery=*"):
        history_df.write.parquet((staging_dir / "delivery=0").path)
    target_partitions = max(
        staging_dir.size() // BYTES_PER_PARTITION,
        job.spark.sparkContext.defaultParallelism,
    )
    partitions = min(target_partitions, int(job.spark.conf.get(_PARTITIONS_SETTING)))
    for delivery_id in range(num_deliveries):
        if (delivery_dir := staging_dir / f"delivery={delivery_id}").exists():
            delivery_dir.move_to(source_dir / str(delivery_id))
            job.start((source_dir / "*").path, partitions=partitions).awaitTermination()
    return job.result()
