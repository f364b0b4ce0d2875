"""Base class and helpers for streaming jobs: file sources, checkpointing and table merges."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tablewright.operators.joins import anti_join
from tablewright.scratch import materialize
from tablewright.session import temporary_settings
from tablewright.sources.merged_table import MergedTable
from tablewright.sources.raw import RAW_SCHEMAS

# State grows with the number of keys, so keep it off-heap in RocksDB and checkpoint only the changes.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that processes files arriving in ``inbox`` and stores its outputs and checkpoints in ``folder``.

    A job created with the same directories resumes from the last checkpoint without data loss or duplicates.
    ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
    """

    spark: SparkSession
    inbox: str
    folder: str
    _: KW_ONLY
    max_bytes_per_batch: int = 64 * 1024**3
    state_partitions: int | None = None

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``1 minute``, or with ``availableNow`` if omitted."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_SETTINGS.items()
        }
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with temporary_settings(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def run(self, every: str | None = None) -> None:
        """`start` the job and block until it catches up or is stopped. If one query fails, stop them all."""
        queries = self.start(every)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _arriving_rows(self, table: str, inbox: str | None = None) -> DataFrame:
        return self._reader().schema(RAW_SCHEMAS[table]).parquet(inbox or self.inbox)

    def _arriving_lines(self) -> DataFrame:
        return self._reader().text(self.inbox).toDF("line")

    def _reader(self) -> DataStreamReader:
        # With the default maxFileAge, Spark would skip files over a week older than the newest file.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)

    def _appending(self, df: DataFrame, output_name: str) -> DataStreamWriter:
        """Build a Parquet append writer. The sink's metadata log hides files of failed attempts from readers."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{output_name}"
        )

    def _appended(self, output_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{output_name}")


def build_merge_writer(
    df: DataFrame,
    table: MergedTable,
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Build a writer that idempotently merges each micro-batch's new or changed rows into ``table``."""

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        if not table.merge(f"stream-{epoch_id}", reduce_batch(batch)):
            # State is committed as a side effect of evaluating the batch, so a replay must evaluate it too.
            batch.write.format("noop").mode("append").save()

    return df.writeStream.outputMode("update").foreachBatch(merge_batch)


def build_dedup_writer(
    df: DataFrame, seen: MergedTable, handler: Callable[[str, DataFrame], DataFrame]
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each batch's ID and distinct rows whose keys are not in ``seen``.

    The result is merged into ``seen``, the only state. Keys never expire, and a batch reads only the buckets it needs.
    ``seen`` is written last, so after a crash ``handler`` is retried with the same batch ID and rows.
    """

    def process_batch(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"stream-{epoch_id}"
        if not seen.has_merged(batch_id):
            new_rows = (
                anti_join(batch, seen.read_keys(batch), seen.keys)
                if seen.folders_in_use()
                else batch
            )
            seen.merge(batch_id, handler(batch_id, materialize(new_rows.distinct())))

    return df.writeStream.foreachBatch(process_batch)
