"""Shared source, checkpointing and exactly-once sinks for the streaming jobs.

Watermarks are not used because entries can arrive years late and must never be dropped. State is
therefore stored in RocksDB, where it can exceed the heap size, and holds keys or digests instead
of full text where possible.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from paperpulse.dataset import Dataset
from paperpulse.operators.sizing import get_shuffle_partitions
from paperpulse.schema import TABLE_SCHEMAS, create_empty_df
from paperpulse.session import temporary_settings
from paperpulse.sources.versioned import VersionedTable
from paperpulse.sources.workspace import is_local_mode, resolve_output_folder

BYTES_PER_CORE_AND_BATCH = 128 * 1024 * 1024

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FeedStream:
    """A streaming job that processes all available ``feed_entries`` files, then stops.

    A rerun with the same output folder resumes from the checkpoints and reads only unprocessed
    data, whether the previous run completed or was interrupted.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.folder = resolve_output_folder(spark, output_dir, "stream")
        self.max_batch_bytes = self.data.cores * BYTES_PER_CORE_AND_BATCH

    def entries(self, spread: bool = False) -> DataFrame:
        """Return the delivery stream. ``spread`` repartitions a small feed across all cores."""
        # Use a glob pattern so that the path matches either a single file or a folder of files.
        pattern = f"{self.data.folder}/{{feed_entries.parquet}}"
        entries_df = self._files(pattern, TABLE_SCHEMAS["feed_entries"])
        if spread and self.data.leaves_cores_idle("feed_entries"):
            return entries_df.repartition(self.data.cores)
        return entries_df

    def prepared(
        self, transform: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        """Apply a row-wise ``transform`` to the given delivery ``columns`` and stream the result.

        Transforms with large word lists need joins that streaming does not support, so each
        micro-batch is transformed and staged, then read back as a stream. Staging is used
        regardless of list size so that checkpoints stay valid as the lists grow.
        """
        self.run(
            staged=self.by_batch(
                "staged", self.entries(spread=True).select(*columns), transform
            )
        )
        schema = transform(self.data.table("feed_entries").select(*columns)).schema
        return self._files(f"{self.folder}/staged/*/*.parquet", schema)

    def by_batch(
        self, name: str, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        """Return a writer that applies ``transform`` to each micro-batch and saves the result.

        Writes are idempotent: a replayed batch overwrites its own partition.
        """

        def write_batch(batch_df: DataFrame, batch: int) -> None:
            with _cached(batch_df):
                transform(batch_df).write.mode("overwrite").parquet(
                    f"{self.folder}/{name}/batch={batch}"
                )

        return df.writeStream.foreachBatch(write_batch)

    def table(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", key)

    def maintain(
        self,
        name: str,
        agg_df: DataFrame,
        key: Sequence[str],
        publish: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate into the table ``name`` and return the table's contents.

        Each batch writes only the changed rows, under a version derived from the batch ID, so a
        batch replayed after a failure is not applied twice. ``publish`` is called with the full
        table after each batch, or once if there is no new data.
        """
        table = self.table(name, key)
        if table.version() < 0:
            table.replace(create_empty_df(self.spark, agg_df.schema))

        def upsert_batch(changes_df: DataFrame, batch: int) -> None:
            if batch < table.version():
                # Spark only commits a batch's state if the batch is fully consumed.
                changes_df.write.format("noop").mode("append").save()
            else:
                table.upsert(changes_df, batch + 1)
            if publish:
                publish(table.read())

        initial_version = table.version()
        self.run(
            **{name: agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)}
        )
        if publish and table.version() == initial_version:
            publish(table.read())
        return table.read()

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the named streaming queries concurrently until all available data is processed."""
        queries = []
        try:
            with temporary_settings(self.spark, self._state_settings()):
                for name, writer in writers.items():
                    checkpoint = f"{self.folder}/checkpoints/{name}"
                    available_now_writer = writer.trigger(availableNow=True)
                    queries.append(
                        available_now_writer.start(checkpointLocation=checkpoint)
                    )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _files(self, pattern: str, schema: StructType | str) -> DataFrame:
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.max_batch_bytes)
            # By default, Spark ignores files more than a week older than the latest file.
            .option("maxFileAge", "36500d")
            .parquet(pattern)
        )

    def _state_settings(self) -> dict[str, str]:
        """Return the state store settings that a streaming query captures at startup."""
        conf = self.spark.conf
        settings = {
            name: conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        if is_local_mode(self.spark):
            # Each partition opens its own state store, so exceeding the core count adds overhead.
            num_partitions = min(get_shuffle_partitions(self.spark), self.data.cores)
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        return settings


@contextmanager
def _cached(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch so that repeated reads do not re-execute stateful operators."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
