"""Base class for checkpointed streaming jobs that commit each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clustally.sources.store import TableStore
from clustally.workspace import is_local, create_local_df

# Late rows must not be dropped, so state never expires and must be kept off the heap.
# Explicit session settings take precedence over these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory.

    Each micro-batch's table changes are committed atomically with its batch ID. Spark replays the
    last micro-batch on restart; if it was already committed, its changes are not applied again.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return source_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        """Stage one micro-batch's changes in the store without committing them."""

    def settle(self, store: TableStore) -> None:
        """Run and commit any deferred work that is ready after the latest micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last commit."""

    def tables(self) -> TableStore:
        """Open the job's table store at its last commit."""
        return TableStore(self.spark, f"{self.folder}/tables")

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
        Otherwise it processes all available data and terminates.
        """
        store = self.tables()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.state.get("micro_batch", -1):
                # A replayed batch must still run so that Spark checkpoints its stateful operators.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.apply(batch_df, store)
                store.state["micro_batch"] = batch_id
                store.commit()
            self.settle(store)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(source_df)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.spark):
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=f"{self.folder}/checkpoint",
            )

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(source_df).awaitTermination()
        store = self.tables()
        if store.version == 0:
            self.apply(
                create_local_df(self.spark, [], self.prepare(source_df).schema), store
            )
            store.commit()
        return self.result()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any unset config keys.

    A query copies the session config when it starts, so the defaults are only needed until then.
    """
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition opens a state store; the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
