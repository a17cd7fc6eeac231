"""Exactly-once streaming writes to the lake."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from annalake.errors import ConcurrentRunError
from annalake.session import is_local
from annalake.storage.layer import Commit, Layer

# Without a watermark, state is unbounded, so store it on disk in RocksDB instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


def start_job(
    name: str,
    stream: DataFrame,
    layer: Layer,
    process_batch: Callable[[Commit, DataFrame], object],
    every: timedelta | None = None,
    output_mode: str = "append",
    afterwards: Callable[[int], object] | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch in its own commit, then call `afterwards` with the batch ID.

    After a restart, Spark may redeliver the last batch. The batch ID is committed atomically with its output,
    so a redelivered batch is detected and only `afterwards` runs again. `every` is the trigger interval;
    without it, the job processes all available input and stops, resuming from its checkpoint on the next start.
    Concurrent jobs each need their own layer, such as a subfolder of silver or gold.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with layer.commit(stream=name, batch_id=batch_id) as commit:
            last_id = commit.marks.get(batch_id_key, -1)
            if batch_id > last_id:
                process_batch(commit, batch)
                commit.marks[batch_id_key] = batch_id
            elif batch_id == last_id:
                # Stateful operators only commit their state when the batch is consumed.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoint of '{name}' is at batch {batch_id}, but the lake at {last_id}."
                )

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            commit_batch(batch, batch_id)
        except ConcurrentRunError:
            # A maintenance job committed first. None of this batch was committed, so retry on the new version.
            commit_batch(batch, batch_id)
        if afterwards:
            afterwards(batch_id)

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _default_state_settings(stream.sparkSession):
        return writer.start(checkpointLocation=f"{layer.root}/checkpoints/{name}")


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a starting query copies the session config."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has a state store that commits every batch; 200 is far too many in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
