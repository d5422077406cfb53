"""Run streaming queries so that every micro-batch is published exactly once."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize, scratch_scope
from coachyard.sources.station import Station
from coachyard.streaming.state import append_history, unseen

# Late rows must not be dropped, so state has no watermark and is kept on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a stream.

    Without an ``interval``, the query stops after processing all available data. With one, such as
    ``"1 minute"``, it keeps running.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, station: Station, name: str) -> DataFrame:
        """Read a stream whose backlog is split into batches by file modification time."""
        if self.files_per_batch:
            return station.stream(name, maxFilesPerTrigger=str(self.files_per_batch))
        return station.stream(name, maxBytesPerTrigger=str(BYTES_PER_BATCH))


def run_stream(
    stream_df: DataFrame,
    job_output: JobOutput,
    write_batch: Callable[[DataFrame, Release], None],
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> Station:
    """Call ``write_batch`` for each micro-batch, and return the latest release.

    A batch that Spark replays after a restart is skipped if its release was already committed.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if job_output.is_published(batch_id + 1):
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            job_output.publish(partial(write_batch, batch_df), batch_id + 1)

    _run_streaming_query(stream_df, job_output, publish_batch, trigger_config, mode)
    return _get_or_create_release(stream_df, job_output, write_batch)


def run_ordered_stream(
    stream_df: DataFrame,
    key: str,
    seen_keys_table: str,
    job_output: JobOutput,
    write_batch: Callable[[DataFrame, Release], None],
    trigger_config: TriggerConfig,
) -> Station:
    """Deduplicate a stream and call ``write_batch`` on batches in ascending ``key`` order.

    File modification time does not imply key order, so all pending files are read at once and split
    into key ranges of roughly the configured batch size. Published keys are recorded in
    ``seen_keys_table``, which also makes replays idempotent.
    """

    def write_and_record_keys(new_rows_df: DataFrame, release: Release) -> None:
        release.concurrently(
            lambda: append_history(
                release, seen_keys_table, new_rows_df.select(key), key
            ),
            lambda: write_batch(new_rows_df, release),
        )

    def publish_backlog(backlog_df: DataFrame, _: int) -> None:
        with scratch_scope():
            for batch_df in _split_by_key_range(backlog_df, key, trigger_config):
                new_rows_df = unseen(
                    job_output.published or job_output.source,
                    batch_df,
                    key,
                    seen_keys_table,
                )
                if not new_rows_df.isEmpty():
                    job_output.publish_next(partial(write_and_record_keys, new_rows_df))

    _run_streaming_query(
        stream_df.withColumn("file", F.input_file_name()),
        job_output,
        publish_backlog,
        trigger_config,
        "append",
    )
    return _get_or_create_release(stream_df, job_output, write_and_record_keys)


def _split_by_key_range(
    backlog_df: DataFrame, key: str, trigger_config: TriggerConfig
) -> list[DataFrame]:
    df = backlog_df.drop("file").distinct()
    if not trigger_config.files_per_batch:
        return [df]
    num_batches = math.ceil(
        backlog_df.select("file").distinct().count() / trigger_config.files_per_batch
    )
    if num_batches <= 1:
        return [df]
    df = materialize(df.orderBy(key))
    bounds = df.approxQuantile(
        key, [n / num_batches for n in range(1, num_batches)], 0.1 / num_batches
    )
    bound_filters = [
        F.lit(False),
        *(F.col(key) <= int(bound) for bound in bounds),
        F.lit(True),
    ]
    return [df.filter(upper & ~lower) for lower, upper in pairwise(bound_filters)]


def _run_streaming_query(
    stream_df: DataFrame,
    job_output: JobOutput,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    mode: str,
) -> None:
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _use_state_store_defaults(job_output.source.spark):
        query = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
            .start(checkpointLocation=f"{job_output.folder}/_checkpoint")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_or_create_release(
    stream_df: DataFrame,
    job_output: JobOutput,
    write_batch: Callable[[DataFrame, Release], None],
) -> Station:
    """Return the latest release, publishing empty tables if the stream has processed no rows yet."""
    spark = job_output.source.spark
    return job_output.publish(
        lambda release: write_batch(
            spark.createDataFrame([], stream_df.schema), release
        )
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
