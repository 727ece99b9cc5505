"""Start streaming queries with Spark configuration tuned to their state size.

Every job checkpoints to ``<output>/checkpoint`` and resumes from there when restarted with the same
output. With an `interval` such as ``"1 minute"`` it runs on a processing-time trigger; without one
it processes all available data and stops.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablefit.operators.grouping import SHUFFLE_PARTITIONS, get_fixed_partition_count
from tablefit.sources.publishing import publish

STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# For aggregations with fixed, low cardinality, which would leave most state partitions empty.
SMALL_STATE_CONFIG = {SHUFFLE_PARTITIONS: "2"}


def large_state_config(spark: SparkSession) -> dict[str, str]:
    """Return the config for unbounded per-key state: RocksDB with changelog checkpointing."""
    return {
        SHUFFLE_PARTITIONS: str(get_fixed_partition_count(spark)),
        f"{STATE_STORE}.providerClass": ROCKSDB,
        f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count for progress metrics would add a read before every write.
        f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    }


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None,
    conf_overrides: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with config overrides, restoring the session config once it has been copied."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    original_conf = {key: spark.conf.get(key, None) for key in conf_overrides or {}}
    try:
        for key in original_conf:
            spark.conf.set(key, conf_overrides[key])
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_running_aggregate(
    agg_df: DataFrame,
    on_update: Callable[[DataFrame], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `on_update` with the complete result of a small aggregation after each batch.

    Spark replays a failed batch from the previous state version, so no row is double-counted.
    """
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: on_update(df)
    )
    return start(agg_df.sparkSession, writer, output, interval, SMALL_STATE_CONFIG)


def start_report(
    agg_df: DataFrame,
    table_name: str,
    output: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Publish the aggregate as `table_name` after each batch, applying `transform` if given."""

    def publish_report(batch_df: DataFrame) -> None:
        publish(output, {table_name: transform(batch_df) if transform else batch_df})

    return start_running_aggregate(agg_df, publish_report, output, interval)


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer key. Use with `large_state_config`.

    No watermark is set, since it would either drop late rows or miss late duplicates. Streaming
    deduplication shuffles every row, so each Arrow batch is deduplicated first to shrink the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )
