"""Shared sources and query lifecycle helpers for the streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from settlebook.session import configured
from settlebook.sources.inbox import MAX_FILE_AGE
from settlebook.sources.sinks import AppendedTable, is_complete, write_table
from settlebook.sources.storage import SharedPath
from settlebook.sources.tables import SCHEMAS, read_table

BACKFILL_INCREMENTS = 3
KEY_HASH_BUCKETS = 1 << 21

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_trigger: int
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def get_backfill_batch_size(total: int) -> int:
    """Return the micro-batch size for a backfill of `total` rows or files."""
    return max(1, math.ceil(total / BACKFILL_INCREMENTS))


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, output: str
) -> DataFrame:
    """Replay an input table as a stream of a few micro-batches, for a backfill.

    Rows are copied once to `<output>/replay/<table_name>`, so that a restart sees the same files.
    """
    folder = f"{output}/replay/{table_name}"
    if not is_complete(spark, folder):
        source_df = read_table(spark, data_dir, table_name)
        write_table(
            source_df,
            folder,
            maxRecordsPerFile=get_backfill_batch_size(source_df.count()),
        )
    file_count = sum(
        file.endswith(".parquet") for file in SharedPath(spark, folder).children()
    )
    return read_table_stream(
        spark, folder, table_name, get_backfill_batch_size(file_count)
    )


def prefilter_by_keys(history_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Filter `history_df` to rows whose `key` may be in `new_df`, without shuffling the history.

    Keys are hashed into `KEY_HASH_BUCKETS` buckets to bound the broadcast size, so hash collisions
    can produce a few false positives.
    """
    bucket = pmod(xxhash64(key), KEY_HASH_BUCKETS)
    new_buckets = new_df.select(bucket.alias("slot")).distinct()
    return history_df.join(broadcast(new_buckets), bucket == col("slot"), "left_semi")


def start_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    mode: str = "append",
    compact: Sequence[AppendedTable] = (),
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch_id)` for each micro-batch.

    An unfinished micro-batch is reprocessed after a restart. With an `interval` such as
    '5 minutes' the query keeps running; otherwise it stops after processing the available data.
    State is kept on disk in RocksDB, unless the session configures another state store.
    Earlier micro-batches of the tables in `compact` are compacted as the stream runs.
    """

    def compact_and_process(batch_df: DataFrame, batch_id: int) -> None:
        for table in compact:
            table.compact(batch_id)
        process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(compact_and_process)
        .outputMode(mode)
        .trigger(**trigger)
    )
    with configured(stream.sparkSession, {_STATE_STORE_CONF: _ROCKSDB_PROVIDER}):
        return writer.start(checkpointLocation=checkpoint)
