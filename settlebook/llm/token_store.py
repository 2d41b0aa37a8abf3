"""ORC storage for token ids, sorted by document.

ORC stores the token ids and document lengths as run-length encoded integer streams. Each stripe
can be read by a separate task. Row indexes and Bloom filters on `doc_id` let a reader skip the
files, stripes and row groups that cannot contain a requested document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    spark_partition_id,
    substring,
)

from settlebook.llm.arrays import bounded_batches, flatten_lists, lengths_to_offsets
from settlebook.llm.frames import shard_offsets, select_texts
from settlebook.llm.tokenizing import (
    BATCH_BYTES,
    BroadcastTokenizer,
    library_encoder,
    read_tokenizer,
    append_end_id,
)

_STORAGE_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    end_id: int,
    tokenizer_file: str | None = None,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new folder in `doc_id` order.

    A null or empty text is stored as `end_id` alone. Null ids sort last, rows with the same id are
    ordered by text, and duplicate rows are preserved. Other columns are ignored, and an empty
    table produces an empty store. The `shards` table is written last and marks the store complete.
    """
    spark = docs.sparkSession
    encoder = BroadcastTokenizer(spark, read_tokenizer(tokenizer_file), library_encoder)
    sort_key = col("doc_id").asc_nulls_last()
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(sort_key, substring("text", 1, 64))
        .sortWithinPartitions(sort_key, "text")
        .withColumn("shard", spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = sorted_docs.mapInArrow(
        partial(_encode_shard, encoder, end_id), _STORAGE_SCHEMA
    )
    encoded.write.options(**orc_options).orc(f"{store_dir}/tokens")
    shard_offsets(_rows(spark, store_dir), col("n_tokens")).write.orc(
        f"{store_dir}/shards"
    )


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    shards = spark.read.orc(
        f"{store_dir}/shards"
    )  # One row per file, small enough to broadcast.
    tokens = _rows(spark, store_dir).join(broadcast(shards), "shard")
    return tokens.selectExpr(
        "doc_id", "shard_start + offset as start", "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of a list of ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        packed = np.split(values.astype("<i4", copy=False), offsets[1:])[:-1]
        return pa.array(map(zlib.crc32, packed), pa.int64())

    return crc32(ids)


def _rows(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_STORAGE_SCHEMA).orc(f"{store_dir}/tokens")


def _encode_shard(
    encoder: BroadcastTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in bounded_batches(batches, BATCH_BYTES):
        ids = append_end_id(encoder.get()(batch["text"]), end_id)
        offsets = tokens_written + lengths_to_offsets(
            pc.list_value_length(ids).to_numpy()
        )
        tokens_written = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )
