"""Streaming exact deduplication of document files in pure Spark SQL.

Texts are duplicates if they are identical after removing ASCII whitespace. The stream keeps one
on-disk state row per digest, with no expiry, holding the id, file and row index of the first
document seen with that digest. Later matches are compared byte for byte with the text at that
location, so the state stores no text and a digest match alone never counts as a duplicate.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    length,
    lit,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from settlebook.llm.frames import (
    doc_key_columns,
    aggregate_per_key,
    stored,
    text_or_empty,
)
from settlebook.session import configured
from settlebook.sources.inbox import MAX_FILE_AGE
from settlebook.sources.sinks import write_table
from settlebook.sources.storage import SharedPath, working_tables
from settlebook.streaming.runner import prefilter_by_keys, start_micro_batches

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# By default, each partition's state store preallocates megabytes of disk, even when nearly empty.
_DISABLE_FALLOCATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}
_LOCATION_TYPE = "struct<file: string, row: long>"
_LOG_SCHEMA = (
    f"doc_id long, place {_LOCATION_TYPE}, n_chars int, text_sha256 string, digest binary, "
    "first_id long, is_copy boolean, other_text string"
)


def start_exact_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_increment: int = 10_000,
    digest_bytes: int = 32,
) -> StreamingQuery:
    """Stream Parquet documents from `source` and write each row to the dedup log under `output`.

    Restarting with the same `output` resumes from the checkpoint. Source files must not be moved
    or deleted after arrival. Lowering `digest_bytes` reduces state size without affecting the
    results of `exact_duplicates`, which reads the log.
    """
    schema = _infer_schema(spark, source)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    docs = reader.option("maxFilesPerTrigger", files_per_increment).parquet(
        _as_glob(source)
    )
    new_rows = docs.select(
        col("doc_id").cast("long"),
        _row_location(),
        length(text_or_empty()).alias("n_chars"),
        sha2(_normalize_whitespace(), 256).alias("text_sha256"),
    )
    digest = unhex(substring("text_sha256", 1, 2 * digest_bytes))
    new_rows = new_rows.withColumn("digest", digest)
    state = (
        new_rows.withColumn("seen_at", current_timestamp())
        .groupBy("digest")
        .agg(F.min(struct("seen_at", "doc_id", "place")).alias("first"))
    )
    with configured(spark, _DISABLE_FALLOCATE_CONF):
        return start_micro_batches(
            new_rows.unionByName(state, allowMissingColumns=True),
            partial(_log_micro_batch, source, schema, output),
            f"{output}/state",
            interval,
            mode="update",
        )


def read_dedup_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the dedup log, which has one row per input row.

    `is_copy` marks a duplicate of `first_id`, the first document seen with the same digest.
    On a hash collision, the full normalized text is stored in `other_text`.
    """
    if not SharedPath(spark, f"{output}/sightings").exists():
        return spark.createDataFrame([], _LOG_SCHEMA)
    return (
        spark.read.schema(_LOG_SCHEMA).parquet(f"{output}/sightings").drop("increment")
    )


def exact_duplicates(spark: SparkSession, output: str) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each logged row.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id,
    nulls last. Null, empty and blank texts form one group. Repeated rows all count, but at most
    one is `kept`. Other source columns are not read, and empty input gives an empty result.
    """
    rows = read_dedup_log(spark, output).withColumn("text", text_or_empty("other_text"))
    rank = struct(
        (-col("n_chars")).alias("shortness"), doc_key_columns()[0], "place", "doc_id"
    )
    group_keys = ["digest", "text"]
    groups = aggregate_per_key(
        rows, group_keys, F.min(rank).alias("best"), count("*").alias("group_size")
    )
    return rows.join(groups, group_keys).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("place") == col("best.place")).alias("kept"),
        "text_sha256",
    )


def _log_micro_batch(
    source: str, schema: StructType, output: str, rows: DataFrame, number: int
) -> None:
    """Log a micro-batch. `rows` holds both the new input rows and the state for their digests."""
    with working_tables():
        rows = stored(rows, "increment")
        state = rows.filter("first is not null").selectExpr(
            "digest", "first.doc_id as first_id", "first.place as first_place"
        )
        new_rows = rows.filter("first is null").drop("first").join(state, "digest")
        new_rows = stored(new_rows, "arrivals")
        digest_matches = new_rows.filter("place <> first_place").select(
            "place", "first_place"
        )
        docs = rows.sparkSession.read.schema(schema).parquet(_as_glob(source))
        verified = new_rows.join(
            _find_hash_collisions(docs, digest_matches), "place", "left"
        ).withColumn("is_copy", expr("place <> first_place and other_text is null"))
        write_table(
            verified.drop("first_place"), f"{output}/sightings/increment={number}"
        )


def _find_hash_collisions(docs: DataFrame, digest_matches: DataFrame) -> DataFrame:
    """Return matches whose text differs from that at `first_place`, reading only matched files."""
    locations = digest_matches.select(
        explode(array("place", "first_place")).alias("place")
    ).distinct()
    locations = stored(locations, "places")
    # Safe to collect: the result is no larger than the stream's own file listing.
    file_paths = [
        row.file for row in locations.select("place.file").distinct().collect()
    ]
    texts = docs.filter(col("_metadata.file_path").isin(file_paths)).select(
        _row_location(), "text"
    )
    # Matches grow with the micro-batch, so broadcast only a fixed-size filter of their locations.
    texts = prefilter_by_keys(texts, locations, "place").join(
        locations.hint("merge"), "place", "left_semi"
    )
    normalized = stored(
        texts.select("place", _normalize_whitespace().alias("other_text")), "contents"
    )
    text_pairs = digest_matches.join(normalized, "place").join(
        normalized.toDF("first_place", "first_text"), "first_place"
    )
    return stored(
        text_pairs.filter("other_text <> first_text").select(*normalized.columns),
        "misses",
    )


def _normalize_whitespace() -> Column:
    text = text_or_empty()
    for character in _WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def _row_location() -> Column:
    return (
        struct("_metadata.file_path", "_metadata.row_index")
        .cast(_LOCATION_TYPE)
        .alias("place")
    )


def _infer_schema(spark: SparkSession, source: str) -> StructType:
    if not SharedPath(spark, source).children():
        return StructType.fromDDL("doc_id long, text string")
    return spark.read.parquet(_as_glob(source)).drop("_metadata").schema


def _as_glob(source: str) -> str:
    """Return a glob matching only `source`, since a stream accepts a single file only as a glob."""
    parent, slash, name = re.sub(
        r"[][{}*?\\,]", r"\\\g<0>", source.rstrip("/")
    ).rpartition("/")
    return f"{parent}{slash}{{{name}}}"
