"""Queries that run each corpus operator on a folder of Parquet tables and return a compact report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size

from settlebook.llm.bpe import round_trip
from settlebook.llm.capture_index import read_index, write_index
from settlebook.llm.decontamination import detect_contamination
from settlebook.llm.exact_dedup import exact_duplicates, start_exact_dedup
from settlebook.llm.line_dedup import dedup_lines
from settlebook.llm.near_dedup import near_duplicates
from settlebook.llm.substring_dedup import dedup_substrings
from settlebook.llm.token_store import ids_crc32, read_tokens, write_tokens
from settlebook.llm.toxicity import fit_toxicity
from settlebook.llm.warc import read_captures, write_warc
from settlebook.sources.storage import new_temp_folder
from settlebook.sources.tables import require_path

END_OF_DOCUMENT = 1


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(require_path(spark, f"{data_dir}/{name}.parquet"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its duplicates, ignoring whitespace differences."""
    output_dir = new_temp_folder(spark, "exact_dedup")
    source_path = require_path(spark, f"{data_dir}/documents.parquet")
    start_exact_dedup(spark, source_path, output_dir).awaitTermination()
    return exact_duplicates(spark, output_dir)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC, then read back each document's offset, token count and checksum."""
    output_dir = new_temp_folder(spark, "token_files")
    write_tokens(
        corpus_table(spark, data_dir, "documents"), output_dir, END_OF_DOCUMENT
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs, benchmark = (
        corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages, with a digest of the rest."""
    return dedup_substrings(corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, index them, and return each page's index entry."""
    output_dir = new_temp_folder(spark, "warc_captures")
    write_warc(corpus_table(spark, data_dir, "pages"), output_dir)
    write_index(read_captures(spark, output_dir), output_dir)
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return read_index(spark, output_dir).select(
        *record_columns, "url_key", "timestamp", "position"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", size("removed").cast("long").alias("n_removed"), "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation."""
    docs, labels = (
        corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = expr("crc32(binary(string(doc_id))) % 5 <=> 0")
    scores = fit_toxicity(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
