"""Pipeline that turns raw documents into token IDs for training.

Each stage takes the session, the output of the previous stage, and the corpus table directory.
All stages except the last return the `documents` schema. Each stage starts by releasing memory
freed by earlier stages, so memory usage does not accumulate over a long session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from settlebook.llm.bpe import encode_documents
from settlebook.llm.decontamination import drop_contaminated
from settlebook.llm.frames import stored, text_or_empty
from settlebook.llm.line_dedup import drop_repeated_lines
from settlebook.llm.near_dedup import drop_near_duplicates
from settlebook.llm.queries import corpus_table
from settlebook.llm.tokenizing import BATCH_BYTES
from settlebook.llm.toxicity import fit_toxicity
from settlebook.session import release_freed_memory

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the workers' processing size, unless a limit is already configured.

    Default batches are tens of megabytes, and each task holds several copies off-heap.
    The setting is not restored, because Spark only reads it when a stage's result is evaluated.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop toxic documents from `docs`."""
    release_freed_memory(spark)
    _limit_arrow_batch_size(spark)
    model = fit_toxicity(
        *(corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return model.drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents that lose all their text."""
    release_freed_memory(spark)
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length(text_or_empty()).cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    release_freed_memory(spark)
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    release_freed_memory(spark)
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token `ids`, `n_tokens` and `decoded` text."""
    release_freed_memory(spark)
    _limit_arrow_batch_size(spark)
    return encode_documents(docs, with_decoded=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
