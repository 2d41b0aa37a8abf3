"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from settlebook.session import configured, release_freed_memory
from settlebook.sources.storage import materialize, working_tables

DOC_KEY = ["id", "version"]
NULL_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def doc_key_columns() -> list[Column]:
    """Return the `id` and `version` columns that form the document sort and join key.

    A null `doc_id` sorts last. Different texts with the same id are distinct documents, ordered
    by text hash. Rows with the same id and text are the same document.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID)).alias("id"),
        F.hash(text_or_empty()).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, a non-null `text` and the document key columns."""
    return select_texts(docs).select("*", *doc_key_columns())


def nest_documents(docs: DataFrame) -> DataFrame:
    """Add the document key, nesting all input columns in a `doc` struct to avoid collisions."""
    return docs.select(struct("*").alias("doc"), *doc_key_columns())


def stored(
    rows: DataFrame,
    label: str,
    write: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Materialize `rows` as a working table and clean up its shuffle files after the write."""
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write(rows, label)


def materialize_and_clean_up(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize `build()` like `stored`, also releasing the working tables and memory it used."""
    with working_tables() as persist:
        rows = build()
        release_freed_memory(rows.sparkSession)
        with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return persist(rows, label)


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` so that the result can be joined back to `rows` despite key skew.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Grouping by a struct of the keys forces a separate shuffle of the small aggregated side.
    """
    grouped = rows.groupBy(struct(*keys).alias("_key")).agg(*aggregates)
    return grouped.select("_key.*", *grouped.columns[1:])


def shard_offsets(rows: DataFrame, size: Column) -> DataFrame:
    """Return the total `size` of each `shard` and, as `shard_start`, that of all preceding shards.

    Each shard is the output of one task, so the row count is bounded by the tasks in a stage.
    """
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = rows.groupBy("shard").agg(F.sum(size).alias("shard_size"))
    return sizes.withColumn(
        "shard_start", coalesce(F.sum("shard_size").over(preceding_shards), lit(0))
    )
