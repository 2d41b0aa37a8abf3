"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id version doc node root size count key kept score removed lines spans ids shard digest"
).split()


def random_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba ke li mo nu pé ra si to vü xa zo dra fle gni".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[index] = word
    return " ".join(words)


def assign_random_ids(rng: random.Random, texts: list[str | None]) -> list[tuple]:
    """Pair each text with a unique random ID, which may be negative."""
    return list(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition document DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA).repartition(3))


def distinct_sorted_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct rows sorted by ID, nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return its rows."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql).fetchall()
