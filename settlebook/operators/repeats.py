"""Merge rows with duplicate keys in tables where most keys are unique."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITMAP_WORDS = 1 << 20


def merge_duplicates(
    df: DataFrame, key: str, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `merge_fn(df)`, where `merge_fn` works per `key` and leaves unique keys unchanged.

    Only the keys are shuffled for counting. Duplicate keys are hashed into a bitmap, which bounds
    the broadcast size, and only rows that match it are shuffled in full. `df` is read more than
    once, so it should be a scan or a materialized table.
    """
    unique_rows, possible_duplicates = split_duplicates(df, key)
    return unique_rows.unionByName(merge_fn(possible_duplicates))


def split_duplicates(
    df: DataFrame,
    key: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = lambda bitmap: bitmap,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` by `key` into unique rows and possible duplicates; see `merge_duplicates`.

    Callers that read the results in several steps can pass `materialize_fn` to build the bitmap once.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), BITMAP_WORDS)
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    duplicate_keys = df.groupBy(key).agg(expr("count(*) as _rows")).filter("_rows > 1")
    bitmap = duplicate_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(
        broadcast(materialize_fn(bitmap)), word_index == col("_word"), "left"
    )
    in_bitmap = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    unique_rows, possible_duplicates = (
        joined.filter(cond).select(*df.columns) for cond in (~in_bitmap, in_bitmap)
    )
    return unique_rows, possible_duplicates
