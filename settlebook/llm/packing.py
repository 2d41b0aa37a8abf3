"""Pure Spark SQL grouping for large numbers of narrow rows whose keys rarely repeat within a task.

The per-row overhead of a shuffle, sort or window far exceeds the payload of such a row. Each row
is therefore encoded as one integer with its key in the high bits, and the integers are shuffled
and sorted in arrays called packs. After sorting, equal keys are adjacent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, explode, expr

from settlebook.session import get_shuffle_partitions

_MIN_PACK_ROWS = 2**17
_PACK_COUNT_THRESHOLD = 2**13
_ROWS_PER_TASK = 2**19
_GATHERED_BITS = 10
_SPARE_BITS = 5

# With 200 partitions or fewer, each task opens one shuffle file per partition, which costs more
# than writing a few packs.
_MIN_PARTITIONS = 256


def packing_conf(spark: SparkSession, n_rows: int) -> dict[str, str]:
    """Return Spark settings that split about `n_rows` into tasks small enough to pack in memory."""
    n_tasks = max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
    shuffle_partitions = max(n_tasks, get_shuffle_partitions(spark), _MIN_PARTITIONS)
    return {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            shuffle_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _ROWS_PER_TASK // 8
        ),
    }


def group_shared_hashes(df: DataFrame, n_rows: int, member_bits: int) -> DataFrame:
    """Group rows that share a `hash` into `entries`, each with `member` in its low `member_bits`.

    Hashes are truncated, so two occasionally collide in one group. A group is either returned
    complete or split into chunks that are all flagged `apart`. Splitting applies to very large
    groups, rarely to others, and always to rows with a null hash, which are distributed evenly.
    `n_rows` can be an estimate.
    """
    pack_rows = min(_rows_per_pack(n_rows), 2 ** max(0, 64 - member_bits - _SPARE_BITS))
    entry_expr = f"coalesce(hash, 0) & {-(2**member_bits)}L | member"
    packs = _build_packs(
        df, "coalesce(hash, xxhash64(member))", entry_expr, n_rows // pack_rows
    )
    packs = packs.selectExpr("explode(array(sort_array(entries))) as entries")
    max_group_size = 2**_GATHERED_BITS

    def same_key_at(offset: int | str) -> str:
        return f"(shiftright(get(entries, at + {offset}), {member_bits}) <=> key)"

    groups = (
        packs.selectExpr("entries", "posexplode(entries) as (at, entry)")
        .selectExpr(
            "entries", "at", f"shiftright(entry, {member_bits}) as key", "0 as last"
        )
        .filter(
            f"({same_key_at(1)} or key = 0) and not {same_key_at(-1)} or {same_key_at(-max_group_size)}"
        )
    )
    # Binary search for the end of the group. A SQL lambda here would copy the pack for each row.
    for power in reversed(range(_GATHERED_BITS)):
        next_offset = f"last + {2**power}"
        groups = groups.withColumn(
            "last", expr(f"if({same_key_at(next_offset)}, {next_offset}, last)")
        )
    return groups.selectExpr(
        f"key = 0 or {same_key_at(max_group_size)} or {same_key_at(-max_group_size)} as apart",
        f"explode(array(slice(entries, at + 1, if({same_key_at(-max_group_size)}, 1, last + 1)))) as entries",
    )


def packed_counts(df: DataFrame, column: str, n_rows: int) -> DataFrame:
    """Return the `count` of each non-null value in a narrow `column`. `n_rows` can be an estimate."""
    packs = _build_packs(
        df, f"xxhash64({column})", column, n_rows // _rows_per_pack(n_rows)
    )
    values = packs.select("pack", explode("entries").alias(column))
    return values.groupBy("pack", column).count().drop("pack")


def _rows_per_pack(n_rows: int) -> int:
    """Choose the pack size. To limit GC pressure, packs grow only once a task has many to fill."""
    return min(max(n_rows // _PACK_COUNT_THRESHOLD, _MIN_PACK_ROWS), _ROWS_PER_TASK)


def _build_packs(
    df: DataFrame, key_expr: str, entry_expr: str, n_packs: int
) -> DataFrame:
    """Collect `entries` per `pack`, assigning rows with the same key to the same pack."""
    n_packs = max(n_packs, 4 * get_shuffle_partitions(df.sparkSession))
    entries = df.selectExpr(
        f"pmod({key_expr}, {n_packs}) as pack", f"{entry_expr} as entry"
    )
    return entries.groupBy("pack").agg(collect_list("entry").alias("entries"))
