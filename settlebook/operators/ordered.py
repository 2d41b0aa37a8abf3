"""Ranking, running totals and top-N operators that handle skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from settlebook.session import get_shuffle_partitions
from settlebook.sources.storage import materialize

MAX_GROUP_ROWS = "spark.settlebook.maxGroupRows"
_SAMPLED_ROWS_AT_LIMIT = 100


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def has_hot_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any group exceeds `max_group_rows`.

    The estimate only selects between two execution plans and never affects results.
    """
    limit = max_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    group_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return not group_counts.filter(f"count > {limit * fraction}").isEmpty()


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum of each of `values`, partitioned by `keys` and sorted by `order`.

    Uses a single window unless the data is skewed or there are no keys, in which case the rows
    are range-partitioned and summed per partition. `rows` is read more than once, so it should
    be a scan or a materialized table. The values must not be null.
    """
    use_range_partitioning = not keys or has_hot_group(rows, keys)
    rows = rows.withColumns(dict(values))
    if use_range_partitioning:
        return _running_totals_by_range(rows, keys, order, list(values))
    return _running_totals_by_window(rows, keys, order, list(values))


def _running_totals_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns({c: F.sum(c).over(window) for c in value_columns})


def _running_totals_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Compute running totals per range partition, offset by the group's total in earlier ones."""
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_group", struct(lit(0), *keys)
    )

    # Only the first and last group of a partition can span partitions. That leaves at most two
    # rows per shuffle partition regardless of data size, so they are safe to broadcast.
    subtotals = partitioned.groupBy("_range", "_group").agg(
        *(F.sum(c).alias(c) for c in value_columns)
    )
    subtotal = struct("_group", *value_columns)
    boundaries = subtotals.groupBy("_range").agg(
        array(F.min(subtotal), F.max(subtotal)).alias("ends")
    )
    boundaries = boundaries.select("_range", inline(array_distinct("ends")))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(F.sum(c).over(preceding_window).alias(c) for c in value_columns)
    )
    offsets = boundaries.select("_range", "_group", preceding_totals.alias("_brought"))

    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_range"
    )
    return (
        _running_totals_by_window(
            repartitioned, [*keys, "_range"], order, value_columns
        )
        .join(broadcast(offsets), ["_range", "_group"], "left")
        .withColumns(
            {c: expr(f"{c} + coalesce(_brought.{c}, 0)") for c in value_columns}
        )
        .select(*rows.columns)
    )


def occurrence_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `occurrence`, the 1-based row number within `keys`, sorted by `order`."""
    return running_totals(rows, keys, order, {"occurrence": lit(1)})


def rank_in_few_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute `occurrence_rank` for a few potentially huge groups, shuffling the rows only once.

    Skewed data is materialized as sorted range partitions. Each rank is then the row's position
    in its partition plus an offset per partition and group.
    """
    if not has_hot_group(rows, keys):
        return _running_totals_by_window(
            rows.withColumn("occurrence", lit(1)), keys, order, ["occurrence"]
        )
    partitioned = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_columns = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(position_columns), "ranges")
    partitioned = partitioned.withColumn("_group", struct(lit(0), *keys))
    running_count = F.sum(count("*")).over(
        Window.partitionBy("_group").orderBy("_range")
    )
    offsets = partitioned.groupBy("_range", "_group").agg(
        (running_count - F.max("_row")).alias("_offset")
    )
    with_offsets = partitioned.join(
        materialize(offsets, "offsets"), ["_range", "_group"]
    )
    return with_offsets.select(*rows.columns, expr("_row + _offset as occurrence"))


def join_by_rank(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
    keep_left: bool = False,
) -> DataFrame:
    """Join one-to-one, matching the k-th left row to the k-th right row within `keys`.

    The inputs must share no columns except the join keys. They are unioned rather than joined,
    so one shuffle covers both ranking and pairing. With `keep_left`, unmatched left rows are
    retained and a `paired` column flags the matched ones.
    """
    unioned = left.withColumn("_left", lit(1)).unionByName(
        right.withColumn("_left", lit(0)), allowMissingColumns=True
    )
    counts = {"_lefts": col("_left"), "_rights": expr("1 - _left")}
    ranked = running_totals(unioned, keys, [*left_order, *right_order], counts)
    ranked = ranked.withColumn("_pair", expr("if(_left = 1, _lefts, _rights)"))

    left_columns = [c for c in left.columns if c not in keys]
    right_columns = [c for c in right.columns if c not in keys]
    pair_window = Window.partitionBy(*keys, "_pair").orderBy("_left")
    left_joined = (
        ranked.withColumn("_partner", lag(struct(*right_columns)).over(pair_window))
        .filter("_left = 1")
        .select(
            *keys, *left_columns, "_partner.*", expr("_partner is not null as paired")
        )
    )
    return left_joined if keep_left else left_joined.filter("paired").drop("paired")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number in `place`.

    Spark also applies the limit before the shuffle, so a skewed group sends only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(f"place <= {n}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by `order`."""
    return top_per_group(rows, keys, order, 1).drop("place")


def first_rows(rows: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows of the DataFrame, sorted by `order`."""
    return rows.orderBy(*order).limit(n)


def mutual_best_pairs(
    candidates: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the candidate pairs that rank first by `order` for both their left and right keys.

    Each side is ranked over all candidates, so an item whose best match is not mutual stays
    unmatched. `order` must break all ties. Null keys are treated as a regular group.
    """
    keyed = candidates.withColumn(
        "_pair", struct(*dict.fromkeys([*left_keys, *right_keys]))
    )
    best_per_left = first_per_group(keyed, left_keys, order)
    best_per_right = first_per_group(keyed, right_keys, order)
    return best_per_left.join(best_per_right, "_pair", "left_semi").drop("_pair")
