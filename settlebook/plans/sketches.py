"""Approximate profiling of the largest tables using fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from settlebook.functions.dates import month_start
from settlebook.functions.text import normalize_text
from settlebook.sources.sinks import write_table
from settlebook.sources.storage import resolve_output_folder
from settlebook.sources.tables import read_table

PERCENTILES = (1, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 5_000
# Payouts below this limit have at most 15 digits, so they round-trip through a double.
MAX_EXACT_DOUBLE = 10**11
DISTINCT_SKETCH_BITS = 14
TRACKED_DESCRIPTIONS = 10_000

# Merge sketches in two stages so that no single task merges a sketch from every partition.
MERGE_GROUPS = 64


def frequent_descriptions_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate counts for the cleaned descriptions found in at least `min_share` of payments.

    The count error is at most 0.025% of the rows. To avoid false negatives, the reporting
    threshold is lowered to 90% of `min_share`.
    """
    share_threshold = 0.9 * min_share
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / share_threshold)})"
    return (
        read_table(spark, data_dir, "payments")
        .select(
            normalize_text(col("description")).alias("description"),
            expr(f"spark_partition_id() % {MERGE_GROUPS} as part"),
        )
        .filter("description <> ''")
        .groupBy("part")
        .agg(
            expr("count(*) as total"),
            expr(
                f"approx_top_k_accumulate(description, {TRACKED_DESCRIPTIONS}) as sketch"
            ),
        )
        # Use a dummy grouping key: a global aggregate fails on empty input (no sketch to combine).
        .groupBy(expr("total > 0"))
        .agg(
            expr("sum(total) as total"),
            expr(f"approx_top_k_combine(sketch, {TRACKED_DESCRIPTIONS}) as sketch"),
        )
        .selectExpr("total", f"inline({top_k_expr}) as (description, approx_rows)")
        .filter(f"approx_rows >= total * {share_threshold}d")
        .drop("total")
    )


def payout_quantiles_approx(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order payout percentiles per platform and month, for setting ranges and alerts.

    Each result is an actual payout with a rank error of at most 0.02% of the group. The sketch
    stores doubles, so estimates that exceed double precision are looked up in the stored payouts.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    orders = (
        read_table(spark, data_dir, "platform_orders")
        .filter("sold_at is not null and payout is not null")
        .withColumn(
            "month", struct("platform", month_start("sold_at").alias("month_start"))
        )
        .withColumn("estimate", expr("double(payout)"))
    )
    estimates = (
        orders.groupBy("month")
        .agg(
            expr("count(*) as order_rows"),
            percentile_approx("estimate", quantiles, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .withColumn("estimate", expr("estimates[position]"))
    )
    large_payouts = (
        orders.filter(f"payout >= {MAX_EXACT_DOUBLE} or payout <= -{MAX_EXACT_DOUBLE}")
        .groupBy("month", "estimate")
        .agg(expr("min(payout) as stored"))
    )
    payout_expr = "coalesce(stored, try_cast(estimate as decimal(18,4))) as payout"
    joined = estimates.join(large_payouts, ["month", "estimate"], "left")
    return joined.selectExpr("month.*", "percent", "order_rows", payout_expr)


def build_daily_order_summaries(orders: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of order ids and branches per platform."""
    return (
        orders.filter("sold_at is not null and platform is not null")
        .groupBy("platform", expr("date(sold_at) as sale_date"))
        .agg(
            expr("count(*) as order_rows"),
            hll_sketch_agg("order_id", DISTINCT_SKETCH_BITS).alias("orders"),
            # The sketch ignores empty strings, so add a prefix to make sure they are counted.
            hll_sketch_agg(expr("'.' || branch"), DISTINCT_SKETCH_BITS).alias(
                "branches"
            ),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct counts from `build_daily_order_summaries`."""
    periods_expr = (
        "stack(3, 'day', sale_date, 'month', trunc(sale_date, 'month'), 'all', null)"
        " as (grain, period_start)"
    )
    return (
        summaries.selectExpr("*", periods_expr)
        .groupBy("platform", "grain", "period_start")
        .agg(
            expr("sum(order_rows) as order_rows"),
            expr("hll_sketch_estimate(hll_union_agg(orders)) as approx_orders"),
            expr("hll_sketch_estimate(hll_union_agg(branches)) as approx_branches"),
        )
    )


def distinct_orders_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct orders and branch names per platform and period, typically within 1%.

    Writes `order_summaries`, which can be rolled up to longer periods without rescanning orders.
    """
    summaries = build_daily_order_summaries(
        read_table(spark, data_dir, "platform_orders")
    )
    path = f"{resolve_output_folder(spark, output, 'summaries')}/order_summaries"
    return estimate_distinct_counts(write_table(summaries, path))
