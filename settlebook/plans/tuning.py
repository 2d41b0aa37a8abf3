"""Match quality metrics and reports for tuning the matching settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, desc, expr, inline, least, struct

from settlebook.config import MARCH_CLOSE, MARCH_CLOSE_ALL_PLATFORMS, Settings
from settlebook.functions.dates import week_start
from settlebook.functions.money import money, money_sum
from settlebook.operators.ordered import top_per_group
from settlebook.operators.period import DAY_KEY
from settlebook.reconciliation import Books, Reconciliation
from settlebook.session import run_concurrently
from settlebook.sources.tables import read_table

SWEEP_TOLERANCES = tuple(map(Decimal, ("0.02", "1", "10", "50", "200", "800", "3200")))


def match_rate_summary(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Summarize the deposits matched by each stage and the unexplained amount per week."""
    vouchers = Reconciliation.read(spark, data_dir, settings).vouchers
    unexplained_amount = money_sum(
        "abs(variance)", where="status in ('difference', 'surplus')"
    )
    return (
        vouchers.filter("outcome <> 'pending'")
        .groupBy(week_start("pay_date").alias("week_start"))
        .agg(
            expr("count(*) as deposits"),
            expr("count_if(outcome = 'exact') as exact_matches"),
            expr("count_if(outcome = 'fee') as fee_matches"),
            expr("count_if(outcome = 'nearest') as nearest_matches"),
            expr("count_if(outcome = 'surplus') as surplus"),
            expr("count_if(mapping = 'unmapped') as unmapped"),
            expr("count_if(status in ('ok', 'ok_fee')) / count(*) as cleared_share"),
            unexplained_amount.alias("unexplained_amount"),
        )
    )


def exact_match_ambiguity(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Find amounts expected by multiple branches on one day, where sort order breaks the tie."""
    open_items = Reconciliation.read(spark, data_dir, settings).at_start
    return (
        open_items.expected.selectExpr(
            *DAY_KEY, "expected_amount as amount", "branch", "true as owed"
        )
        .union(open_items.deposits.selectExpr(*DAY_KEY, "bank_amount", "null", "false"))
        .groupBy(*DAY_KEY, "amount")
        .agg(
            expr("count(distinct branch) as branches"),
            expr("count_if(owed) as expectations"),
            expr("count_if(not owed) as deposits"),
        )
        .filter("branches > 1 and deposits > 0")
        .withColumn("pairs", least("expectations", "deposits"))
        .withColumn("unpaired_amount", money("amount * (expectations - pairs)"))
        .drop("platform")
    )


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    tolerances: Sequence[Decimal] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Compare nearest matches and surplus deposits across several values of `max_diff`.

    A lower tolerance only rejects matches and never changes the best candidate, so the stage
    runs once with the largest tolerance.
    """
    reconciliation = Reconciliation.read(
        spark, data_dir, replace(settings, max_diff=max(tolerances))
    )
    amount_diffs = reconciliation.nearest.selectExpr(
        "bank_id", "abs(bank_amount - expected_amount) as gap"
    )
    metrics = []
    for tolerance in tolerances:
        is_matched = f"coalesce(gap <= {tolerance}, false)"
        metrics.append(
            struct(
                money(str(tolerance)).alias("max_diff"),
                expr(f"count_if({is_matched}) as pairs"),
                money_sum("gap", where=is_matched).alias("total_gap"),
                expr(f"count_if(not {is_matched}) as surplus_deposits"),
                money_sum("bank_amount", where=f"not {is_matched}").alias(
                    "surplus_amount"
                ),
            )
        )
    deposits = reconciliation.after_fee.deposits.join(amount_diffs, "bank_id", "left")
    return deposits.agg(array(*metrics).alias("figures")).select(inline("figures"))


def recurring_variances(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE_ALL_PLATFORMS,
    top_n: int = 10,
) -> DataFrame:
    """Return each platform's most frequent variances of 1.00 or more, to detect unknown fees."""
    variance_counts = (
        Reconciliation.read(spark, data_dir, settings)
        .vouchers.filter("outcome in ('fee', 'nearest') and abs(variance) >= 1")
        .groupBy("platform", "variance")
        .agg(
            expr("count(*) as vouchers"),
            expr("count(distinct branch) as branches"),
            expr("count(distinct pay_date) as pay_dates"),
        )
        .filter("vouchers > 1")
    )
    return top_per_group(
        variance_counts, ["platform"], [desc("vouchers"), "variance"], top_n
    ).select("platform", "place", "variance", "vouchers", "branches", "pay_dates")


def stage_review_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Measure the reliability of each stage by its agreement rate with manual reviews.

    A pair is `confirmed` or `rejected` by the latest review of its deposit and any of its batches.
    """
    reconciliation = Reconciliation.read(spark, data_dir, settings)
    traces = reconciliation.expectations.selectExpr(
        "raw_branch as branch", "batch_date", "trace"
    )
    latest_reviews = (
        read_table(spark, data_dir, "match_reviews")
        .filter("confirmed in (0, 1)")
        .join(traces, ["branch", "batch_date"])
        .groupBy("bank_id", "trace")
        .agg(expr("max_by(confirmed, review_id) as verdict"))
    )
    return (
        reconciliation.matches.join(latest_reviews, ["bank_id", "trace"], "left")
        .groupBy("outcome")
        .agg(
            expr("count(*) as pairs"),
            expr("count_if(verdict = 1) as confirmed"),
            expr("count_if(verdict = 0) as rejected"),
            expr("avg(verdict) as agreement"),
        )
    )


def legacy_outcome_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Compare deposit outcomes with and without the legacy calendar fan-out that duplicates sales.

    Used for migration sign-off. `same_trace` counts deposits matched to the same batch in both.
    """
    books = Books.read(spark, data_dir)

    def build_vouchers(alias: str, fanout: bool) -> DataFrame:
        reconciliation = Reconciliation.of(
            books, replace(settings, calendar_fanout=fanout)
        )
        return reconciliation.vouchers.alias(alias)

    legacy, corrected = run_concurrently(
        spark,
        lambda: build_vouchers("legacy", True),
        lambda: build_vouchers("corrected", False),
    )
    return (
        legacy.join(corrected, "bank_ref")
        .groupBy(expr("legacy.outcome as legacy_outcome"), "corrected.outcome")
        .agg(
            expr("count(*) as deposits"),
            expr("count_if(legacy.trace = corrected.trace) as same_trace"),
            money_sum("corrected.bank_amount").alias("bank_amount"),
        )
    )
