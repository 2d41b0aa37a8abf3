"""Statements and month-end reports on platform receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, desc, explode, expr, lag, lit, struct

from settlebook.config import MARCH_CLOSE, MARCH_CLOSE_ALL_PLATFORMS, Settings
from settlebook.functions.dates import month_start
from settlebook.functions.money import money, money_sum
from settlebook.operators.ordered import top_per_group
from settlebook.operators.payouts import expected_payouts
from settlebook.operators.period import filter_platforms, filter_since_cutoff
from settlebook.reconciliation import Reconciliation
from settlebook.sources.tables import read_tables

AGE_BAND = """
    case
        when age < 0 then 'not_due'
        when age <= 7 then '0-7'
        when age <= 30 then '8-30'
        when age <= 60 then '31-60'
        else 'over_60'
    end"""


def variance_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Roll up bank, expected and variance amounts by month, segment and branch.

    `depth` is the number of grouping columns in use, which distinguishes a subtotal from a null
    segment or branch.
    """
    return (
        Reconciliation.read(spark, data_dir, settings)
        .vouchers.withColumn("month_start", month_start("pay_date"))
        .rollup("month_start", "segment", "branch")
        .agg(
            expr("3 - bit_count(grouping_id()) as depth"),
            struct(
                expr("count(*) as vouchers"),
                money_sum("bank_amount").alias("bank_amount"),
                money_sum("expected_amount").alias("expected_amount"),
                money_sum("variance").alias("variance"),
                money_sum("-variance", where="variance < 0").alias("shortfall"),
                money_sum("variance", where="variance > 0").alias("excess"),
            ).alias("totals"),
        )
        .select("depth", "month_start", "segment", "branch", "totals.*")
    )


def open_items_ageing(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Sum unpaid, pending and surplus items by segment and age band at the as-of date."""
    reconciliation = Reconciliation.read(spark, data_dir, settings)
    unsettled = reconciliation.vouchers.filter(
        "outcome in ('pending', 'surplus')"
    ).selectExpr(
        "outcome as kind",
        "segment",
        "pay_date",
        "coalesce(expected_amount, bank_amount) as amount",
    )
    unpaid = reconciliation.unpaid.selectExpr(
        "'unpaid'", "segment", "pay_date", "expected_amount"
    )
    return (
        unsettled.union(unpaid)
        .withColumn("age", datediff(lit(settings.as_of), "pay_date"))
        .groupBy("kind", "segment", expr(AGE_BAND).alias("age_band"))
        .agg(
            expr("count(*) as item_count"),
            money_sum("amount").alias("amount"),
            expr("min(pay_date) as oldest_pay_date"),
        )
    )


def platform_receivable_balance(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE_ALL_PLATFORMS
) -> DataFrame:
    """Compute daily earnings, receipts and running balance per platform for the as-of quarter.

    No matching is involved, so this is an independent check on the journal.
    """
    orders, bank = read_tables(spark, data_dir, "platform_orders", "bank_movements")
    start = f"trunc(date '{settings.as_of}', 'quarter')"
    end = f"add_months({start}, 3)"

    def filter_quarter(df: DataFrame, column: str) -> DataFrame:
        return filter_platforms(
            df.filter(f"{column} >= {start} and {column} < {end}"), settings
        )

    earned = filter_quarter(orders, "sold_at").selectExpr(
        "platform",
        "date(sold_at) as balance_date",
        "payout as earned",
        "null as received",
    )
    received = filter_quarter(bank, "posted_on").selectExpr(
        "platform", "posted_on", "null", "total"
    )
    date_spine = (
        spark.range(1, numPartitions=1)
        .select(explode(lit(list(settings.platforms))))
        .selectExpr(
            "col", f"explode(sequence(0, datediff({end}, {start}) - 1)) as days"
        )
        .selectExpr("col", f"{start} + days", "null", "null")
    )
    running_window = Window.partitionBy("platform").orderBy("balance_date")
    return (
        earned.union(received)
        .union(date_spine)
        .groupBy("platform", "balance_date")
        .agg(
            money_sum("earned").alias("earned"), money_sum("received").alias("received")
        )
        .withColumn(
            "balance", money(expr("sum(earned - received)").over(running_window))
        )
    )


def branch_statement(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return expected, received, fee and running outstanding amounts per branch and pay date."""
    reconciliation = Reconciliation.read(spark, data_dir, settings)
    expected = reconciliation.expectations.select(
        "branch", "pay_date", "expected_amount"
    )
    received = reconciliation.matched_vouchers.drop("expected_amount")
    entries = expected.unionByName(received, allowMissingColumns=True).filter(
        "branch is not null"
    )
    running_window = Window.partitionBy("branch").orderBy("pay_date")
    return (
        filter_since_cutoff(entries, "pay_date", settings)
        .groupBy("branch", "pay_date")
        .agg(
            money_sum("expected_amount").alias("expected"),
            money_sum("bank_amount").alias("received"),
            money_sum("-variance", where="status = 'ok_fee'").alias("fees"),
        )
        .withColumn(
            "outstanding",
            money(expr("sum(expected - received - fees)").over(running_window)),
        )
    )


def shortfall_streaks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    min_dates: int = 3,
) -> DataFrame:
    """Find runs of at least `min_dates` consecutive pay dates on which a branch was underpaid."""
    running_window = Window.partitionBy("branch").orderBy("pay_date")
    return (
        Reconciliation.read(spark, data_dir, settings)
        .matched_vouchers.filter("branch is not null")
        .groupBy("branch", "pay_date")
        .agg(money_sum("-variance", where="status = 'difference'").alias("shortfall"))
        .withColumn("streak", expr("count_if(shortfall <= 0)").over(running_window))
        .filter("shortfall > 0")
        .groupBy("branch", "streak")
        .agg(
            expr("min(pay_date) as first_pay_date"),
            expr("max(pay_date) as last_pay_date"),
            expr("count(*) as pay_dates"),
            money_sum("shortfall").alias("shortfall"),
        )
        .filter(f"pay_dates >= {min_dates}")
        .drop("streak")
    )


def top_claims_by_branch(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` branches by claim (underpaid plus unpaid) per month and segment."""
    reconciliation = Reconciliation.read(spark, data_dir, settings)
    underpaid = reconciliation.matched_vouchers.filter(
        "status = 'difference' and variance < 0"
    )
    claims = (
        underpaid.drop("expected_amount")
        .unionByName(reconciliation.unpaid, allowMissingColumns=True)
        .filter("branch is not null")
        .groupBy(month_start("pay_date").alias("month_start"), "segment", "branch")
        .agg(
            money_sum("-variance").alias("short_paid"),
            money_sum("expected_amount").alias("unpaid"),
        )
        .withColumn("claim", money("short_paid + unpaid"))
    )
    ranked = top_per_group(
        claims, ["month_start", "segment"], [desc("claim"), "branch"], top_n
    )
    return ranked.select(
        "month_start", "segment", "place", "branch", "short_paid", "unpaid", "claim"
    )


def pending_carry_forward(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Net each branch's negative batches against its subsequent payouts.

    The cumulative amount paid out equals the peak of the running total, so the debt carried
    forward is the running total minus that peak. This avoids recursion.
    """
    orders, calendar = read_tables(
        spark, data_dir, "platform_orders", "treasury_calendar"
    )
    running_window = Window.partitionBy("platform", "branch").orderBy("batch_date")
    return (
        expected_payouts(orders.filter("branch is not null"), calendar, settings)
        .filter("expected_amount is not null")
        .withColumn("total", F.sum("expected_amount").over(running_window))
        .withColumn("peak", expr("max(greatest(total, 0))").over(running_window))
        .withColumn("carried_out", money("total - peak"))
        .withColumn("carried_in", lag("carried_out", default=0).over(running_window))
        .select(
            "branch",
            "batch_date",
            "pay_date",
            "expected_amount",
            "carried_in",
            money("carried_in + expected_amount - carried_out").alias("payable"),
            "carried_out",
        )
    )
