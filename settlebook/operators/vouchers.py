"""Build vouchers: one row per matched deposit, surplus deposit and pending debt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from settlebook.config import Settings
from settlebook.functions.money import money, money_sum
from settlebook.operators.matching import BRANCH_COLUMNS, open_items
from settlebook.operators.period import DAY_KEY

VOUCHER_KEY = ["pay_date", "platform", *BRANCH_COLUMNS, "bank_ref", "outcome"]
OUTCOME_COLUMNS = [*VOUCHER_KEY, "bank_amount", "expected_amount"]
VOUCHER_SCHEMA = (
    "pay_date date, platform string, branch string, branch_id bigint, segment string, "
    "mapping string, trace string, bank_ref string, outcome string, bank_amount decimal(18,2), "
    "expected_amount decimal(18,2), variance decimal(18,2), status string"
)


def build_pending_outcomes(nonpositive_payouts: DataFrame) -> DataFrame:
    """Convert non-positive expected payouts to 'pending' outcomes, since no deposit will arrive."""
    return nonpositive_payouts.withColumns(
        {
            "bank_ref": expr("string(null)"),
            "outcome": lit("pending"),
            "bank_amount": money("null"),
        }
    ).select(*OUTCOME_COLUMNS)


def surplus_deposits(open_deposits: DataFrame, nearest_matches: DataFrame) -> DataFrame:
    """Return the deposits still unmatched after the final matching stage as 'surplus' outcomes."""
    return open_items(open_deposits, nearest_matches, ["bank_id"]).selectExpr(
        *DAY_KEY,
        "bank_id",
        "bank_amount",
        "'not_applicable' as mapping",
        "'surplus' as outcome",
    )


def union_outcomes(
    matches: DataFrame, pending: DataFrame, surplus: DataFrame
) -> DataFrame:
    """Union matches, pending items and surplus deposits into a common schema.

    Unmatched positive expected payouts have no outcome; see `Reconciliation.unpaid`.
    """
    deposits = matches.unionByName(surplus, allowMissingColumns=True)
    with_bank_ref = deposits.withColumn("bank_ref", expr("string(bank_id)"))
    return with_bank_ref.select(*OUTCOME_COLUMNS).unionByName(pending)


def consolidate_vouchers(outcomes: DataFrame) -> DataFrame:
    """Sum outcome amounts by voucher key.

    A null bank amount becomes 0. A null expected amount stays null because it marks a surplus.
    """
    return outcomes.groupBy(*VOUCHER_KEY).agg(
        money_sum("bank_amount").alias("bank_amount"),
        money("sum(expected_amount)").alias("expected_amount"),
    )


def classify_variance(vouchers: DataFrame, settings: Settings) -> DataFrame:
    """Add `variance` and the resulting `status`, regardless of which stage produced the match."""
    status_sql = f"""
        case
            when outcome = 'pending' then 'pending'
            when expected_amount is null then 'surplus'
            when abs(variance) between {settings.fee - settings.fee_tolerance}
                                   and {settings.fee + settings.fee_tolerance} then 'ok_fee'
            when abs(variance) < {settings.ok_tolerance} then 'ok'
            else 'difference'
        end"""
    variance = money("bank_amount - coalesce(expected_amount, 0)")
    return vouchers.withColumn("variance", variance).withColumn(
        "status", expr(status_sql)
    )


def aggregate_daily_totals(vouchers: DataFrame) -> DataFrame:
    """Compute control totals per platform and pay date, including pending vouchers."""
    return vouchers.groupBy("pay_date", "platform").agg(
        expr("count(*) as vouchers"),
        money_sum("bank_amount").alias("total_bank"),
        money_sum("expected_amount").alias("total_expected"),
        money_sum("variance").alias("total_variance"),
    )
