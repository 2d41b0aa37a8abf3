"""Fallback strategies for deposits left unmatched by same-day, one-to-one matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from settlebook.functions.money import money
from settlebook.operators.ordered import join_by_rank, running_totals, top_per_group
from settlebook.operators.period import DAY_KEY
from settlebook.sources.storage import materialize


def deduplicate_payouts(expected: DataFrame) -> DataFrame:
    """Keep one row per non-null trace and amount so duplicate master rows don't inflate payouts."""
    traced = expected.filter("trace is not null")
    return traced.select(
        *DAY_KEY, "branch", "batch_date", "trace", "expected_amount"
    ).distinct()


def match_late(deposits: DataFrame, payouts: DataFrame, max_days: int) -> DataFrame:
    """Match equal amounts posted 1 to `max_days` days late that are each other's best candidate.

    Candidates are ranked by delay, `bank_id` and trace, so only the first deposit and the first
    payout per day and amount can match. Each amount's window partition thus has one row per day.
    """
    deposit_rows = deposits.selectExpr(*DAY_KEY, "bank_amount as amount", "bank_id")
    payout_rows = payouts.selectExpr(*DAY_KEY, "expected_amount as amount", "trace")
    daily_amounts = (
        deposit_rows.unionByName(payout_rows, allowMissingColumns=True)
        .groupBy(*DAY_KEY, "amount")
        .agg(expr("min(bank_id) as bank_id"), expr("min(trace) as trace"))
    )
    window = Window.partitionBy("platform", "amount").orderBy("pay_date")
    prev_payout = expr(
        "lag(if(trace is null, null, struct(pay_date, trace))) ignore nulls"
    )
    prev_deposit_date = expr("lag(if(bank_id is null, null, pay_date)) ignore nulls")
    return (
        daily_amounts.withColumns(
            {"owed": prev_payout.over(window), "rival": prev_deposit_date.over(window)}
        )
        .withColumn("days_late", expr("datediff(pay_date, owed.pay_date)"))
        .filter(f"bank_id is not null and days_late <= {max_days}")
        .filter("rival is null or rival <= owed.pay_date")
        .selectExpr(
            "bank_id",
            "owed.trace",
            "owed.pay_date",
            "pay_date as posted_on",
            "days_late",
            "amount",
        )
    )


def match_instalments(deposits: DataFrame, payouts: DataFrame) -> DataFrame:
    """Match a payout to the sum of multiple deposits with the same day and `transfer_ref`."""
    transfers = (
        deposits.filter("transfer_ref is not null")
        .groupBy(*DAY_KEY, "transfer_ref")
        .agg(
            expr("min(bank_id) as first_bank_id"),
            expr("count(*) as instalments"),
            money("sum(bank_amount)").alias("amount"),
        )
        .filter("instalments > 1")
    )
    payout_rows = payouts.selectExpr(*DAY_KEY, "trace", "expected_amount as amount")
    return join_by_rank(
        materialize(transfers, "transfers"),
        payout_rows,
        [*DAY_KEY, "amount"],
        ["first_bank_id"],
        ["trace"],
    )


def match_bundles(deposits: DataFrame, payouts: DataFrame) -> DataFrame:
    """Match a deposit to the sum of multiple payouts with the same day and branch."""
    bundles = (
        payouts.groupBy(*DAY_KEY, "branch")
        .agg(
            expr("count(*) as payouts"),
            expr("min(batch_date) as first_batch_date"),
            expr("max(batch_date) as last_batch_date"),
            money("sum(expected_amount)").alias("amount"),
        )
        .filter("payouts > 1")
    )
    deposit_rows = deposits.selectExpr(*DAY_KEY, "bank_id", "bank_amount as amount")
    return join_by_rank(
        deposit_rows,
        materialize(bundles, "bundles"),
        [*DAY_KEY, "amount"],
        ["bank_id"],
        ["branch"],
    )


def closest_payouts(deposits: DataFrame, payouts: DataFrame, n: int) -> DataFrame:
    """Return the `n` same-day payouts nearest in amount to each deposit, with no tolerance limit.

    Distinct payout amounts are ranked per day, and each distinct deposit amount is compared only
    with the `n` below and the `n` above it. `choice` is 0 if the day has no payouts.
    """
    level_keys = [*DAY_KEY, "amount"]
    top_payouts = top_per_group(payouts, [*DAY_KEY, "expected_amount"], ["trace"], n)
    amounts = (
        top_payouts.selectExpr(*DAY_KEY, "expected_amount as amount", "trace")
        .union(deposits.selectExpr(*DAY_KEY, "bank_amount", "null"))
        .groupBy(*level_keys)
        .agg(
            expr("collect_list(trace) as traces"),
            expr("any(trace is null) as deposited"),
        )
    )
    amounts = running_totals(
        materialize(amounts, "amounts"),
        DAY_KEY,
        ["amount"],
        {"rung": expr("int(size(traces) > 0)")},
    )
    lookup_ranks = amounts.filter("deposited").selectExpr(
        *DAY_KEY,
        "amount as bank_amount",
        f"explode(sequence(rung - {n - 1}, rung + {n})) as rung",
    )
    ranked_payouts = amounts.selectExpr(
        *DAY_KEY, "rung", "amount as expected_amount", "explode(traces) as trace"
    )
    candidates = lookup_ranks.join(ranked_payouts, [*DAY_KEY, "rung"]).withColumn(
        "gap", money("abs(bank_amount - expected_amount)")
    )
    nearest = top_per_group(
        candidates, [*DAY_KEY, "bank_amount"], ["gap", "trace", "expected_amount"], n
    )
    joined = deposits.join(
        materialize(nearest, "choices"), [*DAY_KEY, "bank_amount"], "left"
    )
    return joined.withColumn("choice", expr("coalesce(place, 0)"))
