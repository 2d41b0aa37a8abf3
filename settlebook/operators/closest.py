"""Nearest-neighbour search between deposit and expected amounts without a cross join.

Three properties keep the search linear and bound the size of each task:

* Among rows with the same day and amount (a *level*), only the first can be a best candidate,
  so each level is reduced to that row before the shuffle.
* Once deposits are shifted by the target difference, a level's best candidate is the adjacent
  level on the other side, either above or below it.
* Levels are distinct cent values, so an amount bucket (the `cell` column) holds a bounded number
  of them regardless of daily volume. Buckets overlap, so no neighbour is missed at a boundary.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from settlebook.functions.money import cents, from_cents
from settlebook.operators.ordered import first_per_group
from settlebook.operators.period import DAY_KEY

MIN_CELL_CENTS = 50_000


@dataclass(frozen=True)
class ToleranceBand:
    """Differences within `tolerance` of `target`, in either direction. Both are in cents."""

    target: int
    tolerance: int

    @classmethod
    def of(cls, target: Decimal | int, tolerance: Decimal) -> ToleranceBand:
        return cls(int(target * 100), int(tolerance * 100))

    @property
    def reach(self) -> int:
        return self.target + self.tolerance

    @property
    def cell_width(self) -> int:
        return max(MIN_CELL_CENTS, 4 * self.reach)


def _amount_levels(deposits: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the distinct amounts per day and side, each with its lowest `bank_id` or trace."""
    deposit_rows = deposits.selectExpr(
        *DAY_KEY, "bank_amount as amount", "bank_id", "null as trace"
    )
    expected_rows = expected.selectExpr(
        *DAY_KEY, "expected_amount", "null", "coalesce(trace, '')"
    )
    return (
        deposit_rows.union(expected_rows)
        .groupBy(
            cents("amount").alias("cents"),
            *DAY_KEY,
            expr("bank_id is not null as is_deposit"),
        )
        .agg(expr("min(bank_id) as bank_id"), expr("min(trace) as first_trace"))
    )


def _cell_window_sql(partition_key: str, order_by: str) -> str:
    """Build a SQL window clause within a bucket. All such windows reuse one shuffle by `cell`."""
    return f"over (partition by {partition_key}, cell, {', '.join(DAY_KEY)} order by {order_by})"


def neighbouring_levels(
    deposits: DataFrame, expected: DataFrame, band: ToleranceBand
) -> DataFrame:
    """Return pairs of neighbouring deposit and expectation levels with a difference in the band.

    The result includes every level's best candidate and has the same connectivity as the full
    set of pairs in the band. A pair may be duplicated within and across buckets; `at_home` flags
    the expectation's own bucket, which also contains all competing pairs. `gap` is the absolute
    difference in cents and `miss` is its deviation from the band's target.
    """
    overlap, width = 2 * band.reach, band.cell_width
    buckets = (
        f"sequence((cents - {overlap}) div {width}, (cents + {overlap}) div {width})"
    )
    shifts = ", ".join(str(shift) for shift in sorted({-band.target, band.target}))
    window = _cell_window_sql(
        "shift", "if(is_deposit, cents + shift, cents), is_deposit"
    )
    prev_pair, next_pair = (
        f"struct(coalesce(paid, {window_func}(paid) ignore nulls {window}) as paid,"
        f" coalesce(owed, {window_func}(owed) ignore nulls {window}) as owed)"
        for window_func in ("lag", "lead")
    )
    gap = "abs(paid.bank_cents - owed.expected_cents)"
    return (
        _amount_levels(deposits, expected)
        .selectExpr("*", f"explode({buckets}) as cell")
        .repartition(*DAY_KEY, "cell")
        .selectExpr(
            "*",
            f"explode(array({shifts})) as shift",
            "if(is_deposit, struct(cents as bank_cents, bank_id), null) as paid",
            "if(is_deposit, null, struct(cents as expected_cents, first_trace)) as owed",
        )
        .selectExpr(*DAY_KEY, "cell", f"array({prev_pair}, {next_pair}) as pairs")
        .selectExpr(*DAY_KEY, "cell", "inline(pairs)")
        .selectExpr(
            *DAY_KEY,
            "cell",
            "paid.*",
            "owed.*",
            f"{gap} as gap",
            f"abs({gap} - {band.target}) as miss",
            f"cell = owed.expected_cents div {width} as at_home",
        )
        .filter(f"miss <= {band.tolerance}")
    )


def match_mutual_nearest(
    deposits: DataFrame, expected: DataFrame, band: ToleranceBand
) -> DataFrame:
    """Match same-day deposits and traces that are each other's best candidate within the band.

    Candidates are ranked by deviation from the band's target, then by difference, `bank_id`,
    `trace`, amount, `branch_id` and `segment`. Each trace gets one best candidate across all its
    rows, and a day's null traces are treated as one trace. Returns the matched rows of `expected`
    with `bank_id` and `bank_amount`.
    """
    rank_columns = ["miss", "gap", "bank_id"]
    order_by = ", ".join([*rank_columns, "first_trace", "expected_cents"])
    best_per_level = (
        neighbouring_levels(deposits, expected, band)
        .selectExpr(
            "*",
            f"rank() {_cell_window_sql('bank_cents', order_by)} = 1 as is_mutual",
            f"row_number() {_cell_window_sql('expected_cents', order_by)} as level_rank",
        )
        .filter("level_rank = 1 and at_home")
    )
    candidates = expected.withColumn("expected_cents", cents("expected_amount")).join(
        best_per_level, [*DAY_KEY, "expected_cents"]
    )
    trace_order = [*rank_columns, "expected_cents", "branch_id", "segment"]
    return (
        first_per_group(candidates, ["pay_date", "trace", "platform"], trace_order)
        .filter("is_mutual and first_trace = coalesce(trace, '')")
        .withColumn("bank_amount", from_cents("bank_cents"))
        .selectExpr(*expected.columns, "bank_id", "bank_amount")
    )
