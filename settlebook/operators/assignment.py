"""Optimal one-to-one matching of amounts: maximize matches, then minimize total difference.

In one dimension there is always a non-crossing optimal matching: once the matched rows are
selected, the k-th deposit by amount pairs with the k-th expectation. Rows with equal amounts are
interchangeable, so the solver only needs to decide *how many* rows to match per amount, using the
daily histogram. Spark builds the histogram, ranks the rows and joins them; no task loads a full
day of rows. The histogram is split into independent amount ranges (the `stretch` column), each
solved in a single sweep. A range has at most one histogram entry per cent.
"""

from __future__ import annotations

from array import array
from collections import deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.functions.money import cents
from settlebook.operators.closest import ToleranceBand
from settlebook.operators.matching import EXPECTATION_ORDER
from settlebook.operators.ordered import occurrence_rank
from settlebook.operators.period import DAY_KEY
from settlebook.session import run_concurrently, register_pickle_by_value
from settlebook.sources.storage import materialize

register_pickle_by_value(__name__)

_QUOTA_SCHEMA = pa.schema(
    {
        "platform": pa.string(),
        "pay_date": pa.date32(),
        "stretch": pa.int64(),
        **dict.fromkeys(
            ["cents", "paid", "paid_before", "owed", "owed_before"], pa.int64()
        ),
    }
)


def match_optimally(
    deposits: DataFrame, expected: DataFrame, band: ToleranceBand
) -> DataFrame:
    """Return an optimal matching for each day, with every pair within the band's tolerance.

    Each row of `expected` is matched independently, even if it shares a trace with other rows.
    """
    level_keys = [*DAY_KEY, "cents"]
    deposit_rows = deposits.withColumn("cents", cents("bank_amount"))
    expected_rows = expected.withColumn("cents", cents("expected_amount"))
    histogram = (
        deposit_rows.selectExpr(*level_keys, "1 as paid", "0 as owed")
        .union(expected_rows.selectExpr(*level_keys, "0", "1"))
        .groupBy(*level_keys)
        .agg(expr("sum(paid) as paid"), expr("sum(owed) as owed"))
    )
    tolerance = band.tolerance
    ranges = with_amount_range(materialize(histogram, "histogram"), tolerance).groupBy(
        *DAY_KEY, "stretch"
    )
    quotas = ranges.applyInArrow(
        lambda group: _compute_quotas(group, tolerance),
        from_arrow_schema(_QUOTA_SCHEMA),
    )
    quotas, deposit_rows, expected_rows = run_concurrently(
        deposits.sparkSession,
        partial(materialize, quotas, "quotas"),
        partial(occurrence_rank, deposit_rows, level_keys, ["bank_id"]),
        partial(occurrence_rank, expected_rows, level_keys, EXPECTATION_ORDER),
    )

    def select_within_quota(
        ranked: DataFrame, side: str, columns: list[str]
    ) -> DataFrame:
        within_quota = ranked.join(quotas, level_keys).where(f"occurrence <= {side}")
        position = f"struct(stretch, {side}_before + occurrence as turn) as position"
        return within_quota.selectExpr(*columns, position)

    pairs = select_within_quota(deposit_rows, "paid", deposits.columns).join(
        select_within_quota(expected_rows, "owed", expected.columns),
        [*DAY_KEY, "position"],
    )
    return pairs.drop("position")


def with_amount_range(histogram: DataFrame, tolerance: int) -> DataFrame:
    """Add a per-day amount range ID, `stretch`, such that no valid pair spans two ranges.

    Split points are checked at the boundaries of buckets just wider than `tolerance`. The window
    therefore processes one row per bucket rather than per amount, and every gap too wide for a
    pair contains a bucket boundary.
    """
    histogram = histogram.withColumn(
        "cell", expr(f"cents - pmod(cents, {tolerance + 1})")
    )
    bounds = (
        expr(f"{agg_func}(cents) filter (where {side} > 0) as {agg_func}_{side}")
        for agg_func in ("min", "max")
        for side in ("paid", "owed")
    )
    window = f"over (partition by {', '.join(DAY_KEY)} order by cell)"
    gap = f"least(min_paid - lag(max_owed) {window}, min_owed - lag(max_paid) {window}) as gap"
    buckets = (
        histogram.groupBy(*DAY_KEY, "cell")
        .agg(*bounds)
        .selectExpr(*DAY_KEY, "cell", gap)
        .selectExpr(
            *DAY_KEY,
            "cell",
            f"count_if(gap is null or gap > {tolerance}) {window} as stretch",
        )
    )
    return histogram.join(buckets, [*DAY_KEY, "cell"]).drop("cell")


def _compute_quotas(histogram: pa.Table, tolerance: int) -> pa.Table:
    """Compute the match count per amount and side, and the cumulative count at lower amounts."""
    histogram = histogram.sort_by("cents")
    arrays = (histogram[name].to_numpy() for name in ("cents", "paid", "owed"))
    columns = {name: histogram[name] for name in (*DAY_KEY, "stretch", "cents")}
    for side, quota in zip(("paid", "owed"), optimal_match_counts(*arrays, tolerance)):
        columns |= {side: quota, f"{side}_before": np.cumsum(quota) - quota}
    return pa.table(columns).cast(_QUOTA_SCHEMA)


def optimal_match_counts(
    amounts: np.ndarray,
    deposit_counts: np.ndarray,
    expected_counts: np.ndarray,
    tolerance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal number of deposits and expectations to match at each ascending amount.

    Every maximum matching splits into the same two parts (the Dulmage-Mendelsohn decomposition):
    one matches all its deposits, the other all its expectations. Only the surplus side of each
    part needs to be optimized.
    """
    deficit_mask, surplus_mask = _deposit_deficit_masks(
        amounts, deposit_counts, expected_counts, tolerance
    )
    required_deposits = deposit_counts * deficit_mask
    required_expected = expected_counts * ~surplus_mask
    return (
        required_deposits
        + _min_cost_allocation(
            amounts, deposit_counts - required_deposits, required_expected, tolerance
        ),
        required_expected
        + _min_cost_allocation(
            amounts, expected_counts - required_expected, required_deposits, tolerance
        ),
    )


def _deposit_deficit_masks(
    amounts: np.ndarray,
    deposit_counts: np.ndarray,
    expected_counts: np.ndarray,
    tolerance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return deposit and expectation masks for the subgraph with surplus expectations.

    The subgraph contains everything reachable by an alternating path from an expectation that a
    maximum matching leaves unmatched.
    """
    deposit_idx = np.flatnonzero(deposit_counts)
    expected_idx = np.flatnonzero(expected_counts)
    range_starts = np.searchsorted(
        amounts[deposit_idx], amounts[expected_idx] - tolerance, "left"
    )
    range_ends = np.searchsorted(
        amounts[deposit_idx], amounts[expected_idx] + tolerance, "right"
    )
    deposits, partners, unmatched = _maximum_matching(
        deposit_counts[deposit_idx],
        expected_counts[expected_idx],
        range_starts,
        range_ends,
    )

    # Through its matched expectations, a deposit reaches all deposits from `lowest` to `highest`.
    # In each direction, the traversal stops at the first deposit that does not extend the range.
    indices = np.arange(len(deposit_idx))
    lowest, highest = indices.copy(), indices.copy()
    np.minimum.at(lowest, deposits, range_starts[partners])
    np.maximum.at(highest, deposits, range_ends[partners] - 1)
    lower_bounds = indices[lowest == indices]
    upper_bounds = indices[highest == indices]
    is_source = (unmatched > 0) & (range_starts < range_ends)
    starts = lower_bounds[
        np.searchsorted(lower_bounds, range_starts[is_source], "right") - 1
    ]
    stops = upper_bounds[np.searchsorted(upper_bounds, range_ends[is_source] - 1)]
    reachable = np.searchsorted(starts, indices, "right") > np.searchsorted(
        stops, indices
    )

    deficit_mask = np.zeros(len(amounts), bool)
    surplus_mask = np.zeros(len(amounts), bool)
    deficit_mask[deposit_idx] = reachable
    surplus_mask[expected_idx] = unmatched > 0
    surplus_mask[expected_idx[partners[reachable[deposits]]]] = True
    return deficit_mask, surplus_mask


def _maximum_matching(
    deposit_counts: np.ndarray,
    expected_counts: np.ndarray,
    range_starts: np.ndarray,
    range_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily match each expectation level to the lowest available deposits in its index range.

    Returns the matched deposit and expectation level indices, and the unmatched count per
    expectation level.
    """
    available = memoryview(deposit_counts.copy())
    unmatched = memoryview(expected_counts.copy())
    deposits, partners = array("q"), array("q")
    deposit = 0
    for expectation, (start, stop) in enumerate(
        zip(memoryview(range_starts), memoryview(range_ends))
    ):
        deposit = max(deposit, start)
        while unmatched[expectation] and deposit < stop:
            count = min(available[deposit], unmatched[expectation])
            available[deposit] -= count
            unmatched[expectation] -= count
            deposits.append(deposit)
            partners.append(expectation)
            if not available[deposit]:
                deposit += 1
    return np.asarray(deposits), np.asarray(partners), np.asarray(unmatched)


class _LotDeque:
    """A deque of `(level, threshold, count)` lots that tracks their total count."""

    def __init__(self) -> None:
        self.lots: deque[tuple[int, int, int]] = deque()
        self.count = 0

    def put(self, level: int, threshold: int, count: int, front: bool) -> None:
        if count:
            (self.lots.appendleft if front else self.lots.append)(
                (level, threshold, count)
            )
            self.count += count

    def take(self, max_count: int, front: bool) -> tuple[int, int, int]:
        level, threshold, count = self.lots.popleft() if front else self.lots.pop()
        self.count -= count
        self.put(level, threshold, max(count - max_count, 0), front)
        return level, threshold, min(count, max_count)


def _min_cost_allocation(
    amounts: np.ndarray, supply: np.ndarray, demand: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return the supply to allocate per level to meet all demand at minimum total distance.

    Uses a single ascending sweep over two queues. `spare` holds unallocated supply, whose
    threshold is its effective position. `reserved` holds supply tentatively allocated to demand
    seen so far, whose threshold is the amount up to which later supply would be cheaper. When a
    lot moves between queues, its threshold is reflected around the current amount. Both queues
    are ordered by ascending cost.
    """
    cum_demand = np.concatenate([[0], np.cumsum(demand)])
    lower_bounds = cum_demand[np.searchsorted(amounts, amounts - tolerance, "left")]
    upper_bounds = cum_demand[np.searchsorted(amounts, amounts + tolerance, "right")]
    steps = zip(
        *map(memoryview, (amounts, supply, lower_bounds, cum_demand[1:], upper_bounds))
    )
    allocated = memoryview(np.zeros_like(supply))
    committed = 0
    reserved, spare = _LotDeque(), _LotDeque()
    for i, (amount, level_supply, lower_bound, demand_seen, upper_bound) in enumerate(
        steps
    ):
        while reserved.count and (
            reserved.lots[0][1] <= amount or committed < lower_bound
        ):
            is_optimal = reserved.lots[0][1] <= amount
            level, _, count = reserved.take(
                reserved.count if is_optimal else lower_bound - committed, True
            )
            allocated[level] += count
            committed += count
        reserved.put(i, amount, level_supply, front=True)
        while committed + reserved.count > demand_seen:
            level, threshold, count = reserved.take(
                committed + reserved.count - demand_seen, front=False
            )
            spare.put(level, 2 * amount - threshold, count, front=True)
        while spare.count and committed + reserved.count < demand_seen:
            level, threshold, count = spare.take(
                demand_seen - committed - reserved.count, front=True
            )
            reserved.put(level, 2 * amount - threshold, count, front=False)
        while committed + reserved.count + spare.count > upper_bound:
            spare.take(
                committed + reserved.count + spare.count - upper_bound, front=False
            )
    for level, _, count in reserved.lots:
        allocated[level] += count
    return np.asarray(allocated)
