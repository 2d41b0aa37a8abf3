"""Tests comparing the matching operators with brute-force results on random multi-day data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.operators import greedy
from settlebook.operators.assignment import (
    match_optimally,
    optimal_match_counts,
    with_amount_range,
)
from settlebook.operators.closest import ToleranceBand, match_mutual_nearest
from settlebook.operators.greedy import match_until_stable
from settlebook.operators.leftovers import closest_payouts
from settlebook.operators.matching import match_exact
from settlebook.operators.ordered import MAX_GROUP_ROWS
from tests.support import (
    PLATFORM,
    assert_same_rows,
    day,
    make_df,
    nulls_first,
    collect_rows,
)

DEPOSITS_SCHEMA = (
    "platform string, pay_date date, bank_id bigint, bank_amount decimal(18,2)"
)
EXPECTED_SCHEMA = (
    "platform string, pay_date date, trace string, expected_amount decimal(18,2), "
    "branch_id bigint, segment string"
)
PAIR_COLUMNS = ["bank_id", "trace", "expected_amount", "branch_id", "segment"]


def random_days(
    seed: int, num_days: int, band: ToleranceBand, most: int = 14
) -> tuple[list, list]:
    """Generate random deposits and expected payouts for `num_days` days.

    Amounts use coarse steps to produce ties, and cluster around zero and bucket boundaries.
    """
    rng = random.Random(seed)
    deposits, payouts = [], []
    bank_ids = rng.sample(range(-1000, 100_000), num_days * most)
    for day_offset in range(num_days):
        pay_date = day("01-01") + timedelta(day_offset)
        centre = rng.choice([0, band.cell_width, -band.cell_width])
        step = (
            rng.choice([1, band.tolerance // 3, band.tolerance, band.target // 2]) or 1
        )

        def random_amount() -> Decimal:
            cents = (
                centre + step * rng.randint(-6, 6) + band.target * rng.randint(-1, 1)
            )
            return Decimal(cents) / 100

        for _ in range(rng.randint(0, most)):
            deposits.append((PLATFORM, pay_date, bank_ids.pop(), random_amount()))
        for _ in range(rng.randint(0, most)):
            trace = rng.choice([None, *(f"{pay_date}|{n}" for n in range(most))])
            branch = rng.choice([None, 1, 2]), rng.choice([None, "A"])
            payouts += [
                (PLATFORM, pay_date, trace, random_amount(), *branch)
            ] * rng.choice([1, 1, 2])
    return deposits, payouts


def all_candidates(deposits, payouts, band: ToleranceBand) -> list[tuple]:
    """Return (bank_id, (pay_date, trace), pair) for all same-day pairs in the band, best first."""
    candidates = set()
    for _, deposit_date, bank_id, bank_amount in deposits:
        for _, payout_date, trace, expected_amount, *branch in payouts:
            gap = abs(bank_amount - expected_amount) * 100
            if deposit_date == payout_date and abs(gap - band.target) <= band.tolerance:
                candidates.add(
                    (
                        abs(gap - band.target),
                        gap,
                        bank_id,
                        trace,
                        expected_amount,
                        *branch,
                        payout_date,
                    )
                )
    return [(c[2], (c[-1], c[3]), c[2:-1]) for c in sorted(candidates, key=nulls_first)]


@pytest.mark.parametrize(
    "band",
    [
        ToleranceBand(1392, 75),
        ToleranceBand(0, 80_000),
        ToleranceBand(50, 200),
        ToleranceBand(0, 0),
    ],
)
def test_match_mutual_nearest_equals_brute_force(spark, band):
    deposits, payouts = random_days(1, 200, band)
    expected_pairs, seen = [], set()
    for bank_id, payout_key, pair in all_candidates(deposits, payouts, band):
        if not {bank_id, payout_key} & seen:
            expected_pairs.append(pair)
        seen |= {bank_id, payout_key}
    input_dfs = make_df(spark, deposits, DEPOSITS_SCHEMA), make_df(
        spark, payouts, EXPECTED_SCHEMA
    )
    assert len(expected_pairs) > 100
    assert_same_rows(
        match_mutual_nearest(*input_dfs, band).select(*PAIR_COLUMNS), expected_pairs
    )


def test_match_until_stable_equals_sequential_greedy_matching(spark, any_group_size):
    band = ToleranceBand(0, 80_000)
    deposits, payouts = random_days(2, 150, band)
    expected_pairs, matched_keys = [], set()
    for bank_id, payout_key, pair in all_candidates(deposits, payouts, band):
        if not {bank_id, payout_key} & matched_keys:
            expected_pairs.append(pair)
            matched_keys |= {bank_id, payout_key}
    input_dfs = make_df(spark, deposits, DEPOSITS_SCHEMA), make_df(
        spark, payouts, EXPECTED_SCHEMA
    )
    assert_same_rows(
        match_until_stable(*input_dfs, band).select(*PAIR_COLUMNS), expected_pairs
    )


def test_match_until_stable_resolves_long_fallback_chain(spark):
    pay_date, size = day("01-02"), 3000
    deposits = [(PLATFORM, pay_date, n, Decimal(-n) / 100) for n in range(size)]
    payouts = [
        (PLATFORM, pay_date, str(n), Decimal(n + 1) / 100, None, None)
        for n in range(size)
    ]
    input_dfs = make_df(spark, deposits, DEPOSITS_SCHEMA), make_df(
        spark, payouts, EXPECTED_SCHEMA
    )
    pairs_df = match_until_stable(*input_dfs, ToleranceBand(0, 80_000)).select(
        "bank_id", "trace"
    )
    assert_same_rows(pairs_df, [(n, str(n)) for n in range(size)])


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_match_until_stable_converges_within_two_passes_on_skewed_amounts(
    spark, monkeypatch, size
):
    calls, original_func = [], greedy._cut_into_blocks
    monkeypatch.setattr(
        greedy,
        "_cut_into_blocks",
        lambda *args: calls.append(args) or original_func(*args),
    )
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "100")
    # On the second day, payouts above and below the deposit amount tie on distance.
    dated_amounts = [(day("01-02"), 105)] * size + [
        (day("01-03"), 95),
        (day("01-03"), 105),
    ] * (size // 2)
    deposits = [
        (PLATFORM, pay_date, n, Decimal(100))
        for n, (pay_date, _) in enumerate(dated_amounts)
    ]
    payouts = [
        (PLATFORM, d, f"{n:05}", Decimal(a), None, None)
        for n, (d, a) in enumerate(dated_amounts)
    ]
    input_dfs = make_df(session, deposits, DEPOSITS_SCHEMA), make_df(
        session, payouts, EXPECTED_SCHEMA
    )
    pairs_df = match_until_stable(*input_dfs, ToleranceBand(0, 80_000)).select(
        "bank_id", "trace"
    )
    assert_same_rows(pairs_df, [(n, f"{n:05}") for n in range(2 * size)])
    assert len(calls) <= 2


def test_match_exact_pairs_equal_amounts_by_row_number(spark, any_group_size):
    deposits, payouts = random_days(3, 4, ToleranceBand(0, 0), most=400)
    unmatched_ids = defaultdict(list)
    for _, pay_date, bank_id, bank_amount in sorted(deposits, reverse=True):
        unmatched_ids[pay_date, bank_amount].append(bank_id)
    expected_pairs = [
        (unmatched_ids[row[1], row[3]].pop(), *row[2:])
        for row in sorted(payouts, key=nulls_first)
        if unmatched_ids[row[1], row[3]]
    ]
    input_dfs = make_df(spark, deposits, DEPOSITS_SCHEMA), make_df(
        spark, payouts, EXPECTED_SCHEMA
    )
    assert_same_rows(match_exact(*input_dfs).select(*PAIR_COLUMNS), expected_pairs)


def test_closest_payouts(spark, any_group_size):
    deposits, raw_payouts = random_days(4, 60, ToleranceBand(1392, 75), most=20)
    payouts = list({(*row[:4], None, None) for row in raw_payouts if row[2]})
    expected = []
    for _, pay_date, bank_id, bank_amount in deposits:
        ranked = sorted(
            (abs(bank_amount - p[3]), p[2], p[3]) for p in payouts if p[1] == pay_date
        )
        top_candidates = [
            (bank_id, rank, *candidate) for rank, candidate in enumerate(ranked[:3], 1)
        ]
        expected += top_candidates or [(bank_id, 0, None, None, None)]
    result_df = closest_payouts(
        make_df(spark, deposits, DEPOSITS_SCHEMA),
        make_df(spark, payouts, EXPECTED_SCHEMA),
        3,
    )
    assert_same_rows(
        result_df.select("bank_id", "choice", "gap", "trace", "expected_amount"),
        expected,
    )


def best_pairing(
    deposit_amounts: list[int], payout_amounts: list[int], tolerance: int
) -> tuple[int, int]:
    """Return the maximum pair count and its minimum total gap, using bitmask DP over payouts."""
    min_cost = {0: 0}
    for deposit_amount in deposit_amounts:
        for mask, cost in list(min_cost.items()):
            for index, payout_amount in enumerate(payout_amounts):
                if (
                    not mask >> index & 1
                    and abs(deposit_amount - payout_amount) <= tolerance
                ):
                    new_mask = mask | 1 << index
                    new_cost = cost + abs(deposit_amount - payout_amount)
                    min_cost[new_mask] = min(new_cost, min_cost.get(new_mask, new_cost))
    pair_count, negated_cost = max(
        (mask.bit_count(), -cost) for mask, cost in min_cost.items()
    )
    return pair_count, -negated_cost


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 25), min_size=1, max_size=12),
    st.lists(st.integers(0, 25), max_size=9),
    st.integers(0, 12),
)
def test_optimal_match_counts_equals_brute_force(paid, owed, tolerance):
    amounts = np.array(sorted({*paid, *owed}))
    counts = [np.array([side.count(a) for a in amounts]) for side in (paid, owed)]
    match_counts = optimal_match_counts(amounts, *counts, tolerance)
    gaps = abs(
        np.repeat(amounts, match_counts[0]) - np.repeat(amounts, match_counts[1])
    )
    assert (np.array(match_counts) <= np.array(counts)).all() and (
        gaps <= tolerance
    ).all()
    assert (len(gaps), gaps.sum()) == best_pairing(paid, owed, tolerance)


def test_with_amount_range_splits_day_into_independent_ranges(spark):
    amount_counts = [
        (-5, 1, 0),
        (5, 0, 1),
        (15, 1, 0),
        (26, 0, 1),
        (35, 0, 1),
        (90, 1, 1),
    ]
    schema = "platform string, pay_date date, cents long, paid long, owed long"
    histogram_df = make_df(
        spark, [(PLATFORM, day("01-02"), *row) for row in amount_counts], schema
    )
    ranges_df = with_amount_range(histogram_df, 10).select("cents", "stretch")
    assert_same_rows(ranges_df, [(-5, 1), (5, 1), (15, 1), (26, 2), (35, 3), (90, 4)])


def test_match_optimally_returns_valid_optimal_pairs(spark, any_group_size):
    band = ToleranceBand(0, 80_000)
    deposits, payouts = random_days(5, 80, band, most=7)
    deposits += [(*deposits[0][:2], 200_000 + n, deposits[0][3]) for n in range(40)]
    input_dfs = make_df(spark, deposits, DEPOSITS_SCHEMA), make_df(
        spark, payouts, EXPECTED_SCHEMA
    )
    pairs = collect_rows(
        match_optimally(*input_dfs, band),
        *input_dfs[0].columns,
        *input_dfs[1].columns[2:],
    )

    assert not Counter(pair[:4] for pair in pairs) - Counter(deposits)
    assert not Counter((*pair[:2], *pair[4:]) for pair in pairs) - Counter(payouts)
    for pay_date in {row[1] for row in deposits}:
        paid, owed = (
            [int(r[3] * 100) for r in side if r[1] == pay_date]
            for side in (deposits, payouts)
        )
        gaps = [abs(pair[3] - pair[5]) * 100 for pair in pairs if pair[1] == pay_date]
        assert max(gaps, default=0) <= band.tolerance
        assert (len(gaps), sum(gaps)) == best_pairing(paid, owed, band.tolerance)
