"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from settlebook.plans import sketches
from tests.support import amount, connect_duckdb, collect_rows, make_sale, write_inputs


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_finds_frequent_descriptions_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    descriptions = [" Renta\n", "RENTA"] * 15_000 + ["luz"] * 500 + ["agua"] * 399
    descriptions += [f"factura {n}" for n in range(100_000 - len(descriptions))]
    exact_counts = Counter(text.strip().lower() for text in descriptions)
    descriptions += [None, " "] * 9_000
    random.Random(1).shuffle(descriptions)
    input_dir = write_inputs(
        tmp_path,
        payments=[("a", n, 1, text, "1") for n, text in enumerate(descriptions)],
    )
    approx_counts = dict(
        collect_rows(sketches.frequent_descriptions_approx(spark, input_dir))
    )
    assert set(approx_counts) == {"renta", "luz"}
    assert all(
        abs(estimate - exact_counts[text]) <= 25
        for text, estimate in approx_counts.items()
    )


def test_quantiles_are_observed_payouts_within_rank_tolerance(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute(
        "SELECT (platform, date_trunc('month', sold_at)::DATE), list(payout ORDER BY payout)"
        " FROM platform_orders WHERE sold_at IS NOT NULL AND payout IS NOT NULL GROUP BY 1"
    )
    payouts = dict(cursor.fetchall())
    quantiles = collect_rows(sketches.payout_quantiles_approx(spark, data_dir))
    assert len(quantiles) == len({row[:3] for row in quantiles}) == 6 * len(payouts)
    for platform, month, percentile, group_size, payout in quantiles:
        sorted_payouts = payouts[platform, month]
        min_rank = bisect_left(sorted_payouts, payout) + 1
        max_rank = bisect_right(sorted_payouts, payout)
        tolerance = 0.0002 * group_size + 1
        assert group_size == len(sorted_payouts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= group_size * percentile / 100
            <= max_rank + tolerance
        )


def test_quantiles_preserve_decimal_precision(spark, tmp_path):
    payouts = {
        None: "12345678901234.5678",
        "A": "-99999999999999.9999",
        "B": "99999999999.9999",
    }
    orders = [
        make_sale(1, "01-09", "Sur", payout, platform)
        for platform, payout in payouts.items()
    ]
    quantiles_df = sketches.payout_quantiles_approx(
        spark, write_inputs(tmp_path, platform_orders=orders)
    )
    assert set(collect_rows(quantiles_df, "platform", "payout")) == {
        (k, amount(v)) for k, v in payouts.items()
    }


def test_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute(
        "SELECT platform, grain, CASE grain WHEN 'day' THEN sold_at::DATE"
        " WHEN 'month' THEN date_trunc('month', sold_at)::DATE END,"
        " count(*), count(DISTINCT order_id), count(DISTINCT branch)"
        " FROM platform_orders, unnest(['day', 'month', 'all']) grains(grain)"
        " WHERE sold_at IS NOT NULL AND platform IS NOT NULL GROUP BY 1, 2, 3"
    )
    exact_counts = {row[:3]: row[3:] for row in cursor.fetchall()}
    approx_counts = {
        row[:3]: row[3:]
        for row in collect_rows(sketches.distinct_orders_approx(spark, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    for group_key, expected in exact_counts.items():
        assert approx_counts[group_key][0] == expected[0]
        assert approx_counts[group_key] == pytest.approx(expected, rel=0.03)
