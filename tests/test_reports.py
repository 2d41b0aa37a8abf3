"""Boundary-case tests for reports, with manually calculated expected rows.

A sale on Tuesday 01-09 is due on Wednesday 01-10. Monday 01-15 is a holiday.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from settlebook.jobs import all_jobs
from tests.support import (
    amount,
    day,
    make_movement,
    collect_rows,
    make_sale,
    write_inputs,
)

MARCH_LOADED_AT = datetime(2024, 3, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a job on test inputs and collects the given columns as sorted rows."""

    def run_report(
        job_name: str, columns: str, sales=(), bank=(), **tables
    ) -> list[tuple]:
        tables.setdefault(
            "platform_orders", [make_sale(n, *row) for n, row in enumerate(sales)]
        )
        result_df = all_jobs()[job_name](
            spark, write_inputs(tmp_path, bank_movements=bank, **tables)
        )
        return collect_rows(result_df.orderBy(*columns.split()), *columns.split())

    return run_report


def test_tolerance_is_inclusive(report):
    sales = [("01-09", "A", 100), ("01-10", "A", 100)]
    movements = [make_movement(1, "01-10", 101), make_movement(2, "01-11", "900.01")]
    rows = report(
        "tolerance_sweep", "max_diff pairs total_gap surplus_amount", sales, movements
    )
    one_matched = [
        (tolerance, 1, 1, amount("900.01")) for tolerance in (1, 10, 50, 200, 800)
    ]
    none_matched = (amount("0.02"), 0, 0, amount("1001.01"))
    both_matched = (3200, 2, amount("801.01"), 0)
    assert rows == [none_matched, *one_matched, both_matched]


def test_negative_balance_carries_forward_until_offset_by_payouts(report):
    sales = [
        ("01-08", "A", -50),
        ("01-09", "A", 20),
        ("01-22", "A", 30),
        ("01-23", "A", 5),
    ]
    rows = report(
        "pending_carry_forward", "batch_date carried_in payable carried_out", sales
    )
    assert [row[1:] for row in rows] == [
        (0, 0, -50),
        (-50, 0, -30),
        (-30, 0, 0),
        (0, 5, 0),
    ]


def test_shortfall_streak_requires_three_consecutive_pay_dates(report):
    paid = {
        "01-08": 95,
        "01-09": 95,
        "01-10": 100,
        "01-11": 99,
        "01-22": 98,
        "01-24": 97,
    }
    sales = [(sale_date, "A", 100) for sale_date in paid]
    movements = [
        make_movement(n, str(day(sale_date) + timedelta(1)), paid[sale_date])
        for n, sale_date in enumerate(paid)
    ]
    columns = "first_pay_date last_pay_date pay_dates shortfall"
    rows = report("shortfall_streaks", columns, sales, movements)
    assert rows == [(day("01-12"), day("01-25"), 3, 6)]


def test_outlier_requires_eight_samples_and_score_above_five(report):
    days = ["01-08", "01-09", "01-10", "01-11", "01-22", "01-23", "01-24", "01-25"]
    baseline = [98, 99, 100, 100, 101, 102, 103]
    payouts = {
        "beyond": [106, *baseline],
        "at five": [105, *baseline],
        "seven": [900, *baseline[:6]],
    }
    sales = [
        (d, branch, value)
        for branch in payouts
        for d, value in zip(days, payouts[branch])
    ]
    rows = report(
        "payout_outliers", "branch expected_amount typical_amount spread score", sales
    )
    assert rows == [("beyond", 106, 100, 1, 6.0)]


def test_only_reversals_within_a_week_offset_duplicate_postings(report):
    postings = [
        ("01-10", 50),
        ("01-10", 50),
        ("01-10", 50),
        ("01-17", -50),
        ("01-18", -50),
    ]
    movements = [
        make_movement(n, *posting, ref="T") for n, posting in enumerate(postings, 1)
    ]
    movements += [make_movement(8, "01-10", 9), make_movement(9, "01-10", 9)]
    columns = "postings first_bank_id last_bank_id reversals excess"
    assert report("duplicate_deposits", columns, bank=movements) == [(3, 1, 3, 1, 50)]


def test_order_loaded_after_close_changes_its_voucher(report):
    orders = [
        make_sale(1, "01-09", "A", 60),
        make_sale(2, "01-09", "A", 40, loaded_at=MARCH_LOADED_AT),
    ]
    movements = [make_movement(1, "01-10", 100), make_movement(2, "01-11", 5)]
    movements.append(make_movement(3, "01-12", 5, loaded_at=MARCH_LOADED_AT))
    columns = "bank_ref old_outcome new_outcome old_expected_amount new_expected_amount"
    rows = report("voucher_changes", columns, bank=movements, platform_orders=orders)
    assert rows == [("1", "nearest", "exact", 60, 100)]


def test_balances_carry_forward_across_month_without_activity(report):
    movements = [
        make_movement(1, "01-10", 100),
        make_movement(2, "01-31", -30),
        make_movement(3, "03-01", 5),
    ]
    columns = "account_code month_start line_count opening_balance debit credit closing_balance"
    assert report("ledger_trial_balance", columns, bank=movements) == [
        ("1020", day("01-01"), 2, 0, 70, 0, 70),
        ("1020", day("03-01"), 1, 70, 5, 0, 75),
        ("1150", day("01-01"), 2, 0, 0, 70, -70),
        ("1150", day("03-01"), 1, -70, 0, 5, -75),
    ]


def test_vouchers_use_latest_order_version(report):
    orders = [make_sale(1, "01-09", "A", 60)] * 2 + [
        make_sale(1, "01-09", "A", 55, loaded_at=MARCH_LOADED_AT)
    ]
    job_name = "settlement_vouchers_current_orders"
    movements = [make_movement(1, "01-10", 55)]
    rows = report(
        job_name, "outcome expected_amount", bank=movements, platform_orders=orders
    )
    assert rows == [("exact", 55)]


def test_legacy_outcomes_match_only_on_last_business_day(report):
    sales = [("01-09", "A", 100), ("03-27", "A", 100), ("03-28", "A", 100)]
    movements = [
        make_movement(1, "01-10", 100),
        make_movement(2, "03-28", 100),
        make_movement(3, "03-29", 100),
    ]
    columns = "legacy_outcome outcome deposits same_trace"
    assert report("legacy_outcome_shifts", columns, sales, movements) == [
        ("exact", "exact", 1, 1),
        ("nearest", "exact", 1, 1),
        ("surplus", "exact", 1, 0),
    ]


REVIEW_INPUTS = {
    "sales": [("01-09", "A", 100), ("01-09", "B", 2000)],
    "bank": [
        make_movement(1, "01-10", 100),
        make_movement(2, "01-10", 1900),
        make_movement(3, "01-11", 1990),
    ],
    "match_reviews": [
        (n, bank_id, branch, day("01-09"), verdict)
        for n, (bank_id, branch, verdict) in enumerate(
            [(1, "A", 1), (1, "A", 0), (1, "A", None), (2, "B", 1), (3, "B", 1)]
        )
    ],
}


def test_stage_agreement_uses_latest_verdict_per_pair(report):
    rows = report(
        "stage_review_agreement",
        "outcome confirmed rejected agreement",
        **REVIEW_INPUTS,
    )
    assert rows == [("exact", 0, 1, 0.0), ("nearest", 1, 0, 1.0)]


def test_catalog_csv_round_trips_except_for_null_markers(report):
    catalog = [(1, ' a, "b"\nc '), (2, "NA"), (None, "x")]
    rows = report("catalog_csv_export", "id category", payment_catalog=catalog)
    assert rows == [(None, "x"), (1, ' a, "b"\nc '), (2, None)]
