"""Reconciliation tests on datasets small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from settlebook import Books, Reconciliation, Settings, reconcile
from settlebook.config import MARCH_CLOSE
from settlebook.operators.journal import account_problems
from settlebook.operators.payouts import expected_payouts
from settlebook.operators.vouchers import aggregate_daily_totals
from settlebook.plans.journal import publish_journal, settlement_journal_all_platforms
from tests.support import (
    ACCOUNTS,
    amount,
    assert_same_rows,
    day,
    make_df,
    make_movement,
    collect_rows,
    make_sale,
    make_weekday_calendar,
    write_inputs,
)

BRANCHES = [
    (1, "Centro", "A", "Z Centro", "1"),
    (2, "Norte", "A", "Z Norte", "1"),
    (3, "Sur", "B", "Z Sur", "1"),
    (4, "Vieja", "B", "Z Vieja", "0"),
]
SALES = [
    ("2023-12-29", "Sur", 70),
    ("01-02", "Centro", 60),
    ("01-02", "Centro", 40),
    ("01-02", "Norte", 100),
    ("01-05", "Z Sur", 200),
    ("01-06", "Z Sur", 200),
    ("01-07", "Z Sur", 100),
    ("01-12", "Centro", 1000),
    ("01-15", "Vieja", 300),
    ("01-15", "Norte", -25),
    ("01-17", "Centro", 5000),
    ("01-22", "Centro", 100),
    ("01-22", "Norte", 400),
    ("01-02", "Sur", 100, "OTHER"),
    ("2023-12-01", "Sur", -5),
]
MOVEMENTS = [
    (1, "01-03", 100),
    (2, "01-03", 100),
    (3, "01-03", 100),
    (4, "01-08", "486.08"),
    (5, "01-16", 1050),
    (6, "01-16", "300.01"),
    (7, "01-18", "4199.99"),
    (8, "01-23", 150),
    (9, "01-23", 210),
    (10, "01-03", 0),
    (11, "01-03", 100, "OTHER"),
    (12, "2023-12-29", 70),
    (13, "01-02", 70),
]


def make_books(spark, sales, movements) -> Books:
    return Books(
        make_df(spark, (make_movement(*row) for row in movements), "bank_movements"),
        make_df(
            spark,
            (make_sale(n, *row) for n, row in enumerate(sales)),
            "platform_orders",
        ),
        make_df(spark, make_weekday_calendar(), "treasury_calendar"),
        make_df(spark, BRANCHES, "branches"),
    )


@pytest.fixture(scope="module")
def january(spark) -> Reconciliation:
    return Reconciliation.of(make_books(spark, SALES, MOVEMENTS), MARCH_CLOSE)


def test_vouchers_match_expected_rows(january):
    expected = [
        ("01-02", "13", "Sur", "mapped", "exact", "ok", 70, 70, 0),
        ("01-03", "1", "Centro", "mapped", "exact", "ok", 100, 100, 0),
        ("01-03", "2", "Norte", "mapped", "exact", "ok", 100, 100, 0),
        ("01-03", "3", None, "not_applicable", "surplus", "surplus", 100, None, 100),
        ("01-08", "4", "Sur", "mapped", "fee", "ok_fee", 486.08, 500, -13.92),
        ("01-16", "5", "Centro", "mapped", "nearest", "difference", 1050, 1000, 50),
        ("01-16", "6", "Vieja", "unmapped", "nearest", "ok", 300.01, 300, 0.01),
        ("01-16", None, "Norte", "mapped", "pending", "pending", 0, -25, 25),
        (
            "01-18",
            "7",
            None,
            "not_applicable",
            "surplus",
            "surplus",
            4199.99,
            None,
            4199.99,
        ),
        ("01-23", "8", "Centro", "mapped", "nearest", "difference", 150, 100, 50),
        ("01-23", "9", None, "not_applicable", "surplus", "surplus", 210, None, 210),
    ]
    columns = "pay_date bank_ref branch mapping outcome status bank_amount expected_amount variance"
    assert_same_rows(
        january.vouchers.select(*columns.split()),
        [(day(row[0]), *row[1:6], *map(amount, row[6:])) for row in expected],
    )


def test_unmatched_payouts_are_reported_separately(january):
    assert_same_rows(
        january.unpaid.select("branch", "expected_amount"),
        [("Centro", 5000), ("Norte", 400)],
    )


def test_daily_totals_include_pending_and_surplus(january):
    totals = {
        row[0]: row[2:]
        for row in collect_rows(aggregate_daily_totals(january.vouchers))
    }
    assert totals[day("01-03")] == (3, 300, 200, 100)
    assert totals[day("01-16")] == (3, amount(1350.01), 1275, amount(75.01))


def test_journal_balances_and_allocates_variances(spark):
    books = make_books(spark, SALES, MOVEMENTS)
    accounts_df = make_df(spark, ACCOUNTS, "ledger_accounts")
    lines = reconcile(*vars(books).values(), accounts_df, MARCH_CLOSE).collect()
    assert len(lines) == 21
    assert sum(line.debit for line in lines) == sum(line.credit for line in lines)
    assert sum(line.debit for line in lines) == amount(6766.08)
    lines_by_key = {(line.bank_ref, line.account_code): line for line in lines}
    shortfall = lines_by_key["4", "1020"]
    assert (shortfall.variance_signed, shortfall.variance_applied) == (
        amount(-13.92),
        amount(13.92),
    )
    assert shortfall.trace == "ZARPIX|2024-01-08|Sur|2024-01-05"
    assert lines_by_key["4", "1150"].variance_applied == 0
    assert lines_by_key["5", "1150"].variance_signed == 50


def test_missing_account_drops_lines_and_duplicate_account_doubles_them(spark, january):
    rows = [
        ("Zarpix", "1150", "Old", 1),
        ("ZARPIX ", "1151", "New", 1),
        ("bank", "1", "Trial", 1),
    ]
    accounts_df = make_df(spark, rows, "ledger_accounts")
    line_counts_df = january.journal(accounts_df).groupBy("line_type").count()
    assert_same_rows(line_counts_df, [("platform_credit", 22)])
    assert_same_rows(
        account_problems(accounts_df, MARCH_CLOSE),
        [("ZARPIX", "bank_debit", 0), ("ZARPIX", "platform_credit", 2)],
    )


def test_account_keys_are_configurable(spark):
    accounts_df = make_df(
        spark, [("CASH", "1", "Till", 1), ("apps", "2", "Apps", 1)], "ledger_accounts"
    )
    settings = replace(
        MARCH_CLOSE, bank_account_key="CASH", platform_account_keys={"ZARPIX": "APPS"}
    )
    assert account_problems(accounts_df, settings).isEmpty()


def test_tolerance_boundaries_are_exact_to_the_cent(spark):
    cases = {
        "0.01": ("nearest", "ok"),
        "0.02": ("nearest", "difference"),
        "13.16": ("nearest", "difference"),
        "13.17": ("fee", "ok_fee"),
        "14.67": ("fee", "ok_fee"),
        "14.68": ("nearest", "difference"),
        "800.00": ("nearest", "difference"),
        "800.01": ("surplus", "surplus"),
    }
    signed_diffs = list(
        enumerate((sign * Decimal(diff) for diff in cases for sign in (1, -1)), 1)
    )
    books = make_books(
        spark,
        [("01-09", f"Branch {n}", 3200 * n) for n, _ in signed_diffs],
        [(n, "01-10", 3200 * n + diff) for n, diff in signed_diffs],
    )
    assert_same_rows(
        Reconciliation.of(books, MARCH_CLOSE).vouchers.select(
            "bank_ref", "outcome", "status"
        ),
        [(str(n), *cases[str(abs(diff))]) for n, diff in signed_diffs],
    )


def test_handles_ties_shared_traces_and_edge_case_amounts(spark):
    tie = [("01-08", "Sur", 100)], [(1, "01-09", 90), (2, "01-09", 110)]
    shared_trace = (
        [("01-09", "Centro", 100), ("01-09", "Z Centro", 50)],
        [(3, "01-10", 100), (4, "01-10", 51)],
    )
    null_branch = [("01-10", None, 100)], [
        (5, "01-11", 100),
        (6, "01-11", 86.08),
        (7, "01-11", 95),
    ]
    edge_cases = (
        [
            ("01-16", "Sur", None),
            ("01-16", "Norte", 5),
            ("01-16", "Norte", -5),
            ("04-01", "Sur", -1),
        ],
        [(8, "01-17", "0.004")],
    )
    sales, movements = (
        sum(row_lists, [])
        for row_lists in zip(tie, shared_trace, null_branch, edge_cases)
    )
    vouchers_df = Reconciliation.of(
        make_books(spark, sales, movements), MARCH_CLOSE
    ).vouchers
    outcomes = "nearest surplus exact surplus exact fee nearest surplus".split()
    assert_same_rows(
        vouchers_df.select("bank_ref", "outcome"),
        [
            (None, "pending"),
            *((str(n), outcome) for n, outcome in enumerate(outcomes, 1)),
        ],
    )


@pytest.mark.parametrize("fanout, expected", [(False, "100.00"), (True, "300.01")])
def test_fanout_multiplies_before_rounding(spark, fanout, expected):
    payouts_df = expected_payouts(
        make_df(spark, [make_sale(1, "01-02", "Sur", "100.004")], "platform_orders"),
        make_df(spark, make_weekday_calendar("01-03", "01-05"), "treasury_calendar"),
        replace(MARCH_CLOSE, calendar_fanout=fanout),
    )
    assert collect_rows(payouts_df, "pay_date", "expected_amount") == [
        (day("01-03"), amount(expected))
    ]


def test_republishing_reflects_late_rows_and_new_period(spark, tmp_path):
    def publish_and_get_refs(settings, *movements) -> list[str]:
        publish_journal(
            spark, write_inputs(tmp_path, bank_movements=movements), settings, "books"
        )
        return sorted(
            row[0] for row in spark.sql("SELECT DISTINCT bank_ref FROM books").collect()
        )

    first_deposit = make_movement(1, "01-10", 5)
    late_deposit = make_movement(2, "02-12", 7)
    current_deposit = make_movement(3, str(date.today()), 9)
    assert publish_and_get_refs(MARCH_CLOSE, first_deposit) == ["1"]
    assert publish_and_get_refs(
        Settings(as_of=day("04-02")), first_deposit, late_deposit
    ) == ["2"]
    assert publish_and_get_refs(None, first_deposit, late_deposit, current_deposit) == [
        "3"
    ]


def test_journal_write_overwrites_previous_output(spark, tmp_path, caplog):
    for row in (make_movement(1, "01-10", 5), make_movement(2, "01-11", 7, "KOMELU")):
        input_dir = write_inputs(tmp_path / "tables", bank_movements=[row])
        settlement_journal_all_platforms(spark, input_dir, output=tmp_path)
    partition_dirs = [
        path.relative_to(tmp_path).as_posix() for path in tmp_path.glob("journal/*/*")
    ]
    assert partition_dirs == ["journal/platform=KOMELU/pay_date=2024-01-11"]
    assert "KOMELU has 0 active accounts" in caplog.text


def test_cutoff_crosses_year_boundary():
    assert Settings(as_of=day("01-31")).cutoff == day("2023-11-01")
    assert MARCH_CLOSE.first_sale_date == day("2023-12-02")


@pytest.mark.parametrize(
    "wrong",
    [{"platforms": ()}, {"platforms": "ZARPIX"}, {"fee": -1}, {"max_diff": "0.001"}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
