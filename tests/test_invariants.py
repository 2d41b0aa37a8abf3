"""Tests for accounting invariants and for changes that must not affect the results."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest

from settlebook.operators.ordered import MAX_GROUP_ROWS
from settlebook.plans.journal import settlement_journal, settlement_journal_fanout
from settlebook.plans.settlement import (
    expected_payouts,
    settlement_vouchers_loose_names,
)
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_agrees_with_sql,
    collect_rows,
    make_weekday_calendar,
    write_inputs,
)


@pytest.fixture
def books() -> dict[str, list[tuple]]:
    return make_edge_case_tables(seed=2)


@pytest.mark.parametrize("job", [settlement_journal, settlement_journal_fanout])
def test_each_day_balances_and_each_deposit_is_posted_once(spark, books, tmp_path, job):
    lines = job(spark, write_inputs(tmp_path, **books)).collect()
    daily_balance = Counter()
    daily_variance = Counter()
    for line in lines:
        daily_balance[line.pay_date] += line.debit - line.credit
        daily_variance[line.pay_date] += line.variance_signed
    assert set(daily_balance.values()) == {0}
    assert all(line.total_variance == daily_variance[line.pay_date] for line in lines)
    posting_counts = Counter(
        (line.bank_ref, line.line_type) for line in lines if line.bank_ref
    )
    assert set(posting_counts.values()) == {1}


@pytest.mark.parametrize(
    "conf",
    [
        {MAX_GROUP_ROWS: "2", "spark.sql.shuffle.partitions": "13"},
        {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"},
    ],
    ids=["hot groups", "no adaptive execution or ANSI mode"],
)
def test_journal_is_independent_of_row_order_and_spark_conf(
    spark, books, tmp_path, conf
):
    shuffled = {
        name: random.Random(1).sample(rows, len(rows)) for name, rows in books.items()
    }
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    journal_df = settlement_journal(
        session, write_inputs(tmp_path / "shuffled", **shuffled)
    )
    assert_agrees_with_sql(
        journal_df, "settlement_journal", write_inputs(tmp_path, **books)
    )


def test_extended_or_duplicated_calendar_preserves_existing_payouts(
    spark, books, tmp_path
):
    before = collect_rows(
        expected_payouts(spark, write_inputs(tmp_path / "before", **books))
    )
    books["treasury_calendar"] = books["treasury_calendar"] * 2 + make_weekday_calendar(
        "04-01", "12-31"
    )
    after = collect_rows(
        expected_payouts(spark, write_inputs(tmp_path / "after", **books))
    )
    assert before and set(before) <= set(after)


def test_loose_names_ignore_case_accents_and_trailing_spaces(spark, books, tmp_path):
    def make_spelling_variant(value):
        if not isinstance(value, str):
            return value
        return unicodedata.normalize("NFD", value.swapcase().replace("i", "í")) + "  "

    original_dir = write_inputs(tmp_path / "original", **books)
    books["platform_orders"] = [
        tuple(map(make_spelling_variant, row)) for row in books["platform_orders"]
    ]
    vouchers_df = settlement_vouchers_loose_names(
        spark, write_inputs(tmp_path / "respelt", **books)
    )
    assert_agrees_with_sql(vouchers_df, "settlement_vouchers_loose_names", original_dir)
