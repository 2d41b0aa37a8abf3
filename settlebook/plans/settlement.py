"""Jobs for each reconciliation stage: deposits, expected payouts, matches and vouchers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.money import money
from settlebook.operators import matching, payouts, period
from settlebook.operators.matching import BRANCH_COLUMNS, PAIR_COLUMNS
from settlebook.operators.orders import current_versions
from settlebook.operators.vouchers import aggregate_daily_totals
from settlebook.reconciliation import Books, Reconciliation
from settlebook.sources.tables import read_table, read_tables


def platform_deposits(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the platform's bank movements in the open period, rounded to cents."""
    deposits = period.get_platform_deposits(
        read_table(spark, data_dir, "bank_movements"), settings
    )
    return deposits.select("bank_id", "pay_date", "bank_amount")


def _load_expected_payouts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    orders, calendar = read_tables(
        spark, data_dir, "platform_orders", "treasury_calendar"
    )
    return payouts.expected_payouts(orders, calendar, settings)


def expected_payouts(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the expected payout amount and pay date per branch and batch.

    A batch is one day's sales, and Friday's batch includes the weekend. Each batch is paid on the
    next business day.
    """
    batches = _load_expected_payouts(spark, data_dir, settings)
    return batches.select("branch", "batch_date", "pay_date", "expected_amount")


def expected_payouts_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return expected payouts with the legacy view's join fan-out, and the overstatement.

    The legacy view counts each sale once per remaining calendar day (`days_left`).
    """
    return _load_expected_payouts(
        spark, data_dir, replace(settings, calendar_fanout=True)
    ).select(
        "branch",
        "batch_date",
        "pay_date",
        "days_left",
        "expected_amount",
        money("expected_amount - round(payout, 2)").alias("overstatement"),
    )


def branch_expectations(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Resolve expected payouts to branches by name or platform alias, with an audit trail."""
    batches = _load_expected_payouts(spark, data_dir, settings)
    branches = read_table(spark, data_dir, "branches")
    return payouts.build_branch_expectations(batches, branches, settings).select(
        "raw_branch", "batch_date", "pay_date", *BRANCH_COLUMNS, "expected_amount"
    )


def match_exact(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Stage 1: match deposits to expected payouts one-to-one on pay date and amount."""
    return Reconciliation.read(spark, data_dir, settings).exact.select(*PAIR_COLUMNS)


def match_fee(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Stage 2: pair unmatched items that differ by about the fee and are mutual best matches."""
    return Reconciliation.read(spark, data_dir, settings).fee.select(*PAIR_COLUMNS)


def match_nearest(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Stage 3: pair the remaining deposits and payouts that are mutual nearest neighbours."""
    return Reconciliation.read(spark, data_dir, settings).nearest.select(*PAIR_COLUMNS)


def open_item_counts(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Count unmatched deposits and expected payouts per day after the fee stage."""
    open_items = Reconciliation.read(spark, data_dir, settings).after_fee
    return matching.open_item_counts(open_items.deposits, open_items.expected).drop(
        "platform"
    )


def settlement_vouchers(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return one voucher per match, surplus deposit and pending debt, with variance and status."""
    return Reconciliation.read(spark, data_dir, settings).vouchers


def settlement_vouchers_loose_names(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Build vouchers, ignoring case, accents and trailing spaces when matching branch names."""
    return settlement_vouchers(spark, data_dir, replace(settings, loose_names=True))


def settlement_vouchers_current_orders(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Build vouchers after deduplicating orders to their latest version."""
    books = Books.read(spark, data_dir)
    deduplicated = replace(books, orders=current_versions(books.orders))
    return Reconciliation.of(deduplicated, settings).vouchers


def settlement_daily_totals(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return control totals of the bank, expected and variance amounts per pay date."""
    return aggregate_daily_totals(settlement_vouchers(spark, data_dir, settings))


def unpaid_expectations(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return expected payouts with no matching deposit. These do not appear in the journal."""
    return Reconciliation.read(spark, data_dir, settings).unpaid.select(
        "pay_date", "batch_date", "raw_branch", *BRANCH_COLUMNS, "expected_amount"
    )
