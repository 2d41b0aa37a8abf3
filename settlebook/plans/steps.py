"""Intermediate results of each pipeline step, for tracing how a figure was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.money import coerce_amount
from settlebook.functions.text import normalize_text
from settlebook.operators import journal, matching, payments, payouts, period, vouchers
from settlebook.operators.ordered import first_rows, occurrence_rank
from settlebook.operators.payments import POSITION_COLUMNS
from settlebook.operators.period import DAY_KEY
from settlebook.reconciliation import Books, Reconciliation
from settlebook.sources.tables import read_table, read_tables


def first_payments(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` raw payments, ordered by source file and row."""
    return first_rows(
        read_table(spark, data_dir, "payments"), POSITION_COLUMNS, num_rows
    )


def cleaned_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized description of each payment."""
    cleaned = normalize_text(col("description")).alias("cleaned")
    return read_table(spark, data_dir, "payments").select(
        *POSITION_COLUMNS, "description", cleaned
    )


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed amount of each payment."""
    parsed = coerce_amount(col("amount")).alias("parsed")
    return read_table(spark, data_dir, "payments").select(
        *POSITION_COLUMNS, "amount", parsed
    )


def categorised_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payments enriched with their catalog categories."""
    raw, catalog = read_tables(spark, data_dir, "payments", "payment_catalog")
    return payments.enrich_with_catalog(raw, catalog)


def untaxed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments report columns before tax is added."""
    return payments.select_report_columns(
        payments.clean_payments(categorised_payments(spark, data_dir))
    )


def taxed_payments(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Compute tax with one row per payment, regardless of duplicate IDs in the catalog."""
    cleaned = payments.clean_payments(read_table(spark, data_dir, "payments"))
    return payments.with_tax(
        cleaned.select(*POSITION_COLUMNS, "amount"), settings.tax_rate
    )


def period_movements(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return all bank movements in the open period, regardless of classification."""
    return period.filter_since_cutoff(
        read_table(spark, data_dir, "bank_movements"), "posted_on", settings
    )


def period_sales(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the platform orders that may be paid in the open period."""
    sales = period.get_platform_sales(
        read_table(spark, data_dir, "platform_orders"), settings
    )
    return sales.select("order_id", "branch", "payout", "sale_date")


def sales_by_batch(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return each order with its payout batch date."""
    return payouts.with_batch_date(period_sales(spark, data_dir, settings))


def sales_by_due_date(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return each order with the due date of its batch."""
    return payouts.with_due_date(sales_by_batch(spark, data_dir, settings))


def sales_by_pay_date(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return each order with the business day on which it should be paid."""
    sales = sales_by_due_date(spark, data_dir, settings)
    calendar = read_table(spark, data_dir, "treasury_calendar")
    return payouts.next_business_day(sales, calendar, settings).select(
        *sales.columns, "pay_date"
    )


def resolved_batches(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return each batch with the branch master records that match its raw branch name."""
    books = Books.read(spark, data_dir)
    batches = payouts.expected_payouts(books.orders, books.calendar, settings)
    return payouts.resolve_branch(batches, books.branches)


def batch_traces(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the audit trace keys of each batch."""
    batches = payouts.add_trace_key(resolved_batches(spark, data_dir, settings))
    return batches.select("raw_branch", "batch_date", "trace")


def expectation_routes(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Label each expected payout with its route, 'matching' or 'pending'."""
    positive, nonpositive = payouts.split_by_sign(
        resolved_batches(spark, data_dir, settings)
    )
    return positive.selectExpr("*", "'matching' as route").union(
        nonpositive.selectExpr("*", "'pending'")
    )


def deposit_occurrences(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Rank deposits within each day and amount, in the order the exact stage matches them."""
    deposits = period.get_platform_deposits(
        read_table(spark, data_dir, "bank_movements"), settings
    )
    return occurrence_rank(deposits, [*DAY_KEY, "bank_amount"], ["bank_id"])


def exactly_matched_traces(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the trace keys matched by the exact stage."""
    exact_matches = Reconciliation.read(spark, data_dir, settings).exact
    return matching.matched_keys(exact_matches, ["pay_date", "trace"])


def inexact_deposits(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the deposits still unmatched after the exact stage."""
    reconciliation = Reconciliation.read(spark, data_dir, settings)
    return matching.open_items(
        reconciliation.deposits, reconciliation.exact, ["bank_id"]
    )


def cleared_traces(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the trace keys matched by either the exact or the fee stage."""
    reconciliation = Reconciliation.read(spark, data_dir, settings)
    return matching.consumed_keys(
        reconciliation.exact, reconciliation.fee, ["pay_date", "trace"]
    )


def matched_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the matched pairs from all three stages."""
    return Reconciliation.read(spark, data_dir, settings).matches


def pending_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the non-positive expected payouts before they are consolidated by trace key."""
    return Reconciliation.read(spark, data_dir, settings).pending


def surplus_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the deposits still unmatched after all stages."""
    return Reconciliation.read(spark, data_dir, settings).surplus


def settlement_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Union the matches, pending items and surplus deposits before voucher consolidation."""
    reconciliation = Reconciliation.read(spark, data_dir, settings)
    return vouchers.union_outcomes(
        reconciliation.matches, reconciliation.pending, reconciliation.surplus
    )


def unclassified_vouchers(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Consolidate the settlement outcomes into vouchers."""
    return vouchers.consolidate_vouchers(settlement_outcomes(spark, data_dir, settings))


def match_variances(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return each matched pair with its variance and resulting status."""
    return vouchers.classify_variance(
        matched_pairs(spark, data_dir, settings), settings
    )


def vouchers_with_totals(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return each voucher with its daily control totals."""
    return journal.attach_totals(
        Reconciliation.read(spark, data_dir, settings).vouchers
    )


def line_variances(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the variance allocated to each of a voucher's two journal lines."""
    lines = journal.split_sides(Reconciliation.read(spark, data_dir, settings).vouchers)
    return journal.allocate_variance(lines).select(
        "pay_date",
        "bank_ref",
        "trace",
        "line_type",
        "variance_signed",
        "variance_applied",
    )


def line_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return each journal line with the ledger accounts it is posted to."""
    accounts = read_table(spark, data_dir, "ledger_accounts")
    lines = journal.split_sides(Reconciliation.read(spark, data_dir, settings).vouchers)
    return journal.attach_accounts(lines, accounts, settings).select(
        "pay_date", "bank_ref", "trace", "line_type", "account_code", "debit", "credit"
    )
