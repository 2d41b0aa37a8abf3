"""Jobs that publish the double-entry journal and build ledger reports from it."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from settlebook.config import MARCH_CLOSE, MARCH_CLOSE_ALL_PLATFORMS, Settings
from settlebook.functions.money import money_sum
from settlebook.operators.journal import CREDIT, DEBIT, account_problems
from settlebook.operators.period import DAY_KEY
from settlebook.reconciliation import Reconciliation
from settlebook.sources.sinks import publish_table, publish_view, write_table
from settlebook.sources.storage import resolve_output_folder
from settlebook.sources.tables import read_table

log = logging.getLogger(__name__)

TRIAL_BALANCE = """
    WITH months AS (
        SELECT account_code, trunc(pay_date, 'month') AS month_start,
               count(*) AS line_count, sum(debit) AS debit, sum(credit) AS credit
        FROM IDENTIFIER(:journal)
        GROUP BY ALL
    ),
    balances AS (
        SELECT *, sum(debit - credit) OVER (PARTITION BY account_code ORDER BY month_start) AS total
        FROM months
    )
    SELECT account_code, month_start, line_count,
           CAST(total - debit + credit AS DECIMAL(18, 2)) AS opening_balance,
           CAST(debit AS DECIMAL(18, 2)) AS debit,
           CAST(credit AS DECIMAL(18, 2)) AS credit,
           CAST(total AS DECIMAL(18, 2)) AS closing_balance
    FROM balances
"""


def publish_journal(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    view: str = "settlement_journal",
    table: str = "",
) -> DataFrame:
    """Reconcile using `settings` (as of today by default) and publish the journal as a view.

    The view is a snapshot of the input tables. Republish to pick up late-arriving rows or to
    advance the period. The view is session-scoped; pass a catalog `table` to also persist the
    journal for other sessions, overwriting the previous one.
    """
    accounts = read_table(spark, data_dir, "ledger_accounts")
    journal = Reconciliation.read(spark, data_dir, settings or Settings()).journal(
        accounts
    )
    return publish_view(publish_table(journal, table) if table else journal, view)


def settlement_journal(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Reconcile and return a debit and a credit line per voucher, with daily totals.

    Both sides post the bank amount; the variance is reported, never posted. The result is also
    published as the view `settlement_journal`.
    """
    return publish_journal(spark, data_dir, settings)


def settlement_journal_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Publish the journal with expected payouts inflated by the legacy fan-out, for comparison."""
    legacy_settings = replace(settings, calendar_fanout=True)
    return publish_journal(
        spark, data_dir, legacy_settings, view="settlement_journal_fanout"
    )


def settlement_journal_all_platforms(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE_ALL_PLATFORMS,
    output: str | None = None,
) -> DataFrame:
    """Reconcile all platforms in one pass into a journal partitioned by platform and pay date.

    Writes `journal`, and `account_problems` for platforms with zero or multiple active accounts.
    """
    output = resolve_output_folder(spark, output, "journal")
    accounts = read_table(spark, data_dir, "ledger_accounts")
    problems = write_table(
        account_problems(accounts, settings), f"{output}/account_problems"
    )
    for platform, line_type, count in problems.collect():
        log.warning(
            "%s has %d active accounts for its %s lines", platform, count, line_type
        )
    journal = Reconciliation.read(spark, data_dir, settings).journal(accounts)
    return write_table(journal, f"{output}/journal", partition_by=DAY_KEY)


def ledger_trial_balance(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE_ALL_PLATFORMS
) -> DataFrame:
    """Publish the journal view and query it for monthly movements and balances per account."""
    view = "settlement_journal_all_platforms"
    publish_journal(spark, data_dir, settings, view)
    return spark.sql(TRIAL_BALANCE, args={"journal": view})


def journal_balance_check(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE_ALL_PLATFORMS
) -> DataFrame:
    """Check that debits, credits and bank totals agree per platform and day before posting."""
    accounts = read_table(spark, data_dir, "ledger_accounts")
    reconciliation = Reconciliation.read(spark, data_dir, settings)
    lines = reconciliation.journal(accounts).select(
        *DAY_KEY, "line_type", "debit", "credit"
    )
    return (
        lines.unionByName(reconciliation.deposits, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            money_sum("bank_amount").alias("bank_total"),
            money_sum("debit").alias("debit"),
            money_sum("credit").alias("credit"),
            expr(f"count_if(line_type = '{DEBIT}') as debit_lines"),
            expr(f"count_if(line_type = '{CREDIT}') as credit_lines"),
        )
        .selectExpr(
            "*",
            "debit = credit as balanced",
            "debit = bank_total and credit = bank_total as agrees_with_bank",
        )
    )
