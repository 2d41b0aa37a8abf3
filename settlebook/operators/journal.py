"""Post vouchers as double-entry journal lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from settlebook.config import Settings
from settlebook.functions.money import money
from settlebook.functions.text import normalize_key
from settlebook.operators.vouchers import aggregate_daily_totals
from settlebook.sources.tables import column_names

DEBIT, CREDIT = "bank_debit", "platform_credit"
IS_DEBIT = f"line_type = '{DEBIT}'"
JOURNAL_SCHEMA = (
    "bank_ref string, platform string, pay_date date, branch_id bigint, segment string, "
    "branch string, account_code string, account_name string, debit decimal(18,2), "
    "credit decimal(18,2), mapping string, line_type string, outcome string, status string, "
    "bank_amount decimal(18,2), expected_amount decimal(18,2), variance_signed decimal(18,2), "
    "variance_applied decimal(18,2), total_bank decimal(18,2), total_expected decimal(18,2), "
    "total_variance decimal(18,2), trace string"
)


def find_account(accounts: DataFrame, key: str, normalize: bool) -> DataFrame:
    """Look up active accounts by key, ignoring case and surrounding spaces if `normalize` is set."""
    account_key = col("account_key")
    lookup_key = lit(key)
    if normalize:
        account_key = normalize_key(account_key)
        lookup_key = normalize_key(lookup_key)
    matched = accounts.filter("active = 1").filter(account_key == lookup_key)
    return matched.select("account_code", "account_name")


def posting_accounts(accounts: DataFrame, settings: Settings) -> DataFrame:
    """Return the posting accounts for each `platform` and `line_type`."""
    debit_accounts = find_account(
        accounts, settings.bank_account_key, normalize=False
    ).withColumns(
        {"platform": explode(lit(list(settings.platforms))), "line_type": lit(DEBIT)}
    )
    credit_accounts = (
        find_account(
            accounts, settings.account_key(platform), normalize=True
        ).withColumns({"platform": lit(platform), "line_type": lit(CREDIT)})
        for platform in settings.platforms
    )
    return reduce(DataFrame.union, credit_accounts, debit_accounts)


def account_problems(accounts: DataFrame, settings: Settings) -> DataFrame:
    """Return each platform and line type with zero or multiple active accounts.

    Either case leaves the journal unbalanced.
    """
    required = (
        accounts.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(settings.platforms))).alias("platform"))
        .withColumn("line_type", explode(lit([DEBIT, CREDIT])))
    )
    return (
        required.unionByName(
            posting_accounts(accounts, settings), allowMissingColumns=True
        )
        .groupBy("platform", "line_type")
        .agg(expr("count(account_code) as active_accounts"))
        .filter("active_accounts <> 1")
    )


def attach_totals(vouchers: DataFrame) -> DataFrame:
    """Join the daily control totals onto each voucher.

    The totals have one row per platform and day, so they are broadcast. A window would shuffle
    all of a day's vouchers into a single task.
    """
    totals = aggregate_daily_totals(vouchers).drop("vouchers")
    return vouchers.join(broadcast(totals), ["pay_date", "platform"])


def split_sides(vouchers: DataFrame) -> DataFrame:
    """Explode each voucher into a debit and a credit line, both for the bank amount.

    Pending vouchers have no cash movement, so they only get a credit line.
    """
    lines = vouchers.withColumn(
        "line_type", expr(f"explode(array('{DEBIT}', '{CREDIT}'))")
    )
    return lines.filter(f"not ({IS_DEBIT} and status = 'pending')").withColumns(
        {
            "debit": money(f"if({IS_DEBIT}, bank_amount, 0)"),
            "credit": money(f"if({IS_DEBIT}, 0, bank_amount)"),
            "bank_amount": expr(f"if({IS_DEBIT}, bank_amount, null)"),
            "expected_amount": expr(f"if({IS_DEBIT}, null, expected_amount)"),
        }
    )


def allocate_variance(lines: DataFrame) -> DataFrame:
    """Allocate negative variance to the debit line and positive variance to the credit line."""
    signed_variance = f"if({IS_DEBIT}, least(variance, 0), greatest(variance, 0))"
    return lines.withColumns(
        {
            "variance_signed": money(signed_variance),
            "variance_applied": money(f"abs({signed_variance})"),
        }
    )


def attach_accounts(
    lines: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Join each line to its active posting accounts.

    Lines with no account are dropped, and lines with multiple accounts are duplicated.
    """
    return lines.join(posting_accounts(accounts, settings), ["platform", "line_type"])


def journal_lines(
    vouchers: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Build the journal with one line per voucher, line type and account."""
    lines = allocate_variance(split_sides(attach_totals(vouchers)))
    posted = attach_accounts(lines, accounts, settings)
    return posted.selectExpr(*column_names(JOURNAL_SCHEMA))
