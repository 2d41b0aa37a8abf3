"""Data quality checks to run on the input tables before a reconciliation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, when

from settlebook.functions.text import normalize_key
from settlebook.operators.payouts import business_days
from settlebook.session import run_concurrently
from settlebook.sources.sinks import write_table
from settlebook.sources.storage import materialize, resolve_output_folder
from settlebook.sources.tables import read_tables

REQUIRED_COLUMNS = {
    "platform_orders": ("sold_at", "branch", "payout", "platform"),
    "bank_movements": ("posted_on", "total", "platform"),
    "branches": ("branch_id", "branch"),
    "treasury_calendar": ("is_business",),
    "ledger_accounts": ("account_key",),
}


def _flag_duplicates(df: DataFrame, rule: str, key: Column) -> DataFrame:
    """Flag every row that shares a non-null key with another."""
    duplicate_keys = (
        df.groupBy(key.alias("_key")).count().filter("count > 1").select("_key")
    )
    joined = df.join(materialize(duplicate_keys, "repeats"), key == col("_key"), "left")
    return joined.withColumn(rule, expr("_key is not null")).drop("_key")


def _flag_dates_not_in_calendar(
    rows: DataFrame, rule: str, date_expr: str, calendar: DataFrame
) -> DataFrame:
    """Flag every row whose non-null date is not in `calendar`."""
    calendar_dates = broadcast(calendar.select("cal_date").distinct())
    joined = rows.join(calendar_dates, expr(f"{date_expr} = cal_date"), "left")
    is_invalid = expr(f"{date_expr} is not null and cal_date is null")
    return joined.withColumn(rule, is_invalid).drop("cal_date")


def flag_rule_violations(name: str, rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a boolean column for each rule of table `name`, true where the row violates it."""
    rows = rows.selectExpr(
        "*", *(f"{c} is null as null_{c}" for c in REQUIRED_COLUMNS[name])
    )
    match name:
        case "platform_orders":
            rows = _flag_duplicates(rows, "repeated_order", col("order_id"))
            return _flag_dates_not_in_calendar(
                rows, "outside_calendar", "date(sold_at)", calendar
            )
        case "bank_movements":
            rows = rows.selectExpr("*", "total <=> 0 as zero_total")
            return _flag_dates_not_in_calendar(
                rows, "closed_day", "posted_on", business_days(calendar)
            )
        case "treasury_calendar":
            return _flag_duplicates(rows, "repeated_date", col("cal_date"))
        case "ledger_accounts":
            active_key = when(col("active") == 1, normalize_key(col("account_key")))
            return _flag_duplicates(rows, "repeated_active_key", active_key)
    return rows


def _validate_table(
    name: str, rows: DataFrame, calendar: DataFrame, quarantine: str
) -> DataFrame:
    flagged = flag_rule_violations(name, rows, calendar)
    rules = flagged.columns[len(rows.columns) :]
    violations_sql = ", ".join(f"if({rule}, '{rule}', null)" for rule in rules)
    invalid_rows = flagged.filter(" or ".join(rules)).selectExpr(
        *rows.columns, f"array_compact(array({violations_sql})) as rules"
    )
    counts_sql = ", ".join(
        f"struct('{rule}' as rule, count_if(array_contains(rules, '{rule}')) as bad_rows)"
        for rule in rules
    )
    return (
        write_table(invalid_rows, f"{quarantine}/{name}")
        .selectExpr(f"inline(array({counts_sql}))")
        .selectExpr(
            f"'{name}' as table_name",
            "rule",
            f"{rows.count()}L as table_rows",
            "bad_rows",
        )
    )


def ledger_inputs_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the rows that violate each rule in the five input tables.

    Invalid rows are copied to `quarantine/<table>` with a `rules` column listing their violations.
    """
    quarantine = f"{resolve_output_folder(spark, output, 'validation')}/quarantine"
    tables = dict(
        zip(REQUIRED_COLUMNS, read_tables(spark, data_dir, *REQUIRED_COLUMNS))
    )
    checks = (
        partial(_validate_table, name, rows, tables["treasury_calendar"], quarantine)
        for name, rows in tables.items()
    )
    return reduce(DataFrame.union, run_concurrently(spark, *checks))
