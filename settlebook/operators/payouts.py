"""Aggregate orders into expected payouts per branch and business day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lead

from settlebook.config import Settings
from settlebook.functions.dates import batch_date, due_date
from settlebook.functions.money import money
from settlebook.functions.text import loose_form
from settlebook.operators.period import get_platform_sales
from settlebook.sources.sinks import filter_partitions, get_partition_values

BATCH_KEYS = ["platform", "branch", "batch_date"]
IS_ACTIVE = "status = '1'"
MAX_DAYS_UNTIL_DUE = 3

_MAPPING_STATUS_SQL = "if(branch_id is null, 'unmapped', 'mapped')"


def with_batch_date(sales: DataFrame) -> DataFrame:
    """Add `batch_date`, the date of the platform's settlement batch for each `sale_date`."""
    return sales.withColumn("batch_date", batch_date("sale_date"))


def with_due_date(batches: DataFrame) -> DataFrame:
    """Add `due_date`, the earliest possible payment date for each `batch_date`."""
    return batches.withColumn("due_date", due_date("batch_date"))


def business_days(calendar: DataFrame) -> DataFrame:
    """Return one row per business day (`cal_date`), with its calendar row count in `entries`."""
    by_date = calendar.filter("is_business = 1").groupBy("cal_date")
    return by_date.agg(
        expr("max(is_business) as is_business"), expr("count(*) as entries")
    )


def pay_date_lookup(calendar: DataFrame, settings: Settings) -> DataFrame:
    """Map each `due_date` to its next business day and the count of remaining business-day rows.

    The lookup has one row per day up to the end of the calendar, regardless of order volume.
    """
    start_date_sql = f"date '{settings.first_sale_date}'"
    descending_window = Window.partitionBy("is_business").orderBy(desc("cal_date"))
    return (
        business_days(calendar.filter(f"cal_date >= {start_date_sql}"))
        .withColumns(
            {
                "previous": lead("cal_date").over(descending_window),
                "days_left": F.sum("entries").over(descending_window),
            }
        )
        .selectExpr(
            f"explode(sequence(0, datediff(cal_date, coalesce(previous + 1, {start_date_sql})))) as wait",
            "cal_date",
            "days_left",
        )
        .selectExpr("cal_date - wait as due_date", "cal_date as pay_date", "days_left")
    )


def next_business_day(
    df: DataFrame, calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Add `pay_date` and `days_left` for each `due_date`; drop rows due after the calendar ends."""
    return df.join(broadcast(pay_date_lookup(calendar, settings)), "due_date")


def batched_sales(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the in-scope orders with their `batch_date`."""
    return with_batch_date(get_platform_sales(orders, settings))


def add_batch_and_pay_dates(
    orders: DataFrame, calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Return the in-scope orders with their `batch_date` and `pay_date`."""
    return next_business_day(
        with_due_date(batched_sales(orders, settings)), calendar, settings
    )


def filter_orders_by_pay_date(
    orders: DataFrame,
    calendar: DataFrame,
    pay_dates: Collection[date | str],
    settings: Settings,
) -> DataFrame:
    """Filter to orders paid on one of `pay_dates`, using a predicate pushed down to the scan."""
    lookup = filter_partitions(
        pay_date_lookup(calendar, settings), "pay_date", pay_dates
    )
    due_dates = get_partition_values(lookup, "due_date")
    if not due_dates:
        return orders.limit(0)
    in_range = f"sold_at >= date '{due_dates[0]}' - {MAX_DAYS_UNTIL_DUE} and sold_at < date '{due_dates[-1]}'"
    dated_orders = orders.filter(in_range).withColumn(
        "due_date", due_date("date(sold_at)")
    )
    return filter_partitions(dated_orders, "due_date", due_dates).drop("due_date")


def aggregate_batch_totals(
    sales: DataFrame, settings: Settings, **measures: Column
) -> DataFrame:
    """Sum the unrounded `payout` and any additional named `measures` per batch."""
    sums = [expr(f"sum({name}) as {name}") for name in ("payout", *measures)]
    totals = (
        (sales.withColumns(measures) if measures else sales)
        .groupBy(*BATCH_KEYS)
        .agg(*sums)
    )
    if settings.loose_names:
        totals = (
            totals.withColumn("branch", loose_form("branch"))
            .groupBy(*BATCH_KEYS)
            .agg(*sums)
        )
    return totals


def schedule_batches(
    totals: DataFrame, calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Add `pay_date` and `expected_amount` (rounded to cents) to `aggregate_batch_totals` output.

    Each sale is counted once. With `calendar_fanout`, it is counted once per remaining
    business-day row in the calendar, reproducing the legacy view's inflated amounts.
    """
    amount_sql = (
        "payout * cast(days_left as decimal(9))"
        if settings.calendar_fanout
        else "payout"
    )
    scheduled = next_business_day(with_due_date(totals), calendar, settings)
    return scheduled.withColumn("expected_amount", money(amount_sql))


def expected_payouts(
    orders: DataFrame, calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Return the expected amount and pay date per platform, raw branch name and batch."""
    totals = aggregate_batch_totals(batched_sales(orders, settings), settings)
    return schedule_batches(totals, calendar, settings)


def filter_active_branches(branches: DataFrame) -> DataFrame:
    """Filter the branch master to active records."""
    return branches.filter(IS_ACTIVE)


def resolve_branch(batches: DataFrame, branches: DataFrame) -> DataFrame:
    """Join batches to the active branches by name and by platform alias.

    Name, id and segment each come from the name match, falling back to the alias match. The
    original name is kept as `raw_branch`. Multiple matches fan out into multiple rows.
    """
    active_branches = filter_active_branches(branches)
    branch_struct_sql = "struct(branch, branch_id, segment)"
    by_name = active_branches.selectExpr(
        "branch as raw_branch", f"{branch_struct_sql} as named"
    )
    by_alias = active_branches.selectExpr(
        "platform_alias as raw_branch", f"{branch_struct_sql} as aliased"
    )
    return (
        batches.withColumnRenamed("branch", "raw_branch")
        .join(by_name, "raw_branch", "left")
        .join(by_alias, "raw_branch", "left")
        .selectExpr(
            "platform",
            "raw_branch",
            "batch_date",
            "pay_date",
            "coalesce(named.branch, aliased.branch, raw_branch) as branch",
            "coalesce(named.branch_id, aliased.branch_id) as branch_id",
            "coalesce(named.segment, aliased.segment) as segment",
            "expected_amount",
        )
        .withColumn("mapping", expr(_MAPPING_STATUS_SQL))
    )


def add_trace_key(resolved: DataFrame) -> DataFrame:
    """Add the audit key `platform|pay date|branch|batch date`, which is null if `branch` is null."""
    key_parts_sql = (
        "platform, '|', string(pay_date), '|', branch, '|', string(batch_date)"
    )
    return resolved.withColumn("trace", expr(f"concat({key_parts_sql})"))


def drop_branch_labels(expectations: DataFrame) -> DataFrame:
    """Null out `branch` and `mapping` to shrink rows for matching; both derive from trace and id."""
    return expectations.withColumns(
        dict.fromkeys(("branch", "mapping"), expr("string(null)"))
    )


def restore_branch_labels(df: DataFrame) -> DataFrame:
    """Restore the `branch` and `mapping` values cleared by `drop_branch_labels`."""
    prefix_length = "length(concat(platform, '|', string(pay_date), '|'))"
    suffix_length = "length(substring_index(trace, '|', -1)) + 1"
    branch = expr(
        f"substring(trace, {prefix_length} + 1, length(trace) - {prefix_length} - ({suffix_length}))"
    )
    return df.withColumns(
        {"branch": branch, "mapping": expr(f"coalesce(mapping, {_MAPPING_STATUS_SQL})")}
    )


def build_branch_expectations(
    batches: DataFrame, branches: DataFrame, settings: Settings
) -> DataFrame:
    """Resolve the branches of `expected_payouts` output and add the trace key."""
    if settings.loose_names:
        branches = branches.withColumns(
            {c: loose_form(c) for c in ("branch", "platform_alias")}
        )
    return add_trace_key(resolve_branch(batches, branches))


def split_by_sign(expectations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split expected payouts into positive and non-positive amounts, dropping null amounts."""
    return expectations.filter("expected_amount > 0"), expectations.filter(
        "expected_amount <= 0"
    )
