"""Audit jobs: drill-through, sampling and anomaly detection for orders and bank movements."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.money import cents, from_cents, money
from settlebook.operators import payouts
from settlebook.operators.ordered import running_totals
from settlebook.operators.orders import current_versions
from settlebook.operators.payouts import BATCH_KEYS
from settlebook.operators.period import get_platform_deposits, filter_since_cutoff
from settlebook.reconciliation import Books, Reconciliation
from settlebook.sources.storage import materialize
from settlebook.sources.tables import read_table, read_tables

ORDER_STATE = """
    case
        when raw_branch is null then 'untraceable'
        when expected_amount is null then 'no_amount'
        when expected_amount <= 0 then 'pending'
        when deposits > 0 then 'paid'
        else 'unpaid'
    end as state"""


def order_settlement_trace(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return each order in the open period with its batch, matched deposits and settlement state."""
    books = Books.read(spark, data_dir)
    reconciliation = Reconciliation.of(books, settings)
    deposits_by_trace = reconciliation.matches.groupBy("trace").agg(
        expr("count(*) as deposits"), expr("min(bank_id) as first_bank_id")
    )
    batch_columns = [
        "platform",
        "raw_branch",
        "batch_date",
        "pay_date",
        "expected_amount",
    ]
    batches = (
        filter_since_cutoff(reconciliation.expectations, "pay_date", settings)
        .select(*batch_columns, "trace")
        .distinct()
        .join(deposits_by_trace, "trace", "left")
        .groupBy(*batch_columns)
        .agg(
            expr("coalesce(sum(deposits), 0) as deposits"),
            expr("min(first_bank_id) as first_bank_id"),
        )
    )
    # Materialize so Spark can broadcast the batches if small, or split skewed partitions otherwise.
    batches = materialize(batches.selectExpr("*", ORDER_STATE), "batch-states")
    orders = payouts.batched_sales(books.orders, settings)
    join_condition = "o.platform = b.platform and o.batch_date = b.batch_date and branch <=> raw_branch"
    return (
        orders.alias("o")
        .join(batches.alias("b"), expr(join_condition))
        .select(
            "order_id",
            "raw_branch",
            "payout",
            "b.batch_date",
            "pay_date",
            "deposits",
            "first_bank_id",
            "state",
        )
    )


def duplicate_deposits(
    spark: SparkSession, data_dir: str, reversal_days: int = 7
) -> DataFrame:
    """Find transfers the bank posted more than once, with the excess amount not yet reversed."""
    reversal_window = (
        Window.partitionBy("transfer_ref", "total")
        .orderBy(unix_date("posted_on"))
        .rangeBetween(0, reversal_days)
    )
    return (
        read_table(spark, data_dir, "bank_movements")
        .filter("transfer_ref is not null and posted_on is not null and total <> 0")
        .withColumns(
            {"posting": expr("if(total > 0, bank_id, null)"), "total": F.abs("total")}
        )
        .groupBy("transfer_ref", "posted_on", "total")
        .agg(
            expr("count(posting) as postings"),
            expr("min(posting) as first_bank_id"),
            expr("max(posting) as last_bank_id"),
            expr("count_if(posting is null) as reversals"),
        )
        .filter("postings > 1 or reversals > 0")
        .withColumn("reversals", F.sum("reversals").over(reversal_window))
        .filter("postings > 1")
        .selectExpr(
            "*",
            "cast(total * greatest(postings - 1 - reversals, 0) as decimal(18,4)) as excess",
        )
    )


def repeated_orders_impact(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the batches with duplicate or corrected orders and the resulting overstatement."""
    orders, calendar = read_tables(
        spark, data_dir, "platform_orders", "treasury_calendar"
    )
    all_versions = orders.selectExpr("*", "1 as superseded", "null as corrected")
    latest_versions = current_versions(orders).selectExpr(
        "*", "-1 as superseded", "payout as corrected"
    )
    unioned = all_versions.unionByName(
        latest_versions.drop("payout"), allowMissingColumns=True
    )
    totals = payouts.aggregate_batch_totals(
        payouts.batched_sales(unioned, settings),
        settings,
        superseded_rows=col("superseded"),
        corrected=expr("coalesce(corrected, 0)"),
    )
    return payouts.schedule_batches(
        totals.filter("superseded_rows > 0"), calendar, settings
    ).select(
        "branch",
        "batch_date",
        "pay_date",
        "expected_amount",
        "superseded_rows",
        money("corrected").alias("corrected_amount"),
        money("coalesce(expected_amount, 0) - round(corrected, 2)").alias(
            "overstatement"
        ),
    )


def late_order_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return restatements caused by orders loaded after the pay date, per batch and load date."""
    orders, calendar = read_tables(
        spark, data_dir, "platform_orders", "treasury_calendar"
    )
    cumulative_window = Window.partitionBy(*BATCH_KEYS).orderBy("load_date")
    return (
        payouts.add_batch_and_pay_dates(orders, calendar, settings)
        .groupBy(
            *BATCH_KEYS,
            "pay_date",
            expr("greatest(date(loaded_at), pay_date) as load_date"),
        )
        .agg(expr("count(*) as late_rows"), expr("coalesce(sum(payout), 0) as added"))
        .withColumn("total", F.sum("added").over(cumulative_window))
        .filter("load_date > pay_date")
        .select(
            "branch",
            "batch_date",
            "load_date",
            "pay_date",
            "late_rows",
            money("total - added").alias("amount_before"),
            money("total").alias("amount_after"),
        )
    )


def payout_outliers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    min_peers: int = 8,
    mad_threshold: int = 5,
) -> DataFrame:
    """Find outliers in each branch's expected payouts using the median absolute deviation (MAD).

    Friday batches include the weekend, so they are compared only with each other. A branch has at
    most one batch per day, so each peer group is small enough to collect into an array.
    """
    orders, calendar = read_tables(
        spark, data_dir, "platform_orders", "treasury_calendar"
    )

    def build_lower_median_sql(value_sql: str) -> str:
        return f"sort_array(transform(peers, p -> {value_sql}))[int((size(peers) - 1) div 2)]"

    return (
        payouts.expected_payouts(
            orders.filter("branch is not null"), calendar, settings
        )
        .filter("expected_amount is not null")
        .groupBy("platform", "branch", expr("dayname(batch_date) = 'Fri'"))
        .agg(expr("collect_list(struct(batch_date, expected_amount)) as peers"))
        .filter(f"size(peers) >= {min_peers}")
        .withColumn("typical_amount", expr(build_lower_median_sql("p.expected_amount")))
        .withColumn(
            "spread",
            money(build_lower_median_sql("abs(p.expected_amount - typical_amount)")),
        )
        .selectExpr("branch", "inline(peers)", "typical_amount", "spread")
        .filter(
            f"abs(expected_amount - typical_amount) > {mad_threshold} * nullif(spread, 0)"
        )
        .selectExpr(
            "*", "double(expected_amount - typical_amount) / double(spread) as score"
        )
    )


def deposit_audit_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    first_point: Decimal = Decimal("12500.00"),
    interval: Decimal = Decimal("50000.00"),
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of deposits, weighted by absolute amount.

    Amounts are accumulated in date and id order. A deposit is selected if its cumulative range
    contains `first_point` or a point a multiple of `interval` after it.
    """
    if not 0 < first_point <= interval:
        raise ValueError("the first sampling point must lie within the first interval")
    step_cents = int(interval * 100)
    offset = step_cents - int(first_point * 100)
    deposits = get_platform_deposits(
        read_table(spark, data_dir, "bank_movements"), settings
    )
    weighted_deposits = deposits.withColumn("size", cents("abs(bank_amount)"))
    return (
        running_totals(
            weighted_deposits, [], ["pay_date", "bank_id"], {"total": col("size")}
        )
        .select(
            "bank_id",
            "pay_date",
            "bank_amount",
            from_cents("total").alias("cumulative_amount"),
            expr(
                f"(total + {offset}) div {step_cents} - (total - size + {offset}) div {step_cents} as hits"
            ),
        )
        .filter("hits > 0")
    )
