"""Running totals, kept in Spark's state store and upserted into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.dates import month_start, week_start
from settlebook.functions.money import money, money_sum
from settlebook.operators import payouts
from settlebook.sources.sinks import PartitionedTable, read_output_table, write_table
from settlebook.sources.storage import resolve_output_folder
from settlebook.sources.tables import column_names, read_table
from settlebook.streaming.runner import replay_table, start_micro_batches

DEPOSIT_TOTALS_SCHEMA = (
    "platform string, posted_on date, movements bigint, inflow decimal(18,2), "
    "outflow decimal(18,2), net decimal(18,2), month date"
)
EXPECTED_PAYOUTS_SCHEMA = (
    "platform string, branch string, batch_date date, pay_date date, "
    "expected_amount decimal(18,2), order_rows bigint, week date"
)


def deposit_totals_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{output}/deposit_totals", DEPOSIT_TOTALS_SCHEMA, "month"
    )


def expected_payouts_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{output}/expected_payouts", EXPECTED_PAYOUTS_SCHEMA, "week"
    )


def _start_upserts(
    totals: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    """Upsert changed totals into `table` by `keys`. Each update is a full total, not a delta."""
    join_condition = expr(
        " and ".join(f"stored.{key} <=> changed.{key}" for key in keys)
    )

    def merge_updates(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = target_df.alias("stored").join(
            updates_df.alias("changed"), join_condition, "left_anti"
        )
        return unchanged_df.unionByName(updates_df)

    def process_batch(updates_df: DataFrame, _: int) -> None:
        staging_path = f"{table.path}_changed"
        write_table(updates_df, staging_path)
        table.upsert(
            read_output_table(table.spark, staging_path, table.schema), merge_updates
        )

    output_df = totals.select(*column_names(table.schema))
    return start_micro_batches(
        output_df, process_batch, f"{table.path}_checkpoint", interval, mode="update"
    )


def start_deposit_totals(
    movements: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `deposit_totals` from a stream of bank movements."""
    totals = (
        movements.filter("posted_on is not null and total <> 0")
        .withColumn("amount", money("total"))
        .groupBy("platform", "posted_on")
        .agg(
            expr("count(*) as movements"),
            money_sum("amount", where="amount > 0").alias("inflow"),
            money_sum("-amount", where="amount < 0").alias("outflow"),
            money_sum("amount").alias("net"),
        )
        .withColumn("month", month_start("posted_on"))
    )
    table = deposit_totals_table(movements.sparkSession, output)
    return _start_upserts(totals, table, ["platform", "posted_on"], interval)


def stream_deposit_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream statement lines and return daily inflow and outflow per bank classification."""
    output = resolve_output_folder(spark, output, "deposit-totals")
    movements = replay_table(spark, data_dir, "bank_movements", output)
    start_deposit_totals(movements, output).awaitTermination()
    return deposit_totals_table(spark, output).read().drop("month")


def start_expected_payouts(
    orders: DataFrame,
    calendar: DataFrame,
    settings: Settings,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `expected_payouts` from a stream of orders.

    The state holds unrounded sums, so amounts do not depend on arrival order or micro-batch size.
    """
    if settings.loose_names:
        raise ValueError("streamed expected payouts compare names exactly")
    sales = payouts.batched_sales(orders, settings)
    totals = payouts.aggregate_batch_totals(sales, settings, order_rows=lit(1))
    payout_batches = payouts.schedule_batches(totals, calendar, settings)
    table = expected_payouts_table(orders.sparkSession, output)
    batches_with_week = payout_batches.withColumn("week", week_start("batch_date"))
    return _start_upserts(batches_with_week, table, payouts.BATCH_KEYS, interval)


def stream_expected_payouts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Stream orders, including late ones, and return expected payouts per branch and batch."""
    output = resolve_output_folder(spark, output, "expected-payouts")
    orders = replay_table(spark, data_dir, "platform_orders", output)
    calendar = read_table(spark, data_dir, "treasury_calendar")
    start_expected_payouts(orders, calendar, settings, output).awaitTermination()
    return expected_payouts_table(spark, output).read().drop("platform", "week")
