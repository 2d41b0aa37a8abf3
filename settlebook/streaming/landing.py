"""Streaming jobs that check each incoming row against historical data.

A duplicate or a reversal can arrive at any time, so a state store would have to hold the full
history, with all duplicates of a row in one partition. These jobs use the landed table as their
state instead. They read only the date partitions that a micro-batch affects, shuffle only the rows
that may share a key with it, and aggregate or distribute duplicates as any batch job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from settlebook.session import run_concurrently
from settlebook.sources.sinks import (
    AppendedTable,
    filter_partitions,
    get_partition_values,
)
from settlebook.sources.storage import resolve_output_folder
from settlebook.sources.tables import SCHEMAS
from settlebook.streaming.runner import (
    prefilter_by_keys,
    replay_table,
    start_micro_batches,
)

ORDER_COLUMNS = ["order_id", "sold_at", "branch", "payout", "platform"]
REQUIRED_ORDER_COLUMNS = ("sold_at", "payout", "platform")
LANDED_ORDERS_SCHEMA = (
    "order_id bigint, sold_at timestamp_ntz, branch string, payout decimal(18,4), "
    "platform string, sale_date date"
)
TRANSFERS_SCHEMA = (
    "bank_id bigint, transfer_ref string, posted_on date, total decimal(18,4)"
)
REVERSAL_ALERTS_SCHEMA = (
    "deposit_id bigint, reversal_id bigint, transfer_ref string, deposited_on date, "
    "reversed_on date, total decimal(18,4)"
)


def landed_orders_table(spark: SparkSession, output: str) -> AppendedTable:
    path = f"{output}/landed_orders"
    return AppendedTable(
        spark, path, LANDED_ORDERS_SCHEMA, "sale_date", gather_dates=False
    )


def reversal_alerts_table(spark: SparkSession, output: str) -> AppendedTable:
    return AppendedTable(spark, f"{output}/reversal_alerts", REVERSAL_ALERTS_SCHEMA)


def start_order_landing(
    orders: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated orders to `landed_orders` and invalid ones to `order_quarantine`."""
    spark = orders.sparkSession
    landed = landed_orders_table(spark, output)
    quarantine_schema = f"{SCHEMAS['platform_orders']}, reason string"
    quarantine = AppendedTable(spark, f"{output}/order_quarantine", quarantine_schema)
    null_checks = ", ".join(
        f"if({c} is null, 'null_{c}', null)" for c in REQUIRED_ORDER_COLUMNS
    )
    sale_date = expr("date(sold_at) as sale_date")

    def append_new_orders(valid_df: DataFrame, batch_id: int) -> None:
        new_df = valid_df.select(*ORDER_COLUMNS, sale_date)
        sale_dates = get_partition_values(new_df, "sale_date")
        history_df = filter_partitions(
            landed.read(before=batch_id), "sale_date", sale_dates
        )
        history_df = prefilter_by_keys(history_df, new_df, "order_id")
        landed.append(
            _deduplicate_new_orders(new_df, history_df).select("*", sale_date), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = batch_df.selectExpr(
            "*", f"concat_ws(', ', {null_checks}) as reason"
        )
        run_concurrently(
            spark,
            lambda: append_new_orders(checked_df.filter("reason = ''"), batch_id),
            lambda: quarantine.append(checked_df.filter("reason <> ''"), batch_id),
        )

    checkpoint = f"{landed.path}_checkpoint"
    return start_micro_batches(
        orders, process_batch, checkpoint, interval, compact=[landed, quarantine]
    )


def _deduplicate_new_orders(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the distinct orders in `new_df` that are not in `history_df`, using one shuffle."""
    combined_df = new_df.selectExpr(*ORDER_COLUMNS, "false as seen").union(
        history_df.selectExpr(*ORDER_COLUMNS, "true")
    )
    orders = combined_df.groupBy(*ORDER_COLUMNS).agg(expr("any(seen) as seen"))
    return orders.filter("not seen").drop("seen")


def stream_order_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the order stream. An order resent with a different payout is kept."""
    output = resolve_output_folder(spark, output, "landed-orders")
    orders = replay_table(spark, data_dir, "platform_orders", output)
    start_order_landing(orders, output).awaitTermination()
    return landed_orders_table(spark, output).read().drop("sale_date")


def find_reversals(deposits: DataFrame, charges: DataFrame, max_days: int) -> DataFrame:
    """Pair each deposit with every offsetting charge on its transfer, up to `max_days` later.

    The join key includes a date bucket, so movements that are far apart are never compared.
    """
    bucket_days = max_days + 1
    bucketed_deposits = deposits.filter("total > 0").selectExpr(
        "bank_id as deposit_id",
        "transfer_ref",
        "posted_on as deposited_on",
        "total",
        f"unix_date(posted_on) div {bucket_days} as span",
    )
    day = "unix_date(posted_on)"
    bucketed_charges = charges.filter("total < 0").selectExpr(
        "bank_id as reversal_id",
        "transfer_ref",
        "posted_on as reversed_on",
        "-total as total",
        f"explode(sequence(({day} - {max_days}) div {bucket_days}, {day} div {bucket_days})) as span",
    )
    return (
        bucketed_deposits.join(bucketed_charges, ["transfer_ref", "total", "span"])
        .filter(f"datediff(reversed_on, deposited_on) between 0 and {max_days}")
        .select(
            "deposit_id",
            "reversal_id",
            "transfer_ref",
            "deposited_on",
            "reversed_on",
            "total",
        )
    )


def start_reversal_alerts(
    movements: DataFrame, output: str, max_days: int = 7, interval: str | None = None
) -> StreamingQuery:
    """Append a row to `reversal_alerts` as soon as both a deposit and its reversal have arrived."""
    spark = movements.sparkSession
    alerts = reversal_alerts_table(spark, output)
    transfers = AppendedTable(
        spark, f"{output}/transfers", TRANSFERS_SCHEMA, "posted_on"
    )
    date_range = (
        f"explode(sequence(posted_on - {max_days}, posted_on + {max_days})) as day"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(
            "transfer_ref is not null and posted_on is not null and total <> 0"
        )
        new_df = transfers.append(valid_df, batch_id)
        dates = get_partition_values(
            new_df.select("posted_on").distinct().selectExpr(date_range), "day"
        )
        history_df = filter_partitions(
            transfers.read(before=batch_id), "posted_on", dates
        )
        history_df = prefilter_by_keys(history_df, new_df, "transfer_ref")
        reversals = find_reversals(new_df, new_df.union(history_df), max_days)
        alerts.append(
            reversals.union(find_reversals(history_df, new_df, max_days)), batch_id
        )

    checkpoint = f"{alerts.path}_checkpoint"
    return start_micro_batches(
        movements, process_batch, checkpoint, interval, compact=[transfers, alerts]
    )


def stream_reversal_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an alert for each deposit reversed within a week, regardless of arrival order."""
    output = resolve_output_folder(spark, output, "reversal-alerts")
    movements = replay_table(spark, data_dir, "bank_movements", output)
    start_reversal_alerts(movements, output).awaitTermination()
    return reversal_alerts_table(spark, output).read()
