"""Streaming reconciliation of bank deposits against expected payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.operators import payouts
from settlebook.operators.period import get_platform_deposits
from settlebook.operators.vouchers import VOUCHER_SCHEMA
from settlebook.reconciliation import Books, Reconciliation
from settlebook.session import run_concurrently
from settlebook.sources.sinks import (
    AppendedTable,
    PartitionedTable,
    filter_partitions,
    get_partition_values,
)
from settlebook.sources.storage import resolve_output_folder, working_tables
from settlebook.sources.tables import read_table
from settlebook.streaming.runner import replay_table, start_micro_batches

DEPOSITS_SCHEMA = (
    "platform string, pay_date date, bank_id bigint, bank_amount decimal(18,2)"
)
BATCH_PARTS_SCHEMA = "platform string, branch string, batch_date date, pay_date date, payout decimal(28,4)"


def vouchers_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{output}/vouchers", VOUCHER_SCHEMA, "pay_date")


def start_reconciliation(
    books: Books, settings: Settings, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `vouchers` from `books` whose bank movements and orders are streams.

    A late row can invalidate other matches on its pay date, so vouchers cannot be append-only.
    Instead, each micro-batch's deposits and partial payout sums are stored, and the affected pay
    dates are reconciled again from all stored data. Orders are never read twice.
    """
    spark = books.bank.sparkSession
    vouchers = vouchers_table(spark, output)
    deposits = AppendedTable(
        spark, f"{output}/deposits", DEPOSITS_SCHEMA, "pay_date", gather_dates=False
    )
    partial_sums = AppendedTable(
        spark,
        f"{output}/batch_parts",
        BATCH_PARTS_SCHEMA,
        "pay_date",
        gather_dates=False,
    )

    def append_and_get_dates(
        table: AppendedTable, df: DataFrame, batch_id: int
    ) -> list:
        return get_partition_values(table.append(df, batch_id), "pay_date")

    def build_payout_batches(sales: DataFrame) -> DataFrame:
        totals = payouts.aggregate_batch_totals(sales, settings)
        return payouts.schedule_batches(totals, books.calendar, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_deposits = get_platform_deposits(
            batch_df.filter("bank_id is not null"), settings
        )
        new_sales = payouts.batched_sales(
            batch_df.filter("order_id is not null"), settings
        )
        deposit_dates, payout_dates = run_concurrently(
            spark,
            lambda: append_and_get_dates(deposits, new_deposits, batch_id),
            lambda: append_and_get_dates(
                partial_sums, build_payout_batches(new_sales), batch_id
            ),
        )
        affected_dates = {*deposit_dates, *payout_dates}
        if not affected_dates:
            return
        deposits_df = filter_partitions(deposits.read(), "pay_date", affected_dates)
        payouts_df = build_payout_batches(
            filter_partitions(partial_sums.read(), "pay_date", affected_dates)
        )
        expectations = payouts.build_branch_expectations(
            _filter_eligible_batches(payouts_df, deposits_df), books.branches, settings
        )
        with working_tables():
            reconciliation = Reconciliation(
                deposits_df, payouts.drop_branch_labels(expectations), settings
            )
            vouchers.replace_partitions(
                payouts.restore_branch_labels(reconciliation.vouchers), affected_dates
            )

    combined_df = books.bank.select(
        "bank_id", "posted_on", "total", "platform"
    ).unionByName(books.orders.drop("loaded_at"), allowMissingColumns=True)
    checkpoint = f"{vouchers.path}_checkpoint"
    return start_micro_batches(
        combined_df,
        process_batch,
        checkpoint,
        interval,
        compact=[deposits, partial_sums],
    )


def _filter_eligible_batches(
    payout_batches: DataFrame, deposits: DataFrame
) -> DataFrame:
    """Keep voucher-eligible batches: non-positive amounts, or a pay date that has a deposit."""
    date_literals = ", ".join(
        f"date '{day}'" for day in get_partition_values(deposits, "pay_date")
    )
    return payout_batches.filter(
        f"expected_amount <= 0 or pay_date in ({date_literals or 'null'})"
    )


def stream_settlement_vouchers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Build vouchers from streamed orders and bank movements, revising earlier matches."""
    output = resolve_output_folder(spark, output, "vouchers")
    inputs = run_concurrently(
        spark,
        lambda: replay_table(spark, data_dir, "bank_movements", output),
        lambda: replay_table(spark, data_dir, "platform_orders", output),
        lambda: read_table(spark, data_dir, "treasury_calendar"),
        lambda: read_table(spark, data_dir, "branches"),
    )
    start_reconciliation(Books(*inputs), settings, output).awaitTermination()
    return vouchers_table(spark, output).read()
