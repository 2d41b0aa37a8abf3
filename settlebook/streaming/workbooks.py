"""Streaming ingestion of workbooks into the payments report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.operators.payments import load_catalog, load_payments, payments_report
from settlebook.session import run_concurrently
from settlebook.sources.inbox import Inbox, unpack_archive
from settlebook.sources.sinks import AppendedTable
from settlebook.sources.storage import resolve_output_folder, working_tables
from settlebook.sources.tables import read_tables
from settlebook.streaming.runner import get_backfill_batch_size, start_micro_batches

REPORT_SCHEMA = (
    "source_file string, source_row bigint, id bigint, description string, amount double, "
    "category string, tax double"
)
REJECTED_SCHEMA = "source_file string, reason string, detail string"


def report_table(spark: SparkSession, output: str) -> AppendedTable:
    return AppendedTable(spark, f"{output}/inbox_report", REPORT_SCHEMA)


def start_workbook_report(
    inbox: Inbox,
    catalog: DataFrame,
    settings: Settings,
    output: str,
    interval: str | None = None,
    files_per_trigger: int = 10_000,
) -> StreamingQuery:
    """Append the payments from each file that arrives in `inbox` to `inbox_report`, exactly once.

    Invalid, empty and hidden files are recorded once in `inbox_rejected` and don't stop the stream.
    """
    spark = catalog.sparkSession
    report = report_table(spark, output)
    rejected = AppendedTable(spark, f"{output}/inbox_rejected", REJECTED_SCHEMA)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        already_rejected = rejected.read(before=batch_id)
        newly_skipped = inbox.passed_over(files_df.sparkSession).join(
            already_rejected, "source_file", "left_anti"
        )
        with working_tables():
            load_result = load_payments(files_df.union(newly_skipped))
            run_concurrently(
                spark,
                lambda: report.append(
                    payments_report(load_result.rows, catalog, settings), batch_id
                ),
                lambda: rejected.append(load_result.rejected, batch_id),
            )

    workbooks = inbox.watch(spark, files_per_trigger)
    checkpoint = f"{report.path}_checkpoint"
    return start_micro_batches(
        workbooks, process_batch, checkpoint, interval, compact=[report, rejected]
    )


def stream_workbook_inbox(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Unpack archived workbooks to the `inbox` folder and stream them into the payments report."""
    output = resolve_output_folder(spark, output, "inbox-report")
    archive, catalog_files = read_tables(
        spark, data_dir, "payment_workbooks", "catalog_files"
    )
    inbox, file_count, catalog = run_concurrently(
        spark,
        lambda: unpack_archive(archive, f"{output}/inbox"),
        archive.count,
        lambda: load_catalog(catalog_files).store(f"{output}/raw_catalog"),
    )
    query = start_workbook_report(
        inbox, catalog, settings, output, None, get_backfill_batch_size(file_count)
    )
    query.awaitTermination()
    return report_table(spark, output).read()
