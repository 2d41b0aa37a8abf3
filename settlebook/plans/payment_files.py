"""Ingest payment workbooks and catalog files, and export the report as workbooks.

The `load_*` and `run_*` functions read folders of files. Jobs that take `data_dir` first restore
the files archived in the `payment_workbooks` and `catalog_files` tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.money import coerce_amount, finite_sum
from settlebook.operators.ordered import first_rows
from settlebook.operators.payments import (
    CATALOG_HEADERS,
    POSITION_COLUMNS,
    REPORT_HEADERS,
    load_catalog,
    load_payments,
    merge_catalog,
    payments_report,
)
from settlebook.session import run_concurrently
from settlebook.sources.delimited import read_delimited
from settlebook.sources.inbox import Inbox, unpack_archive
from settlebook.sources.sinks import claim, is_complete, read_output_table, write_table
from settlebook.sources.storage import materialize, resolve_output_folder
from settlebook.sources.tables import read_table, read_tables
from settlebook.sources.workbooks import MAX_DATA_ROWS, write_workbooks

log = logging.getLogger(__name__)


def _restore_inboxes(spark: SparkSession, data_dir: str) -> list[Inbox]:
    """Unpack the archived workbooks and catalog files into separate folders."""
    return run_concurrently(
        spark,
        lambda: unpack_archive(read_table(spark, data_dir, "payment_workbooks")),
        lambda: unpack_archive(read_table(spark, data_dir, "catalog_files")),
    )


def load_workbook_folder(
    spark: SparkSession, workbooks: Inbox | str, output: str
) -> DataFrame:
    """Load a folder of payment workbooks into `raw_payments` and record any rejected files."""
    return load_payments(Inbox.at(workbooks).read(spark)).store(
        f"{output}/raw_payments"
    )


def load_catalog_folder(
    spark: SparkSession, catalogs: Inbox | str, output: str
) -> DataFrame:
    """Load a folder of catalog CSV files into `raw_catalog` and record any rejected files."""
    return load_catalog(Inbox.at(catalogs).read(spark)).store(f"{output}/raw_catalog")


def _export_workbooks(report: DataFrame, output: str, **options) -> DataFrame:
    """Write `workbooks` and the `manifest` that lists them."""
    manifest = write_workbooks(
        report, f"{output}/workbooks", REPORT_HEADERS, POSITION_COLUMNS, **options
    )
    manifest = write_table(manifest, f"{output}/manifest")
    log.info("The report's workbooks are in %s/workbooks", output)
    return manifest


def run_payments_report(
    spark: SparkSession,
    workbooks: Inbox | str,
    catalogs: Inbox | str,
    output: str,
    settings: Settings = MARCH_CLOSE,
) -> DataFrame:
    """Run the payments pipeline, from folders of workbooks and CSV files to report workbooks.

    Logs the first raw rows of both inputs. Writes both raw tables with their rejected files,
    `payments_report`, its `workbooks` and their `manifest`.
    """
    raw, catalog = run_concurrently(
        spark,
        lambda: load_workbook_folder(spark, workbooks, output),
        lambda: load_catalog_folder(spark, catalogs, output),
    )
    report, *previews = run_concurrently(
        spark,
        lambda: write_table(
            payments_report(raw, catalog, settings), f"{output}/payments_report"
        ),
        first_rows(raw, POSITION_COLUMNS).collect,
        first_rows(catalog, POSITION_COLUMNS).collect,
    )
    for name, rows in zip(("payments", "catalog entries"), previews):
        log.info("The first raw %s:\n%s", name, "\n".join(map(str, rows)))
    _export_workbooks(report, output)
    return report


def payments_report_from_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Run the payments pipeline on the archived workbooks and catalog files."""
    output = resolve_output_folder(spark, output, "payments")
    return run_payments_report(
        spark, *_restore_inboxes(spark, data_dir), output, settings
    )


def payment_workbooks_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived workbooks into one raw table with row-level lineage."""
    inbox = unpack_archive(read_table(spark, data_dir, "payment_workbooks"))
    return load_workbook_folder(
        spark, inbox, resolve_output_folder(spark, output, "payments")
    )


def catalog_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived catalog files into one typed table with row-level lineage."""
    inbox = unpack_archive(read_table(spark, data_dir, "catalog_files"))
    return load_catalog_folder(
        spark, inbox, resolve_output_folder(spark, output, "catalog")
    )


def report_workbooks_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
    rows_per_file: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Export the payments report as `workbooks` partitioned by category; return the manifest."""
    raw, catalog = read_tables(spark, data_dir, "payments", "payment_catalog")
    report = materialize(payments_report(raw, catalog, settings), "report")
    output = resolve_output_folder(spark, output, "export")
    return _export_workbooks(
        report, output, partition_by=["category"], rows_per_file=rows_per_file
    )


def catalog_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored catalog to `catalog_csv` for editing, then read it back and return it."""
    path = f"{resolve_output_folder(spark, output, 'catalog')}/catalog_csv"
    catalog = read_table(spark, data_dir, "payment_catalog")
    claim(spark, path)
    catalog.toDF(*CATALOG_HEADERS).write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    exported = read_delimited(
        spark, path, "Id bigint, Categoria string", multi_line=True
    )
    return exported.toDF(*catalog.columns)


def workbook_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's load status, control totals and any earlier file it duplicates."""
    files = read_table(spark, data_dir, "payment_workbooks")
    digests = files.selectExpr(
        "source_file", "loaded_at", "unhex(sha2(content, 256)) as digest"
    )
    load_result, digests = run_concurrently(
        spark,
        lambda: load_payments(files.hint("rebalance")),
        lambda: materialize(digests, "digests"),
    )
    totals = (
        load_result.rows.withColumn("amount", coerce_amount(col("amount")))
        .unionByName(load_result.rejected, allowMissingColumns=True)
        .unionByName(digests.select("source_file"), allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            expr("coalesce(max(reason), 'ok') as status"),
            expr("count(source_row) as row_count"),
            expr("count(source_row) - count(id) as null_ids"),
            finite_sum("amount").alias("amount"),
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            expr("min(struct(loaded_at, source_file)) as first"),
            expr("count(*) as files"),
        )
        .filter("files > 1")
        .selectExpr("digest", "first.source_file as copy_of")
    )
    duplicates = digests.join(materialize(originals, "originals"), "digest")
    duplicates = duplicates.filter("source_file <> copy_of").select(
        "source_file", "copy_of"
    )
    return totals.join(duplicates, "source_file", "left")


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming catalog files into the stored catalog, keeping one row per id.

    The `catalog` table is seeded from `payment_catalog`. The merge result is staged in
    `catalog_changes` before overwriting the table, so an interrupted run loses no data. Entries
    with a null id go to `catalog_without_id`, and rejected files to `catalog_rejected`.
    """
    output = resolve_output_folder(spark, output, "catalog")
    seed, files = read_tables(spark, data_dir, "payment_catalog", "catalog_files")
    target_path = f"{output}/catalog"
    staging_path = f"{output}/catalog_changes"

    def get_or_create_catalog() -> DataFrame:
        if is_complete(spark, target_path):
            return read_output_table(spark, target_path, seed.schema)
        if is_complete(spark, staging_path):
            return write_table(
                read_output_table(spark, staging_path, seed.schema), target_path
            )
        return write_table(seed, target_path)

    existing, load_result = run_concurrently(
        spark, get_or_create_catalog, lambda: load_catalog(files)
    )
    incoming = load_result.rows.join(
        files.select("source_file", "loaded_at"), "source_file"
    )
    null_id_rows = incoming.unionByName(seed, allowMissingColumns=True).filter(
        "id is null"
    )
    changes, *_ = run_concurrently(
        spark,
        lambda: write_table(merge_catalog(existing, incoming), staging_path),
        lambda: write_table(null_id_rows, f"{output}/catalog_without_id"),
        lambda: write_table(load_result.rejected, f"{output}/catalog_rejected"),
    )
    write_table(changes.select("id", "category"), target_path)
    return changes
