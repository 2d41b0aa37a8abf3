"""Load, clean and categorise raw payments, and compute their tax for the payments report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from settlebook.config import Settings
from settlebook.functions.money import coerce_amount
from settlebook.functions.text import normalize_text, whole_number
from settlebook.operators.ordered import first_per_group
from settlebook.sources.delimited import parse_csv_files
from settlebook.sources.inbox import LoadResult
from settlebook.sources.workbooks import parse_workbooks

POSITION_COLUMNS = ["source_file", "source_row"]

# Mappings from input and export file headers to column names.
PAYMENT_HEADERS = {"Id": "id", "Descripcion": "description", "Monto": "amount"}
CATALOG_HEADERS = {"Id": "id", "Categoria": "category"}
REPORT_HEADERS = {**PAYMENT_HEADERS, **CATALOG_HEADERS, "MontoIva": "tax"}


def _with_numeric_id(result: LoadResult) -> LoadResult:
    return replace(result, rows=result.rows.withColumn("id", whole_number(col("id"))))


def load_payments(workbooks: DataFrame) -> LoadResult:
    """Parse raw payments from workbook files. Non-integer ids become null."""
    return _with_numeric_id(parse_workbooks(workbooks, PAYMENT_HEADERS))


def load_catalog(files: DataFrame) -> LoadResult:
    """Parse catalog entries from CSV files. Non-integer ids become null."""
    return _with_numeric_id(parse_csv_files(files, CATALOG_HEADERS))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Trim and lowercase the description, and parse the amount as a number."""
    return payments.withColumns(
        {
            "description": normalize_text(col("description")),
            "amount": coerce_amount(col("amount")),
        }
    )


def enrich_with_catalog(payments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join the catalog on id to add `category`, which is null for unmatched payments.

    The join is null-safe. The catalog grows with the number of payees, so there is no join hint:
    Spark broadcasts it while it is small and splits skewed partitions otherwise.
    """
    categories = catalog.selectExpr("id as catalog_id", "category")
    return payments.join(categories, expr("id <=> catalog_id"), "left").drop(
        "catalog_id"
    )


def select_report_columns(payments: DataFrame) -> DataFrame:
    """Select the report columns in output order."""
    return payments.select(*POSITION_COLUMNS, "id", "description", "amount", "category")


def with_tax(payments: DataFrame, rate: float) -> DataFrame:
    """Add `tax`, the unrounded tax on the amount (not the gross amount)."""
    return payments.withColumn("tax", col("amount") * float(rate))


def payments_report(
    payments: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Clean and categorise raw payments and add their tax. No payments are dropped."""
    categorised = enrich_with_catalog(clean_payments(payments), catalog)
    return with_tax(select_report_columns(categorised), settings.tax_rate)


def merge_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert catalog entries, returning `category`, `old_category` and `action` per non-null id.

    The last row of the latest file takes precedence, even with a null category. No ids are deleted.
    """
    latest_first = [desc(column) for column in ("loaded_at", *POSITION_COLUMNS)]
    latest_entries = first_per_group(
        incoming.filter("id is not null"), ["id"], latest_first
    )
    action_sql = """
        case
            when was_stored is null then 'inserted'
            when source_file is null then 'kept'
            when category <=> old_category then 'unchanged'
            else 'updated'
        end as action"""
    return (
        existing.filter("id is not null")
        .groupBy("id")
        .agg(expr("min(category) as old_category"), expr("true as was_stored"))
        .join(latest_entries, "id", "full")
        .withColumn("category", expr("if(source_file is null, old_category, category)"))
        .selectExpr("id", "category", "old_category", action_sql)
    )
