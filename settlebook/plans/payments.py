"""Reports, summaries and data quality checks for stored payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.money import amount_kind, finite_sum, is_finite
from settlebook.operators import payments
from settlebook.operators.ordered import top_per_group
from settlebook.operators.payments import POSITION_COLUMNS
from settlebook.sources.sinks import write_table
from settlebook.sources.storage import materialize, resolve_output_folder
from settlebook.sources.tables import read_table, read_tables


def payments_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Clean and categorise the stored payments, compute tax, and write `payments_report`."""
    path = f"{resolve_output_folder(spark, output, 'payments')}/payments_report"
    raw, catalog = read_tables(spark, data_dir, "payments", "payment_catalog")
    return write_table(payments.payments_report(raw, catalog, settings), path)


def payments_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return the first `num_rows` raw rows of each loaded workbook for manual inspection."""
    raw = read_table(spark, data_dir, "payments")
    return top_per_group(raw, ["source_file"], ["source_row"], num_rows).select(
        "source_file", "place", "source_row", "id", "description", "amount"
    )


def category_tax_summary(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Sum amount, tax and gross per category. Infinite amounts are counted but not summed.

    Payments are pre-aggregated by id to reduce the input to the catalog join.
    """
    raw, catalog = read_tables(spark, data_dir, "payments", "payment_catalog")
    id_totals = (
        payments.with_tax(payments.clean_payments(raw), settings.tax_rate)
        .groupBy("id")
        .agg(
            expr("count(*) as report_rows"),
            expr("count_if(amount = 0) as zero_rows"),
            count_if(~is_finite("amount")).alias("infinite_rows"),
            finite_sum("amount").alias("amount"),
            finite_sum("tax").alias("tax"),
        )
    )
    report_rows, *other_sums = (
        F.sum(name).alias(name) for name in id_totals.drop("id").columns
    )
    return (
        payments.enrich_with_catalog(id_totals, catalog)
        .groupBy("category")
        .agg(report_rows, expr("count(distinct id) as ids"), *other_sums)
        .selectExpr("*", "amount + tax as gross")
    )


def top_payees_by_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` ids by spending in each category, with their share of its total."""
    raw, catalog = read_tables(spark, data_dir, "payments", "payment_catalog")
    id_totals = (
        payments.clean_payments(raw)
        .filter(expr("id is not null and amount > 0") & is_finite("amount"))
        .groupBy("id")
        .agg(expr("count(*) as report_rows"), expr("sum(amount) as amount"))
    )
    spending = (
        payments.enrich_with_catalog(id_totals, catalog)
        .groupBy("category", "id")
        .agg(expr("sum(report_rows) as report_rows"), expr("sum(amount) as amount"))
    )
    spending = materialize(spending, "spending")
    totals = spending.groupBy(expr("category as whole")).agg(
        expr("sum(amount) as total")
    )
    return (
        top_per_group(
            spending, ["category"], [F.round("amount", 2).desc(), "id"], top_n
        )
        .join(totals, expr("category <=> whole"))
        .selectExpr(
            "category",
            "place",
            "id",
            "report_rows",
            "amount",
            "amount / total as share",
        )
    )


def amount_coercion_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each workbook's amount formats and the total value the report coerces to 0.

    Rows that need correcting are written to `amount_quarantine` with their raw text.
    """
    raw = read_table(spark, data_dir, "payments").withColumn(
        "kind", amount_kind(col("amount"))
    )
    write_table(
        raw.filter("kind in ('formatted', 'unparseable')"),
        f"{resolve_output_folder(spark, output, 'amounts')}/amount_quarantine",
    )
    lost_amount_expr = (
        "if(kind = 'formatted', try_cast(translate(amount, '$,', '') as double), 0)"
    )
    return raw.groupBy("source_file", "kind").agg(
        expr("count(*) as row_count"),
        expr("min(source_row) as first_row"),
        expr(f"sum({lost_amount_expr}) as hidden_amount"),
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unused, duplicate or uncategorised catalog ids and any join fan-out."""
    raw, catalog = read_tables(spark, data_dir, "payments", "payment_catalog")
    issue_expr = """
        case
            when catalog_rows = 0 then 'missing'
            when payment_rows = 0 then 'unused'
            when categories > 1 then 'conflicting'
            when catalog_rows > 1 then 'repeated'
            when named = 0 then 'no_category'
        end as issue"""
    return (
        catalog.selectExpr("id", "category", "true as listed")
        .union(raw.selectExpr("id", "null", "false"))
        .groupBy("id")
        .agg(
            expr("count_if(not listed) as payment_rows"),
            expr("count_if(listed) as catalog_rows"),
            expr("count(distinct category) as named"),
            expr("any(listed and category is null) as unnamed"),
        )
        .withColumn("categories", expr("named + int(unnamed)"))
        .selectExpr(
            "id",
            issue_expr,
            "payment_rows",
            "catalog_rows",
            "categories",
            "payment_rows * greatest(catalog_rows - 1, 0) as extra_report_rows",
        )
        .filter("issue is not null")
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates by id, cleaned description and amount, with the original's file and row."""
    key_columns = ["id", "description", "amount"]
    cleaned = payments.clean_payments(read_table(spark, data_dir, "payments")).filter(
        expr("id is not null and description <> '' and amount <> 0")
        & is_finite("amount")
    )
    originals = (
        cleaned.groupBy(*key_columns)
        .agg(
            F.min(struct(*POSITION_COLUMNS)).alias("original"),
            expr("count(*) as entries"),
        )
        .filter("entries > 1")
    )
    return (
        cleaned.join(materialize(originals, "originals"), key_columns)
        .filter("struct(source_file, source_row) <> original")
        .selectExpr(
            *POSITION_COLUMNS,
            *key_columns,
            "original.source_file as original_file",
            "original.source_row as original_row",
        )
    )
