"""Filter bank movements and sales to the scope of a reconciliation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, try_element_at

from settlebook.config import Settings
from settlebook.functions.money import money
from settlebook.functions.text import loose_form, normalize_for_comparison
from settlebook.sources.storage import materialize

# Deposits and payouts are only compared within the same platform and pay date.
DAY_KEY = ["platform", "pay_date"]


def filter_since_cutoff(
    df: DataFrame, column: str, settings: Settings, lookback_days: int = 0
) -> DataFrame:
    """Filter to rows on or after the cutoff minus `lookback_days`, with no upper bound."""
    return df.filter(
        f"{column} >= date '{settings.cutoff - timedelta(days=lookback_days)}'"
    )


def filter_platforms(df: DataFrame, settings: Settings) -> DataFrame:
    """Filter to the configured platforms, normalizing `platform` to its configured spelling."""
    if not settings.loose_names:
        return df.filter(col("platform").isin(*settings.platforms))
    # Run the Python UDF on distinct spellings only, not on every row. Materialize them before
    # filtering, or Spark would push the filter down to the full input.
    canonical_names = create_map(
        *(lit(t) for p in settings.platforms for t in (normalize_for_comparison(p), p))
    )
    df = df.withColumnRenamed("platform", "spelling")
    spellings = df.select("spelling").distinct()
    spellings = spellings.withColumn(
        "platform", try_element_at(canonical_names, loose_form("spelling"))
    )
    platform_lookup = materialize(spellings, "spellings").filter("platform is not null")
    return df.join(platform_lookup, "spelling").drop("spelling")


def get_platform_deposits(
    bank_movements: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Return the platforms' bank movements in the open period, rounded to cents.

    Charges are kept as negative deposits. Zero totals are dropped before rounding, so 0.004
    is kept as 0.00. `extra_columns` lists additional bank columns to select.
    """
    movements = filter_platforms(
        filter_since_cutoff(bank_movements, "posted_on", settings), settings
    )
    return movements.filter("total <> 0").select(
        "platform",
        expr("posted_on as pay_date"),
        "bank_id",
        money("total").alias("bank_amount"),
        *extra_columns,
    )


def get_platform_sales(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the platforms' orders that may be paid in the open period, with their `sale_date`."""
    recent_orders = filter_since_cutoff(
        orders, "sold_at", settings, settings.lookback_days
    )
    return filter_platforms(recent_orders, settings).withColumn(
        "sale_date", expr("date(sold_at)")
    )
