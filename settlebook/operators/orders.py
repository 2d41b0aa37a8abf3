"""Deduplicate orders to their latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

VERSION_ORDER = ["loaded_at", "payout", "sold_at", "branch", "platform"]


def current_versions(orders: DataFrame) -> DataFrame:
    """Return the most recently loaded row per order, breaking ties by the greatest values.

    If present, `first_loaded_at` keeps its earliest value. Any other extra column must be
    constant across all rows of an order.
    """
    aggregations = [expr(f"max(struct({', '.join(VERSION_ORDER)})) as version")]
    if "first_loaded_at" in orders.columns:
        aggregations.append(expr("min(first_loaded_at) as first_loaded_at"))
    keys = [c for c in orders.columns if c not in (*VERSION_ORDER, "first_loaded_at")]
    return (
        orders.groupBy(*keys)
        .agg(*aggregations)
        .select("*", "version.*")
        .select(*orders.columns)
    )
