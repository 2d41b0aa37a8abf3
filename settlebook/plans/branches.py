"""Reconcile the branch master data with the branch names in platform orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, expr, lag, lit

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.money import money_sum
from settlebook.functions.text import loose_form
from settlebook.operators.components import connected_components
from settlebook.operators.payouts import (
    IS_ACTIVE,
    filter_active_branches,
    business_days,
)
from settlebook.operators.period import filter_platforms
from settlebook.operators.similar import find_similar_texts
from settlebook.sources.storage import materialize
from settlebook.sources.tables import read_tables


def _build_name_lookup(branches: DataFrame) -> DataFrame:
    """Unpivot each branch's name and platform alias into a single non-null `name` column."""
    unpivot_expr = "stack(2, branch, false, platform_alias, true) as (name, is_alias)"
    return branches.selectExpr("branch_id", "status", unpivot_expr).filter(
        "name is not null"
    )


def _count_orders_by_branch(orders: DataFrame) -> DataFrame:
    return orders.groupBy(expr("branch as name")).agg(expr("count(*) as order_rows"))


def unmapped_branch_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order branch names that map to no branch id, with the reason and total payout."""
    orders, branches = read_tables(spark, data_dir, "platform_orders", "branches")
    master_names = (
        _build_name_lookup(branches)
        .groupBy("name")
        .agg(
            expr(f"any({IS_ACTIVE}) as active"),
            expr(f"any({IS_ACTIVE} and branch_id is not null) as mapped"),
        )
    )
    reason_expr = """
        case
            when name is null then 'missing'
            when active then 'no_id'
            when listed then 'inactive'
            else 'unknown'
        end as reason"""
    return (
        orders.groupBy(expr("branch as name"))
        .agg(
            expr("count(*) as order_rows"),
            money_sum("payout").alias("payout"),
            expr("date(min(sold_at)) as first_sale"),
            expr("date(max(sold_at)) as last_sale"),
        )
        .join(master_names.withColumn("listed", lit(True)), "name", "left")
        .filter("mapped is not true")
        .selectExpr(
            "name as raw_branch",
            reason_expr,
            "order_rows",
            "payout",
            "first_sale",
            "last_sale",
        )
    )


def branch_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active names and aliases that cause join fan-out (`copies`) or map to multiple ids."""
    orders, branches = read_tables(spark, data_dir, "platform_orders", "branches")
    return (
        _build_name_lookup(filter_active_branches(branches))
        .groupBy("name")
        .agg(
            expr("count_if(not is_alias) as name_rows"),
            expr("count_if(is_alias) as alias_rows"),
            expr("count(distinct branch_id) as branch_ids"),
        )
        .selectExpr("*", "greatest(name_rows, 1) * greatest(alias_rows, 1) as copies")
        .filter("copies > 1 or branch_ids > 1")
        .join(_count_orders_by_branch(orders), "name", "left")
        .fillna(0, "order_rows")
        .withColumnRenamed("name", "lookup_text")
    )


def branch_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names and aliases of each branch, linked by master rows and shared ids.

    Ids are also graph nodes, so rows that share an id form a star instead of all-pairs edges.
    """
    orders, branches = read_tables(spark, data_dir, "platform_orders", "branches")
    edges = (
        branches.selectExpr(
            "'name:' || nullif(branch, '') as name",
            "'name:' || nullif(platform_alias, '') as alias",
            "'id:' || branch_id as id",
        )
        .selectExpr(
            "coalesce(name, alias) as a",
            "explode(array(coalesce(alias, name), id)) as b",
        )
        .filter("a is not null and b is not null")
    )
    names = (
        connected_components(edges)
        .filter("node like 'name:%'")
        .selectExpr("substr(node, length('name:') + 1) as name", "component")
    )
    group_stats = (
        names.join(_count_orders_by_branch(orders), "name", "left")
        .groupBy("component")
        .agg(
            expr("min(name) as group_name"),
            expr("count(*) as group_size"),
            expr("coalesce(sum(order_rows), 0) as group_order_rows"),
        )
    )
    return names.join(materialize(group_stats, "outlets"), "component").drop(
        "component"
    )


def branch_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest all active names within edit distance 2 of each unmatched order branch name.

    The comparison ignores case, accents and trailing spaces.
    """
    orders, branches = read_tables(spark, data_dir, "platform_orders", "branches")
    names = (
        _build_name_lookup(filter_active_branches(branches))
        .selectExpr("name", "true as listed")
        .union(orders.selectExpr("branch", "false"))
        .groupBy("name")
        .agg(expr("any(listed) as listed"))
        .withColumn("form", loose_form("name"))
    )
    names = materialize(names, "branch-names").filter("form <> ''")
    unmatched_names = names.filter("not listed").selectExpr(
        "name as raw_branch", "form as typed"
    )
    active_names = names.filter("listed").selectExpr(
        "name as suggestion", "form as known"
    )
    return (
        find_similar_texts(
            unmatched_names.select("typed"), active_names.select("known")
        )
        .join(unmatched_names, "typed")
        .join(active_names, "known")
        .select("raw_branch", "suggestion", "distance")
    )


def _cumulative_business_days(calendar: DataFrame) -> DataFrame:
    """Count the business days `before` and `through` each date in the calendar's range."""
    date_range = calendar.selectExpr(
        "min(cal_date) as first_day", "max(cal_date) as last_day"
    )
    running_window = Window.partitionBy("first_day").orderBy("cal_date")
    return (
        date_range.selectExpr(
            "first_day", "explode(sequence(0, datediff(last_day, first_day))) as days"
        )
        .withColumn("cal_date", expr("first_day + days"))
        .join(business_days(calendar), "cal_date", "left")
        .withColumn("through", count("is_business").over(running_window))
        .selectExpr(
            "cal_date as sale_date",
            "through - nvl(is_business, 0) as before",
            "through",
        )
    )


def branch_reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    min_days: int = 3,
) -> DataFrame:
    """Find gaps of at least `min_days` business days between a branch's consecutive sales.

    A gap may indicate a missing export.
    """
    orders, calendar = read_tables(
        spark, data_dir, "platform_orders", "treasury_calendar"
    )
    branch_window = Window.partitionBy("platform", "branch").orderBy("sale_date")
    return (
        filter_platforms(orders.filter("branch is not null"), settings)
        .selectExpr("platform", "branch", "date(sold_at) as sale_date")
        .distinct()
        .join(broadcast(_cumulative_business_days(calendar)), "sale_date")
        .select(
            "branch",
            lag("sale_date").over(branch_window).alias("last_sale"),
            expr("sale_date as next_sale"),
            (col("before") - lag("through").over(branch_window)).alias("business_days"),
        )
        .filter(f"business_days >= {min_days}")
    )
