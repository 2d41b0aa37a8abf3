"""Forecast each branch's daily payouts for cash planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.money import money
from settlebook.models.training import report_metrics
from settlebook.operators.period import filter_platforms
from settlebook.sources.sinks import write_table
from settlebook.sources.storage import resolve_output_folder
from settlebook.sources.tables import read_table

# Only branches with sales within this lookback window are forecast.
ACTIVE_WEEKS = 4
HALF_LIFE_WEEKS = 8


def forecast_payouts(orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return the `forecast`, last week's `baseline` and `actual` per branch and day from `start`.

    The forecast is a weighted median of the same weekday over the last `ACTIVE_WEEKS` weeks and
    all earlier weeks with sales. Weights halve every `HALF_LIFE_WEEKS`, and days without orders
    count as 0. The median minimizes absolute error and is robust to missing exports.
    """
    day_offset_sql = f"datediff(date(sold_at), date '{start}')"
    horizon_filter = f"sold_at < date '{start}' + {days}"
    sales_weeks_sql = "collect_set(int((6 - day) div 7)) filter (where day < 0)"
    weeks_sql = f"array_union(sequence(1, {ACTIVE_WEEKS}), {sales_weeks_sql}) as weeks"
    weekday_history_sql = f"""
        transform(weeks, back -> struct(
            double(coalesce(sums[day % 7 - 7 * back], 0)) as payout,
            pow(0.5, back / {HALF_LIFE_WEEKS}) as weight))"""
    weighted_median_sql = """
        aggregate(
            history,
            struct(0d as payout, aggregate(history.weight, 0d, (a, b) -> a + b) / 2 as weight),
            (rest, week) -> struct(
                if(rest.weight > 0, week.payout, rest.payout) as payout,
                rest.weight - week.weight as weight),
            rest -> rest.payout)"""
    return (
        orders.filter(f"branch is not null and payout is not null and {horizon_filter}")
        .groupBy("branch", expr(f"{day_offset_sql} as day"))
        .agg(expr("sum(payout) as payout"))
        .groupBy("branch")
        .agg(
            expr("map_from_entries(collect_list(struct(day, payout))) as sums"),
            expr(f"any(day between -{7 * ACTIVE_WEEKS} and -1) as active"),
            expr(weeks_sql),
        )
        .filter("active")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) as day")
        .withColumn("history", expr(f"sort_array({weekday_history_sql})"))
        .select(
            "branch",
            expr(f"date '{start}' + day as sale_date"),
            money("coalesce(sums[day], 0)").alias("actual"),
            expr(f"{weighted_median_sql} as forecast"),
            expr("double(coalesce(sums[day % 7 - 7], 0)) as baseline"),
        )
    )


def branch_payout_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
    start: date = date(2024, 3, 4),
    days: int = 14,
) -> DataFrame:
    """Forecast each branch's payouts from sales before `start` and return them with the actuals.

    Writes `forecasts` and `metrics` under `payout_forecast`.
    """
    folder = f"{resolve_output_folder(spark, output, 'models')}/payout_forecast"
    orders = filter_platforms(read_table(spark, data_dir, "platform_orders"), settings)
    forecasts = write_table(
        forecast_payouts(orders, start, days), f"{folder}/forecasts"
    )
    errors = forecasts.selectExpr(
        "sum(abs(actual - forecast)) as absolute_error",
        "sum(abs(actual - baseline)) as baseline_absolute_error",
    )
    report_metrics(spark, folder, **errors.first().asDict())
    return forecasts.drop("baseline")
