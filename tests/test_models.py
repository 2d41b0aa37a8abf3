"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from settlebook.models.anomalies import voucher_anomaly_scores
from settlebook.models.forecast import branch_payout_forecast, forecast_payouts
from settlebook.models.match_confidence import match_confidence_model
from settlebook.plain_sql import load_plain_sql
from settlebook.sources.tables import read_table
from tests.support import (
    assert_agrees_with_sql,
    assert_same_rows,
    day,
    connect_duckdb,
    make_df,
    make_movement,
    collect_rows,
    make_sale,
    write_inputs,
)

BANK_LABELS_SQL = """
    SELECT bank_id, nullif(upper(trim(platform, ' ')), '') AS name,
           if(name IS NULL, 'unlabelled', if(bank_id % 5 = 0, 'test', 'train'))
    FROM bank_movements"""
PAYMENT_LABELS_SQL = """
    WITH named AS (SELECT DISTINCT id, lower(trim(category, ' ')) AS name FROM payment_catalog)
    SELECT source_file, source_row, name,
           if(name IS NULL, 'unlabelled', if(id % 5 = 0, 'test', 'train'))
    FROM payments
    LEFT JOIN (FROM named WHERE name <> '' QUALIFY count(*) OVER (PARTITION BY id) = 1)
    USING (id)"""


def read_report_row(spark, output_dir):
    (metrics_dir,) = output_dir.glob("*/metrics")
    return spark.read.parquet(str(metrics_dir)).first()


def test_match_confidence_auc_is_at_least_gap_baseline(spark, sample_dir, tmp_path):
    rows = match_confidence_model(spark, sample_dir, output=tmp_path).collect()
    labels = dict(
        connect_duckdb(sample_dir)
        .execute("SELECT review_id, confirmed FROM match_reviews")
        .fetchall()
    )
    test_rows = [row for row in rows if row.role == "test"]

    def compute_auc(score_func) -> float:
        negatives, positives = (
            [score_func(row) for row in test_rows if labels[row.review_id] == label]
            for label in (0, 1)
        )
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        return u_statistic / len(positives) / len(negatives)

    model_auc = compute_auc(lambda row: row.score)
    baseline_auc = compute_auc(lambda row: -1e18 if row.gap is None else -row.gap)
    assert model_auc >= max(baseline_auc, 0.7)
    assert tuple(read_report_row(spark, tmp_path)) == pytest.approx(
        (model_auc, baseline_auc)
    )


def test_match_confidence_on_edge_cases(spark, awkward_dir):
    result_df = match_confidence_model(spark, awkward_dir)
    expected = connect_duckdb(awkward_dir).execute(
        f"""
        SELECT review_id,
               if(confirmed IN (0, 1), if(bank_id % 5 = 0, 'test', 'train'), 'undecided'),
               abs(total - expected_amount)
        FROM match_reviews r
        LEFT JOIN bank_movements USING (bank_id)
        LEFT JOIN ({load_plain_sql("expected_payouts")}) e
               ON e.branch IS NOT DISTINCT FROM r.branch AND e.batch_date = r.batch_date"""
    )
    assert_same_rows(result_df.drop("score"), expected.fetchall())
    assert all(0 <= row.score <= 1 for row in result_df.collect())


def test_match_confidence_with_single_class_training_set(spark, tmp_path):
    reviews = [(1, 1, "Sur", day("01-09"), 1), (2, 5, None, day("01-09"), 0)]
    result_df = match_confidence_model(
        spark, write_inputs(tmp_path, match_reviews=reviews)
    )
    assert collect_rows(result_df, "score") == [(1.0,), (1.0,)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    rows = branch_payout_forecast(spark, sample_dir, output=tmp_path).collect()
    cursor = connect_duckdb(sample_dir).execute(
        "SELECT (branch, sold_at::DATE), round(sum(payout), 2) FROM platform_orders"
        " WHERE platform = 'ZARPIX' AND COLUMNS('branch|sold_at|payout') IS NOT NULL GROUP BY 1"
    )
    daily_totals = dict(cursor.fetchall())
    active_branches = {
        branch
        for branch, sale_date in daily_totals
        if day("02-05") <= sale_date <= day("03-03")
    }
    forecast_keys = [
        (branch, day("03-04") + timedelta(n))
        for branch in active_branches
        for n in range(14)
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, daily_totals.get(key, 0)) for key in forecast_keys],
    )

    model_error = sum(abs(float(row.actual) - row.forecast) for row in rows)
    last_week = [day("02-26") + timedelta(weekday) for weekday in range(7)]
    baseline_error = sum(
        abs(
            row.actual
            - daily_totals.get((row.branch, last_week[row.sale_date.weekday()]), 0)
        )
        for row in rows
    )
    assert model_error <= 0.8 * float(baseline_error)
    assert tuple(read_report_row(spark, tmp_path)) == pytest.approx(
        (model_error, float(baseline_error))
    )


def test_forecast_does_not_leak_future_data(spark, small_dir):
    orders_df = read_table(spark, small_dir, "platform_orders")
    with_future, without_future = (
        collect_rows(
            forecast_payouts(df, day("03-04"), 14), "branch", "sale_date", "forecast"
        )
        for df in (orders_df, orders_df.filter("sold_at < date '2024-03-04'"))
    )
    assert_same_rows(with_future, without_future)


def test_forecast_uses_full_history(spark):
    def make_monday_sales(branch, payouts):
        for weeks_ago, payout in enumerate(payouts, 1):
            yield make_sale(
                weeks_ago,
                str(day("03-04") - timedelta(weeks=weeks_ago)),
                branch,
                payout,
            )

    recent_payouts = [10, 20, 30, 40, 40, 30, 20, 10]
    orders = [
        *make_monday_sales("New", recent_payouts),
        *make_monday_sales("Old", recent_payouts + [90] * 8),
    ]
    orders += [
        *make_monday_sales("Misdated", recent_payouts),
        make_sale(99, "2001-01-02", "Misdated", 5),
    ]
    forecast_df = forecast_payouts(
        make_df(spark, orders, "platform_orders"), day("03-04"), 1
    )
    assert dict(collect_rows(forecast_df, "branch", "forecast")) == {
        "New": 20,
        "Old": 30,
        "Misdated": 20,
    }


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng = random.Random(1)
    anomalies = {(0, 7): (30, 0), (3, 11): (1, -600)}
    orders, movements = [], []
    for branch, base_payout in enumerate([300, 3_000, 9_000, 30_000]):
        for n in range(24):
            sale_date = day("01-22") + timedelta(7 * (n // 4) + n % 4)
            factor, variance = anomalies.get((branch, n), (1, 0))
            payout = round(base_payout * factor * rng.uniform(0.8, 1.2), 2)
            orders.append(
                make_sale(len(orders), str(sale_date), f"Branch {branch}", payout)
            )
            bank_amount = round(payout + variance, 2)
            movements.append(
                make_movement(
                    100 * branch + n, str(sale_date + timedelta(1)), bank_amount
                )
            )
    data_dir = write_inputs(tmp_path, platform_orders=orders, bank_movements=movements)
    top_df = (
        voucher_anomaly_scores(spark, data_dir)
        .filter("place <= 2")
        .select("bank_ref", "reason")
    )
    assert_same_rows(top_df, [("7", "unusual_amount"), ("311", "unusual_variance")])


def test_every_voucher_is_ranked(spark, awkward_dir):
    ranked_df = voucher_anomaly_scores(spark, awkward_dir)
    assert_agrees_with_sql(
        ranked_df.drop("place", "score", "reason"), "settlement_vouchers", awkward_dir
    )
    ranks, scores = zip(*sorted(collect_rows(ranked_df, "place", "score")))
    assert list(ranks) == list(range(1, len(ranks) + 1))
    assert list(scores) == sorted(scores, reverse=True) and scores[-1] >= 0
