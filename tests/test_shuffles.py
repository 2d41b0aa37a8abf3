"""Tests for the shuffle volume of stateful jobs."""

from __future__ import annotations

from collections.abc import Callable

from settlebook.jobs import all_jobs
from settlebook.sources.tables import read_table
from tests.support import assert_agrees_with_sql, make_sale, write_inputs


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_shuffle_ratio(spark, base_dir, job_name: str, orders: list[tuple]) -> float:
    """Verify a job's result and return its shuffle bytes relative to one shuffle of `orders`."""
    input_dir = write_inputs(base_dir, platform_orders=orders)
    run_baseline = (
        read_table(spark, input_dir, "platform_orders").repartition("order_id").toArrow
    )

    def run_job() -> None:
        assert_agrees_with_sql(
            all_jobs()[job_name](spark, input_dir), job_name, input_dir
        )

    return measure_shuffle_bytes(spark, run_job) / measure_shuffle_bytes(
        spark, run_baseline
    )


def make_distinct_sales(count: int) -> list[tuple]:
    return [
        make_sale(n, f"01-{n * 27 // count + 2:02}", f"Local {n}", n + 1)
        for n in range(count)
    ]


def test_landing_shuffles_each_order_once(spark, tmp_path):
    orders = make_distinct_sales(30_000)
    assert (
        measure_shuffle_ratio(
            spark, tmp_path, "stream_order_dedup", orders + orders[:50]
        )
        < 1.7
    )


def test_matching_skips_payouts_on_days_without_deposits(spark, tmp_path):
    orders = [
        *make_distinct_sales(30_000),
        make_sale(-1, "01-09", "Sur|2", -5),
        make_sale(-2, "01-09", None, -5),
    ]
    assert (
        measure_shuffle_ratio(spark, tmp_path, "stream_settlement_vouchers", orders) < 3
    )


def test_upsert_shuffles_only_ids_for_single_version_orders(spark, tmp_path):
    orders = [*make_distinct_sales(30_000), make_sale(1, "01-09", "Sur", 500)]
    assert measure_shuffle_ratio(spark, tmp_path, "orders_upsert_latest", orders) < 1.2
