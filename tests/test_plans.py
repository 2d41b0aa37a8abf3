"""Tests for query plan properties that affect scalability."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from settlebook.plans.audit import order_settlement_trace
from settlebook.plans.journal import settlement_journal
from settlebook.plans.payments import duplicate_payments, payments_preview
from settlebook.plans.settlement import expected_payouts, platform_deposits
from settlebook.sources.tables import SCHEMAS
from tests.support import make_arrow_table, make_sale, write_inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    deposits_plan = plan_of(platform_deposits(spark, small_dir))
    assert "GreaterThanOrEqual(posted_on,2024-01-01)" in deposits_plan
    assert "EqualTo(platform,ZARPIX)" in deposits_plan
    assert "memo" not in deposits_plan and "Exchange" not in deposits_plan
    payouts_plan = plan_of(expected_payouts(spark, small_dir))
    assert (
        "GreaterThanOrEqual(sold_at,2023-12-02" in payouts_plan
        and "order_id" not in payouts_plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(payments_preview(spark, small_dir))


def test_journal_scans_orders_once_and_avoids_expensive_operators(
    spark, small_dir, plan_of, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plans.append(plan_of(settlement_journal(spark, small_dir)))
    plan_text = "".join(plans)
    assert plan_text.count("platform_orders.parquet") == 1
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Arrow|Pandas", plan_text
    )


@pytest.mark.parametrize("job", [order_settlement_trace, duplicate_payments])
def test_uses_skew_join_when_broadcast_is_disabled(spark, tmp_path, plan_of, job):
    def make_skewed_key(n: int) -> int:
        return 0 if n % 2 else n // 4

    input_dir = write_inputs(tmp_path)
    for name, rows in {
        "platform_orders": [
            make_sale(n, "01-09", str(make_skewed_key(n)), n) for n in range(20_000)
        ],
        "payments": [
            ("a.xlsx", n, make_skewed_key(n), "renta", "5") for n in range(20_000)
        ],
    }.items():
        table = make_arrow_table(rows, SCHEMAS[name])
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=2_000)
    low_threshold_session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "files.openCostInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "3",
    }.items():
        low_threshold_session.conf.set(f"spark.sql.{setting}", value)
    result_df = job(low_threshold_session, input_dir)
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
