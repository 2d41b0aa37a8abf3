"""Tests that stateful jobs produce the same tables after a failure and restart."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from settlebook import Books
from settlebook.config import MARCH_CLOSE
from settlebook.jobs import all_jobs
from settlebook.operators.ordered import MAX_GROUP_ROWS
from settlebook.plans.upkeep import read_current_orders, refresh_journal, upsert_orders
from settlebook.sources import sinks
from settlebook.sources.sinks import (
    AppendedTable,
    PartitionedTable,
    Progress,
    claim,
    get_partition_values,
)
from settlebook.sources.tables import SCHEMAS, read_table
from settlebook.streaming.landing import landed_orders_table, start_order_landing
from settlebook.streaming.runner import prefilter_by_keys, read_table_stream
from settlebook.streaming.vouchers import start_reconciliation, vouchers_table
from tests.support import (
    make_arrow_table,
    assert_agrees_with_sql,
    assert_same_rows,
    day,
    make_df,
    make_movement,
    collect_rows,
    make_sale,
    make_weekday_calendar,
    write_inputs,
)

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: type, method: str, call: int, instead=None) -> Iterator[None]:
    """Inject a failure after the given call of a method. If set, `instead` replaces that call."""
    original = getattr(owner, method)
    call_counter = iter(range(1, 1000))

    def inject_failure(*args):
        if next(call_counter) != call:
            return original(*args)
        (instead or original)(*args)
        raise RuntimeError(STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def lose_partitions(table: PartitionedTable, rows) -> None:
    """Simulate a worst-case partial overwrite: old rows deleted, new rows not yet written."""
    claim(table.spark, table.path)
    table._overwrite_empty(get_partition_values(rows, table.partition))


@pytest.mark.parametrize(
    "name, call",
    [
        ("journal_incremental_refresh", 1),
        ("voucher_history_roll", 2),
        ("stream_deposit_totals", 2),
        ("stream_expected_payouts", 2),
        ("stream_settlement_vouchers", 3),
    ],
)
def test_recovers_from_failure_during_overwrite(
    spark, awkward_dir, tmp_path, name, call
):
    job = all_jobs()[name]
    with stopped_at(
        PartitionedTable, "_overwrite_filled", call, instead=lose_partitions
    ):
        job(spark, awkward_dir, output=tmp_path)
    assert_agrees_with_sql(job(spark, awkward_dir, output=tmp_path), name, awkward_dir)


@pytest.mark.parametrize(
    "name, call",
    [
        ("stream_order_dedup", 4),
        ("stream_reversal_alerts", 4),
        ("orders_upsert_latest", 2),
    ],
)
def test_recovers_from_failure_before_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch, name, call
):
    monkeypatch.setattr(sinks, "PARTS_PER_MERGE", 2)
    job = all_jobs()[name]
    with stopped_at(AppendedTable, "append", call):
        job(spark, awkward_dir, output=tmp_path)
    assert_agrees_with_sql(job(spark, awkward_dir, output=tmp_path), name, awkward_dir)


def test_compaction_limits_directory_count_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "PARTS_PER_MERGE", 2)
    table = AppendedTable(spark, str(tmp_path), "id bigint")
    for increment in range(7):
        if increment == 4:
            with stopped_at(AppendedTable, "_write", 1):
                table.compact(increment)
            assert_same_rows(table.read(), [(n,) for n in range(increment)])
        for _ in range(2):
            table.compact(increment)
            assert_same_rows(
                table.read(before=increment), [(n,) for n in range(increment)]
            )
            table.append(spark.range(increment, increment + 1), increment)
    assert_same_rows(table.read(), [(n,) for n in range(7)])
    assert len(list(tmp_path.glob("level=*/increment=*"))) == 3


def test_small_upsert_does_not_rewrite_existing_files(spark, awkward_dir, tmp_path):
    upsert_orders(read_table(spark, awkward_dir, "platform_orders"), str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    correction = make_sale(1, "01-09", "Sur", 5, loaded_at=datetime(2030, 1, 1))
    upsert_orders(make_df(spark, [correction], "platform_orders"), str(tmp_path))
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 1
    )
    assert (
        collect_rows(read_current_orders(spark, str(tmp_path)).filter("order_id = 1"))[
            0
        ][:6]
        == correction
    )


def test_prefilter_drops_unrelated_keys_without_shuffle(spark):
    filtered_df = prefilter_by_keys(spark.range(100_000), spark.range(5, 8), "id")
    assert {5, 6, 7} <= {
        row.id for row in filtered_df.collect()
    } and filtered_df.count() < 10
    assert (
        filtered_df.rdd.getNumPartitions()
        == spark.range(100_000).rdd.getNumPartitions()
    )


@contextmanager
def losing_shuffle_output(spark, times: int) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output twice a second."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if stop_event.wait(0.5):
                return
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("name", ["settlement_journal", "deposit_audit_sample"])
def test_shuffle_output_loss_does_not_change_results(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "2")
    with losing_shuffle_output(spark, times=20):
        assert_agrees_with_sql(
            all_jobs()[name](session, awkward_dir), name, awkward_dir
        )


def test_history_resumes_from_first_incomplete_run(spark, awkward_dir, tmp_path):
    job = all_jobs()["voucher_history_roll"]
    with stopped_at(Progress, "record", 2):
        job(spark, awkward_dir, output=tmp_path)
    files_before = sorted(tmp_path.glob("voucher_history/pay_month=2024-01-01/*"))
    assert_agrees_with_sql(
        job(spark, awkward_dir, output=tmp_path), job.__name__, awkward_dir
    )
    assert files_before and files_before == sorted(
        tmp_path.glob("voucher_history/pay_month=2024-01-01/*")
    )


def test_refresh_overwrites_or_clears_only_affected_partitions(spark, tmp_path):
    late_ts = datetime(2024, 3, 5)
    input_dir = write_inputs(
        tmp_path / "tables",
        bank_movements=[make_movement(1, "02-09", 40)],
        platform_orders=[
            make_sale(1, "01-13", "Sur", -5),
            make_sale(2, "01-14", "Sur", 9, loaded_at=late_ts),
        ],
    )
    books = Books.read(spark, input_dir)
    accounts_df = read_table(spark, input_dir, "ledger_accounts")

    def run_refresh(snapshot: Books, settings=MARCH_CLOSE) -> set:
        journal_df = refresh_journal(snapshot, accounts_df, settings, str(tmp_path))
        return set(collect_rows(journal_df, "pay_date", "status"))

    surplus = (day("02-09"), "surplus")
    assert run_refresh(books.loaded_before(late_ts)) == {
        surplus,
        (day("01-16"), "pending"),
    }
    files_before = sorted(tmp_path.glob("current_journal/pay_date=2024-02-09/*"))
    assert (
        run_refresh(books)
        == run_refresh(books)
        == run_refresh(books.loaded_before(late_ts))
        == {surplus}
    )
    assert run_refresh(books, replace(MARCH_CLOSE, as_of=day("03-16"))) == {surplus}
    assert files_before == sorted(
        tmp_path.glob("current_journal/pay_date=2024-02-09/*")
    )
    assert run_refresh(books, replace(MARCH_CLOSE, as_of=day("05-01"))) == set()


def test_refresh_detects_backdated_loads_and_master_data_changes(spark, tmp_path):
    def run_refresh(**tables) -> set:
        input_dir = write_inputs(tmp_path / "tables", **tables)
        books = Books.read(spark, input_dir)
        accounts_df = read_table(spark, input_dir, "ledger_accounts")
        journal_df = refresh_journal(books, accounts_df, MARCH_CLOSE, str(tmp_path))
        return set(collect_rows(journal_df, "outcome", "branch_id"))

    tables = {"bank_movements": [make_movement(1, "01-10", 40)]}
    assert run_refresh(**tables) == {("surplus", None)}
    tables["platform_orders"] = [
        make_sale(1, "01-09", "Sur", 40, loaded_at=datetime(2024, 1, 10))
    ]
    assert run_refresh(**tables) == {("exact", None)}
    assert run_refresh(**tables, branches=[(7, "Sur", None, None, "1")]) == {
        ("exact", 7)
    }


def test_upsert_handles_repeated_and_out_of_order_loads(spark, awkward_dir, tmp_path):
    orders_df = read_table(spark, awkward_dir, "platform_orders")
    for month in (3, 1, 3, 2):
        upsert_orders(orders_df.filter(f"month(loaded_at) = {month}"), str(tmp_path))
    current_df = read_current_orders(spark, str(tmp_path))
    assert_agrees_with_sql(current_df, "orders_upsert_latest", awkward_dir)


def write_input_file(base_dir, table_name: str, *rows: tuple) -> None:
    source_dir = base_dir / table_name
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def test_landing_drops_duplicates_and_keeps_corrections(spark, tmp_path):
    original = make_sale(1, "01-09", None, 5)
    corrected = make_sale(1, "01-09", None, 6)
    duplicate = make_sale(1, "01-09", None, 5, loaded_at=datetime(2030, 1, 1))
    for batch in (
        [original, original, make_sale(2, None, "Sur", None)],
        [],
        [duplicate, corrected],
    ):
        write_input_file(tmp_path, "platform_orders", *batch)
        orders_df = read_table_stream(
            spark, f"{tmp_path}/platform_orders", "platform_orders", 1
        )
        start_order_landing(orders_df, str(tmp_path)).awaitTermination()
    landed_df = landed_orders_table(spark, str(tmp_path)).read().drop("sale_date")
    assert_same_rows(landed_df, [original[:5], corrected[:5]])
    quarantine_df = spark.read.parquet(f"{tmp_path}/order_quarantine")
    assert collect_rows(quarantine_df, "order_id", "reason") == [
        (2, "null_sold_at, null_payout")
    ]


def test_streaming_reconciliation_updates_vouchers(spark, tmp_path):
    write_input_file(tmp_path, "bank_movements", make_movement(1, "01-10", 100))
    write_input_file(tmp_path, "platform_orders", make_sale(1, "02-05", "Sur", -5))
    books = Books(
        read_table_stream(spark, f"{tmp_path}/bank_movements", "bank_movements", 1),
        read_table_stream(spark, f"{tmp_path}/platform_orders", "platform_orders", 1),
        make_df(spark, make_weekday_calendar(), "treasury_calendar"),
        make_df(spark, [], "branches"),
    )
    query = start_reconciliation(
        books, MARCH_CLOSE, str(tmp_path), interval="100 milliseconds"
    )

    def await_outcomes() -> list[str]:
        query.processAllAvailable()
        return sorted(
            row.outcome for row in vouchers_table(spark, str(tmp_path)).read().collect()
        )

    try:
        assert await_outcomes() == ["pending", "surplus"]
        write_input_file(
            tmp_path,
            "platform_orders",
            make_sale(2, "01-09", "Sur", 100),
            make_sale(3, "02-05", "Sur", 6),
        )
        assert await_outcomes() == ["exact"]
        write_input_file(tmp_path, "platform_orders", make_sale(4, "01-09", "Sur", 900))
        assert await_outcomes() == ["surplus"]
    finally:
        query.stop()
