"""Incremental updates of the stored journal, voucher and order tables.

When rerun with the same `output`, each job resumes from its last checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from settlebook.config import MARCH_CLOSE, Settings
from settlebook.functions.dates import month_start
from settlebook.operators.journal import JOURNAL_SCHEMA
from settlebook.operators.orders import current_versions
from settlebook.operators.period import filter_since_cutoff
from settlebook.operators.repeats import merge_duplicates
from settlebook.operators.vouchers import VOUCHER_SCHEMA
from settlebook.reconciliation import Books, Reconciliation
from settlebook.session import run_concurrently
from settlebook.sources.sinks import (
    AppendedTable,
    PartitionedTable,
    Progress,
    write_table,
)
from settlebook.sources.storage import resolve_output_folder
from settlebook.sources.tables import SCHEMAS, read_table

MONTHLY_RUNS = (date(2024, 2, 1), date(2024, 3, 1), date(2024, 4, 1))
MAX_CONCURRENT_RUNS = 3
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


class _Watermark(NamedTuple):
    """The latest load time, input row count and config fingerprint of a stored journal."""

    latest: datetime | None
    rows: int
    basis: str

    def as_step(self) -> str:
        return f"{self.latest:{_TIMESTAMP_FORMAT}}-{self.rows}-{self.basis}"

    @classmethod
    def from_step(cls, step: str) -> _Watermark:
        timestamp, row_count, fingerprint = step.split("-")
        return cls(
            datetime.strptime(timestamp, _TIMESTAMP_FORMAT), int(row_count), fingerprint
        )


def _compute_config_fingerprint(
    books: Books, accounts: DataFrame, settings: Settings
) -> str:
    """Hash the inputs that affect every pay date: settings, period and master tables."""
    master_tables = (books.calendar, books.branches, accounts)
    hashes = (
        df.selectExpr("xxhash64(to_json(struct(*))) as hash") for df in master_tables
    )
    checksum = (
        reduce(DataFrame.union, hashes)
        .selectExpr("sum(cast(hash as decimal(28)))")
        .first()
    )
    period_settings = replace(settings, as_of=settings.last_close)
    return hashlib.sha256(f"{period_settings!r} {checksum[0]}".encode()).hexdigest()[
        :16
    ]


def refresh_journal(
    books: Books, accounts: DataFrame, settings: Settings, output: str
) -> DataFrame:
    """Refresh the `current_journal` table through the latest load in `books` and return it.

    Days are matched independently, so only the pay date partitions affected by new rows are
    recomputed and overwritten. The watermark is recorded after the write. The table is fully
    rebuilt if the settings, the period or a master table changed, or if late-arriving rows have
    a load time at or before the previous watermark.
    """
    spark = books.bank.sparkSession
    path = f"{output}/current_journal"
    table = PartitionedTable(spark, path, JOURNAL_SCHEMA, "pay_date")
    previous = max(map(_Watermark.from_step, table.progress.finished()), default=None)
    load_stats, fingerprint = run_concurrently(
        spark,
        books.loads,
        lambda: _compute_config_fingerprint(books, accounts, settings),
    )
    current = _Watermark(*load_stats, fingerprint)
    if (
        current.latest is None
        or current == previous
        or (previous and current.latest < previous.latest)
    ):
        return table.read()

    increment = previous and books.loaded_after(previous.latest)
    if (
        previous
        and previous.basis == fingerprint
        and previous.rows + increment.loads().rows == current.rows
    ):
        if affected_dates := increment.pay_dates(settings):
            reconciliation = Reconciliation.of(
                books.paid_on(affected_dates, settings), settings
            )
            table.replace_partitions(reconciliation.journal(accounts), affected_dates)
    else:
        write_table(
            Reconciliation.of(books, settings).journal(accounts),
            path,
            [table.partition],
        )
    table.progress.record(current.as_step())
    return table.read()


def journal_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Write the journal as of the start of the month, then apply later loads incrementally.

    Writes `current_journal`, overwriting only the pay date partitions that the later rows affect.
    """
    output = resolve_output_folder(spark, output, "journal")
    books = Books.read(spark, data_dir)
    accounts = read_table(spark, data_dir, "ledger_accounts")
    refresh_journal(
        books.loaded_before(settings.last_close), accounts, settings, output
    )
    return refresh_journal(books, accounts, settings, output)


def voucher_history_roll(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = MARCH_CLOSE,
    output: str | None = None,
    run_dates: Sequence[date] = MONTHLY_RUNS,
) -> DataFrame:
    """Roll the open period forward for each run date, leaving closed-period vouchers unchanged.

    Each run reads the rows loaded before its as-of date and overwrites the monthly partitions of
    `voucher_history` from its cutoff onward. `as_of` identifies the run that wrote a voucher.
    """
    history = PartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output, 'history')}/voucher_history",
        f"{VOUCHER_SCHEMA}, as_of date, pay_month date",
        "pay_month",
    )
    books = Books.read(spark, data_dir)

    def build_vouchers(run_settings: Settings) -> DataFrame:
        vouchers = Reconciliation.of(
            books.loaded_before(run_settings.as_of), run_settings
        ).vouchers
        return filter_since_cutoff(vouchers, "pay_date", run_settings).withColumns(
            {"as_of": lit(run_settings.as_of), "pay_month": month_start("pay_date")}
        )

    last_finished = max(history.progress.finished(), default="")
    pending_runs = [
        replace(settings, as_of=day)
        for day in sorted(run_dates)
        if str(day) > last_finished
    ]
    # Runs don't read each other's vouchers, so only the writes need to be sequential.
    for run_batch in batched(pending_runs, MAX_CONCURRENT_RUNS):
        results = run_concurrently(
            spark, *(partial(build_vouchers, run) for run in run_batch)
        )
        for run, vouchers in zip(run_batch, results):
            open_months = [
                month for month in history.partitions() if month >= str(run.cutoff)
            ]
            history.replace_partitions(vouchers, open_months)
            history.progress.record(str(run.as_of))
    return history.read().drop("pay_month")


def voucher_changes(
    spark: SparkSession, data_dir: str, settings: Settings = MARCH_CLOSE
) -> DataFrame:
    """Return the deposits whose match or expected amount changed due to rows loaded this month."""
    books = Books.read(spark, data_dir)

    def get_deposit_outcomes(snapshot: Books, version: str) -> DataFrame:
        vouchers = Reconciliation.of(snapshot, settings).vouchers.filter(
            "outcome <> 'pending'"
        )
        match_expr = f"struct(outcome, trace, expected_amount) as {version}"
        return vouchers.selectExpr("bank_ref", "pay_date", "bank_amount", match_expr)

    old_outcomes, new_outcomes = run_concurrently(
        spark,
        lambda: get_deposit_outcomes(books.loaded_before(settings.last_close), "old"),
        lambda: get_deposit_outcomes(books, "new"),
    )
    comparison_exprs = (
        f"{version}.{column} as {version}_{column}"
        for column in ("outcome", "trace", "expected_amount")
        for version in ("old", "new")
    )
    return (
        old_outcomes.join(new_outcomes.select("bank_ref", "new"), "bank_ref")
        .filter("old <> new")
        .selectExpr("bank_ref", "pay_date", "bank_amount", *comparison_exprs)
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate orders with `current_versions`, without shuffling single-version orders."""
    return merge_duplicates(versions, "order_id", current_versions)


def _order_versions_table(spark: SparkSession, output: str) -> AppendedTable:
    schema = f"{SCHEMAS['platform_orders']}, first_loaded_at timestamp_ntz"
    return AppendedTable(
        spark, f"{output}/order_versions", schema, merge=_get_latest_versions
    )


def read_current_orders(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of each order that `upsert_orders` has stored under `output`."""
    return _get_latest_versions(_order_versions_table(spark, output).read())


def upsert_orders(updates: DataFrame, output: str) -> None:
    """Upsert a load of orders into `order_versions`. Loads may be replayed or arrive out of order.

    Only the latest versions within `updates` are appended. Older versions are superseded on read
    and removed during compaction (merge-on-read), which keeps small loads cheap.
    """
    table = _order_versions_table(updates.sparkSession, output)
    increment = table.next_increment()
    table.compact(increment)
    table.append(
        _get_latest_versions(updates.selectExpr("*", "loaded_at as first_loaded_at")),
        increment,
    )


def orders_upsert_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert orders one monthly load at a time and return the latest version of each order.

    A month is reprocessed if its row count has changed since it was last applied.
    """
    orders = read_table(spark, data_dir, "platform_orders")
    output = resolve_output_folder(spark, output, "orders")
    progress = Progress(spark, f"{_order_versions_table(spark, output).path}/_progress")
    finished_steps = progress.finished()
    for month, row_count in sorted(
        orders.groupBy(month_start("loaded_at")).count().collect()
    ):
        step = f"{month}-{row_count}-rows"
        if step not in finished_steps:
            start = f"date '{month}'"
            updates = orders.filter(
                f"loaded_at >= {start} and loaded_at < add_months({start}, 1)"
            )
            upsert_orders(updates, output)
            progress.record(step)
    return read_current_orders(spark, output)
