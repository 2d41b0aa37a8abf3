"""Multi-stage reconciliation of bank deposits against expected platform payouts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from settlebook.config import Settings
from settlebook.functions.dates import timestamp_ntz_literal
from settlebook.operators import matching, payouts, vouchers
from settlebook.operators.journal import journal_lines
from settlebook.operators.matching import OpenItems
from settlebook.operators.period import get_platform_deposits, filter_since_cutoff
from settlebook.sources.sinks import filter_partitions, get_partition_values
from settlebook.sources.storage import materialize
from settlebook.sources.tables import read_tables


@dataclass(frozen=True)
class Books:
    """The four input tables required for matching."""

    bank: DataFrame
    orders: DataFrame
    calendar: DataFrame
    branches: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Books:
        table_names = (
            "bank_movements",
            "platform_orders",
            "treasury_calendar",
            "branches",
        )
        return cls(*read_tables(spark, data_dir, *table_names))

    def loaded_before(self, timestamp: date | datetime) -> Books:
        """Keep the rows loaded before `timestamp`. Calendar and branches are not filtered."""
        is_before = col("loaded_at") < timestamp_ntz_literal(timestamp)
        return replace(
            self, bank=self.bank.filter(is_before), orders=self.orders.filter(is_before)
        )

    def loaded_after(self, timestamp: date | datetime) -> Books:
        """Keep the movements and orders loaded after `timestamp`."""
        is_after = col("loaded_at") > timestamp_ntz_literal(timestamp)
        return replace(
            self, bank=self.bank.filter(is_after), orders=self.orders.filter(is_after)
        )

    def loads(self) -> Row:
        """Return the `latest` load time and total number of `rows` across movements and orders."""
        load_times = self.bank.select("loaded_at").union(
            self.orders.select("loaded_at")
        )
        return load_times.selectExpr(
            "max(loaded_at) as latest", "count(*) as rows"
        ).first()

    def pay_dates(self, settings: Settings) -> list[str]:
        """Return the pay dates affected by the movements and orders, as ISO strings."""
        deposit_dates = get_platform_deposits(self.bank, settings).select("pay_date")
        payout_dates = payouts.add_batch_and_pay_dates(
            self.orders, self.calendar, settings
        ).select("pay_date")
        return get_partition_values(deposit_dates.union(payout_dates), "pay_date")

    def paid_on(self, pay_dates: Collection[date | str], settings: Settings) -> Books:
        """Keep the movements and orders that affect any of `pay_dates`."""
        return replace(
            self,
            bank=filter_partitions(self.bank, "posted_on", pay_dates),
            orders=payouts.filter_orders_by_pay_date(
                self.orders, self.calendar, pay_dates, settings
            ),
        )


class Reconciliation:
    """Matches deposits to expected payouts by exact amount, then by fee, then by nearest amount.

    Each stage is a cached property evaluated on first access. Results that are read more than
    once downstream are materialized, so the orders are scanned only once.

    `exact`, `fee` and `nearest` hold each stage's matches. `at_start` and `after_<stage>` hold
    the open items before and after them. `vouchers` combines `matches`, `pending` and `surplus`.
    """

    def __init__(
        self, deposits: DataFrame, expectations: DataFrame, settings: Settings
    ):
        self.deposits = deposits
        self.settings = settings
        self._expectations = expectations

    @classmethod
    def of(cls, books: Books, settings: Settings) -> Reconciliation:
        batches = payouts.expected_payouts(books.orders, books.calendar, settings)
        expectations = payouts.build_branch_expectations(
            batches, books.branches, settings
        )
        return cls(get_platform_deposits(books.bank, settings), expectations, settings)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> Reconciliation:
        return cls.of(Books.read(spark, data_dir), settings)

    @cached_property
    def expectations(self) -> DataFrame:
        return materialize(self._expectations, "expectations")

    @cached_property
    def at_start(self) -> OpenItems:
        positive, _ = payouts.split_by_sign(self.expectations)
        return OpenItems(self.deposits, positive)

    @cached_property
    def _exact_stage(self) -> DataFrame:
        return materialize(
            matching.exact_stage(*self.at_start.to_match()), "exact-stage"
        )

    @cached_property
    def exact(self) -> DataFrame:
        return self._exact_stage.filter("paired").drop("paired")

    @cached_property
    def after_exact(self) -> OpenItems:
        unmatched_deposits = self._exact_stage.filter("not paired").select(
            *self.deposits.columns
        )
        unmatched_payouts = matching.open_items(
            self.at_start.expected, self.exact, ["trace"]
        )
        return OpenItems(
            unmatched_deposits, materialize(unmatched_payouts, "open-expectations")
        )

    @cached_property
    def fee(self) -> DataFrame:
        pairs = matching.match_fee(*self.after_exact.to_match(), self.settings)
        return materialize(pairs, "fee-matches")

    @cached_property
    def after_fee(self) -> OpenItems:
        return self.after_exact.without(self.fee)

    @cached_property
    def nearest(self) -> DataFrame:
        pairs = matching.match_nearest(*self.after_fee.to_match(), self.settings)
        return materialize(pairs, "nearest-matches")

    @cached_property
    def after_nearest(self) -> OpenItems:
        return self.after_fee.without(self.nearest)

    @cached_property
    def matches(self) -> DataFrame:
        return matching.all_matches(self.exact, self.fee, self.nearest)

    @cached_property
    def pending(self) -> DataFrame:
        _, nonpositive = payouts.split_by_sign(self.expectations)
        return vouchers.build_pending_outcomes(nonpositive)

    @cached_property
    def surplus(self) -> DataFrame:
        return vouchers.surplus_deposits(self.after_fee.deposits, self.nearest)

    @cached_property
    def unpaid(self) -> DataFrame:
        """Expected payouts in the open period that no stage matched. They have no voucher."""
        return filter_since_cutoff(
            self.after_nearest.expected, "pay_date", self.settings
        )

    @cached_property
    def vouchers(self) -> DataFrame:
        # Only pending items need consolidating, since every other outcome has a unique deposit.
        pending = vouchers.consolidate_vouchers(self.pending)
        outcomes = vouchers.union_outcomes(self.matches, pending, self.surplus)
        return vouchers.classify_variance(outcomes, self.settings)

    @cached_property
    def matched_vouchers(self) -> DataFrame:
        """The vouchers that have both a deposit and an expected payout."""
        return self.vouchers.filter("outcome not in ('pending', 'surplus')")

    def journal(self, accounts: DataFrame) -> DataFrame:
        return journal_lines(
            materialize(self.vouchers, "vouchers"), accounts, self.settings
        )


def reconcile(
    bank: DataFrame,
    orders: DataFrame,
    calendar: DataFrame,
    branches: DataFrame,
    accounts: DataFrame,
    settings: Settings | None = None,
) -> DataFrame:
    """Reconcile the inputs into a double-entry journal. The as-of date defaults to today."""
    books = Books(bank, orders, calendar, branches)
    return Reconciliation.of(books, settings or Settings()).journal(accounts)
