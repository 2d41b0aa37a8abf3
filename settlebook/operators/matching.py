"""Exact, fee and nearest matching stages, and the open items remaining after each."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from settlebook.config import Settings
from settlebook.operators.closest import ToleranceBand, match_mutual_nearest
from settlebook.operators.ordered import join_by_rank
from settlebook.operators.period import DAY_KEY
from settlebook.session import run_concurrently
from settlebook.sources.storage import materialize

BRANCH_COLUMNS = ["branch", "branch_id", "segment", "mapping", "trace"]
PAIR_COLUMNS = [
    "bank_id",
    "pay_date",
    *BRANCH_COLUMNS,
    "bank_amount",
    "expected_amount",
]
EXPECTATION_ORDER = ["trace", "branch_id", "segment"]


def exact_stage(deposits: DataFrame, expected: DataFrame) -> DataFrame:
    """Return all deposits with a `paired` flag and their `match_exact` expectation, if any."""
    joined = join_by_rank(
        deposits,
        expected.withColumnRenamed("expected_amount", "bank_amount"),
        keys=["bank_amount", *DAY_KEY],
        left_order=["bank_id"],
        right_order=EXPECTATION_ORDER,
        keep_left=True,
    )
    return joined.withColumn("expected_amount", expr("if(paired, bank_amount, null)"))


def match_exact(deposits: DataFrame, expected: DataFrame) -> DataFrame:
    """Match equal same-day amounts 1:1, ordering deposits by `bank_id`, expectations by trace."""
    return exact_stage(deposits, expected).filter("paired").drop("paired")


def fee_band(settings: Settings) -> ToleranceBand:
    """Return the tolerance band for differences attributed to the platform fee."""
    return ToleranceBand.of(settings.fee, settings.fee_tolerance)


def nearest_band(settings: Settings) -> ToleranceBand:
    """Return the tolerance band for the final, nearest-amount stage."""
    return ToleranceBand.of(0, settings.max_diff)


def match_fee(
    deposits: DataFrame, expected: DataFrame, settings: Settings
) -> DataFrame:
    """Match same-day mutual best candidates whose amounts differ by the fee, within tolerance."""
    return match_mutual_nearest(deposits, expected, fee_band(settings))


def match_nearest(
    deposits: DataFrame, expected: DataFrame, settings: Settings
) -> DataFrame:
    """Match same-day amounts that are mutual nearest neighbours and at most `max_diff` apart."""
    return match_mutual_nearest(deposits, expected, nearest_band(settings))


def open_items(df: DataFrame, matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in `matched`. Rows with a null key are always kept."""
    return df.join(matched, list(keys), "left_anti")


def matched_keys(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys matched by a stage."""
    return matches.select(*keys).distinct()


def consumed_keys(exact: DataFrame, fee: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys matched by either the exact or the fee stage."""
    return matched_keys(exact.select(*keys).union(fee.select(*keys)), keys)


def all_matches(exact: DataFrame, fee: DataFrame, nearest: DataFrame) -> DataFrame:
    """Union the matches from all stages, with the stage name in `outcome`."""
    exact, fee, nearest = (
        pairs.selectExpr("platform", *PAIR_COLUMNS, f"'{stage}' as outcome")
        for stage, pairs in (("exact", exact), ("fee", fee), ("nearest", nearest))
    )
    return exact.union(fee).union(nearest)


def open_item_counts(deposits: DataFrame, expected: DataFrame) -> DataFrame:
    """Count rows per day and `side` ('bank' or 'expected')."""
    combined = deposits.selectExpr(*DAY_KEY, "'bank' as side").union(
        expected.selectExpr(*DAY_KEY, "'expected' as side")
    )
    return combined.groupBy(*DAY_KEY, "side").agg(expr("count(*) as open_items"))


@dataclass(frozen=True)
class OpenItems:
    """Deposits and positive expectations that have not been matched yet."""

    deposits: DataFrame
    expected: DataFrame

    def to_match(self) -> tuple[DataFrame, DataFrame]:
        """Return both sides, with expectations projected to the columns needed in a match."""
        return self.deposits, self.expected.selectExpr(
            *DAY_KEY, *BRANCH_COLUMNS, "expected_amount"
        )

    def without(self, matches: DataFrame) -> OpenItems:
        """Exclude the items in `matches`. Matching one row of a trace excludes all its rows."""
        return OpenItems(
            open_items(self.deposits, matches, ["bank_id"]),
            open_items(self.expected, matches, ["trace"]),
        )

    def materialized(self) -> OpenItems:
        """Materialize both sides as working tables for steps that read them multiple times."""
        return OpenItems(
            *run_concurrently(
                self.deposits.sparkSession,
                lambda: materialize(self.deposits, "open-deposits"),
                lambda: materialize(self.expected, "open-expectations"),
            )
        )
