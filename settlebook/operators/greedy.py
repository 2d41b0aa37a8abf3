"""Greedy nearest-neighbour matching, repeated until convergence.

Rerunning the nearest stage as Spark jobs could take one pass per row. However, mutual nearest
neighbours can be matched in any order without changing the result. Each task can therefore match
repeatedly within a block of adjacent amounts, provided it skips rows that could depend on data
outside the block. A day that fits in one block finishes in one pass; otherwise the unresolved
rows are repartitioned into new blocks. Between passes, rows of mutually nearest amounts are
matched in bulk, so a heavily skewed amount needs no more passes than a rare one.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.functions.money import cents, from_cents
from settlebook.operators.closest import (
    ToleranceBand,
    match_mutual_nearest,
    neighbouring_levels,
)
from settlebook.operators.ordered import (
    first_per_group,
    has_hot_group,
    max_group_rows,
    occurrence_rank,
    join_by_rank,
    running_totals,
)
from settlebook.operators.period import DAY_KEY
from settlebook.session import register_pickle_by_value
from settlebook.sources.storage import materialize, working_tables

register_pickle_by_value(__name__)

# Unmatched rows have nulls in the other side's two columns; matched pairs populate all four.
_ITEM_COLUMNS = ["bank_id", "bank_cents", "trace_key", "expected_cents"]
_ROW_SCHEMA = pa.schema(
    {
        "platform": pa.string(),
        "pay_date": pa.date32(),
        "bank_id": pa.int64(),
        "bank_cents": pa.int64(),
        "trace_key": pa.string(),
        "expected_cents": pa.int64(),
    }
)
_LEVEL_KEYS = ["cents", *DAY_KEY]
_IS_PAIR = "bank_id is not null and trace_key is not null"
_DEPOSIT, _TRACE = 0, 1


def match_until_stable(
    deposits: DataFrame, expected: DataFrame, band: ToleranceBand
) -> DataFrame:
    """Greedily match pairs within the band's tolerance, closest first, skipping matched items.

    Tie-breaking and the output schema follow `match_mutual_nearest`. A day's null traces are
    treated as one trace.
    """
    keyed = expected.withColumns(
        {
            "trace_key": expr("coalesce(trace, '')"),
            "expected_cents": cents("expected_amount"),
        }
    )
    expected_keys = [*DAY_KEY, "trace_key", "expected_cents"]
    deduplicated = first_per_group(keyed, expected_keys, ["branch_id", "segment"])
    items = deposits.select(
        *DAY_KEY, "bank_id", cents("bank_amount").alias("bank_cents")
    )
    items = items.unionByName(
        keyed.select(*expected_keys).distinct(), allowMissingColumns=True
    )

    items = materialize(items, "unpaired")
    tolerance = band.tolerance
    matches = []
    for attempt in itertools.count():
        with working_tables() as persist:
            blocks, deferred = _cut_into_blocks(items, attempt)
            results = blocks.groupBy(*DAY_KEY, "block").applyInArrow(
                lambda rows: _match_block(rows, tolerance),
                from_arrow_schema(_ROW_SCHEMA),
            )
            results = materialize(results.unionByName(deferred), "settled")
            matches.append(persist(results.where(_IS_PAIR), "settled-in-blocks"))
            undecided = results.where(f"not ({_IS_PAIR})")
            if undecided.isEmpty():
                break
            # A global pass across all blocks resolves at least the closest pair of each day.
            global_pairs = _mutual_pairs(undecided, band).union(
                _star_pairs(undecided, band)
            )
            global_pairs = persist(global_pairs.distinct(), "settled-across")
            if global_pairs.isEmpty():
                break
            matches.append(global_pairs)
            items = undecided.join(global_pairs, "bank_id", "left_anti")
            items = persist(
                items.join(global_pairs, [*DAY_KEY, "trace_key"], "left_anti"),
                "unpaired",
            )

    pairs = reduce(DataFrame.unionByName, matches).join(deduplicated, expected_keys)
    return pairs.select(
        *expected.columns, "bank_id", from_cents("bank_cents").alias("bank_amount")
    )


def _split_by_side(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    deposits = items.where("bank_id is not null").select(
        *DAY_KEY, "bank_id", from_cents("bank_cents").alias("bank_amount")
    )
    expected = (
        items.where("trace_key is not null")
        .selectExpr(
            *DAY_KEY,
            "trace_key as trace",
            "expected_cents",
            "0 as branch_id",
            "'' as segment",
        )
        .withColumn("expected_amount", from_cents("expected_cents"))
    )
    return deposits, expected


def _mutual_pairs(items: DataFrame, band: ToleranceBand) -> DataFrame:
    pairs = match_mutual_nearest(*_split_by_side(items), band)
    derived_columns = {"bank_cents": cents("bank_amount"), "trace_key": col("trace")}
    return pairs.withColumns(derived_columns).select(*DAY_KEY, *_ITEM_COLUMNS)


def _star_pairs(items: DataFrame, band: ToleranceBand) -> DataFrame:
    """Match rows in bulk within each star of the nearest-neighbour graph.

    A star is an amount and its nearest neighbours, provided it is the unique nearest neighbour
    of each. Within a star, the k-th deposit matches the k-th trace, stopping at the first trace
    that has an equal or better candidate at another of its amounts.
    """
    deposit_keys, expected_keys = (
        [*DAY_KEY, column] for column in ("bank_cents", "expected_cents")
    )
    deposit_window, expected_window, trace_window = (
        f"over (partition by {', '.join(keys)})"
        for keys in (deposit_keys, expected_keys, [*DAY_KEY, "trace_key"])
    )
    star_expr = f"""
        case
            when not (paid_best and owed_best) then null
            when every(not paid_best or owed_sole) {deposit_window} then 2 * bank_cents
            when every(not owed_best or paid_sole) {expected_window} then 2 * expected_cents + 1
        end as star"""
    edges = (
        neighbouring_levels(*_split_by_side(items), band)
        .select(*deposit_keys, "expected_cents", "gap")
        .distinct()
        .withColumn("paid_best", expr(f"gap = min(gap) {deposit_window}"))
        .withColumn(
            "paid_sole", expr(f"paid_best and count_if(paid_best) {deposit_window} = 1")
        )
        .withColumn("owed_best", expr(f"gap = min(gap) {expected_window}"))
        .withColumn(
            "owed_sole",
            expr(f"owed_best and count_if(owed_best) {expected_window} = 1"),
        )
        .selectExpr(*deposit_keys, "expected_cents", "gap", star_expr)
    )
    edges = materialize(edges, "links")
    best_per_level = edges.groupBy(*expected_keys).agg(
        expr("min(gap) as gap"), expr("max(star) as star")
    )
    traces = (
        items.select(*expected_keys, "trace_key")
        .join(materialize(best_per_level, "choices"), expected_keys)
        .withColumn("best", expr(f"gap = min(gap) {trace_window}"))
        .withColumn("sure", expr(f"best and count_if(best) {trace_window} = 1"))
    )
    traces = materialize(traces.where("star is not null"), "traces")
    star_keys = [*DAY_KEY, "star"]
    cutoffs = (
        traces.where("not sure").groupBy(*star_keys).agg(expr("min(trace_key) as stop"))
    )
    traces = traces.join(materialize(cutoffs, "stops"), star_keys, "left")
    traces = traces.where("stop is null or trace_key < stop").select(
        *expected_keys, "star", "trace_key"
    )
    stars = materialize(
        edges.where("star is not null").select(*deposit_keys, "star").distinct(),
        "stars",
    )
    deposits = items.select(*deposit_keys, "bank_id").join(stars, deposit_keys)
    return join_by_rank(deposits, traces, star_keys, ["bank_id"], ["trace_key"]).select(
        *DAY_KEY, *_ITEM_COLUMNS
    )


def _cut_into_blocks(items: DataFrame, attempt: int) -> tuple[DataFrame, DataFrame]:
    """Return this pass's rows, each assigned to a `block`, and the rows deferred to a later pass.

    `below` and `above` are the closest amounts outside the block, or null if there are none.
    `undecided` flags rows that represent other rows outside the block.
    """
    if not has_hot_group(items, DAY_KEY):
        single_block_exprs = [
            "0 as block",
            "bigint(null) as below",
            "bigint(null) as above",
        ]
        return items.selectExpr(
            "*", *single_block_exprs, "false as undecided"
        ), items.limit(0)

    # Cap the rows per amount; the last included row is a placeholder for the deferred rows.
    size = max_group_rows(items.sparkSession)
    max_per_level = size // 4 + 2
    tagged = items.selectExpr(
        "*",
        "coalesce(bank_cents, expected_cents) as cents",
        "bank_id is null as is_trace",
    )
    ranked = occurrence_rank(
        tagged, [*_LEVEL_KEYS, "is_trace"], ["bank_id", "trace_key"]
    )
    ranked = materialize(
        ranked.selectExpr("*", f"occurrence > {max_per_level} as waits"), "ranked"
    )
    # Shift the boundaries between passes so rows split in one pass share a block in the next.
    levels, bounds = _assign_blocks(
        ranked.where("not waits"), size, offset=attempt % 2 * size // 2
    )

    assigned = ranked.join(levels, _LEVEL_KEYS)
    split_traces = (
        assigned.where("is_trace")
        .groupBy(*DAY_KEY, "trace_key")
        .agg(expr("min(block) < max(block) or any(waits) as scattered"))
        .where("scattered")
    )
    blocks = (
        assigned.where("is_trace")
        .join(split_traces, [*DAY_KEY, "trace_key"], "left")
        .unionByName(assigned.where("not is_trace"), allowMissingColumns=True)
        .where("not waits")
        .withColumn(
            "undecided", expr(f"occurrence = {max_per_level} or scattered is not null")
        )
        .join(bounds, [*DAY_KEY, "block"])
        .select(*DAY_KEY, *_ITEM_COLUMNS, "block", "below", "above", "undecided")
    )
    return blocks, ranked.where("waits").select(*DAY_KEY, *_ITEM_COLUMNS)


def _assign_blocks(
    rows: DataFrame, size: int, offset: int
) -> tuple[DataFrame, DataFrame]:
    """Assign amounts to blocks of about `size` rows; return the assignments and block bounds."""
    counts = materialize(rows.groupBy(*_LEVEL_KEYS).count(), "levels")
    cum_counts = running_totals(counts, DAY_KEY, ["cents"], {"so_far": col("count")})
    levels = cum_counts.selectExpr(
        *_LEVEL_KEYS, f"(so_far + {offset}) div {size} as block"
    )
    levels = materialize(levels, "level-blocks")
    window = Window.partitionBy(*DAY_KEY).orderBy("block")
    bounds = levels.groupBy(*DAY_KEY, "block").agg(
        lag(F.max("cents")).over(window).alias("below"),
        lead(F.min("cents")).over(window).alias("above"),
    )
    return levels, bounds


class _Candidate(NamedTuple):
    """A candidate match for an item. The best candidate sorts first."""

    gap: int
    their_key: int | str
    their_amount: int
    own_amount: int


class _Block:
    """Matching state for one block. An item is `(_DEPOSIT, bank_id)` or `(_TRACE, trace_key)`."""

    def __init__(self, rows: pa.Table):
        below = rows["below"][0].as_py()
        above = rows["above"][0].as_py()
        self.below = -math.inf if below is None else below
        self.above = math.inf if above is None else above
        self.amounts = defaultdict(list)
        self.undecided = set()
        self.sides = ([], [])
        columns = (rows[name].to_pylist() for name in (*_ITEM_COLUMNS, "undecided"))
        for bank_id, bank_cents, trace, expected_cents, undecided in zip(*columns):
            item, amount = (
                ((_DEPOSIT, bank_id), bank_cents)
                if trace is None
                else ((_TRACE, trace), expected_cents)
            )
            self.amounts[item].append(amount)
            self.sides[item[0]].append((amount, item[1]))
            if undecided:
                self.undecided.add(item)
        for side in self.sides:
            side.sort()

    def first_choice(self, item: tuple, tolerance: int) -> _Candidate | None:
        """Return the best candidate within `tolerance` among the first rows of adjacent amounts."""
        other_side = self.sides[1 - item[0]]
        candidates = []
        for amount in self.amounts[item]:
            idx = bisect_left(other_side, (amount,))
            neighbours = other_side[idx : idx + 1]
            if idx:
                neighbours.append(
                    other_side[bisect_left(other_side, other_side[idx - 1][:1])]
                )
            candidates += [
                _Candidate(abs(other - amount), key, other, amount)
                for other, key in neighbours
            ]
        return min(
            (candidate for candidate in candidates if candidate.gap <= tolerance),
            default=None,
        )

    def sees_all_within(self, item: tuple, gap: int) -> bool:
        return all(
            self.below + gap < amount < self.above - gap
            for amount in self.amounts[item]
        )

    def remove(self, item: tuple) -> None:
        side, key = item
        for amount in self.amounts.pop(item):
            del self.sides[side][bisect_left(self.sides[side], (amount, key))]

    def certain_pairs(self, tolerance: int) -> Iterator[dict]:
        """Yield and remove pairs independent of rows outside the block; drop unmatchable items.

        Follows a nearest-neighbour chain from each item until it reaches a mutual pair, removes
        that pair and resumes from the previous item. Remaining items are marked `undecided`.
        """
        for start in list(self.amounts):
            chain = [start]
            while chain:
                item = chain[-1]
                if item not in self.amounts or item in self.undecided:
                    chain.pop()
                    continue
                best = self.first_choice(item, tolerance)
                partner = best and (1 - item[0], best.their_key)
                within_bounds = self.sees_all_within(
                    item, best.gap if best else tolerance
                )
                if not within_bounds or partner in self.undecided:
                    self.undecided.add(item)
                elif partner is None:
                    self.remove(item)
                elif chain[-2:-1] == [partner]:
                    yield _as_row(item, best.own_amount) | _as_row(
                        partner, best.their_amount
                    )
                    self.remove(item)
                    self.remove(partner)
                else:
                    chain.append(partner)


def _as_row(item: tuple, amount: int) -> dict:
    side, key = item
    if side == _DEPOSIT:
        return {"bank_id": key, "bank_cents": amount}
    return {"trace_key": key, "expected_cents": amount}


def _match_block(rows: pa.Table, tolerance: int) -> pa.Table:
    """Match one block and return its confirmed pairs and undecided rows."""
    block = _Block(rows)
    result = list(block.certain_pairs(tolerance))
    result += [
        _as_row(item, amount)
        for item in block.undecided
        for amount in block.amounts[item]
    ]
    day = {name: rows[name][0].as_py() for name in DAY_KEY}
    return pa.Table.from_pylist([day | row for row in result], _ROW_SCHEMA)
