"""Web capture index sorted by URL key and timestamp, built with an external merge sort.

Each task that reads archives writes its captures as a sorted run to shared storage. The runs are
then range-partitioned into partitions of bounded size, and a loser tree merges the run slices in
each one. A URL's captures can span partitions, which avoids skew from hot URLs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
)

from settlebook.llm.frames import shard_offsets, stored

_SORT_KEYS = ["url_key", "timestamp", "file", "offset"]
_BLOCK_ROWS = 4096
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"(?<host>[^/?#]*?)(?<port>:\d+)?(?=[/?#]|\z)(?<path>[^?#]*)\??(?<query>[^#]*)"
)


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL to a SURT-style key such as `com,example)/a?x=1&y=2`, which sorts by site.

    Ignores case, scheme, user info, a leading `www`, ports 80 and 443, query parameter order
    and the fragment. A null URL maps to an empty string.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, n) for n in range(1, 5)
    )
    labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        array_join(reverse(labels), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        substr(path, lit(2)),
        regexp_replace(sorted_query, "(?s)^(?=.)", "?"),
    )
    return coalesce(key, lit(""))


def write_index(captures: DataFrame, folder: str, range_rows: int = 100_000) -> None:
    """Write `captures` to a new `<folder>/index` table sorted by `url_key` and `timestamp`.

    Timestamps have 14 digits. Ties are broken by `file` and `offset`, and duplicates are
    preserved. Each task merges about `range_rows` captures. Empty input produces an empty index.
    """
    timestamp = coalesce(substring(regexp_replace("date", r"\D", ""), 1, 14), lit(""))
    keyed = captures.drop("shard", "position")
    keyed = keyed.withColumns({"url_key": url_key("url"), "timestamp": timestamp})
    runs = keyed.select(struct("*").alias("capture")).sortWithinPartitions(
        *_capture_order()
    )
    runs = runs.withColumns(
        {"run": spark_partition_id(), "row": monotonically_increasing_id()}
    )
    runs = stored(runs, "runs")

    n_ranges = math.ceil(runs.count() / range_rows)
    n_ranges = max(n_ranges, captures.sparkSession.sparkContext.defaultParallelism)
    slices = runs.repartitionByRange(
        n_ranges, *_capture_order(), "row"
    ).sortWithinPartitions("row")
    slices = slices.withColumn("shard", spark_partition_id())
    merged = slices.mapInArrow(
        _merge_range, slices.select("capture", "shard", "row").schema
    )
    merged.selectExpr("capture.*", "shard", "row as position").write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read captures with their global index `position`. Filters on `url_key` prune files."""
    index = spark.read.parquet(f"{folder}/index")
    offsets = shard_offsets(index, lit(1))
    joined = index.join(broadcast(offsets), "shard")
    joined = joined.withColumn("position", expr("shard_start + position"))
    return joined.select(*index.columns).drop("shard")


def capture_history(spark: SparkSession, folder: str, url: str) -> DataFrame:
    """Return all captures of a URL, oldest first."""
    index = read_index(spark, folder)
    return index.filter(col("url_key") == url_key(lit(url))).orderBy("position")


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge k sorted runs with about log2(k) comparisons per item, breaking ties by run order.

    Each internal node stores the loser of its comparison. After the minimum is emitted, the next
    item from its run is compared only along the path from that run's leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run: int) -> tuple:
        for item in iterators[run]:
            return False, item, run
        return True, None, run

    losers = [None] * k
    winners = [None] * k + [next_entry(run) for run in range(k)]
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if k else (True,)
    while not winner[0]:
        _, item, run = winner
        yield item
        winner, node = next_entry(run), (k + run) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _capture_order() -> list[str]:
    return [f"capture.{name}" for name in _SORT_KEYS]


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    rows = pa.concat_batches(batches)
    starts = np.flatnonzero(np.diff(rows["run"].to_numpy(), prepend=-1)).tolist()

    def iter_keys(start: int, end: int) -> Iterator[tuple]:
        for offset in range(start, end, _BLOCK_ROWS):
            block = rows["capture"][offset : min(offset + _BLOCK_ROWS, end)]
            yield from zip(
                *(block.field(name).to_pylist() for name in _SORT_KEYS),
                range(offset, end),
            )

    merged = loser_tree_merge(
        [iter_keys(*run) for run in zip(starts, [*starts[1:], len(rows)])]
    )
    for i, block in enumerate(batched(merged, _BLOCK_ROWS)):
        sorted_batch = rows.select(["capture", "shard"]).take(
            [key[-1] for key in block]
        )
        yield sorted_batch.append_column(
            "row", pa.array(i * _BLOCK_ROWS + np.arange(len(block)))
        )
