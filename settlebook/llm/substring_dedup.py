"""Exact substring deduplication using longest previous factor (LPF) arrays.

A byte is removed if it falls in a window of `min_bytes` that also occurs earlier in the corpus,
that is, if the LPF at the window's start is at least `min_bytes`. The suffix array of a corpus is
too large for one task, so suffixes are partitioned by a short anchor within their first window.
Suffixes that match for a whole window share an anchor and are processed by the same task.

1. Skip runs of windows with a unique anchor. They cannot repeat, so their text is never shuffled.
2. Extract the remaining runs as pieces and deduplicate them, keeping the earliest.
3. Lengthen skewed anchors, up to the whole window, until no group is oversized.
4. Sort the suffixes of each task's pieces and emit those whose LPF is shorter than a window.
   All other windows from step 2 are duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, struct

from settlebook.llm import arrays
from settlebook.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    aggregate_per_key,
    stored,
    materialize_and_clean_up,
)
from settlebook.llm.suffixes import (
    anchor_length,
    anchored_runs,
    longest_previous_factors,
)

_BATCH_BYTES = 2 << 20
_PIECES_PER_BATCH = 1000
_RUN_SCHEMA = "id long, version int, run long"
_PIECE_SCHEMA = "id long, version int, start long, lead long, bytes binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 100, group_pieces: int = 1000
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur earlier in the corpus.

    Returns `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` UTF-8 bytes per row.

    Occurrences are ordered by `doc_id` (nulls last), then by offset within the document. Matches
    may overlap but never cross documents, and a span may end inside a multi-byte character. Null
    text is treated as empty. Duplicate rows count as one document and get the same result; other
    columns are ignored. `group_pieces` limits the pieces per anchor in a task and does not affect
    the result.
    """
    if not 8 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be from 8 to 1000")
    docs = select_keyed_texts(docs)
    runs = stored(_shared_runs(docs, min_bytes), "runs")
    first_runs = materialize_and_clean_up(
        partial(_first_occurrence_runs, docs, runs, min_bytes, group_pieces), "firsts"
    )

    all_runs = runs.unionByName(
        first_runs.withColumnRenamed("run", "first"), allowMissingColumns=True
    )
    aggregations = collect_set("run").alias("runs"), collect_set("first").alias(
        "firsts"
    )
    docs_with_runs = docs.join(
        aggregate_per_key(all_runs, DOC_KEY, *aggregations), DOC_KEY, "left"
    )
    return docs_with_runs.mapInArrow(
        partial(_remove_duplicate_spans, min_bytes), _RESULT_SCHEMA
    )


def _shared_runs(docs: DataFrame, width: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once."""
    runs = docs.mapInArrow(
        partial(_explode_runs, width), f"{_RUN_SCHEMA}, key long, shared boolean"
    )
    return (
        runs.withColumn(
            "shared", expr("shared or count(*) over (partition by key) > 1")
        )
        .filter("shared")
        .select(*DOC_KEY, "run")
    )


def _first_occurrence_runs(
    docs: DataFrame, runs: DataFrame, width: int, group_pieces: int
) -> DataFrame:
    """Return the parts of the shared `runs` whose windows have no earlier occurrence."""
    docs_with_runs = docs.join(
        aggregate_per_key(runs, DOC_KEY, collect_set("run").alias("runs")), DOC_KEY
    )
    pieces = docs_with_runs.mapInArrow(partial(_extract_pieces, width), _PIECE_SCHEMA)
    grouped = _split_large_groups(pieces, width, group_pieces)
    sorted_pieces = grouped.repartition("key").sortWithinPartitions("key")
    return sorted_pieces.mapInArrow(partial(_first_occurrences, width), _RUN_SCHEMA)


def _split_large_groups(pieces: DataFrame, width: int, group_pieces: int) -> DataFrame:
    """Deduplicate pieces and split skewed groups, keeping equal windows under the same `key`."""
    anchor_hash = expr(f"xxhash64(substr(bytes, lead + 1, {anchor_length(width)}))")
    pieces = _deduplicate_pieces(pieces.withColumn("key", anchor_hash))
    small_groups = pieces.limit(0)
    for max_windows in (math.isqrt(width), 1):
        skewed_keys = pieces.groupBy("key").count().filter(f"count > {group_pieces}")
        if (skewed_keys := stored(skewed_keys.select("key"), "crowded")).isEmpty():
            break
        small_groups = small_groups.unionByName(
            pieces.join(skewed_keys, "key", "left_anti")
        )
        pieces = _deduplicate_pieces(
            _split_pieces(
                pieces.join(skewed_keys, "key", "left_semi"), width, max_windows
            )
        )
    return small_groups.unionByName(pieces)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    first_position = F.min(struct(*DOC_KEY, "start")).alias("place")
    dedup_columns = ["key", "lead", "bytes"]
    return stored(
        pieces.groupBy(*dedup_columns)
        .agg(first_position)
        .select(*dedup_columns, "place.*"),
        "pieces",
    )


def _split_pieces(pieces: DataFrame, width: int, max_windows: int) -> DataFrame:
    """Split pieces into parts of up to `max_windows` windows, keyed by the bytes they all cover.

    Windows are assigned to parts by the offset of their anchor, which is the same for equal windows.
    """
    min_lead = f"(lead - length(bytes) + {width})"
    part_max_lead = (
        f"least(nearest + {max_windows - 1}, {width - anchor_length(width)})"
    )
    part_min_leads = (
        f"sequence({min_lead} div {max_windows} * {max_windows}, lead, {max_windows})"
    )
    return (
        pieces.withColumn("nearest", explode(expr(part_min_leads)))
        .withColumn("skipped", expr(f"greatest(lead - {part_max_lead}, 0)"))
        .selectExpr(
            f"xxhash64(substr(bytes, lead - nearest + 1, {width} - {part_max_lead} + nearest)) as key",
            *DOC_KEY,
            "start + skipped as start",
            "lead - skipped as lead",
            f"substr(bytes, skipped + 1, lead - nearest - skipped + {width}) as bytes",
        )
    )


def _pack_runs(
    starts: np.ndarray, counts: np.ndarray, anchor_offsets: np.ndarray | int = 0
) -> pa.Array:
    """Bit-pack each run's start, window count and anchor offset into a single integer."""
    return pa.array(starts << 32 | counts << 16 | anchor_offsets)


def _unpack_runs(runs: pa.Array) -> tuple[np.ndarray, ...]:
    """Unpack lists of runs into flat arrays: the row index and the three `_pack_runs` fields."""
    packed, offsets = arrays.flatten_lists(runs)
    return (
        arrays.segment_ids(offsets),
        packed >> 32,
        packed >> 16 & 0xFFFF,
        packed & 0xFFFF,
    )


def _explode_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run, keyed by anchor hash. Repeats of an anchor within a batch are salted."""
    for batch in arrays.bounded_batches(batches, _BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        starts, counts, anchors, hashes = anchored_runs(data, offsets, width)
        rows = np.searchsorted(offsets, starts, "right") - 1
        _, first_indices, inverse, hash_counts = np.unique(hashes, True, True, True)
        keys = arrays.mix64(hashes + starts.astype(np.uint64))
        keys[first_indices] = hashes[first_indices]
        yield (
            batch.select(DOC_KEY)
            .take(rows)
            .append_column(
                "run", _pack_runs(starts - offsets[rows], counts, anchors - starts)
            )
            .append_column("key", pa.array(keys.view(np.int64)))
            .append_column("shared", pa.array(hash_counts[inverse] > 1))
        )


def _extract_pieces(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, _BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        runs = np.stack(_unpack_runs(batch["runs"]))
        for chunk_start in range(0, runs.shape[1], _PIECES_PER_BATCH):
            rows, starts, counts, anchor_offsets = runs[
                :, chunk_start : chunk_start + _PIECES_PER_BATCH
            ]
            lengths = counts + width - 1
            piece_bytes = data[arrays.ranges(offsets[rows] + starts, lengths)]
            yield (
                batch.select(DOC_KEY)
                .take(rows)
                .append_column("start", pa.array(starts))
                .append_column("lead", pa.array(anchor_offsets))
                .append_column(
                    "bytes",
                    arrays.binary_array(
                        piece_bytes, arrays.lengths_to_offsets(lengths)
                    ),
                )
            )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by `key` into batches of about `_PIECES_PER_BATCH`, never splitting a key."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows["key"].to_numpy()
        boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start = 0
        for end in boundaries[
            np.unique(boundaries // _PIECES_PER_BATCH, return_index=True)[1]
        ]:
            yield rows.slice(start, end - start)
            start = end
        pending = [rows.slice(start)]
    yield from pending


def _first_occurrences(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows whose longest previous factor is shorter than `width`."""
    for batch in _rebatch_by_key(batches):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        counts = np.diff(offsets) - width + 1
        starts = batch["start"].to_numpy()
        doc_keys = np.stack([batch[name].to_numpy() for name in DOC_KEY], axis=1)
        ranks = np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel()
        suffixes = arrays.ranges(offsets[:-1], counts)
        positions = arrays.ranges(ranks << 32 | starts, counts)

        is_first = np.zeros(len(data), bool)
        is_first[suffixes] = (
            longest_previous_factors(data, suffixes, positions, width) < width
        )
        run_starts, run_ends = arrays.find_true_runs(is_first)
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        runs = _pack_runs(
            starts[rows] + run_starts - offsets[rows], run_ends - run_starts
        )
        yield batch.select(DOC_KEY).take(rows).append_column("run", runs)


def _remove_duplicate_spans(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, _BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        is_duplicate = np.zeros(len(data), bool)
        for column, value in (("runs", True), ("firsts", False)):
            rows, starts, counts, _ = _unpack_runs(batch[column])
            is_duplicate[arrays.ranges(offsets[rows] + starts, counts)] = value

        starts, ends = arrays.find_true_runs(is_duplicate)
        ends, rows = ends + width - 1, np.searchsorted(offsets, starts, "right") - 1
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts, ends, rows = (
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
            rows[is_new_span],
        )

        keep_mask = np.ones(len(data), bool)
        keep_mask[arrays.ranges(starts, ends - starts)] = False
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        spans = [pa.array(bounds - offsets[rows]) for bounds in (starts, ends)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(cumulative_removed),
                "spans": arrays.list_array(
                    pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
                ),
                "kept": arrays.binary_array(
                    data[keep_mask], offsets - cumulative_removed
                ),
            }
        )
