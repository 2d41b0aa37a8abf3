"""Detect benchmark contamination in training documents.

A short benchmark item has low similarity to a long document that quotes it, so matching uses
containment: the fraction of the item's shingles present in the document. As in LSH Ensemble
(Zhu et al., 2016), the MinHash index is partitioned by set size, which lets containment be
converted to a collision probability. For the partition of items with w to 2w - 1 shingles, each
document is split into blocks of w shingles. An item with containment c then shares a MinHash value
with some block with probability at least c / 2 per permutation, regardless of document length or
shingle position. Each candidate is verified against the full item and document shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length, sort_array, struct

from settlebook.llm import arrays
from settlebook.llm.frames import (
    DOC_KEY,
    nest_documents,
    select_keyed_texts,
    aggregate_per_key,
    stored,
    text_or_empty,
)
from settlebook.operators.ordered import running_totals

MISS_PROBABILITY = 1e-9

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BATCH_BYTES = 1 << 20
_FILTER_MASK = np.uint32(2**20 - 1)
_ITEM_OVERHEAD_BYTES = 64
_MATCH_SCHEMA = "doc_id long, id long, version int, item_id long, containment double"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, matched `item_ids` and maximum `containment` for each row.

    Matching ignores case and ASCII punctuation. Items shorter than a shingle are matched as whole
    phrases. Null and blank texts never match on either side, and clean rows have containment 0.
    Null ids are preserved, duplicate items count once, duplicate documents get the same result,
    and other columns are ignored. The benchmark is broadcast in shards of about `shard_bytes`.
    Each shard requires one scan of the documents, which are never shuffled.
    """
    matches = _find_benchmark_matches(
        docs, benchmark, min_percent, shingle_words, shard_bytes
    )
    item_ids = sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids")
    doc_matches = aggregate_per_key(
        matches, DOC_KEY, item_ids, F.max("containment").alias("containment")
    )
    return (
        select_keyed_texts(docs)
        .join(doc_matches, DOC_KEY, "left")
        .selectExpr(
            "doc_id",
            "item_ids is not null as contaminated",
            "coalesce(item_ids, array()) as item_ids",
            "coalesce(containment, 0d) as containment",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the rows of `docs` that `detect_contamination` would flag, preserving all columns."""
    matches = _find_benchmark_matches(
        docs, benchmark, min_percent, shingle_words, shard_bytes
    )
    contaminated_keys = stored(matches.select(*DOC_KEY).distinct(), "contaminated")
    return (
        nest_documents(docs)
        .join(contaminated_keys, DOC_KEY, "left_anti")
        .select("doc.*")
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int,
    shingle_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Return a row for each (document, item) pair that meets the containment threshold."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    n_permutations = math.ceil(
        math.log(MISS_PROBABILITY) / math.log(1 - min_percent / 200)
    )
    shard_matches = []
    for items in _shard_benchmark(benchmark, shard_bytes):
        indexes = docs.sparkSession.sparkContext.broadcast(
            _build_indexes(items, shingle_words, n_permutations)
        )
        shard_matches.append(
            select_keyed_texts(docs).mapInArrow(
                partial(_search, indexes, min_percent), _MATCH_SCHEMA
            )
        )
    return reduce(lambda a, b: a.union(b), shard_matches)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in shards that exceed `shard_bytes` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items = stored(items, "items")
    item_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        yield items.toArrow()
        return
    items = stored(
        running_totals(items, [], ["item_id", "text"], {"end": item_bytes}), "items"
    )
    for shard in range(math.ceil(total_bytes / shard_bytes)):
        yield items.filter(f"(end - 1) div {shard_bytes} = {shard}").toArrow()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.word_hashes(pc.utf8_lower(texts), _SEPARATORS)


def _build_indexes(
    items: pa.Table, shingle_words: int, n_permutations: int
) -> list[dict]:
    """Build one index for each shingle width the items require."""
    widths = np.minimum(
        np.diff(_words(items["text"].combine_chunks())[1]), shingle_words
    )
    return [
        _build_index(items.filter(widths == width), int(width), n_permutations)
        for width in np.unique(widths[widths > 0])
    ]


def _build_index(items: pa.Table, width: int, n_permutations: int) -> dict:
    """Build an index of item shingle sets and sorted MinHash values partitioned by block size."""
    shingles, offsets = arrays.shingle_hashes(
        *_words(items["text"].combine_chunks()), width
    )
    shingle_sets = list(map(arrays.distinct_sorted, np.split(shingles, offsets[1:-1])))
    sizes = np.array(list(map(len, shingle_sets)))
    shingles = np.concatenate(shingle_sets)
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    low_bits = shingles.astype(np.uint32)
    permutations = arrays.permutations(n_permutations)
    minhashes = np.stack(
        [np.minimum.reduceat(low_bits * a + b, starts) for a, b in permutations], axis=1
    )

    partitions = {}
    block_sizes = 2 ** np.log2(sizes).astype(int)
    for block_size in np.unique(block_sizes):
        item_indices = np.flatnonzero(block_sizes == block_size)
        keys = minhashes[item_indices].ravel()
        sort_order = np.argsort(keys)
        key_filter = np.zeros(_FILTER_MASK + 1, bool)
        key_filter[keys & _FILTER_MASK] = True
        partitions[int(block_size)] = (
            key_filter,
            keys[sort_order],
            item_indices[sort_order // n_permutations].astype(np.int32),
        )
    return {
        "width": width,
        "permutations": permutations,
        "partitions": partitions,
        "item_ids": items["item_id"].combine_chunks(),
        "sets": (shingles, starts, sizes),
    }


def _search(
    indexes: Broadcast, min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, _BATCH_BYTES):
        words = _words(batch["text"])
        for index in indexes.value:
            shingles, offsets = arrays.shingle_hashes(*words, index["width"])
            item_shingles, starts, sizes = index["sets"]
            row_indices = []
            item_indices = []
            containments = []
            for row, candidates in _find_candidates(index, shingles, offsets):
                candidate_shingles = item_shingles[
                    arrays.ranges(starts[candidates], sizes[candidates])
                ]
                in_document = np.isin(
                    candidate_shingles, shingles[offsets[row] : offsets[row + 1]]
                )
                overlap = np.add.reduceat(
                    in_document,
                    arrays.lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=int,
                )
                is_match = 100 * overlap >= min_percent * sizes[candidates]
                row_indices += [row] * is_match.sum()
                item_indices += candidates[is_match].tolist()
                containments += (overlap / sizes[candidates])[is_match].tolist()
            if row_indices:
                matches = batch.drop_columns("text").take(row_indices)
                matches = matches.append_column(
                    "item_id", index["item_ids"].take(item_indices)
                )
                yield matches.append_column("containment", pa.array(containments))


def _find_candidates(
    index: dict, shingles: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, item indices) for each text with a block-level MinHash collision."""
    low_bits = np.pad(
        shingles.astype(np.uint32), (0, -len(shingles) % max(index["partitions"]))
    )
    candidates_by_row: dict[int, list[np.ndarray]] = {}
    for a, b in index["permutations"]:
        permuted = minhashes = low_bits * a + b
        for block_size, (key_filter, keys, item_indices) in index["partitions"].items():
            while len(minhashes) * block_size > len(permuted):
                minhashes = np.minimum(minhashes[::2], minhashes[1::2])
            blocks = np.flatnonzero(key_filter.take(minhashes & _FILTER_MASK))
            starts, ends = (
                keys.searchsorted(minhashes[blocks], side) for side in ("left", "right")
            )
            positions = blocks * block_size + permuted.reshape(-1, block_size)[
                blocks
            ].argmin(axis=1)
            is_hit = (starts < ends) & (positions < len(shingles))
            row_indices = np.searchsorted(offsets, positions[is_hit], "right") - 1
            for row, start, end in zip(
                row_indices.tolist(), starts[is_hit].tolist(), ends[is_hit].tolist()
            ):
                candidates_by_row.setdefault(row, []).append(item_indices[start:end])
    for row, candidates in candidates_by_row.items():
        yield row, np.unique(np.concatenate(candidates))
