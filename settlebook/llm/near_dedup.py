"""Near-duplicate document detection using min-max hashing (Ji et al., 2013).

Each permutation of the shingles yields two signature values: its minimum and its maximum. Each
matches between two documents with probability equal to their Jaccard similarity, so half as many
permutations give an estimate that is unbiased, like MinHash, with slightly lower variance.

Documents that match in a signature band share an LSH bucket, and each is compared only with the
bucket's first document. This resolves duplicate clusters of any size. Documents in buckets that
still span several clusters are rebucketed by their rarest shingles (prefix filtering), which
loses no matches and separates documents that merely quote the same passage. Every match is
verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr, struct

from settlebook.llm import arrays
from settlebook.llm.components import (
    cross_group_pairs,
    distinct_pairs,
    mixed_buckets,
    find_component_roots,
    with_contents,
    merge_components,
    with_root,
)
from settlebook.llm.frames import (
    DOC_KEY,
    nest_documents,
    select_keyed_texts,
    aggregate_per_key,
    stored,
    materialize_and_clean_up,
)
from settlebook.operators.ordered import top_per_group

_NODE_TYPE = "struct<id: long, version: int>"
_BATCH_BYTES = 1 << 19
_INITIAL_PROBES = 4
# Spark applies a per-group limit before the shuffle only up to this many rows per group.
_MAX_PROBES = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold, shingle size and LSH banding parameters.

    With the defaults, a pair exactly at the threshold is missed with probability 1 in 4 million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 56
    band_values: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.bands % 2:
            raise ValueError(
                "percent must be from 1 to 100, and the number of bands even"
            )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`.

    Text is ASCII-lowercased and split on ASCII whitespace; shingles are compared by 64-bit hash.
    A text shorter than a shingle counts as one shingle. Null and blank texts never match.
    Null ids sort last, duplicate rows get the same result, and other columns are ignored.
    """
    return _cluster_documents(docs, similarity).selectExpr(
        "doc_id",
        "size as n_shingles",
        "if(root.id = node.id, doc_id, root.id) as component_id",
        "root.id = node.id as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of `docs`, with all its columns, per `near_duplicates` cluster."""
    clusters = materialize_and_clean_up(
        partial(_cluster_documents, docs, similarity), "groups"
    )
    root_docs = nest_documents(docs).join(
        clusters.filter("node = root").select("node.*"), DOC_KEY, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    return (
        root_docs.withColumn("repeat", row_number).filter("repeat = 1").select("doc.*")
    )


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_values: int
) -> np.ndarray:
    """Return each set's signature: its minima, then its maxima, under `n_values / 2` permutations."""
    non_empty = np.flatnonzero(np.diff(offsets))
    extremes = np.zeros((2, n_values // 2, len(offsets) - 1), np.uint32)
    low_bits = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(low_bits)
    for i, (a, b) in enumerate(arrays.permutations(n_values // 2)):
        np.multiply(low_bits, a, out=permuted)
        permuted += b
        extremes[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        extremes[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return extremes.reshape(n_values, -1).T


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `node`, shingle set `size` and cluster `root`."""
    nodes = select_keyed_texts(docs).select(
        "doc_id", struct(*DOC_KEY).alias("node"), "text"
    )
    schema = (
        f"doc_id long, node {_NODE_TYPE}, size long, digest binary, buckets array<long>"
    )
    sketches = stored(
        nodes.mapInArrow(partial(_compute_signatures, similarity), schema), "sketches"
    )

    # Documents with identical shingle sets are represented by their smallest node.
    representatives = stored(
        aggregate_per_key(sketches, ["digest"], F.min("node").alias("node")), "firsts"
    )
    sets = (
        sketches.filter("size > 0")
        .join(representatives, "node", "left_semi")
        .dropDuplicates(["node"])
    )
    roots = _build_components(
        stored(sets.select("node", "size", "buckets"), "sets"), nodes, similarity
    )
    return sketches.join(
        with_root(representatives, roots).drop("node"), "digest"
    ).select("doc_id", "node", "size", expr("if(size = 0, node, root) as root"))


def _build_components(
    sets: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the similarity graph's connected component roots without an all-pairs comparison."""
    members = sets.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = aggregate_per_key(
        members, ["bucket"], count("*").alias("crowd")
    ).filter("crowd > 1")
    members = stored(members.join(shared_buckets, "bucket", "left_semi"), "members")
    candidate_nodes = nodes.join(
        aggregate_per_key(members, ["node"], count("*")), "node", "left_semi"
    )
    contents = stored(
        candidate_nodes.select("node", "text").dropDuplicates(["node"]), "contents"
    )

    member = struct("node", "size")
    representatives = aggregate_per_key(members, ["bucket"], F.min(member).alias("b"))
    initial_pairs = (
        members.select("bucket", member.alias("a"))
        .join(representatives, "bucket")
        .filter("a <> b")
    )
    initial_pairs = stored(initial_pairs, "others")
    roots = find_component_roots(_verify_pairs(initial_pairs, contents, similarity))
    unresolved_nodes = (
        mixed_buckets(initial_pairs.select("bucket", "a.node"), roots)
        .select("node")
        .distinct()
    )
    members = _prefix_filter_buckets(
        contents.join(unresolved_nodes, "node", "left_semi"), similarity
    )

    n_probes = _INITIAL_PROBES
    while not (members := stored(mixed_buckets(members, roots), "members")).isEmpty():
        probe_order = [expr("size - reach"), "node"]
        probes = stored(
            top_per_group(members, ["bucket"], probe_order, n_probes), "probes"
        )
        can_match = _overlap_condition(
            "least(a.reach, b.reach)", "a.size + b.size", similarity
        )
        pairs = cross_group_pairs(members, probes).filter(can_match)
        roots = merge_components(roots, _verify_pairs(pairs, contents, similarity))
        members = _filter_by_overlap_bound(
            members.join(probes, ["bucket", "node"], "left_anti"), similarity
        )
        n_probes = min(16 * n_probes, _MAX_PROBES)
    return roots


def _prefix_filter_buckets(
    contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Create a `bucket` for each shingle that could be the rarest one shared by a matching pair.

    The pair's overlap is then bounded by `reach`, the number of a document's shingles from that
    one onward in rarest-first order.
    """
    schema = f"node {_NODE_TYPE}, size long, shingles array<long>"
    sets = stored(
        contents.mapInArrow(partial(_explode_shingles, similarity), schema), "shingles"
    )
    members = sets.select("node", "size", explode("shingles").alias("bucket"))
    shared_buckets = aggregate_per_key(
        members, ["bucket"], count("*").alias("crowd")
    ).filter("crowd > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("crowd"), "bucket")
    max_overlap = F.row_number().over(frequency_window)
    ranked = members.join(shared_buckets, "bucket").withColumn("reach", max_overlap)
    prefixes = ranked.filter(f"100L * reach >= {similarity.percent} * size").drop(
        "crowd"
    )
    return _filter_by_overlap_bound(stored(prefixes, "prefixes"), similarity)


def _filter_by_overlap_bound(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot meet the threshold even against the smallest set in their bucket."""
    min_sizes = aggregate_per_key(members, ["bucket"], F.min("size").alias("smallest"))
    can_match = _overlap_condition("reach", "size + smallest", similarity)
    return members.join(min_sizes, "bucket").filter(can_match).drop("smallest")


def _overlap_condition(
    overlap: str, size_sum: str, similarity: SimilarityConfig
) -> str:
    return f"{100 + similarity.percent}L * {overlap} >= {similarity.percent} * ({size_sum})"


def _verify_pairs(
    pairs: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs whose exact Jaccard similarity meets the threshold."""
    size_filtered = pairs.filter(
        _overlap_condition("least(a.size, b.size)", "a.size + b.size", similarity)
    )
    candidates = with_contents(distinct_pairs(size_filtered), contents)
    return candidates.mapInArrow(
        partial(_verify_pair_batches, similarity), f"a {_NODE_TYPE}, b {_NODE_TYPE}"
    )


def _shingles(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.word_hashes(pc.ascii_lower(texts), arrays.WHITE_SPACE)
    return arrays.shingle_hashes(*words, similarity.shingle_words)


def _as_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return list(map(arrays.distinct_sorted, np.split(shingles, offsets[1:-1])))


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, _BATCH_BYTES):
        shingles = _shingles(batch["text"], similarity)
        signatures = min_max_signatures(
            *shingles, similarity.bands * similarity.band_values
        )
        buckets = arrays.mix64(np.arange(1, similarity.bands + 1, dtype=np.uint64))
        for band_row in range(similarity.band_values):
            buckets = arrays.mix64(
                buckets + signatures[:, band_row :: similarity.band_values]
            )
        sets = _as_sets(*shingles)
        offsets = np.arange(len(batch) + 1) * similarity.bands
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, sets), pa.int64()))
            .append_column(
                "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            )
            .append_column(
                "buckets", arrays.list_array(buckets.ravel().view(np.int64), offsets)
            )
        )


def _explode_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, _BATCH_BYTES):
        sets = _as_sets(*_shingles(batch["text"], similarity))
        sizes = np.array(list(map(len, sets)))
        shingles = arrays.list_array(
            np.concatenate(sets).view(np.int64), arrays.lengths_to_offsets(sizes)
        )
        yield pa.record_batch(
            {"node": batch["node"], "size": sizes, "shingles": shingles}
        )


def _verify_pair_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def meets_threshold(a: np.ndarray, b: np.ndarray) -> bool:
        union_size = len(arrays.distinct_sorted(np.concatenate([a, b])))
        return 100 * (len(a) + len(b) - union_size) >= similarity.percent * union_size

    for batch in arrays.bounded_batches(batches, _BATCH_BYTES, "a_content"):
        encoded_texts = pa.concat_arrays(
            [batch["a_content"], batch["b_content"]]
        ).dictionary_encode()
        sets = _as_sets(*_shingles(encoded_texts.dictionary, similarity))
        pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T
        yield batch.select(["a", "b"]).filter(
            [meets_threshold(sets[a], sets[b]) for a, b in pairs]
        )
