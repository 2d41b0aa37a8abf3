"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from settlebook.operators.ordered import max_group_rows
from settlebook.session import register_pickle_by_value
from settlebook.sources.storage import materialize

register_pickle_by_value(__name__)

# Edges are processed as arrays, so a task can handle more edges than regular rows.
_EDGES_PER_GROUP_ROW = 10


def connected_components(edges: DataFrame, near: Sequence[str] = ("a",)) -> DataFrame:
    """Return one row per `node` in the edge list (`a`, `b`), labelled with its `component`.

    Each task contracts bounded chunks of edges. The remaining links between chunks form a
    smaller graph, which is contracted recursively until no edges remain. Representatives are
    chosen by hash, so the graph shrinks by a constant factor per pass, even along chains. Edges
    with equal values in the `near` columns are co-located where possible to save passes.
    """
    return _contract(edges.hint("rebalance", *near), depth=0)


def _contract(edges: DataFrame, depth: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    chunk_rows = max_group_rows(edges.sparkSession) * _EDGES_PER_GROUP_ROW
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({depth}, a)", f"xxhash64({depth}, b)"
    )
    forest = ranked.mapInArrow(
        partial(_chunk_roots, chunk_rows), f"node {node_type}, root {node_type}"
    )
    forest = materialize(forest, "forest")
    if forest.groupBy("node").count().filter("count > 1").isEmpty():
        return forest.withColumnRenamed("root", "component")

    min_root = expr(f"min_by(root, struct(xxhash64({depth}, root), root)) as component")
    labels = materialize(forest.groupBy("node").agg(min_root), "labels")
    contracted_edges = (
        forest.join(labels.toDF("node", "a"), "node")
        .join(labels.toDF("root", "b"), "root")
        .filter("a <> b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )
    merged = _contract(contracted_edges.hint("rebalance", "a"), depth + 1).toDF(
        "component", "merged"
    )
    relabelled = labels.join(merged, "component", "left")
    return materialize(
        relabelled.selectExpr("node", "coalesce(merged, component) as component"),
        "components",
    )


def _chunk_roots(
    chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_rows:
            yield _find_local_roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _find_local_roots(pa.Table.from_batches(chunk))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the lowest-ranked node in its local component."""
    a, b, a_rank, b_rank = edges.columns
    endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([a_rank.to_numpy(), b_rank.to_numpy()])
    rank_order = np.argsort(ranks)
    left, right = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(ranks))
    while (root[left] != root[right]).any():
        edge_roots = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, edge_roots[1], edge_roots[0])
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
