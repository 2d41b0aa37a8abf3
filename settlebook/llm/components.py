"""Connected components of documents or lines in pure Spark SQL. Nodes can be any orderable type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, struct

from settlebook.llm.frames import aggregate_per_key, stored


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `root`, its component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. Neither step increases the edge count, and the step count is logarithmic in component size.
    """
    edges = _canonical_edges(edge_list)
    return edges if _has_converged(edges) else _contract_to_stars(edges)


def merge_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update the output of `find_component_roots` with additional edges."""
    edges = _canonical_edges(new_edges)
    return roots if edges.isEmpty() else _contract_to_stars(roots.union(edges))


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def mixed_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Filter `members` to buckets spanning multiple components, as only those can merge any.

    Adds `root` and an `in_main` flag for members of the bucket's largest component.
    """
    members = stored(with_root(members.drop("root", "in_main"), roots), "members")
    counts = members.groupBy("bucket", "root").count()
    largest = F.max(struct("count", "root")).alias("largest")
    mixed = aggregate_per_key(
        counts, ["bucket"], largest, count("*").alias("groups")
    ).filter("groups > 1")
    return members.join(mixed, "bucket").select(
        *members.columns, expr("root = largest.root as in_main")
    )


def cross_group_pairs(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Pair `members` rows (`a`) and `probes` rows (`b`) that share a bucket but not a component.

    Both inputs come from `mixed_buckets`. The join key ensures that pairs within a bucket's
    largest component are never generated.
    """
    sides = explode(expr("if(in_main, array(false), array(false, true))")).alias("side")
    left = members.select(
        "bucket", col("in_main").alias("side"), struct("*").alias("a")
    )
    right = probes.select("bucket", sides, struct(*probes.columns).alias("b"))
    return left.join(right, ["bucket", "side"]).filter("a.root <> b.root")


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct unordered node pairs from the `a` and `b` structs."""
    ordered = pairs.selectExpr(
        "least(a.node, b.node) as a", "greatest(a.node, b.node) as b"
    )
    return ordered.distinct()


def with_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Add `a_content` and `b_content` by joining a (node, content) lookup table."""
    return pairs.join(contents.toDF("a", "a_content"), "a").join(
        contents.toDF("b", "b_content"), "b"
    )


def _canonical_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("a", "b").filter("a <> b")
    return stored(
        edges.selectExpr("greatest(a, b) as node", "least(a, b) as root"), "links"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        if _has_converged(edges):
            return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_per_key(edges, ["node"], F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges).toDF("root", "least"), "root", "left")
    return joined.selectExpr("node", "coalesce(least, root) as root")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) as (node, has_root)"
    )
    status = endpoints.groupBy("node").agg(
        expr("any(has_root) and count(*) > 1 as unsettled")
    )
    return status.filter("unsettled").isEmpty()
