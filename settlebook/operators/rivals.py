"""Cluster deposits that share candidate payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from settlebook.functions.money import cents
from settlebook.operators.closest import ToleranceBand, neighbouring_levels
from settlebook.operators.components import connected_components
from settlebook.operators.period import DAY_KEY
from settlebook.sources.storage import materialize


def find_candidate_clusters(
    deposits: DataFrame, expected: DataFrame, band: ToleranceBand
) -> DataFrame:
    """Return the deposits that have a candidate within the tolerance band, with their cluster.

    Each candidate is an edge between a deposit and a trace, and a cluster is a connected component.
    `cluster_id` is its smallest `bank_id`, and `deposits` and `traces` count its members.
    """
    nodes = _find_candidate_components(
        deposits, expected.filter("trace is not null"), band
    )
    level_keys = [*DAY_KEY, "bank_amount"]
    amount_levels = deposits.groupBy(*level_keys).agg(
        expr("min(bank_id) as first_id"), expr("count(*) as size")
    )
    amount_levels = materialize(
        amount_levels.join(nodes, "first_id"), "linked-deposits"
    )
    clusters = (
        amount_levels.unionByName(
            nodes.filter("first_id is null"), allowMissingColumns=True
        )
        .groupBy("component")
        .agg(
            expr("min(first_id) as cluster_id"),
            expr("sum(size) as deposits"),
            expr("count_if(first_id is null) as traces"),
        )
    )
    level_clusters = amount_levels.join(materialize(clusters, "clusters"), "component")
    clustered_deposits = deposits.join(
        materialize(level_clusters, "level-clusters"), level_keys
    )
    return clustered_deposits.select(
        *deposits.columns, "cluster_id", "deposits", "traces"
    )


def _find_candidate_components(
    deposits: DataFrame, expected: DataFrame, band: ToleranceBand
) -> DataFrame:
    """Return the `component` of each linked trace and of each linked amount's `first_id`.

    Only edges between neighbouring amounts are built, since they yield the same components as the
    full candidate set. Other traces with the same amount are linked to that amount's first trace.
    """
    neighbour_links = materialize(
        neighbouring_levels(deposits, expected, band).filter("at_home"), "links"
    )
    linked_amounts = neighbour_links.select(
        *DAY_KEY, "expected_cents", "first_trace"
    ).distinct()
    same_amount_links = (
        expected.withColumn("expected_cents", cents("expected_amount"))
        .join(linked_amounts, [*DAY_KEY, "expected_cents"])
        .filter("trace <> first_trace")
    )
    edges = neighbour_links.selectExpr(
        *DAY_KEY, "string(bank_id) as a", "first_trace as b"
    ).union(same_amount_links.select(*DAY_KEY, "trace", "first_trace"))
    # Traces are never numeric, so the cast distinguishes deposit nodes from trace nodes.
    nodes = connected_components(edges, near=DAY_KEY)
    return nodes.selectExpr("try_cast(node as bigint) as first_id", "component")
