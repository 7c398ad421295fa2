"""Iterative graph algorithms implemented with joins and aggregations.

State is checkpointed to the shared checkpoint directory after every iteration, which keeps query
plans short and makes recovery from executor loss cheap. None of the algorithms limits path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.frames import union_all
from ledgerlight.operators.joins import lookup_join
from ledgerlight.sources.scratch import ScratchDirectory, pin

MAX_LAYERS = 16


def connected_components(edges: DataFrame, stars_first: bool = True) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another node by the undirected ``(a, b)`` edges.

    A component is labelled with one of its node ids. Each iteration maps every node to the node with the
    smallest hash among itself and its neighbours, then contracts the edges. The graph shrinks by a constant
    factor per iteration on average, and finished components drop out (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Initially the smallest id is used instead of the hash,
    for as long as that halves the edge count. This collapses a star of any size in two iterations, but wastes
    one iteration on chains of consecutive ids; pass ``stars_first=False`` to skip it.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        edges, edge_count = scratch.pin_counted(_normalize_edges(edges))
        mappings, use_min_id = [], stars_first
        while edge_count or not mappings:
            rank_template = "{}" if use_min_id else f"xxhash64({len(mappings)}, {{}})"
            min_endpoint_sql = (
                f"if({rank_template.format('a')} < {rank_template.format('b')}, a, b)"
            )
            mapping = (
                edges.selectExpr(
                    "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS lower"
                )
                .groupBy("node")
                .agg(
                    F.expr(
                        f"min_by(lower, {rank_template.format('lower')}) AS component"
                    )
                )
            )
            mappings.append(mapping)
            for endpoint in "ab":
                edges = lookup_join(
                    edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], "left"
                )
            edges, new_edge_count = scratch.pin_counted(
                _normalize_edges(edges.selectExpr("new_a AS a", "new_b AS b"))
            )
            edge_count, use_min_id = (
                new_edge_count,
                use_min_id and 2 * new_edge_count <= edge_count,
            )

        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = lookup_join(
                mapping, labels.toDF("component", "final"), ["component"], "left"
            )
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return pin(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``source``, ``node`` and ``hops`` for every node reachable over the directed ``(src, dst)`` edges.

    Runs a breadth-first search from all sources at once. A source reaches itself in 0 hops. Only the
    current frontier is joined to the edges, and all work is partitioned by both source and node.

    Both joins use a shuffle regardless of input size. A broadcast is collected on the driver again in
    every iteration, so the driver would receive all edges and all visited nodes once per hop.
    """
    pair_keys = ["source", "node"]
    with ScratchDirectory(edges.sparkSession) as scratch:
        adjacency = scratch.pin(edges.selectExpr("src AS node", "dst"))
        frontier, frontier_size = scratch.pin_counted(
            sources.selectExpr("source", "source AS node", "0 AS hops")
        )
        layers = [frontier]
        while frontier_size:
            out_edges = lookup_join(adjacency, frontier.hint("merge"), ["node"])
            neighbours = out_edges.selectExpr(
                "source", "dst AS node", "hops + 1 AS hops"
            )
            unvisited = neighbours.dropDuplicates(pair_keys).join(
                union_all(layers).select(*pair_keys).hint("merge"), pair_keys, "anti"
            )
            frontier, frontier_size = scratch.pin_counted(unvisited)
            layers.append(frontier)
            if len(layers) > MAX_LAYERS:
                layers = [scratch.pin(union_all(layers))]
        return pin(union_all(layers))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node`` in the ``(src, dst, weight)`` edges.

    Teleport and dangling-node mass is distributed evenly over all nodes, so scores sum to 1. This base score
    is a scalar computed while each iteration is checkpointed, so no single key has to be joined to all nodes.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        endpoints = edges.selectExpr(
            "inline(array(struct(src AS node, weight), struct(dst AS node, null AS weight)))"
        )
        nodes, node_count = scratch.pin_counted(
            endpoints.groupBy("node").agg(F.sum("weight").alias("outflow"))
        )
        if not node_count:
            return pin(nodes.selectExpr("node", "0d AS score"))
        with_outflow = lookup_join(
            edges.withColumnRenamed("src", "node"), nodes, ["node"], "left"
        )
        transitions = scratch.pin(
            with_outflow.selectExpr(
                "node", "dst", f"{damping}d * weight / double(outflow) AS share"
            )
        )

        inflows, base_score = nodes.selectExpr("node", "0d AS inflow"), 1 / node_count
        inflow = F.coalesce("inflow", F.lit(0.0))
        for _ in range(iterations):
            contribution_sum = F.sum(F.col("share") * (inflow + base_score)).alias(
                "inflow"
            )
            next_inflows = (
                lookup_join(transitions, inflows, ["node"], "left")
                .groupBy(F.col("dst").alias("node"))
                .agg(contribution_sum)
            )
            inflows, total_inflow = scratch.pin_measured(next_inflows, F.sum("inflow"))
            base_score = (1 - total_inflow) / node_count
        return pin(
            nodes.join(inflows, "node", "left").select(
                "node", (inflow + base_score).alias("score")
            )
        )


def find_roots(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Resolve the root of every ``node`` that has a ``parent``, within each group of ``keys``.

    ``outcome`` is ``rooted`` (with ``root`` and ``depth`` set), ``dangling`` if a referenced parent does
    not exist, or ``loop``. Uses pointer jumping, which doubles the distance covered in each iteration.
    Every iteration resolves part of any unresolved finite chain, so once an iteration makes no progress,
    the remaining nodes are in a cycle or lead to one.
    """
    scratch = ScratchDirectory(nodes.sparkSession)
    join_keys = [*keys, "reached"]
    count_unresolved = F.expr("count_if(outcome IS NULL)")
    targets = nodes.selectExpr(*keys, "node AS reached", "parent IS NULL AS is_root")
    first_hop = lookup_join(
        nodes.where("parent IS NOT NULL").withColumnRenamed("parent", "reached"),
        targets,
        join_keys,
        "left",
    )
    outcome_sql = "CASE WHEN is_root IS NULL THEN 'dangling' WHEN is_root THEN 'rooted' END AS outcome"
    chains, remaining = scratch.pin_measured(
        first_hop.selectExpr(*keys, "node", "reached", "1L AS depth", outcome_sql),
        count_unresolved,
    )
    previous_remaining = None
    while remaining not in (0, previous_remaining):
        next_hop = chains.toDF(*keys, "reached", "next", "next_depth", "next_outcome")
        advanced = lookup_join(
            chains.where("outcome IS NULL"), next_hop, join_keys, "left"
        ).selectExpr(
            *keys,
            "node",
            "next AS reached",
            "depth + next_depth AS depth",
            "next_outcome AS outcome",
        )
        previous_remaining = remaining
        chains, remaining = scratch.pin_measured(
            chains.where("outcome IS NOT NULL").union(advanced), count_unresolved
        )
    return chains.selectExpr(
        *keys,
        "node",
        "coalesce(outcome, 'loop') AS outcome",
        "if(outcome = 'rooted', reached, null) AS root",
        "if(outcome = 'rooted', depth, null) AS depth",
    )
