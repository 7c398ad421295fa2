"""Test distributed operators against brute-force results, using small blocks and tiles to exercise boundaries."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators import graph, joins, pairs, ranking
from ledgerlight.operators.frames import create_literal_df, repeat_rows
from tests.helpers import to_multiset, get_executed_plan


def reference_components(edges):
    """Return the connected components with more than one node, computed by merging sets."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {members for members in component_by_node.values() if len(members) > 1}


def test_add_row_numbers_handles_skewed_keys_and_duplicates(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice([5, 5, rng.randrange(99)]),
        )
        for _ in range(900)
    ]
    numbered_df = ranking.add_row_numbers(
        create_literal_df(spark, rows, "key string, x int"), ["key"], [F.desc("x")], "n"
    )
    by_key = {
        key: sorted((x for k, x in rows if k == key), reverse=True) for key, _ in rows
    }
    assert to_multiset(numbered_df) == to_multiset(
        (key, x, n) for key, xs in by_key.items() for n, x in enumerate(xs, 1)
    )
    assert len(numbered_df.inputFiles()) > 4


def test_running_aggregates_and_bounded_windows_span_block_boundaries(spark):
    xs = Random(2).choices(range(-9, 10), k=50)
    df = create_literal_df(
        spark,
        [(key, n, x) for key in ("a", None) for n, x in enumerate(xs, 1)],
        "k string, n int, x int",
    )
    block, x = F.expr("n div 7"), F.col("x")

    def expected_rows(results):
        return to_multiset(
            (key, n, x, result)
            for key in ("a", None)
            for n, (x, result) in enumerate(zip(xs, results), 1)
        )

    assert to_multiset(
        ranking.running_sum(df, ["k"], block, ["n"], x, "r")
    ) == expected_rows(list(accumulate(xs)))
    assert to_multiset(
        ranking.running_max(df, ["k"], block, ["n"], x, "r")
    ) == expected_rows(list(accumulate(xs, max)))
    windowed_df = ranking.apply_bounded_window(
        df, ["k"], "n", 5, [lambda w: {"r": F.sum(x).over(w.rowsBetween(-5, 2))}], 3
    )
    assert to_multiset(windowed_df) == expected_rows(
        [sum(xs[max(i - 5, 0) : i + 3]) for i in range(50)]
    )


def test_surrogate_keys_are_consecutive(spark):
    keyed_df = ranking.assign_surrogate_keys(spark.range(3000), "id", 40, "pk")
    assert sorted(row.pk for row in keyed_df.collect()) == list(range(41, 3041))


def test_repeat_rows_preserves_counts_across_chunks(spark):
    df = create_literal_df(
        spark, [("a", 0), ("b", 1), ("c", 6), ("d", 7), ("e", -1)], "x string, n long"
    )
    assert to_multiset(repeat_rows(df, F.col("n"), per_task=3)) == {
        ("b", 1): 1,
        ("c", 6): 6,
        ("d", 7): 7,
    }


@pytest.mark.parametrize(("nulls_match", "found"), [(False, None), (True, "null")])
def test_lookup_join_matches_null_keys_only_when_null_safe(spark, nulls_match, found):
    df = create_literal_df(spark, [(1,), (None,), (0,)], "k int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "null")], "k int, v string"
    )
    joined_df = joins.lookup_join(df, lookup_df, ["k"], "left", nulls_match)
    assert to_multiset(joined_df) == to_multiset([(1, "one"), (None, found), (0, None)])


@pytest.mark.parametrize(
    ("limit", "strategy"), [(100_000, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(
    spark, configure, limit, strategy
):
    configure({joins.BROADCAST_THRESHOLD_KEY: limit})
    lookup_df = joins.with_join_hint(
        spark.range(50).withColumn("text", F.repeat(F.lit("x"), 1000))
    )
    assert strategy in get_executed_plan(
        joins.lookup_join(spark.range(99), lookup_df, ["id"])
    )


def test_as_of_and_nearest_day_joins_match_brute_force(spark):
    rng, start = Random(4), date(2020, 1, 1)
    query_rows, event_rows = (
        {(rng.choice("ab"), start + timedelta(rng.randrange(90))) for _ in range(n)}
        for n in (80, 12)
    )
    queries_df, events_df = (
        create_literal_df(spark, rows, "k string, day date")
        for rows in (query_rows, event_rows)
    )

    def find_as_of_day(key, day):
        return max((d for k, d in event_rows if k == key and d <= day), default=None)

    def find_nearest_day(key, day):
        candidates = sorted(
            d for k, d in event_rows if k == key and abs(d - day).days <= 4
        )
        return min(candidates, key=lambda d: abs(d - day), default=None)

    as_of_df = joins.as_of_join(
        queries_df, events_df.withColumn("v", F.col("day")), ["k"], "day", "v"
    )
    assert to_multiset(as_of_df) == to_multiset(
        (*row, find_as_of_day(*row)) for row in query_rows
    )
    nearest_df = joins.nearest_day_join(queries_df, events_df, ["k"], "day", 4, "v")
    assert to_multiset(nearest_df) == to_multiset(
        (*row, find_nearest_day(*row)) for row in query_rows
    )


@pytest.mark.parametrize("at_least", [1, 2, 5])
def test_overlap_join_is_exact(spark, at_least):
    rng = Random(6)
    sets = {
        set_id: {0, *(int(rng.paretovariate(0.6)) for _ in range(rng.randrange(25)))}
        for set_id in range(60)
    }
    members_df = create_literal_df(
        spark,
        [(s, item) for s, items in sets.items() for item in items],
        "set_id int, item long",
    )
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    assert to_multiset(pairs.overlap_join(members_df, at_least, 7)) == to_multiset(
        row for row in overlaps if row[2] >= at_least
    )


def test_overlap_join_avoids_pair_explosion_on_items_shared_by_all_sets(spark):
    members_df = spark.range(200_000).selectExpr(
        "id AS set_id", "explode(array(-1, -2, id div 2)) AS item"
    )
    assert pairs.overlap_join(members_df, 3).count() == 100_000


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_overlap_join_ignores_null_set_ids_and_items(spark, at_least):
    sets = {
        "a": ["", "x", "y", None],
        "b": ["", "x", "y", None],
        "": ["", "x", "X"],
        None: ["", "x", "y"],
        "c": [None],
    }
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    members_df = create_literal_df(spark, rows, "set_id string, item string")
    overlaps = [("a", "b", 3), ("", "a", 2), ("", "b", 2)]
    assert to_multiset(pairs.overlap_join(members_df, at_least)) == to_multiset(
        row for row in overlaps if row[2] >= at_least
    )
    assert pairs.overlap_join(members_df.limit(0), at_least).isEmpty()


def test_jaccard_join_has_high_recall_and_no_false_positives(spark):
    rng = Random(9)
    bases = [rng.sample(range(500), 20) for _ in range(60)]
    sets = [
        {*base[:size], *rng.sample(range(500), extra)}
        for base in bases
        for size in (16, 18, 20)
        for extra in (0, 2)
    ]
    similarities = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    expected = to_multiset(row for row in similarities if row[2] >= 0.8)
    sets_df = create_literal_df(
        spark, enumerate(map(list, sets)), "set_id int, items array<int>"
    )
    actual = to_multiset(pairs.jaccard_join(sets_df, 0.8))
    assert actual <= expected and actual.total() >= 0.98 * expected.total() > 400


def test_fuzzy_match_edges_cluster_strings_within_edit_distance_one(spark):
    rng = Random(7)
    rows = sorted(
        {
            (rng.choice("xy"), "".join(rng.choices("abcé𠮷", k=rng.randint(3, 6))))
            for _ in range(300)
        }
    )

    def is_within_one_edit(a, b):
        splits = [
            {(t[:i], t[i + skip :]) for i in range(len(t) + 1) for skip in (0, 1)}
            for t in (a, b)
        ]
        return bool(splits[0] & splits[1])

    texts_df = create_literal_df(
        spark,
        [(*row, node_id) for node_id, row in enumerate(rows)],
        "scope string, t string, node int",
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(rows), 2)
        if a[0] == b[0] and is_within_one_edit(a[1], b[1])
    ]
    assert reference_components(
        pairs.build_fuzzy_match_edges(texts_df, "scope", "t", "node").collect()
    ) == reference_components(expected)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(8)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(130)
    ]
    labels_df = graph.connected_components(
        create_literal_df(spark, [*edges, (7, None)], "a int, b int")
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels_df.collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )


def test_shortest_path_lengths_on_cycle_with_shortcut(spark):
    edges_df = create_literal_df(
        spark,
        [(n, (n + 1) % 14) for n in range(14)] + [(0, 3), (20, 0)],
        "src int, dst int",
    )
    distances_df = graph.shortest_path_lengths(
        edges_df, create_literal_df(spark, [(0,), (30,)], "source int")
    )
    assert to_multiset(distances_df) == to_multiset(
        [(30, 30, 0), *((0, n, n if n < 3 else n - 2) for n in range(14))]
    )


def test_shortest_path_lengths_distributes_single_source_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    edges_df = spark.range(1, 200_000).selectExpr("0L AS src", "id AS dst")
    distances_df = graph.shortest_path_lengths(
        edges_df, create_literal_df(spark, [(0,)], "source long")
    )
    rows_per_task = [
        row["count"]
        for row in distances_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 200_000 and max(rows_per_task) <= 200_000 * 0.6


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 0, 1), (2, 3, 1), (4, 3, 2)]
    out_weights, scores = Counter(), [0.2] * 5
    for src, _, weight in edges:
        out_weights[src] += weight
    for _ in range(7):
        inflows = [
            sum(scores[s] * w / out_weights[s] for s, d, w in edges if d == node)
            for node in range(5)
        ]
        scores = [0.15 / 5 + 0.85 * (inflow + scores[3] / 5) for inflow in inflows]
    ranks_df = graph.page_rank(
        create_literal_df(spark, edges, "src int, dst int, weight int"), 7, 0.85
    )
    assert [score for _, score in sorted(ranks_df.collect())] == pytest.approx(
        scores, abs=1e-12
    )


def test_find_roots_distinguishes_long_chains_from_cycles(spark):
    rooted = [("a", n, n - 1 if n else None) for n in range(70)]
    dangling = [("b", n, n + 1) for n in range(40)]
    cyclic = [("c", n, n + 1 if n < 50 else 30) for n in range(51)] + [("c", 99, 99)]
    roots_df = graph.find_roots(
        create_literal_df(
            spark, rooted + dangling + cyclic, "k string, node int, parent int"
        ),
        ["k"],
    )
    assert to_multiset(roots_df) == to_multiset(
        [
            *(("a", n, "rooted", 0, n) for n in range(1, 70)),
            *((k, n, "dangling", None, None) for k, n, _ in dangling),
            *((k, n, "loop", None, None) for k, n, _ in cyclic),
        ]
    )
