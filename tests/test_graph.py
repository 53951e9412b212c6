"""Test graph algorithms against brute-force references on cyclic graphs and long chains."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from lakedeps.graph import cycles, paths, shortcuts
from lakedeps.graph.communities import find_communities
from lakedeps.graph.components import connected_components
from lakedeps.graph.pagerank import pagerank
from lakedeps.graph.shares import allocate_downstream
from lakedeps.graph.shortcuts import find_transitive_edges
from lakedeps.scratch import materialize_with_stats
from lakedeps.session import session_settings
from tests.comparison import collect_sorted
from tests.odd_lake import make_df

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def random_edges(num_nodes: int, num_edges: int, seed: int) -> set[tuple[str, str]]:
    rng = random.Random(seed)
    names = ["", "é", *(f"n{i}" for i in range(num_nodes))]
    return {(rng.choice(names), rng.choice(names)) for _ in range(num_edges)} | {
        ("", ""),
        ("alone", "alone"),
    }


def make_chain_nodes(length: int, prefix: str = "c") -> list[str]:
    names = [f"{prefix}{i}" for i in range(length)]
    random.Random(length).shuffle(names)
    return names


CYCLIC_GRAPH = random_edges(60, 85, seed=3) | set(
    pairwise(["n1", "x", "y", "x", "between", "u", "v", "w", "u"])
)


def make_edges_df(spark, edges):
    return make_df(spark, "source STRING, target STRING", sorted(edges))


def make_nodes_df(spark, *nodes):
    return make_df(spark, "node STRING", zip(nodes))


def hops_from(start: str, edges) -> dict[str, int]:
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for successor in successors[node]:
            if successor not in hops:
                hops[successor] = hops[node] + 1
                queue.append(successor)
    return hops


def all_pairs_hops(edges) -> dict[str, dict[str, int]]:
    return {node: hops_from(node, edges) for edge in edges for node in edge}


def expected_strong_components(edges) -> list[tuple[str, str, int]]:
    hops = all_pairs_hops(edges)
    components = {
        node: [other for other in reachable if node in hops[other]]
        for node, reachable in hops.items()
    }
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(
    "edges",
    [CYCLIC_GRAPH, set(pairwise(make_chain_nodes(70))), set()],
    ids=["tangle", "chain", "empty"],
)
def test_transitive_closure(spark, edges):
    expected = [
        (src, dst, hops)
        for src, reachable in all_pairs_hops(edges).items()
        for dst, hops in reachable.items()
        if hops
    ]
    assert collect_sorted(
        paths.transitive_closure(make_edges_df(spark, edges))
    ) == sorted(expected)


def test_transitive_closure_with_tiled_hub_joins(spark, monkeypatch):
    monkeypatch.setattr(paths, "_PAIRS_PER_TASK", 10)
    edges = {
        *((f"in{n}", "hub") for n in range(600)),
        *(("hub", f"out{n}") for n in range(3)),
        ("out0", "last"),
    }
    expected = [
        (src, dst, hops)
        for src, reachable in all_pairs_hops(edges).items()
        for dst, hops in reachable.items()
        if hops
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted(
            paths.transitive_closure(make_edges_df(spark, edges))
        ) == sorted(expected)


def test_nearest_origin_breaks_ties_by_name(spark):
    origins = ["n1", "n2", "n30", "é", "no node"]
    candidates = defaultdict(list)
    for origin in origins:
        for node, hops in hops_from(origin, CYCLIC_GRAPH).items():
            candidates[node].append((hops, origin))
    result_df = paths.nearest_origins(
        make_nodes_df(spark, *origins), make_edges_df(spark, CYCLIC_GRAPH)
    )
    assert collect_sorted(result_df) == sorted(
        (node, *min(options)) for node, options in candidates.items()
    )


def test_distances_on_long_chain_with_hub_and_shortcut(spark):
    names = make_chain_nodes(2_000)
    edges = {
        *pairwise(names),
        *(("hub", name) for name in names),
        (names[100], names[400]),
        (names[-1], names[5]),
    }
    result_df = paths.distances(
        make_nodes_df(spark, names[0]), make_edges_df(spark, edges)
    )
    assert dict(collect_sorted(result_df.select("node", "hops"))) == hops_from(
        names[0], edges
    )


def test_shortest_paths_break_ties_by_smallest_predecessor(spark):
    hops = hops_from("n1", CYCLIC_GRAPH)
    path_by_node = {"n1": "n1"}
    expected = []
    for node in list(hops)[1:]:
        predecessor = min(
            source
            for source, target in CYCLIC_GRAPH
            if target == node and hops.get(source) == hops[node] - 1
        )
        path_by_node[node] = f"{path_by_node[predecessor]} > {node}"
        expected.append((node, hops[node], predecessor, path_by_node[node]))
    assert max(hops.values()) > 4
    assert collect_sorted(
        paths.shortest_paths_from("n1", make_edges_df(spark, CYCLIC_GRAPH))
    ) == sorted(expected)
    assert paths.shortest_paths_from(
        "no node", make_edges_df(spark, CYCLIC_GRAPH)
    ).isEmpty()


def test_longest_paths_in_deep_graph(spark):
    names = make_chain_nodes(300)
    rng = random.Random(1)
    pairs = {
        *pairwise(range(300)),
        *(tuple(sorted(rng.sample(range(300), 2))) for _ in range(20)),
    }
    edges = [
        (names[a], names[b], rng.randrange(50 * (b - a))) for a, b in sorted(pairs)
    ]
    expected = dict.fromkeys(names, 0)
    for source, target, cost in edges:
        expected[target] = max(expected[target], expected[source] + cost)
    result_df = paths.longest_paths(
        make_df(spark, "source STRING, target STRING, cost BIGINT", edges)
    )
    assert dict(collect_sorted(result_df)) == expected


def test_allocate_downstream_in_deep_graph_with_hub(spark):
    rng = random.Random(4)
    pairs = {
        *pairwise(range(500)),
        *(tuple(sorted(rng.sample(range(500), 2))) for _ in range(30)),
    }
    pairs |= {(node, 250) for node in range(250)} | {
        (250, node) for node in range(251, 500)
    }
    out_degrees = Counter(source for source, _ in pairs)
    expected = dict(enumerate(range(500)))
    for source, target in sorted(pairs):
        expected[target] += expected[source] / out_degrees[source]
    edges_df = make_df(
        spark,
        "source BIGINT, target BIGINT, readers BIGINT",
        [(a, b, out_degrees[a]) for a, b in pairs],
    )
    amounts_df = spark.range(500).selectExpr("id AS node", "id AS amount")
    assert dict(
        collect_sorted(
            allocate_downstream(
                amounts_df, edges_df.selectExpr("*", "1 / readers AS share")
            )
        )
    ) == pytest.approx(expected)


CYCLE_NODES = make_chain_nodes(200)
CHAINED_TWO_CYCLES = {
    edge
    for a, b in pairwise(make_chain_nodes(12))
    for edge in [(a, b), (a, a + "'"), (a + "'", a)]
}


@pytest.mark.parametrize(
    "edges",
    [
        CYCLIC_GRAPH,
        set(pairwise(CYCLE_NODES + CYCLE_NODES[:1])),
        CHAINED_TWO_CYCLES,
        set(pairwise(make_chain_nodes(20))),
    ],
    ids=["tangle", "ring", "linked pairs", "no cycle"],
)
@pytest.mark.parametrize("pairs_affordable", [True, False])
def test_cyclic_groups(spark, monkeypatch, edges, pairs_affordable):
    if not pairs_affordable:
        monkeypatch.setattr(cycles, "_PAIRS_PER_EDGE", 0)
        monkeypatch.setattr(cycles, "_PAIRS_ALWAYS_AFFORDABLE", 0)
    result_df = cycles.cyclic_groups(
        materialize_with_stats(make_edges_df(spark, edges))
    )
    assert collect_sorted(result_df) == [
        row for row in expected_strong_components(edges) if row[2] > 1
    ]


def test_cyclic_groups_handles_large_hub_without_enumerating_pairs(spark):
    edges_df = spark.range(50_000).selectExpr(
        "stack(2, 'hub', 't' || id, 't' || id, 'hub') AS (source, target)"
    )
    result_df = cycles.cyclic_groups(materialize_with_stats(edges_df))
    assert collect_sorted(result_df.groupBy("group_name", "group_size").count()) == [
        ("hub", 50_001, 50_001)
    ]


def test_transitive_edges_in_deep_graph_with_chained_hubs(spark, monkeypatch):
    monkeypatch.setattr(shortcuts, "_HUB_DEGREE", 11)
    names = make_chain_nodes(90)
    rng = random.Random(9)
    pairs = {
        *pairwise(range(90)),
        *(tuple(sorted(rng.sample(range(90), 2))) for _ in range(15)),
    } - {(70, 71)}
    pairs |= {(i, 20) for i in range(20)} | {(60, i) for i in range(72, 90)}
    edges = {(names[a], names[b]) for a, b in pairs}
    hops = all_pairs_hops(edges)
    intermediates = {
        edge: [
            node for node in hops[edge[0]] if edge[1] in hops[node] and node not in edge
        ]
        for edge in edges
    }
    result_df = find_transitive_edges(
        materialize_with_stats(make_edges_df(spark, edges))
    )
    assert collect_sorted(result_df) == sorted(
        (*edge, min(nodes)) for edge, nodes in intermediates.items() if nodes
    )


def test_transitive_edges_avoid_cross_join_of_hub_inputs_and_outputs(spark):
    edges_expr = "stack(3, 'in' || id, 'hub', 'hub', 'out' || id, 'in' || id, 'out' || id) AS (source, target)"
    result_df = find_transitive_edges(
        materialize_with_stats(spark.range(50_000).selectExpr(edges_expr))
    )
    assert collect_sorted(result_df.groupBy("witness").count()) == [("hub", 50_000)]


def test_connected_components_across_partitions(spark):
    edges = {
        *random_edges(300, 170, seed=5),
        *pairwise(make_chain_nodes(400)),
        *(("hub", f"spoke{n}") for n in range(300)),
    }
    with session_settings(spark, MANY_PARTITIONS):
        actual = collect_sorted(connected_components(make_edges_df(spark, edges)))
    assert actual == expected_strong_components(
        edges | {(target, source) for source, target in edges}
    )


@pytest.mark.parametrize(
    ("edges", "iterations"),
    [(CYCLIC_GRAPH, 20), (CYCLIC_GRAPH, 3), (set(pairwise("abc")), 20)],
)
def test_pagerank_matches_power_iteration(spark, edges, iterations):
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = Counter()
        for node, score in scores.items():
            targets = [
                target for source, target in edges if source == node != target
            ] or nodes
            contributions.update({target: score / len(targets) for target in targets})
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert dict(
            collect_sorted(pagerank(make_edges_df(spark, edges), iterations))
        ) == pytest.approx(scores, rel=1e-10)


def test_recovers_planted_communities_with_hub_regardless_of_partitioning(spark):
    rng = random.Random(2)
    planted_communities = [[f"n{rng.random()}" for _ in range(12)] for _ in range(10)]
    edges = {
        pair
        for community in planted_communities
        for pair in combinations(sorted(community), 2)
        if rng.random() < 0.7
    }
    edges |= {("hub", node) for community in planted_communities for node in community}
    result = find_communities(make_edges_df(spark, edges))
    labels = dict(collect_sorted(result.members.select("node", "label")))
    assert (
        sorted(
            len({labels[node] for node in community})
            for community in planted_communities
        )
        == [1] * 10
    )
    assert len(set(labels.values())) >= 10

    volumes = Counter(labels[node] for edge in edges for node in edge)
    internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    expected_fraction = sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )
    assert result.modularity == pytest.approx(internal_fraction - expected_fraction)
    with session_settings(spark, MANY_PARTITIONS):
        assert collect_sorted(
            find_communities(make_edges_df(spark, edges).repartition(3)).members
        ) == collect_sorted(result.members)
