import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rowferry.operators import graphs
from rowferry.operators.graphs import (
    NodeEncoder,
    find_reachable_nodes,
    shortest_paths,
    propagate_reachability,
    trace_roots,
)
from rowferry.sources.scratch import materialize_measuring
from tests.helpers import frame, ids, rows

EDGES_SCHEMA = "source bigint, target bigint"


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one materialization call per graph algorithm iteration."""
    calls = []

    def materialize_spy(df, **metrics):
        calls.append(df)
        return materialize_measuring(df, **metrics)

    monkeypatch.setattr(graphs, "materialize_measuring", materialize_spy)
    return calls


@given(st.integers())
def test_find_reachable_nodes_matches_reference_bfs(seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(330)]
    seed_nodes = rng.sample(range(320), 6)
    expected, frontier = set(seed_nodes), set(seed_nodes)
    while (
        frontier := {target for source, target in edges if source in frontier}
        - expected
    ):
        expected |= frontier
    result = find_reachable_nodes(
        ids(*seed_nodes, seed_nodes[0], None),
        frame(EDGES_SCHEMA, *edges, (None, 400), (seed_nodes[0], None)),
    )
    assert rows(result) == [(node,) for node in sorted(expected)]


def test_find_reachable_nodes_returns_empty_without_seed_nodes():
    assert rows(find_reachable_nodes(ids(), frame(EDGES_SCHEMA, (1, 2), (2, 1)))) == []


@pytest.mark.parametrize("side_branch", [("id + 10000", "id"), ("id", "id + 10000")])
def test_reachability_converges_quickly_on_long_chain_with_side_branches(
    spark, passes, side_branch
):
    chain = spark.range(2000).selectExpr("id AS source", "id + 1 AS target")
    edges = chain.union(spark.range(2000).selectExpr(*side_branch))
    assert find_reachable_nodes(ids(0), edges).where("id <= 2000").count() == 2001
    assert len(passes) <= 14


@pytest.mark.parametrize(
    ("seed", "second"),
    [(0, "id + 2"), (1, "id + 2"), (701, "id + 2 + pmod(xxhash64(id), 4)")],
)
def test_reachability_converges_quickly_on_long_chain_with_two_edges_per_node(
    spark, passes, seed, second
):
    edges = spark.range(2000).selectExpr(
        "id AS source", f"explode(array(id + 1, {second})) AS target"
    )
    assert rows(find_reachable_nodes(ids(seed), edges).where("id <= 2000")) == [
        (node,) for node in range(seed, 2001)
    ]
    assert len(passes) <= 14


def test_joint_node_is_reachable_only_when_all_sources_are_reachable():
    rng = random.Random(1)
    edges = [(rng.randrange(3000), rng.randrange(2000)) for _ in range(2600)] + [
        (None, node) for node in range(250)
    ]
    sources = {
        node: rng.sample(range(3100), rng.randint(1, 3)) for node in range(2000, 3000)
    }
    expected, size = {None}, 0
    while size < (size := len(expected)):
        expected |= {target for source, target in edges if source in expected}
        expected |= {
            node for node, required in sources.items() if expected.issuperset(required)
        }
    joint_edges = frame(
        EDGES_SCHEMA,
        *((source, node) for node, required in sources.items() for source in required),
    )
    assert rows(propagate_reachability(frame(EDGES_SCHEMA, *edges), joint_edges)) == [
        (node,) for node in sorted(expected - {None})
    ]


def test_shortest_paths_matches_reference_bfs():
    rng, edges = random.Random(1), []
    # Build twenty disjoint graphs, ranging from sparse to dense.
    for offset in range(0, 6000, 300):
        edges += [
            (offset + rng.randrange(300), offset + rng.randrange(300))
            for _ in range(250 + offset // 15)
        ]
        edges += [(None, offset + node) for node in range(9)]
    expected, frontier, distance = {}, {None}, 0
    while (
        frontier := {target for source, target in edges if source in frontier}
        - expected.keys()
    ):
        expected |= dict.fromkeys(frontier, distance := distance + 1)
    assert (
        dict(rows(shortest_paths(frame(EDGES_SCHEMA, *edges, (0, None))))) == expected
    )


def test_shortest_paths_converges_quickly_on_long_cycle_with_two_entry_points(
    spark, passes
):
    cycle = spark.range(3001).selectExpr("id AS source", "(id + 1) % 3001 AS target")
    unreachable_cycle = cycle.selectExpr("source + 5000", "target + 5000")
    result = shortest_paths(
        cycle.union(unreachable_cycle).union(
            frame(EDGES_SCHEMA, (None, 0), (None, -1), (-1, 2000))
        )
    )
    assert dict(rows(result)) == {-1: 1} | {
        node: node + 1 if node < 2000 else node - 1998 for node in range(3001)
    }
    assert len(passes) <= 10


def test_node_encoder_round_trips_overlapping_and_extreme_ids_without_collisions():
    row_keys = [
        (table, key) for table in "abc" for key in (-(2**63), -1, 0, 1, 2**63 - 1)
    ]
    encoder = NodeEncoder("cab")
    encoded = (
        frame("name string, id bigint", *row_keys)
        .select(encoder.of(col("name")).alias("node"))
        .distinct()
    )
    assert rows(encoded.select(*encoder.row("node"))) == row_keys


@given(st.integers())
def test_trace_roots_matches_reference_parent_traversal(seed):
    rng = random.Random(seed)
    parents = {
        node: None if rng.random() < 0.03 else rng.randrange(300) for node in range(300)
    }

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    result = trace_roots(frame("id bigint, parent_id bigint", *parents.items()))
    assert rows(result) == [(node, *find_root_and_depth(node)) for node in parents]


@pytest.mark.parametrize("length", [0, 1, 4, 5, 17, 5000])
def test_trace_roots_converges_quickly_across_chain_lengths(spark, passes, length):
    chain = spark.range(length).selectExpr(
        "id", f"nullif(id + 1, {length}) AS parent_id"
    )
    assert rows(trace_roots(chain)) == [
        (node, length - 1, length - 1 - node) for node in range(length)
    ]
    assert len(passes) <= 8
