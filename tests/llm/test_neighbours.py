import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rowferry.llm import voronoi
from rowferry.llm.neighbours import (
    JoinLimits,
    quantize_vectors,
    route,
    top_inner_products,
)
from rowferry.llm.queries import find_nearest_embeddings
from tests.helpers import to_multiset, frame, rows
from tests.llm.test_every_operator import fail_first_task_attempts

SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TILES = JoinLimits(max_pivots=40, query_values=160, data_values=800)


def reference_search(queries, data, k=10, skip_own=True):
    def quantize_valid(records):
        finite_rows = (
            row
            for row in records
            if None not in row
            and all(x is not None and math.isfinite(x) for x in row[1])
        )
        return [
            (vec_id, tuple(math.floor(1024 * x) for x in vector))
            for vec_id, vector in finite_rows
        ]

    results, data = [], quantize_valid(data)
    for query_id, query in set(quantize_valid(queries)):
        candidates = [row for row in data if row[0] != query_id or not skip_own]
        top_k = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return to_multiset(results)


def generate_clustered_vectors(count, seed=0, spread=0.01):
    """Generate (id, vector) pairs clustered around twelve random unit vectors in four dimensions."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 4))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return list(
        enumerate(
            (
                centres[rng.integers(12, size=count)]
                + rng.normal(0, spread, (count, 4))
            ).tolist()
        )
    )


def search(queries, data, k=10, **options):
    return to_multiset(
        top_inner_products(
            frame(SCHEMA, *queries), frame(SCHEMA, *data), k, **options
        ).collect()
    )


@pytest.mark.parametrize("spread", [0.002, 0.05, 2.0])
def test_search_matches_brute_force_for_any_cluster_spread(spread):
    data = generate_clustered_vectors(1500, spread=spread)
    assert search(data[::7], data, limits=SMALL_TILES) == reference_search(
        data[::7], data
    )


def test_supports_distant_queries_and_self_matches():
    data = generate_clustered_vectors(600)
    queries = (
        generate_clustered_vectors(80, seed=1, spread=1.0)
        + generate_clustered_vectors(600)[100:110]
    )
    assert search(
        queries, data, 3, skip_own=False, limits=SMALL_TILES
    ) == reference_search(queries, data, 3, False)


def test_routing_prunes_distant_data_and_respects_tile_limits():
    data = generate_clustered_vectors(2000)
    data += [(i, data[0][1]) for i in range(2000, 3000)]
    join_sides = [
        quantize_vectors(frame(SCHEMA, *side), 1024, "vec_id", "embedding")
        for side in (data[::5], data)
    ]
    routing = route(*join_sides, 10, True, SMALL_TILES)
    routed_df = routing.data.select("group", "id").distinct()
    assert (
        routed_df.count()
        < 0.4 * len(data) * routed_df.select("group").distinct().count()
    )
    for side_df, limit in ((routing.queries, 40), (routing.data, 200)):
        assert max(
            rows(side_df.groupBy("group", "slice", "shard").count(), "count")
        ) < (1.5 * limit,)


def test_local_search_prunes_cells_outside_query_radius():
    vectors = np.floor(
        1024 * np.array([vector for _, vector in generate_clustered_vectors(3000)])
    ).astype(np.int64)
    projection = voronoi.SphereProjection(4, np.linalg.norm(vectors, axis=1).max())
    ids = np.arange(3000)
    pivots = voronoi.choose_pivots(projection.data_points(vectors), 50)
    data = voronoi.IndexedVectors(
        ids,
        vectors,
        *voronoi.find_nearest_pivots(projection.data_points(vectors), pivots),
    )
    queries = voronoi.IndexedVectors(
        ids[:1],
        vectors[:1],
        *voronoi.find_nearest_pivots(projection.query_points(vectors[:1]), pivots),
    )
    local_search = voronoi.LocalSearch(
        projection, pivots, queries, np.array([np.inf]), 5, False
    )
    local_search.scan(data)
    assert (
        local_search.results()[2].tolist()
        == sorted(vectors @ vectors[0], reverse=True)[:5]
        and local_search.compared < 1000
    )


def test_ties_between_heavily_duplicated_vectors_break_by_id():
    data = [
        (i * 7 % 900, [1.0, 1.0, 0.0, 0.0] if i % 3 == 0 else vector)
        for i, vector in generate_clustered_vectors(900)
    ]
    assert search(data[::4], data, limits=SMALL_TILES) == reference_search(
        data[::4], data
    )


def test_rows_sharing_query_id_do_not_shrink_search_radius():
    data = generate_clustered_vectors(400) + [
        (7000, [-2.0, 2.0, 2.0, i / 1000]) for i in range(200)
    ]
    assert search(data[-1:], data, limits=SMALL_TILES) == reference_search(
        data[-1:], data
    )


def test_handles_edge_cases_column_name_collisions_and_task_retries():
    invalid_rows = [
        (50, None),
        (51, [1.0, None]),
        (52, [math.nan]),
        (53, [1.0, -math.inf]),
        (None, [9.0]),
    ]
    edge_cases = [(54, []), (55, [0.0] * 4), (56, [-0.0001]), (57, [1.0] * 9)]
    edge_cases += [(-3, [1e6 + 0.001, 3.0]), (2**62 + 1, [1e6, 1.0])]
    data = (
        generate_clustered_vectors(30)
        + invalid_rows
        + edge_cases
        + [(58, [0.5, 0.5])] * 2
        + [(58, [-1.0])]
    )
    colliding_columns = "id vector cell distance row group slice shard radius variant rank score a.b".split()
    flaky_df = fail_first_task_attempts(frame(SCHEMA, *data).coalesce(2)).select(
        "*", *(lit("mine").alias(name) for name in colliding_columns)
    )
    assert to_multiset(
        top_inner_products(flaky_df, flaky_df, 5).collect()
    ) == reference_search(data, data, 5)


def test_overflowing_scores_are_clamped_to_int64_range():
    data = [(1, [3e38]), (2, [3e38]), (3, [-3e38]), (4, [0.0])]
    assert search(data[:1], data) == to_multiset(
        [(1, 1, 2, 2**63 - 1), (1, 2, 4, 0), (1, 3, 3, 1 - 2**63)]
    )


def test_handles_few_or_no_candidates():
    data = generate_clustered_vectors(4)
    assert search(data, data) == reference_search(data, data) and search(
        data[:1], data[:1]
    ) == to_multiset([])
    for queries, candidates in (([], data), (data, []), ([], [])):
        empty_df = top_inner_products(
            frame(SCHEMA, *queries), frame(SCHEMA, *candidates)
        )
        assert empty_df.collect() == [] and [dtype for _, dtype in empty_df.dtypes] == [
            "bigint",
            "int",
            "bigint",
            "bigint",
        ]


def test_report_matches_brute_force_on_stored_embeddings(spark, tables):
    embeddings = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{tables}/embeddings.parquet").to_pylist()
    ]
    report_df = find_nearest_embeddings(spark, tables)
    assert report_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(report_df.collect()) == reference_search(
        [row for row in embeddings if row[0] % 100 == 0], embeddings
    )
