"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Query and data vectors are assigned to their nearest pivot's cell. Per-cell statistics bound the search radius, so each
group of nearby cells receives only its candidate neighbours and is searched locally within tasks.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from rowferry.frames import run_concurrently, create_literal_df
from rowferry.llm import voronoi
from rowferry.llm.corpus import BroadcastModel, column, get_shuffle_partitions, stage
from rowferry.llm.voronoi import LocalSearch, IndexedVectors, SphereProjection

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_TILE_KEY_COLUMNS = ["group", "slice", "shard"]

_SAMPLE_PER_PIVOT = 8
_TILES_PER_TASK = 16

# Data is not split into shards smaller than this many vectors just to increase parallelism.
_MIN_SHARD_SIZE = 2048


@dataclass(frozen=True)
class JoinLimits:
    """Limits on how much data the driver and each task hold in memory. They do not affect the result.

    Only the pivots, the sample used to select them (eight vectors per pivot) and the table of bounds between cells
    are collected or broadcast. There are at most `max_pivots` pivots, and fewer if they would exceed `query_values`
    components in total. A task processes about `query_values` query components and `data_values` data components.
    """

    max_pivots: int = 1024
    query_values: int = 1 << 20
    data_values: int = 1 << 22


class _CellStats(NamedTuple):
    """Per-cell statistics: vector count, maximum distance to the pivot, and distances of the `closest` vectors."""

    counts: np.ndarray
    radii: np.ndarray
    closest: np.ndarray


class Routing(NamedTuple):
    """Query and data rows replicated to the tiles (group, slice, shard) that need them, with the projection and pivots.

    Each group's queries are split into slices and its data into shards. Every (slice, shard) pair forms one tile.
    """

    queries: DataFrame
    data: DataFrame
    tiles: int
    sphere: SphereProjection
    pivots: np.ndarray


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    skip_own: bool = True,
    limits: JoinLimits = JoinLimits(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top `k` rows of `data` by inner product for each query, as (query_id, rank, vec_id, score).

    Each component x is quantized to the integer floor(`scale` * x), so scores are exact and reproducible across
    machines. Ranks start at 1, and ties go to the smaller id. With `skip_own`, rows with the query's id are excluded.
    A query with fewer than `k` candidates gets all of them.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors are zero-padded,
    and components and scores are clamped to the 64-bit range. Duplicate `data` rows are separate candidates. Queries
    are deduplicated, but different vectors with the same query id are searched separately. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, data = (
        quantize_vectors(df, scale, id_col, vector_col) for df in (queries, data)
    )
    routing = route(queries.distinct(), data, k, skip_own, limits)
    if routing is None:
        return create_literal_df(data.sparkSession, [], _RESULT_SCHEMA)
    sphere = routing.sphere
    broadcast_pivots = BroadcastModel(data.sparkSession, routing.pivots)

    def to_indexed_vectors(rows: pa.Table) -> IndexedVectors:
        ids, cells, distances = (
            rows[name].to_numpy() for name in ("id", "cell", "distance")
        )
        return IndexedVectors(ids, sphere.matrix(rows["vector"]), cells, distances)

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        search = LocalSearch(
            sphere,
            broadcast_pivots.value,
            to_indexed_vectors(query_table),
            query_table["radius"].to_numpy(),
            k,
            skip_own,
        )
        if len(query_table) and len(data_table):
            search.scan(to_indexed_vectors(data_table))
        query_indices, ids, scores = search.results()
        keys = {
            "query_id": query_table["id"].take(query_indices),
            "variant": query_table["variant"].take(query_indices),
        }
        return pa.table(keys | {"vec_id": ids, "score": scores})

    # An explicit partition count stops AQE from coalescing tiles, which are compute-heavy relative to their size.
    num_partitions = min(
        4 * routing.tiles,
        max(get_shuffle_partitions(data), routing.tiles // _TILES_PER_TASK),
    )
    routed_dfs = routing.queries.withColumn("variant", xxhash64("vector")), routing.data
    grouped_queries, grouped_data = (
        df.repartition(num_partitions, *_TILE_KEY_COLUMNS).groupBy(*_TILE_KEY_COLUMNS)
        for df in routed_dfs
    )
    matches_df = grouped_queries.cogroup(grouped_data).applyInArrow(
        search_tile, "query_id bigint, variant bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def quantize_vectors(
    rows: DataFrame, scale: float, id_col: str, vector_col: str
) -> DataFrame:
    """Return the `id` and fixed-point `vector` of each row that has a non-null id and only finite components."""
    values = column(vector_col).cast("array<double>")
    is_valid = (
        forall(values, lambda x: F.abs(x) < math.inf) & column(id_col).isNotNull()
    )
    vector = transform(values, lambda x: floor(x * float(scale)))
    return rows.where(is_valid).select(
        column(id_col).cast("bigint").alias("id"), vector.alias("vector")
    )


def route(
    queries: DataFrame, data: DataFrame, k: int, skip_own: bool, limits: JoinLimits
) -> Routing | None:
    """Route queries and data, both from `quantize_vectors`, to their tiles. Return None if either input is empty."""
    spark = data.sparkSession
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    stats_exprs = (
        "count(*) AS rows",
        "max(size(vector)) AS dimensions",
        f"sqrt(max({squared_norm})) AS longest",
    )
    query_stats, data_stats = run_concurrently(
        spark, lambda df: df.selectExpr(*stats_exprs).first(), [queries, data]
    )
    if not (query_stats.rows and data_stats.rows):
        return None
    sphere = SphereProjection(
        max(query_stats.dimensions, data_stats.dimensions, 1),
        max(data_stats.longest, 1.0),
    )
    pivots = _choose_pivots(data, data_stats.rows, sphere, limits)

    # Tracking k + 1 vectors with distinct ids leaves at least k candidates after excluding the query's own id.
    assignment_jobs = [
        partial(_assign_cells, queries, sphere, sphere.query_points, pivots, 0),
        partial(_assign_cells, data, sphere, sphere.data_points, pivots, k + skip_own),
    ]
    (queries, query_cell_stats), (data, data_cell_stats) = run_concurrently(
        spark, operator.call, assignment_jobs
    )
    query_routes, data_routes, num_tiles = _plan_groups(
        pivots,
        query_cell_stats,
        data_cell_stats,
        sphere,
        limits,
        get_shuffle_partitions(data),
    )

    common_cols = ["id", "vector", "cell", "distance", "group"]
    routed_queries_df = queries.join(
        broadcast(spark.createDataFrame(query_routes)), "cell"
    ).selectExpr(
        *common_cols,
        "radius",
        "pmod(xxhash64(row), slices) AS slice",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    candidates_df = data.join(
        broadcast(spark.createDataFrame(data_routes)), "cell"
    ).where("distance >= least")
    routed_data_df = candidates_df.selectExpr(
        *common_cols,
        "explode(sequence(0, slices - 1)) AS slice",
        "pmod(xxhash64(row), shards) AS shard",
    )
    return Routing(routed_queries_df, routed_data_df, num_tiles, sphere, pivots)


def _choose_pivots(
    data: DataFrame, rows: int, sphere: SphereProjection, limits: JoinLimits
) -> np.ndarray:
    """Select about sqrt(`rows`) pivots, subject to `limits`, using a hash-based sample of the data."""
    num_pivots = max(
        1,
        min(
            math.isqrt(rows),
            limits.max_pivots,
            limits.query_values // sphere.dimensions,
        ),
    )
    sample_size = _SAMPLE_PER_PIVOT * num_pivots
    hash_bucket = pmod(xxhash64("id"), lit(rows))
    sample_table = (
        data.where(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    sample = (
        sphere.matrix(sample_table["vector"])
        if len(sample_table)
        else np.zeros((1, sphere.dimensions))
    )
    return voronoi.choose_pivots(sphere.data_points(sample), num_pivots)


def _assign_cells(
    rows: DataFrame,
    sphere: SphereProjection,
    points: Callable[[np.ndarray], np.ndarray],
    pivots: np.ndarray,
    closest: int,
) -> tuple[DataFrame, _CellStats]:
    """Stage the rows with their `cell`, pivot `distance` and a unique `row` id, and compute per-cell statistics.

    `closest` is the maximum number of smallest pivot distances to record per cell.
    """
    broadcast_pivots = BroadcastModel(rows.sparkSession, pivots)

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, distance = voronoi.find_nearest_pivots(
                points(sphere.matrix(batch["vector"])), broadcast_pivots.value
            )
            yield batch.append_column("cell", pa.array(cell)).append_column(
                "distance", pa.array(distance)
            )

    assigned_df = rows.mapInArrow(
        assign_nearest_pivot,
        "id bigint, vector array<bigint>, cell int, distance double",
    )
    staged_df = stage(
        assigned_df.withColumn("row", monotonically_increasing_id())
    ).table
    broadcast_pivots.destroy()

    stats = _CellStats(
        np.zeros(len(pivots), np.int64),
        np.zeros(len(pivots)),
        np.full((len(pivots), closest), np.inf),
    )
    for cell, count, radius in (
        staged_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.counts[cell], stats.radii[cell] = count, radius
    if closest:
        # Spark plans this filter as a window group limit before the shuffle, so tasks emit only the top rows per cell.
        rank = (
            row_number()
            .over(Window.partitionBy("cell").orderBy("distance", "id"))
            .alias("place")
        )
        closest_df = (
            staged_df.select("id", "cell", rank, "distance")
            .where(col("place") <= closest)
            .orderBy("id", "cell")
        )
        for _, cell, rank, distance in {
            row.id: row for row in closest_df.collect()
        }.values():
            stats.closest[cell, rank - 1] = distance
    return staged_df, stats


def _plan_groups(
    pivots: np.ndarray,
    query_stats: _CellStats,
    data_stats: _CellStats,
    sphere: SphereProjection,
    limits: JoinLimits,
    num_partitions: int,
) -> tuple[pa.Table, pa.Table, int]:
    """Return each query cell's `group` and search `radius`, the data cells each group needs, and the number of tiles.

    A data point can be within a query's radius only if its distance to its own pivot is `least` or more. This lower
    bound is the distance between the two pivots minus the query cell's radius and the search radius.
    """
    pivot_distances = voronoi.distances(pivots, pivots)
    search_radii = voronoi.compute_search_radii(
        pivot_distances, query_stats.radii, data_stats.closest
    )
    slice_size, shard_size = (
        max(1, limit // sphere.dimensions)
        for limit in (limits.query_values, limits.data_values)
    )
    shards_for_parallelism = math.ceil(
        num_partitions / math.ceil(query_stats.counts.sum() / slice_size)
    )
    query_routes, data_routes, num_tiles = [], [], 0
    for group, query_cells in enumerate(
        voronoi.group_cells(pivot_distances, query_stats.counts, slice_size)
    ):
        lower_bounds = (
            pivot_distances[query_cells]
            - (query_stats.radii + search_radii)[query_cells, None]
        ).min(axis=0) - voronoi.DISTANCE_TOLERANCE
        candidate_cells = np.flatnonzero(
            (data_stats.counts > 0) & (data_stats.radii >= lower_bounds)
        )
        num_candidates = data_stats.counts[candidate_cells].sum()
        num_slices = math.ceil(query_stats.counts[query_cells].sum() / slice_size)
        num_shards = max(
            math.ceil(num_candidates / shard_size),
            min(shards_for_parallelism, math.ceil(num_candidates / _MIN_SHARD_SIZE)),
        )
        num_tiles += num_slices * num_shards
        grid = {"group": group, "slices": num_slices, "shards": num_shards}
        query_routes.append(
            _build_arrow_table(
                cell=query_cells, radius=search_radii[query_cells], **grid
            )
        )
        data_routes.append(
            _build_arrow_table(
                cell=candidate_cells, least=lower_bounds[candidate_cells], **grid
            )
        )
    return pa.concat_tables(query_routes), pa.concat_tables(data_routes), num_tiles


def _build_arrow_table(**columns: np.ndarray | int) -> pa.Table:
    return pa.table(
        [values.copy() for values in np.broadcast_arrays(*columns.values())],
        list(columns),
    )
