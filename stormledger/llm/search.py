"""Exact top-k inner product search as a kNN join over Voronoi cells (Lu et al., 2012).

Candidates are projected onto a sphere by adding a dimension, and queries are normalized, so the
maximum inner product is the nearest neighbour. Rows are partitioned by nearest pivot. Per-cell
statistics bound each query group's search radius, and only candidates within that radius are routed
to the group. Distances are used only for pruning; scores are computed on the integer vectors.

Query vectors are deduplicated and identical candidates are capped at k + 1, so heavy duplication
costs linear work. Beyond that, pruning depends on how well the vectors cluster. Without clusters,
every query group is compared with all candidates, one tile at a time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.frames import stored
from stormledger.operators.joins import Lookup
from stormledger.workspace import materialize

SAMPLE_PER_PIVOT = 32

_LLOYD_STEPS = 5
_DIAMETER = 2.0
# Allows for floating-point error in distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6
_QUERIES_PER_PRODUCT = 256


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or null if non-finite or out of long range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    is_candidate: Column | bool = True,
    pivots: int = 256,
    queries_per_tile: int = 2048,
    candidates_per_tile: int = 8192,
) -> DataFrame:
    """Return the top k candidates per query from rows of ``vec_id`` and an integer ``vector``.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Self-matches are
    excluded, ties go to the smaller id, and a query with fewer than k candidates gets them all.
    Pivots are fitted on ``SAMPLE_PER_PIVOT`` rows each; they affect performance but not results.

    Rows are dropped if the id, the vector or a component is null, or if the norm is so large that
    a score could overflow. Shorter vectors are zero-padded. Duplicate rows are treated as separate
    queries and candidates, other columns are ignored, and empty input returns no rows.
    """
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.coalesce(F.lit(is_candidate), F.lit(False)).alias("is_candidate"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter("vec_id IS NOT NULL AND (is_query OR is_candidate)").filter(
        squared_norm < 2.0**62
    )
    exact_squared_norm = F.expr("aggregate(vector, 0L, (total, x) -> total + x * x)")
    df = stored(df.withColumn("square", exact_squared_norm), "vectors")
    width, max_squared_norm = df.agg(F.max(F.size("vector")), F.max("square")).first()
    projection = _SphereProjection(width or 0, math.sqrt(max_squared_norm or 1))
    sample_df = df.orderBy(F.xxhash64("vec_id", "vector")).limit(
        pivots * SAMPLE_PER_PIVOT
    )
    sample_vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
    centres = _fit_pivots(projection.candidates(sample_vectors), pivots)

    # Fetch one extra hit, since the query's self-match is removed later.
    num_hits, queries = k + 1, df.filter("is_query")
    candidates = _top_n_per_group(
        df.filter("is_candidate"), num_hits, "vector", "vec_id"
    )
    candidates = _assign_cells(
        candidates.selectExpr("vec_id AS id", "vector"), projection.candidates, centres
    )
    distinct_queries = (
        queries.select("vector")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    distinct_queries = _assign_cells(distinct_queries, projection.queries, centres)

    cell_stats = _compute_cell_stats(
        distinct_queries, candidates, projection, centres, num_hits
    )
    plan = _plan(centres, cell_stats, queries_per_tile, candidates_per_tile)
    # Small enough to broadcast: at most ``pivots`` group rows and ``pivots ** 2`` route rows.
    groups, routes = (
        F.broadcast(vectors.sparkSession.createDataFrame(table)) for table in plan
    )
    routed_candidates = candidates.join(routes, "cell").filter(
        "distance >= least_distance"
    )
    hits = _find_top_k_hits(
        distinct_queries.join(groups, "cell"), routed_candidates, projection, num_hits
    )
    hits_lookup = Lookup.of(hits.join(distinct_queries, "id").select("vector", "hits"))
    return _exclude_self_matches(hits_lookup.join_to(queries, ["vector"], "inner"), k)


@dataclass(frozen=True)
class _SphereProjection:
    """Projects integer vectors with norm at most ``radius`` onto the unit sphere."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
        padded = np.zeros((len(vectors), self.width + 1), kind)
        has_value = (
            np.arange(self.width + 1) < vectors.value_lengths().to_numpy()[:, None]
        )
        padded[has_value] = vectors.flatten().to_numpy()
        return padded

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        points = self.matrix(vectors) / self.radius
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points

    def queries(self, vectors: pa.Array) -> np.ndarray:
        points = self.matrix(vectors)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


@dataclass
class _CellStats:
    """Row counts and the maximum candidate-to-pivot distance for each cell.

    A candidate in cell j can match a query in cell i only if it is at least
    ``least_distance[i, j]`` from its own pivot.
    """

    queries: np.ndarray
    candidates: np.ndarray
    candidate_radius: np.ndarray
    least_distance: np.ndarray


def _top_n_per_group(
    df: DataFrame, n: int, group: str, *order_by: Column | str
) -> DataFrame:
    """Return the top n rows per group. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n).drop("place")


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(points: np.ndarray, pivots: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = np.unique(points[: min(pivots, math.isqrt(8 * len(points)))], axis=0)
    for _ in range(_LLOYD_STEPS):
        cells = _pairwise_distances(points, centres).argmin(axis=1)
        centres = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return centres


def _assign_cells(
    df: DataFrame, project: Callable[[pa.Array], np.ndarray], centres: np.ndarray
) -> DataFrame:
    """Add each row's ``cell`` and ``distance`` to its pivot, and materialize the result."""

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pairwise_distances(project(batch["vector"]), centres)
            batch = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    schema = f"{df.schema.toDDL()}, cell long, distance double"
    return materialize(df.mapInArrow(assign_nearest_pivot, schema))


def _compute_cell_stats(
    queries: DataFrame,
    candidates: DataFrame,
    projection: _SphereProjection,
    centres: np.ndarray,
    k: int,
) -> _CellStats:
    stats = np.zeros((2, 2, len(centres)))
    for side_stats, side in zip(stats, (queries, candidates)):
        for cell, *aggregates in (
            side.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            side_stats[:, cell] = aggregates
    nearest_to_pivots = (
        _top_n_per_group(candidates, k, "cell", "distance").select("vector").toArrow()
    )
    reference_points = projection.candidates(
        nearest_to_pivots["vector"].combine_chunks()
    )
    lower_bounds = _compute_distance_bounds(
        queries, projection, centres, reference_points, k
    )
    return _CellStats(stats[0, 0], *stats[1], lower_bounds)


def _compute_distance_bounds(
    queries: DataFrame,
    projection: _SphereProjection,
    centres: np.ndarray,
    reference_points: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute pruning bounds for each pair of cells.

    ``reference_points`` holds the k candidates of each cell closest to its pivot. A query's search
    radius is the distance to its k-th nearest reference point. Cells whose boundary with the
    query's cell lies beyond that radius are skipped; others are pruned by the triangle inequality.
    """
    gaps = _pairwise_distances(centres, centres)

    def compute_partition_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lower_bounds = np.full_like(gaps, np.inf)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_QUERIES_PER_PRODUCT):
                points = projection.queries(chunk["vector"])
                cells = chunk["cell"].to_numpy()
                fallback_distances = np.full((len(points), k), _DIAMETER)
                reference_distances = np.hstack(
                    [_pairwise_distances(points, reference_points), fallback_distances]
                )
                search_radius = (
                    np.partition(reference_distances, k - 1)[:, k - 1, None]
                    + _DISTANCE_TOLERANCE
                )
                pivot_distances = _pairwise_distances(points, centres)
                squared_distance_diff = (
                    pivot_distances**2 - chunk["distance"].to_numpy()[:, None] ** 2
                )
                is_in_range = (
                    squared_distance_diff
                    <= 2 * gaps[cells] * search_radius + _DISTANCE_TOLERANCE
                )
                np.minimum.at(
                    lower_bounds,
                    cells,
                    np.where(is_in_range, pivot_distances - search_radius, np.inf),
                )
        pairs = np.flatnonzero(lower_bounds < np.inf)
        yield pa.record_batch({"pair": pairs, "least": lower_bounds.flat[pairs]})

    partition_bounds = queries.mapInArrow(
        compute_partition_bounds, "pair long, least double"
    )
    merged_bounds = (
        partition_bounds.groupBy("pair").agg(F.min("least").alias("least")).toArrow()
    )
    lower_bounds = np.full_like(gaps, np.inf)
    lower_bounds.flat[merged_bounds["pair"].to_numpy()] = merged_bounds[
        "least"
    ].to_numpy()
    return lower_bounds


def _plan(
    centres: np.ndarray,
    cells: _CellStats,
    queries_per_tile: int,
    candidates_per_tile: int,
) -> tuple[pa.Table, pa.Table]:
    """Build the tables that assign query cells to groups and route candidates to those groups."""
    gaps = _pairwise_distances(centres, centres)
    groups, routes = [], []
    for group_id, query_cells in enumerate(
        _group_nearby_cells(gaps, cells.queries, queries_per_tile)
    ):
        lower_bounds = cells.least_distance[query_cells].min(axis=0)
        candidate_cells = np.flatnonzero(cells.candidate_radius >= lower_bounds)
        tile_layout = {
            "group": group_id,
            "blocks": math.ceil(cells.queries[query_cells].sum() / queries_per_tile),
            "slices": max(
                math.ceil(
                    cells.candidates[candidate_cells].sum() / candidates_per_tile
                ),
                1,
            ),
        }
        groups += [{"cell": cell, **tile_layout} for cell in query_cells]
        routes += [
            {"cell": cell, **tile_layout, "least_distance": lower_bounds[cell]}
            for cell in candidate_cells
        ]
    fields = dict.fromkeys(["cell", "group", "blocks", "slices"], pa.int64())
    return (
        pa.Table.from_pylist(groups, pa.schema(fields)),
        pa.Table.from_pylist(
            routes, pa.schema(fields | {"least_distance": pa.float64()})
        ),
    )


def _group_nearby_cells(
    gaps: np.ndarray, query_counts: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """Greedily group cells around the largest unassigned cell while their queries fit one tile."""
    is_unassigned = query_counts > 0
    while is_unassigned.any():
        seed_cell = np.argmax(query_counts * is_unassigned)
        nearest_cells = np.flatnonzero(is_unassigned)[
            np.argsort(gaps[seed_cell, is_unassigned])
        ]
        members = nearest_cells[
            : max(
                np.searchsorted(
                    np.cumsum(query_counts[nearest_cells]), capacity, side="right"
                ),
                1,
            )
        ]
        is_unassigned[members] = False
        yield members.tolist()


def _find_top_k_hits(
    queries: DataFrame, candidates: DataFrame, projection: _SphereProjection, k: int
) -> DataFrame:
    """Return the top k ``hits`` per query ``id`` within its group; ``cost`` is -score."""
    tiles = _assign_tiles(queries, spread="block", copied="slice").cogroup(
        _assign_tiles(candidates, spread="slice", copied="block")
    )
    tile_hits = tiles.applyInArrow(
        lambda tile_queries, tile_candidates: _find_top_k_in_tile(
            tile_queries, tile_candidates, projection, k
        ),
        "id long, vec_id long, score long",
    )
    top_hits = _top_n_per_group(tile_hits, k, "id", F.desc("score"), "vec_id")
    hits = F.expr("sort_array(collect_list(struct(-score AS cost, vec_id))) AS hits")
    return top_hits.groupBy("id").agg(hits)


def _assign_tiles(side: DataFrame, spread: str, copied: str):
    """Hash-partition rows along the ``spread`` tile axis and replicate them along ``copied``."""
    return side.selectExpr(
        "id",
        "vector",
        "group",
        f"pmod(xxhash64(id, vector), {spread}s) AS {spread}",
        f"explode(sequence(0L, {copied}s - 1)) AS {copied}",
    ).groupBy("group", "block", "slice")


def _find_top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, projection: _SphereProjection, k: int
) -> pa.Table:
    # Doubles multiply much faster than longs, and are exact as long as all sums stay below 2 ** 53.
    dtype = np.float64 if projection.radius < 2**26 else np.int64
    masked_score = np.iinfo(np.int64).min
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    candidate_matrix = projection.matrix(candidates["vector"].combine_chunks(), dtype)
    hits = [np.empty((3, 0), np.int64)]
    for batch in queries.to_batches(_QUERIES_PER_PRODUCT):
        query_ids = batch["id"].to_numpy()
        scores = projection.matrix(batch["vector"], dtype) @ candidate_matrix.T
        for _ in range(min(k, len(candidate_ids))):
            top_indices = np.arange(len(scores)), scores.argmax(axis=1)
            hits.append(
                np.stack(
                    [
                        query_ids,
                        candidate_ids[top_indices[1]],
                        scores[top_indices].astype(np.int64),
                    ]
                )
            )
            scores[top_indices] = masked_score
    return pa.table(list(np.hstack(hits)), ["id", "vec_id", "score"])


def _exclude_self_matches(query_hits: DataFrame, k: int) -> DataFrame:
    """Remove each query's self-match from its ``hits`` and rank the remaining top k.

    Hits with the query's own id and score are interchangeable, so only the first is removed.
    """
    self_position = (
        "IF(is_candidate, array_position(hits, struct(-square AS cost, vec_id)), 0)"
    )
    remaining_hits = f"slice(filter(hits, (hit, at) -> at + 1 <> own_place), 1, {k:d})"
    return (
        query_hits.withColumn("own_place", F.expr(self_position))
        .selectExpr("vec_id AS query_id", f"posexplode({remaining_hits}) AS (at, hit)")
        .selectExpr("query_id", "at + 1 AS rank", "hit.vec_id", "-hit.cost AS score")
    )
