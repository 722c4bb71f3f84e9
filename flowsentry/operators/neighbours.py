"""Distributed approximate nearest-neighbour search by Euclidean distance, for inputs of any size.

Queries have a query_id and a ``vector``; points have a point_id and a ``vector``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsentry.operators.frames import (
    collect_arrow_bounded,
    broadcast_if_small,
    extend,
    materialise,
    aggregate_by,
)
from flowsentry.operators.point_index import PointIndex
from flowsentry.operators.ranking import top_n_per_group
from flowsentry.operators.sampling import draw
from flowsentry.operators.vectors import as_matrix, model_udf, rebatch

_NEIGHBOURS_TYPE = "array<struct<point_id: bigint, distance: double>>"
_CALIBRATION_QUERIES = 1_000


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Target recall, and the maximum number of pivots, points or queries a task holds in memory."""

    recall: float = 0.97
    task_rows: int = 50_000


class _NeighbourSearcher:
    """In-memory k-NN search over a bounded table with point_id and ``vector_col`` columns."""

    def __init__(self, points: pa.Table, k: int, vector_col: str = "vector"):
        points = points.sort_by("point_id")
        self._k = min(k, points.num_rows)
        self._ids = points["point_id"].to_numpy()
        self._index = PointIndex(as_matrix(points[vector_col]), self._k)

    def search(self, vectors: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        """Return the list of nearest neighbours for each vector."""
        indices, distances = self._index.nearest(as_matrix(vectors), self._k)
        entries = pa.StructArray.from_arrays(
            [self._ids[indices.ravel()], distances.ravel()], ["point_id", "distance"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * self._k, entries
        )


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    config: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> DataFrame:
    """Join each query to the rank_no, point_id and distance of its ``k`` nearest points.

    About sqrt(n) points are sampled as pivots, and every point is assigned to its nearest pivot's
    cell. Each query probes its nearest cells, with the probe count calibrated to the target recall
    by an exact search on a query sample. Both inputs are read several times, so materialise them.
    """
    n_points = points.count()
    if n_points == 0:
        return extend(queries, rank_no="0", point_id="0L", distance="0D").limit(0)
    n_pivots = min(math.isqrt(n_points), config.task_rows)
    sample_df = draw(points, n_pivots, "pivots", ["point_id"], n_points)
    pivots = collect_arrow_bounded(
        aggregate_by(sample_df, ["vector"], point_id="min(point_id)"), n_pivots
    )
    point_cells_df = materialise(
        _assign_nearest_cells(points.select("point_id", "vector"), pivots, 1)
    )
    pending_df = queries.select("query_id", "vector")
    n_probes = _estimate_probe_count(pending_df, point_cells_df, pivots, k, config)
    results_df = None
    # Retry with more probes for queries whose probed cells contain fewer than k points in total.
    while results_df is None or not pending_df.isEmpty():
        matches_df = _search_cells(
            _assign_nearest_cells(pending_df, pivots, n_probes, store=True),
            point_cells_df,
            k,
            config,
        )
        is_complete = f"count(*) OVER (PARTITION BY query_id) = {min(k, n_points)} OR {n_probes} >= {n_pivots}"
        matches_df = materialise(
            extend(matches_df, _whole=is_complete).filter("_whole").drop("_whole")
        )
        results_df = matches_df if results_df is None else results_df.union(matches_df)
        pending_df = pending_df.join(
            matches_df.filter("rank_no = 1"), "query_id", "left_anti"
        )
        n_probes *= 4
    return queries.join(results_df, "query_id")


def _assign_nearest_cells(
    df: DataFrame, pivots: pa.Table, n_cells: int, store: bool = False
) -> DataFrame:
    """Explode each row into one row per nearest pivot ``cell``, ranked by a 0-based ``probe_no``.

    ``store`` materialises before the explode, so the search runs once and each vector is stored once.
    """
    search_udf = model_udf(
        df.sparkSession,
        _NeighbourSearcher(pivots, n_cells),
        _NeighbourSearcher.search,
        _NEIGHBOURS_TYPE,
    )
    assigned_df = df.withColumn("_cells", search_udf("vector")["point_id"])
    assigned_df = materialise(assigned_df) if store else assigned_df
    return assigned_df.selectExpr(
        "* EXCEPT (_cells)", "posexplode(_cells) AS (probe_no, cell)"
    )


def _merge_top_k(partial_results_df: DataFrame, k: int) -> DataFrame:
    candidates_df = partial_results_df.selectExpr("query_id", "inline(nearest)")
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], ["distance", "point_id"], k, "rank_no"
    )
    return top_k_df.select("query_id", "rank_no", "point_id", "distance")


def _search_cells(
    probes_df: DataFrame,
    point_cells_df: DataFrame,
    k: int,
    config: NeighbourSearchConfig,
) -> DataFrame:
    """Search the probed cells. Skewed cells are salted into tiles with bounded query and point counts."""
    cell_rows_df = probes_df.selectExpr("cell", "true AS is_visit").union(
        point_cells_df.selectExpr("cell", "false")
    )
    tile_counts_df = aggregate_by(
        cell_rows_df,
        ["cell"],
        n_across=f"ceil(count_if(is_visit) / {config.task_rows})",
        n_down=f"ceil(count_if(NOT is_visit) / {config.task_rows})",
    )
    tile_counts_df = broadcast_if_small(
        materialise(tile_counts_df.filter("n_across > 0 AND n_down > 0"))
    )
    tiled_probes_df = probes_df.join(tile_counts_df, "cell").selectExpr(
        "cell AS visited",
        "pmod(xxhash64(query_id), n_across) AS across",
        "explode(sequence(0L, n_down - 1)) AS down",
        "query_id",
        "vector",
    )
    tiled_points_df = point_cells_df.join(tile_counts_df, "cell").selectExpr(
        "cell AS visited",
        "explode(sequence(0L, n_across - 1)) AS across",
        "pmod(xxhash64(point_id), n_down) AS down",
        "point_id",
        "vector AS own_vector",
    )

    def search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not queries.num_rows or not points.num_rows:
            return pa.table({})
        neighbours = _NeighbourSearcher(points, k, "own_vector").search(
            queries["vector"]
        )
        return pa.table({"query_id": queries["query_id"], "nearest": neighbours})

    tile_keys = ["visited", "across", "down"]
    tiles = tiled_probes_df.groupBy(*tile_keys).cogroup(
        tiled_points_df.groupBy(*tile_keys)
    )
    return _merge_top_k(
        tiles.applyInArrow(search_tile, f"query_id bigint, nearest {_NEIGHBOURS_TYPE}"),
        k,
    )


def _estimate_probe_count(
    queries: DataFrame,
    point_cells_df: DataFrame,
    pivots: pa.Table,
    k: int,
    config: NeighbourSearchConfig,
) -> int:
    """Estimate how many cells to probe to reach the target recall, using a sample of queries."""
    sample_df = draw(queries, _CALIBRATION_QUERIES, "calibration", ["query_id"]).drop(
        "draw_no"
    )
    sample_bc = queries.sparkSession.sparkContext.broadcast(
        collect_arrow_bounded(sample_df, _CALIBRATION_QUERIES).combine_chunks()
    )
    if not sample_bc.value.num_rows:
        return 1

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in rebatch(batches, config.task_rows):
            neighbours = _NeighbourSearcher(points, k).search(sample_bc.value["vector"])
            yield from pa.table(
                {"query_id": sample_bc.value["query_id"], "nearest": neighbours}
            ).to_batches()

    # Alias cell as point_id so that the exact search returns the cells of the true neighbours.
    cell_vectors_df = point_cells_df.selectExpr("cell AS point_id", "vector")
    exact_df = _merge_top_k(
        cell_vectors_df.mapInArrow(
            search_partition, f"query_id bigint, nearest {_NEIGHBOURS_TYPE}"
        ),
        k,
    )
    exact_df = materialise(exact_df.selectExpr("query_id", "point_id AS cell"))
    max_probes = 64
    while True:
        probes_df = _assign_nearest_cells(sample_df, pivots, max_probes)
        percentile_expr = f"percentile_disc({config.recall}) WITHIN GROUP (ORDER BY coalesce(probe_no, {max_probes}))"
        n_probes = (
            int(
                aggregate_by(
                    exact_df.join(probes_df, ["query_id", "cell"], "left"),
                    [],
                    n=percentile_expr,
                )
                .first()
                .n
            )
            + 1
        )
        if n_probes <= max_probes:
            return n_probes
        max_probes *= 8
