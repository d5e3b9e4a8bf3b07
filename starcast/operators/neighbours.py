"""Nearest-neighbour search by cosine similarity of category embeddings, without a cross join.

Businesses with identical embeddings are deduplicated into one query. Each scope is partitioned
into cells around k-means centroids. A query searches its own cell first, then probes only cells
whose boundary is closer than its k-th neighbour so far, since no other cell can hold a better one.

Approximate search probes only a fraction of that distance, set by `reach`.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    rint,
    xxhash64,
)

from starcast.functions.vectors import pack_vector
from starcast.layout import EMBEDDING_SIZE
from starcast.operators.batches import BLOCK_ROWS, apply_to_vectors, to_matrix
from starcast.operators.clusters import fit_cell_centroids, normalize_category_vectors
from starcast.operators.joins import Dimension, attach
from starcast.operators.ordered import top_n_per_group
from starcast.operators.tiles import Tiling
from starcast.runtime import materialize

# The `reach` value that gives about 99% recall on category embeddings.
APPROXIMATE_PROBE_RATIO = 0.3

_TILE_QUERIES, _TILE_CANDIDATES = 2048, 8192

# Similarities are compared to six decimal places; ties are broken by ascending id.
_PRECISION = 1e6


def _similarity_order() -> list[Column]:
    return [rint(col("similarity") * _PRECISION).desc(), col("neighbour_id")]


def find_nearest_neighbours(
    embeddings: DataFrame,
    count: int,
    scope: Sequence[str] = (),
    reach: float = 1.0,
    cell_rows: int = 128,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Find each business's `count` nearest neighbours among those with the same `scope` values.

    Returns `business_id`, `rank`, `neighbour_id` and the exact `similarity`. Businesses with a
    zero embedding or a null scope column are excluded. A `reach` of 1 gives exact results; lower
    values may replace some true neighbours with the next closest candidates. A scope of n
    businesses has about `cell_rows` + sqrt(n) rows per cell.
    """
    dedup_hashes = (xxhash64(lit(seed), *scope, "direction") for seed in range(2))
    normalized = normalize_category_vectors(
        embeddings.select("business_id", *scope, "category_vector")
    )
    businesses = materialize(
        normalized.withColumn("twins", concat_ws(":", *dedup_hashes))
    ).dropna()
    # A result needs at most `count` rows per duplicate group, plus one for the self-match.
    capped_duplicates = top_n_per_group(
        businesses, ["twins"], ["business_id"], count + 1
    )
    candidates = materialize(capped_duplicates)
    search = partial(_search_cells, keys=[*scope, "cell"], count=count + 1, size=size)

    # Each scope uses only as many of the shared centroids as its size needs, to avoid sparse cells.
    cell_count_expr = f"ceil(count / ({cell_rows} + sqrt(count))) AS cells"
    cell_counts = candidates.groupBy(*scope).count().selectExpr(*scope, cell_count_expr)
    (max_cells,) = cell_counts.agg(F.max("cells")).first()
    centroids = (
        fit_cell_centroids(candidates, max_cells) if max_cells else np.eye(1, size)
    )
    if scope:
        candidates = attach(candidates, Dimension.computed(cell_counts, *scope))
    else:
        candidates = candidates.withColumn("cells", lit(max_cells))
    candidates = materialize(_with_nearest_cell(candidates, centroids))
    queries = candidates.filter("rank = 1")
    own_cell_matches = materialize(search(queries, candidates))
    probe_matches = search(
        _expand_probe_cells(queries, own_cell_matches, centroids, count + 1, reach),
        candidates,
    )
    neighbours = top_n_per_group(
        own_cell_matches.union(probe_matches), ["twins"], _similarity_order(), count + 1
    )
    return _expand_to_duplicates(businesses, neighbours, count)


def _search_cells(
    queries: DataFrame, candidates: DataFrame, keys: list[str], count: int, size: int
) -> DataFrame:
    """Return the `count` nearest candidates for each duplicate group in the cells it probes."""
    tiling = Tiling.of(queries, candidates, keys, _TILE_QUERIES, _TILE_CANDIDATES)
    neighbours = candidates.selectExpr(
        *keys, "business_id AS neighbour_id", "direction"
    )
    tile_results = tiling.search(
        tiling.place(queries.select(*keys, "twins", "direction"), query_id="twins"),
        tiling.place(neighbours, candidate_id="neighbour_id"),
        partial(_closest_in_tile, count, size),
        "twins string, neighbour_id string, similarity double",
    )
    return top_n_per_group(tile_results, ["twins"], _similarity_order(), count)


def _closest_in_tile(
    count: int, size: int, queries: pa.Table, candidates: pa.Table
) -> tuple:
    candidates = candidates.sort_by("neighbour_id")
    query_vectors, candidate_vectors = (
        to_matrix(table["direction"], size) for table in (queries, candidates)
    )
    count = min(count, len(candidate_vectors))
    tie_break = np.arange(len(candidate_vectors)) / len(candidate_vectors)
    neighbour_indices, similarities = [], []
    for block in np.array_split(query_vectors, math.ceil(len(query_vectors) / 64)):
        cosines = block @ candidate_vectors.T
        top_indices = np.argpartition(
            tie_break - np.rint(cosines * _PRECISION), count - 1
        )[:, :count]
        neighbour_indices.append(top_indices.ravel())
        similarities.append(np.take_along_axis(cosines, top_indices, axis=1).ravel())
    return (
        queries["twins"].take(np.arange(len(query_vectors)).repeat(count)),
        candidates["neighbour_id"].take(np.concatenate(neighbour_indices)),
        np.concatenate(similarities).clip(-1, 1),
    )


def _with_nearest_cell(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add `cell`, the index of each point's nearest centroid among the first `cells`."""

    def find_nearest_centroid(block: np.ndarray) -> np.ndarray:
        unit_vectors = block[:, :-1]
        cell_counts = block[:, -1:]
        active_centroids = centroids[: max(int(cell_counts.max()), 1)]
        similarities = np.where(
            np.arange(len(active_centroids)) < cell_counts,
            unit_vectors @ active_centroids.T,
            -np.inf,
        )
        return similarities.argmax(axis=1).astype(np.int32)

    cell = apply_to_vectors(
        find_nearest_centroid, {"direction": centroids.shape[1], "_limit": 1}, "int"
    )
    return (
        points.withColumn("_limit", pack_vector(["cells"]))
        .withColumn("cell", cell)
        .drop("_limit")
    )


def _cell_distance_ratios(
    unit_vectors: np.ndarray,
    own_cells: np.ndarray,
    kth_similarity: np.ndarray,
    centroids: np.ndarray,
) -> np.ndarray:
    """Return the ratio of boundary distance to k-th neighbour distance for each query and cell.

    A cell with a ratio above 1 cannot contain a closer neighbour. The boundary is the hyperplane
    midway between two centroids.
    """
    similarities = unit_vectors @ centroids.T
    margins = similarities[np.arange(len(own_cells)), own_cells, None] - similarities
    centroid_distances = np.sqrt(
        (2 - 2 * centroids[own_cells] @ centroids.T).clip(1 / _PRECISION**2)
    )
    # A slightly less similar candidate may still tie after rounding.
    min_cosine = kth_similarity[:, None] - 2 / _PRECISION
    return np.where(
        min_cosine > 0,
        margins.clip(0) / centroid_distances / np.sqrt(1 - min_cosine.clip(0) ** 2),
        0.0,
    )


def _expand_probe_cells(
    queries: DataFrame,
    own_cell_matches: DataFrame,
    centroids: np.ndarray,
    count: int,
    reach: float,
) -> DataFrame:
    """Explode each query into one row per additional cell within the `reach` threshold."""

    def find_probe_cells(*arrays: pa.Array) -> pa.Array:
        columns = [
            to_matrix(arrays[0], centroids.shape[1]),
            *(a.to_numpy() for a in arrays[1:]),
        ]
        lengths, cells = [[0]], [np.empty(0, int)]
        for start in range(0, len(arrays[0]), BLOCK_ROWS):
            unit_vectors, own_cells, kth_similarity, cell_counts = (
                c[start : start + BLOCK_ROWS] for c in columns
            )
            probe_mask = (
                _cell_distance_ratios(
                    unit_vectors,
                    own_cells,
                    kth_similarity,
                    centroids[: cell_counts.max()],
                )
                <= reach
            )
            probe_mask &= np.arange(probe_mask.shape[1]) < cell_counts[:, None]
            probe_mask[np.arange(len(own_cells)), own_cells] = False
            lengths.append(probe_mask.sum(axis=1))
            cells.append(probe_mask.nonzero()[1])
        offsets = np.concatenate(lengths).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(cells).astype(np.int32))

    kth_similarity_expr = expr(f"if(count(*) < {count}, -1D, min(similarity)) AS worst")
    probe_cells = arrow_udf(find_probe_cells, "array<int>")(
        "direction", "cell", "worst", "cells"
    )
    queries_with_probes = materialize(
        queries.filter("cells > 1")
        .join(own_cell_matches.groupBy("twins").agg(kth_similarity_expr), "twins")
        .withColumn("further", probe_cells)
    )
    return queries_with_probes.withColumn("cell", explode("further"))


def _expand_to_duplicates(
    businesses: DataFrame, neighbours: DataFrame, count: int
) -> DataFrame:
    """Join each duplicate group's neighbours back to its businesses, excluding self-matches."""
    sorted_neighbours = expr(
        "sort_array(collect_list(struct(rank, neighbour_id, similarity))) AS closest"
    )
    neighbour_lists = Dimension.computed(
        neighbours.groupBy("twins").agg(sorted_neighbours), "twins"
    )
    exclude_self_expr = f"slice(filter(closest, other -> other.neighbour_id != business_id), 1, {count})"
    return (
        attach(businesses.select("business_id", "twins"), neighbour_lists)
        .selectExpr("business_id", f"posexplode({exclude_self_expr})")
        .selectExpr(
            "business_id", "pos + 1 AS rank", "col.neighbour_id", "col.similarity"
        )
    )
