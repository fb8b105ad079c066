"""Near-duplicate detection for embeddings, using an exact range join with pivot-based partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_id, with_lookup_columns
from marketlake.llm.components import connected_components, merge_component_labels
from marketlake.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges
from marketlake.llm.texts import slice_by_size
from marketlake.session import freeze

# Side length of the cosine similarity matrix that a task holds in memory at a time.
CHUNK_VECTORS = 1024
# Safety margin on the replication bounds to absorb floating-point error.
DISTANCE_MARGIN = 1e-6
# Cosines this close to the threshold are recomputed from the unnormalized vectors.
COSINE_ROUNDING = 1e-12
BASE_PIVOTS = 4


@dataclass(frozen=True)
class PivotCells:
    """Voronoi cells around unit-length ``pivots``. Unit vectors match within the Euclidean distance ``radius``."""

    pivots: np.ndarray
    radius: float

    def assign(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's nearest-pivot cell (``home``) and the other cells it is replicated to (``visits``).

        If x is within the radius r of a vector in the cell of pivot p, the triangle inequality gives
        d(x, p) <= d(x, home) + 2r, and x is within r of the hyperplane bisecting the two pivots. A cross-cell pair
        only needs comparing in one cell, so replication is one-way, directed by the parity of the cell ids' sum.
        """
        cosines = normalize_vectors(vectors, self.pivots.shape[1]) @ self.pivots.T
        home = cosines.argmax(axis=1)
        home_cosine = cosines.max(axis=1, keepdims=True)
        padded_radius = self.radius + DISTANCE_MARGIN
        within_triangle_bound = (
            _cosine_to_euclidean(cosines)
            <= _cosine_to_euclidean(home_cosine) + 2 * padded_radius
        )
        near_boundary = (
            home_cosine - cosines
            <= padded_radius * _cosine_to_euclidean(self.pivots[home] @ self.pivots.T)
            + DISTANCE_MARGIN
        )
        cell_delta = np.arange(len(self.pivots)) - home[:, None]
        can_replicate = (cell_delta != 0) & ((cell_delta > 0) == (cell_delta % 2 == 0))
        vector_idx, cell = np.nonzero(
            within_triangle_bound & near_boundary & can_replicate
        )
        replica_cells = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(vector_idx, minlength=len(home))),
            cell.astype(np.int32),
        )
        return pa.StructArray.from_arrays(
            [pa.array(home.astype(np.int32)), replica_cells], ["home", "visits"]
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    cell_vectors: int = 4096,
    max_pivots: int = 1024,
    block_values: int = 1 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate ``vectors``, adding ``n_links``, ``component_id`` and ``kept``.

    Two rows match if their double-precision cosine similarity is at least ``min_cosine``, and every match is found.
    ``n_links`` is a row's match count, ``component_id`` is the smallest id in its connected component, and ``kept``
    is true for that id.

    Identical vectors are deduplicated before comparison. The pivot count is four plus the square root of
    (distinct vectors / ``cell_vectors``), capped at ``max_pivots``; using a few large cells limits replication.
    Cells of any size are joined in blocks of about ``block_values`` vector elements, emitting counts and one edge
    per vector rather than all pairs. These three settings do not affect the result. Pruning weakens as vectors
    spread more uniformly over many dimensions, and the cost approaches that of an all-pairs comparison.

    Rows never match if their id or vector is null, or their vector is empty, zero or has a null or non-finite value.
    Vectors of different dimensions never match. Duplicate rows match each other and get the same result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    vector = F.col(vector_column)
    if vectors.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_rows = vectors.filter(
        as_id(id_column).isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    valid_rows = valid_rows.select(as_id(id_column).alias("id"), vector.alias("vector"))
    points = freeze(
        valid_rows.groupBy("vector").agg(
            F.min("id").alias("point"), F.count("*").alias("weight")
        ),
        "points",
    )

    cells = _choose_cells(points, min_cosine, cell_vectors, max_pivots)
    tiles = _assign_tiles(points, cells, block_values).groupBy(
        "cell", "length", "row", "column"
    )
    matches = tiles.applyInArrow(
        lambda tile: _cluster_tile(tile, min_cosine),
        "point long, links long, other long",
    )
    matches = freeze(matches, "neighbours")

    members = freeze(
        valid_rows.join(points, "vector").select("id", "point", "weight").distinct(),
        "members",
    )
    edges = (
        matches.select("point", "other")
        .union(members.select("id", "point"))
        .toDF("node", "other")
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    degrees = members.join(
        matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    match_counts = degrees.groupBy("id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )

    def build_dedup_columns(match: Column) -> dict[str, Column]:
        return {
            "n_links": F.coalesce(match["n_links"], F.lit(0)),
            "component_id": F.coalesce(match["component"], as_id(id_column)),
            "kept": match["component"].isNull(),
        }

    return with_lookup_columns(
        vectors,
        match_counts.join(components, "id", "left"),
        {"id": as_id(id_column)},
        build_dedup_columns,
    )


def normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize valid vectors, then truncate or zero-pad them to ``dim``. Resizing never increases a distance."""
    matrix = _rescale_vectors(vectors, dim)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _rescale_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, scaling each by a power of two to avoid overflow and underflow without rounding."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max(initial=1))))
    matrix[
        segment_ids(lengths_to_offsets(lengths)),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _choose_cells(
    points: DataFrame, min_cosine: float, cell_vectors: int, max_pivots: int
) -> PivotCells:
    """Sample the points with the smallest id hashes as pivots, so dense regions get more pivots."""
    num_points, dim = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_pivots = min(max_pivots, BASE_PIVOTS + math.isqrt(num_points // cell_vectors))
    sample = points.orderBy(F.xxhash64("point"), "point").limit(num_pivots)
    pivots = (
        normalize_vectors(sample.toArrow()["vector"].combine_chunks(), dim)
        if num_points
        else np.ones((1, 1))
    )
    return PivotCells(pivots, float(_cosine_to_euclidean(np.float64(min_cosine))))


def _assign_tiles(points: DataFrame, cells: PivotCells, block_values: int) -> DataFrame:
    """Assign vectors to tiles, pairing each home block with itself and every other home or replica block in its cell."""

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_bytes = pa.array(np.full(len(batch), 8 * max(cells.pivots.shape)))
            yield from (
                cells.assign(batch[chunk]) for chunk in slice_by_size(row_bytes)
            )

    assigned = points.withColumn(
        "cells", F.arrow_udf(assign_cells, "home int, visits array<int>")("vector")
    )
    assigned = freeze(assigned.withColumn("length", F.size("vector")), "cells")
    target_cells = F.array_prepend("cells.visits", F.col("cells.home"))
    replicated = assigned.select("*", F.posexplode(target_cells).alias("stop", "cell"))
    is_home = F.col("stop") == 0
    block_counts = replicated.groupBy("cell", "length").agg(
        F.ceil(F.count_if(is_home) * F.col("length") / block_values).alias(
            "resident_blocks"
        ),
        F.ceil(F.count_if(~is_home) * F.col("length") / block_values).alias(
            "visitor_blocks"
        ),
    )
    home_blocks = F.col("resident_blocks")
    replica_blocks = F.col("visitor_blocks")
    point_hash = F.xxhash64("cell", "point")
    block = F.when(is_home, F.pmod(point_hash, home_blocks)).otherwise(
        home_blocks + F.pmod(point_hash, replica_blocks)
    )
    with_blocks = replicated.join(
        freeze(block_counts.filter(home_blocks > 0), "cell_sizes"), ["cell", "length"]
    ).withColumn("block", block)
    last_partner = (
        F.when(is_home, home_blocks + replica_blocks).otherwise(home_blocks) - 1
    )
    paired = with_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), last_partner))
    )
    tile_coords = F.least("block", "partner").alias("row"), F.greatest(
        "block", "partner"
    ).alias("column")
    return paired.select(
        "cell", "length", *tile_coords, "block", "point", "weight", "vector"
    )


def _cluster_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched point's count of matching rows and the smallest point in its tile-local component."""
    tile = tile.sort_by("point")
    scaled = _rescale_vectors(
        tile["vector"].combine_chunks(), tile["length"][0].as_py()
    )
    squared_norms = (scaled * scaled).sum(axis=1)
    normalized = scaled / np.sqrt(squared_norms)[:, None]
    points, weights, blocks = (
        tile[name].to_numpy() for name in ("point", "weight", "block")
    )
    row_block = tile["row"][0].as_py()
    col_block = tile["column"][0].as_py()
    row_indices = np.flatnonzero(blocks == row_block)
    col_indices = np.flatnonzero(blocks == col_block)
    degrees = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for row_start in range(0, len(row_indices), CHUNK_VECTORS):
        row_chunk = row_indices[row_start : row_start + CHUNK_VECTORS]
        for col_start in range(
            row_start if row_block == col_block else 0, len(col_indices), CHUNK_VECTORS
        ):
            col_chunk = col_indices[col_start : col_start + CHUNK_VECTORS]
            cosines = normalized[row_chunk] @ normalized[col_chunk].T
            is_match = cosines >= min_cosine - COSINE_ROUNDING
            if (cosines[is_match] < min_cosine + COSINE_ROUNDING).any():
                is_match = (
                    scaled[row_chunk]
                    @ scaled[col_chunk].T
                    / np.sqrt(
                        np.outer(squared_norms[row_chunk], squared_norms[col_chunk])
                    )
                    >= min_cosine
                )
            if row_block == col_block and row_start == col_start:
                is_match = np.triu(is_match, 1)
            left, right = np.divmod(np.flatnonzero(is_match), len(col_chunk))
            left, right = row_chunk[left], col_chunk[right]
            np.add.at(degrees, left, weights[right])
            np.add.at(degrees, right, weights[left])
            merge_component_labels(labels, left, right)
    has_match = degrees > 0
    return pa.table(
        {
            "point": points[has_match],
            "links": degrees[has_match],
            "other": points[labels[has_match]],
        }
    )
