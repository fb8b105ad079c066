"""Hard negative mining: find rows with a different label that score almost as high as one of an anchor's positives."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.columns import as_id, sort_merge_join
from marketlake.llm.threshold_search import SortedLists
from marketlake.session import freeze

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 512
# An inner product never exceeds the larger of the two squared norms. Below this bound, all arithmetic is exact.
SCORE_LIMIT = 2**53
SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor_id", "positive_id", "positive_score", "id", "score"], pa.int64()
    )
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_rows: int = BLOCK_ROWS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Return training triplets (``anchor_id``, ``positive_id``, ``negative_id``) with ``rank`` and both scores.

    Each element ``x`` is quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top ``num_positives`` other
    rows with its label. Each positive is paired with the top ``num_negatives`` rows with a different label that score
    within ``percent_range`` of the positive's score, inclusive. That range is empty for a score below zero.

    The search is exact. Blocks of about ``block_anchors`` anchors are cross-joined with blocks of about ``block_rows``
    rows, so even a heavily skewed label is spread across tasks. The block sizes do not affect the result.

    Rows are excluded if their id, label or vector is null, if an element is null or non-finite, or if the quantized
    vector's squared norm reaches 2 ** 53. Only vectors of the same dimension are compared; empty vectors score 0.
    Rows are deduplicated by id, keeping the one with the smallest label and vector. Other columns are ignored.
    """
    min_percent, max_percent = percent_range
    if (
        min(num_positives, num_negatives, block_rows, block_anchors) < 1
        or not 0 <= min_percent <= max_percent <= 1000
    ):
        raise ValueError(
            "all counts must be positive, and the percentages in order between 0 and 1000"
        )
    candidates = freeze(
        _prepare_embeddings(
            embeddings, is_anchor, scale, id_column, vector_column, label_column
        ),
        "vectors",
    )
    anchors = candidates.filter("is_anchor")
    block_sizes = (block_rows, block_anchors)

    # Bucket by label so that the search for positives can skip most blocks.
    label_bucket = F.pmod(
        F.xxhash64("label"), math.ceil(max(candidates.count(), 1) / block_rows)
    )
    unbounded_window = _score_window(
        F.lit(0), F.lit(0), F.lit(-SCORE_LIMIT), F.lit(SCORE_LIMIT)
    )
    positives = _search_top_k(
        anchors.withColumn("windows", F.array(unbounded_window)),
        candidates,
        label_bucket,
        True,
        num_positives,
        *block_sizes,
    )

    score = F.col("score")
    window = _score_window(
        F.col("id"),
        score,
        -_floor_percent(-score, min_percent),
        _floor_percent(score, max_percent),
    )
    windows = positives.groupBy("anchor_id").agg(
        F.collect_list(window).alias("windows")
    )
    queries = freeze(
        sort_merge_join(anchors, windows.withColumnRenamed("anchor_id", "id"), "id"),
        "anchors",
    )
    return _search_top_k(
        queries, candidates, F.lit(0), False, num_negatives, *block_sizes
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int,
    id_column: str,
    vector_column: str,
    label_column: str,
) -> DataFrame:
    """Return one valid row per ``id``, with its ``label``, quantized ``vector`` and ``is_anchor`` flag."""
    df = embeddings.select(
        as_id(id_column).alias("id"),
        F.col(label_column).alias("label"),
        F.transform(
            F.col(vector_column).cast("array<double>"), lambda x: x * scale
        ).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    # Spark treats NaN as greater than any number. A single null element makes the whole sum null.
    quantized = F.transform(
        "vector", lambda x: F.when(F.abs(x) < SCORE_LIMIT, F.floor(x))
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    df = (
        df.dropna(subset=["id", "label"])
        .withColumn("vector", quantized)
        .filter(squared_norm < SCORE_LIMIT)
    )
    return (
        df.groupBy("id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("id", "row.*")
    )


def _floor_percent(score: Column, percent: int) -> Column:
    product = score * percent
    return F.call_function("div", product - F.pmod(product, 100), F.lit(100))


def _score_window(*fields: Column) -> Column:
    names = ("positive_id", "positive_score", "lowest", "highest")
    return F.struct(
        *(field.cast("long").alias(name) for field, name in zip(fields, names))
    )


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    bucket: Column,
    same_label: bool,
    k: int,
    block_rows: int,
    block_anchors: int,
) -> DataFrame:
    """Find the top ``k`` candidates in each of an anchor's score ``windows``, searching only its bucket.

    The result has the ``SEARCH_RESULT_SCHEMA`` columns plus ``rank``.
    """
    pool_key = F.struct(bucket.alias("bucket"), F.size("vector").alias("size"))
    combined = candidates.unionByName(anchors, allowMissingColumns=True).withColumn(
        "pool", pool_key
    )
    is_query = F.col("windows").isNotNull()
    block_counts = combined.groupBy("pool").agg(
        F.ceil(F.count_if(is_query) / block_anchors).alias("anchor_blocks"),
        F.ceil(F.count_if(~is_query) / block_rows).alias("row_blocks"),
    )

    def explode_block_ids(count_column: str, is_own_side: Column) -> Column:
        all_blocks = F.sequence(F.lit(0), F.col(count_column) - 1)
        return F.explode(
            F.when(
                is_own_side, F.array(F.pmod(F.xxhash64("id"), F.col(count_column)))
            ).otherwise(all_blocks)
        )

    with_blocks = sort_merge_join(
        combined, block_counts.filter("anchor_blocks > 0"), "pool"
    )
    with_blocks = with_blocks.withColumn(
        "anchor_block", explode_block_ids("anchor_blocks", is_query)
    )
    with_blocks = with_blocks.withColumn(
        "row_block", explode_block_ids("row_blocks", ~is_query)
    )
    tile_keys = ["pool", "anchor_block", "row_block"]
    tiles = with_blocks.select(*tile_keys, "id", "label", "vector", "windows").groupBy(
        *tile_keys
    )
    schema = ", ".join(f"{name} long" for name in SEARCH_RESULT_SCHEMA.names)
    matches = tiles.applyInArrow(lambda tile: _search_tile(tile, same_label, k), schema)
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_tile(tile: pa.Table, same_label: bool, k: int) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_query = tile["windows"].is_valid().to_numpy()
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    flat_values = tile["vector"].combine_chunks().flatten().to_numpy()
    vectors = (
        flat_values.reshape(len(tile), -1)
        if len(flat_values)
        else np.zeros((len(tile), 1), np.int64)
    )
    index = SortedLists(vectors[~is_query])
    candidate_ids = ids[~is_query]
    candidate_labels = labels[~is_query]

    matches = []
    for anchor, windows in zip(
        np.flatnonzero(is_query), tile["windows"].drop_null().to_pylist()
    ):
        eligible = ((candidate_labels == labels[anchor]) == same_label) & (
            candidate_ids != ids[anchor]
        )
        min_scores, max_scores = (
            np.array([window[bound] for window in windows])
            for bound in ("lowest", "highest")
        )
        top_k, _ = index.search(vectors[anchor], eligible, min_scores, max_scores, k)
        for window, (row_indices, scores) in zip(windows, top_k):
            query_fields = ids[anchor], window["positive_id"], window["positive_score"]
            matches += [
                (*query_fields, *hit) for hit in zip(candidate_ids[row_indices], scores)
            ]
    return pa.Table.from_arrays(
        list(np.array(matches, np.int64).reshape(-1, len(SEARCH_RESULT_SCHEMA)).T),
        schema=SEARCH_RESULT_SCHEMA,
    )
