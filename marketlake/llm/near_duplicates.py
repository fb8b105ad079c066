"""Exact and near-duplicate document clustering, with Order MinHash candidates verified by sequence alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_id, sort_merge_join, as_text, with_lookup_columns
from marketlake.llm.components import EDGE_SCHEMA, connected_components
from marketlake.llm.order_minhash import SKETCH_SCHEMA, OrderMinHash
from marketlake.llm.ragged import segment_ids
from marketlake.llm.texts import map_text_batches, split_text_batches
from marketlake.session import freeze

BLOCK_BYTES = 2 << 20
# Fixed overhead added to each text's size, which also bounds the number of texts in a block.
BYTES_PER_TEXT = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``class_id``, the smallest id in each connected component of near duplicates, and ``kept``, true for that id.

    Texts with identical word sequences are deduplicated first. The rest are grouped by sketch and compared
    in blocks of about ``block_bytes``. Regardless of group size, the clusters match those of an all-pairs
    alignment within the group; ``block_bytes`` only controls task size.

    Null, empty and other texts with no words are duplicates of each other. Rows sharing an id count as one document
    and get the same result. Rows with a null id are never compared, get a null ``class_id`` and are kept.
    """
    texts = docs.select(
        as_id(id_column).alias("id"), as_text(text_column).alias("text")
    ).dropna(subset="id")
    sketches = texts.select(
        "id",
        map_text_batches(minhash.sketch, SKETCH_SCHEMA, F.col("text")).alias(
            "sketched"
        ),
    )
    sketches = freeze(sketches.select("id", "sketched.*"), "sketches")
    canonical_ids = sketches.groupBy("fingerprint").agg(F.min("id").alias("original"))
    exact_duplicates = sort_merge_join(
        sketches.select("id", "fingerprint"), canonical_ids, "fingerprint"
    )
    exact_duplicates = freeze(
        exact_duplicates.filter(F.col("id") != F.col("original")), "copies"
    )
    distinct_texts = sketches.join(
        exact_duplicates.hint("merge"), ["id", "fingerprint"], "anti"
    )
    groups = freeze(_candidate_groups(distinct_texts), "groups")
    candidates = sort_merge_join(texts, groups.select("id").distinct(), "id")
    candidates = freeze(
        candidates.withColumn("bytes", F.octet_length("text") + BYTES_PER_TEXT),
        "candidates",
    )
    members = groups.join(candidates.select("id", "bytes"), "id")
    block_counts = freeze(
        members.groupBy("pivot").agg(
            F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
        ),
        "blocks",
    )

    near_edges = _compare_tiles(
        _build_initial_tiles(groups.join(block_counts, "pivot")), candidates, minhash
    )
    exact_edges = exact_duplicates.select(
        F.col("id").alias("node"), F.col("original").alias("other")
    )
    clusters = connected_components(near_edges.unionByName(exact_edges))

    split_groups = block_counts.filter("blocks > 1")
    if not split_groups.isEmpty():
        split_members = groups.join(split_groups, "pivot", "semi")
        tiles = _build_remaining_tiles(
            split_members, candidates, clusters, minhash, block_bytes
        )
        new_edges = freeze(_compare_tiles(tiles, candidates, minhash), "links")
        if not new_edges.isEmpty():
            clusters = connected_components(
                new_edges.unionByName(clusters.withColumnRenamed("component", "other"))
            )

    def build_columns(match: Column) -> dict[str, Column]:
        return {
            "class_id": F.coalesce(match["component"], as_id(id_column)),
            "kept": match.isNull(),
        }

    return with_lookup_columns(
        docs, clusters, {"node": as_id(id_column)}, build_columns
    )


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return ``pivot`` and ``id`` for each text with a sketch collision. The pivot is the smallest id with that sketch.

    Sketches with the same pivot form one group, which avoids comparing a duplicate pair once per shared sketch.
    """
    entries = sketches.select("id", F.explode("sketches").alias("sketch"))
    shared = (
        entries.groupBy("sketch")
        .agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
        .filter("pivot < last")
    )
    return sort_merge_join(entries, shared, "sketch").select("pivot", "id").distinct()


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "id"), n_blocks)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to each. This pass is linear and links most duplicates."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(_assign_block(F.col("blocks")))
    blocks = F.when(F.col("id") == F.col("pivot"), all_blocks).otherwise(assigned_block)
    assignments = members.select("pivot", "id", F.explode(blocks).alias("row"))
    return assignments.withColumns(
        {"column": F.col("row"), "class": F.col("id"), "probe": F.lit(True)}
    )


def _build_remaining_tiles(
    members: DataFrame,
    candidates: DataFrame,
    clusters: DataFrame,
    minhash: OrderMinHash,
    block_bytes: int,
) -> DataFrame:
    """Build the block pairs that cover every remaining candidate edge in multi-block groups.

    Pairs within a group's largest cluster are skipped. All other members are compared against the whole group.
    """
    pruned = _prune_candidates(
        sort_merge_join(candidates, members.select("id").distinct(), "id"), minhash
    )
    members = members.join(pruned, "id").join(
        clusters.withColumnRenamed("node", "id"), "id", "left"
    )
    members = freeze(
        members.select(
            "pivot", "id", "bytes", F.coalesce("component", "id").alias("class")
        ),
        "members",
    )
    cluster_sizes = members.groupBy("pivot", "class").agg(F.sum("bytes").alias("bytes"))
    groups = cluster_sizes.groupBy("pivot").agg(
        F.max(F.struct("bytes", "class"))["class"].alias("largest"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("stray_blocks"),
        F.ceil(F.max("bytes") / block_bytes).alias("settled_blocks"),
    )
    n_other = F.col("stray_blocks")
    n_largest = F.col("settled_blocks")
    block = F.when(
        F.col("class") == F.col("largest"), n_other + _assign_block(n_largest)
    ).otherwise(_assign_block(n_other))
    assignments = members.join(groups.filter(n_other > 0), "pivot").withColumn(
        "block", block
    )
    last_paired_block = (
        F.when(F.col("block") < n_other, n_other + n_largest).otherwise(n_other) - 1
    )
    block_pairs = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), last_paired_block))
    )
    return block_pairs.select(
        "pivot",
        "id",
        "class",
        F.least("block", "partner").alias("row"),
        F.greatest("block", "partner").alias("column"),
        (F.col("block") <= F.col("partner")).alias("probe"),
    )


def _prune_candidates(candidates: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return ``id`` and ``bytes`` of the texts that share enough shingles with others to have a near duplicate.

    This filter has no false negatives and breaks up the huge groups of unrelated texts that quote the same passage.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles = minhash.shingle(batch["text"])
            row_indices = segment_ids(shingles.offsets)
            labelled, first_idx, doc_freq = np.unique(
                shingles.labelled, return_index=True, return_counts=True
            )
            first_rows = row_indices[first_idx]
            ids = batch["id"].take(first_rows)
            sizes = np.diff(shingles.offsets)[first_rows]
            yield pa.record_batch(
                {
                    "shingle": labelled.view(np.int64),
                    "holders": doc_freq,
                    "id": ids,
                    "size": sizes,
                }
            )

    counts = candidates.select("id", "text").mapInArrow(
        count_shingles, "shingle long, holders long, id long, size long"
    )
    shingle_stats = counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        F.min("id").alias("id"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_stats.filter("holders = 1")
        .groupBy("id", "size")
        .agg(F.count("*").alias("own"))
    )
    low_overlap = unique_counts.filter(
        F.col("size") - F.col("own") < F.col("size") * minhash.least_shared
    )
    return candidates.select("id", "bytes").join(low_overlap, "id", "anti")


def _compare_tiles(
    tiles: DataFrame, candidates: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return edges between clusters linked by near duplicates in each tile: at most one per text, not all pairs."""

    def find_edges(tile: pa.Table) -> pa.Table:
        before = tile["class"].to_numpy()
        after = minhash.merge_near_copies(
            tile["text"].combine_chunks(), before, tile["probe"].to_numpy()
        )
        return pa.table(
            {"node": before[before != after], "other": after[before != after]}
        )

    assignments = tiles.select("pivot", "row", "column", "id", "class", "probe")
    tile_texts = sort_merge_join(assignments, candidates.select("id", "text"), "id")
    return tile_texts.groupBy("pivot", "row", "column").applyInArrow(
        find_edges, EDGE_SCHEMA
    )
