"""Find all word pairs at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency, and a word's prefix is its three rarest bigrams. Two non-overlapping prefix
bigrams are chosen as pivots, so a single edit can alter at most one of them. Given two words one edit apart, take the
one whose prefix ends at the lower rank. Its unaltered pivot must appear in the other word's prefix, shifted by at most
one position. Joining pivots to prefixes therefore produces no false negatives.

There are few distinct bigrams, so their posting lists are long. Each list is therefore partitioned by frame: a word's
length plus its characters outside a masked span, called the gap. The gaps cover the whole word, so words one edit apart
share the frame whose gap contains the edit. Initially each gap is a third of the word. If too many words share a frame,
its gap is recursively split into thirds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.arguments import evaluate_once
from marketlake.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges, hash64
from marketlake.llm.texts import (
    TEXT_END,
    Characters,
    map_text_batches,
    split_text_batches,
)
from marketlake.session import freeze

GRAM_LENGTH, PIVOTS, PREFIX_GRAMS = 2, 2, 3
MIN_WORD_LENGTH = PREFIX_GRAMS + GRAM_LENGTH - 1
# Bigrams are hashed into this many buckets, which bounds the size of the frequency table for any alphabet.
# Colliding bigrams are treated as equal, which can only add candidates.
GRAM_BUCKETS = 1 << 16
GAP_PARTS = 3
FRAME_WORDS = 256
SHORT_WORD_BYTES = 100
SIGNATURE_SCHEMA = "last_rank int, prefix array<struct<rank: int, first: int, last: int>>, pivots array<struct<rank: int, place: int>>"


def find_one_edit_pairs(words: DataFrame, frame_words: int = FRAME_WORDS) -> DataFrame:
    """Return each pair of ``words`` rows at edit distance 1 once, as ``left`` and ``right`` structs.

    An edit inserts, deletes or replaces one code point. The ``word`` column must contain distinct words of at least
    ``MIN_WORD_LENGTH`` code points. ``frame_words`` only affects performance; see :func:`find_candidate_pairs`.
    """
    candidates = find_candidate_pairs(words, frame_words)
    left = F.col("left.word")
    right = F.col("right.word")
    # Spark's levenshtein is the fastest prefilter for short words, but its cost is quadratic in word length.
    prefiltered = candidates.filter(
        (F.octet_length(left) > SHORT_WORD_BYTES) | (F.levenshtein(left, right, 1) == 1)
    )
    verified = prefiltered.distinct().withColumn(
        "is_near", evaluate_once(_is_one_edit_apart(left, right))
    )
    return verified.filter("is_near").drop("is_near")


def find_candidate_pairs(words: DataFrame, frame_words: int = FRAME_WORDS) -> DataFrame:
    """Return a (``left``, ``right``) candidate for each pivot that matches a gram in another word's prefix.

    Every pair at edit distance 1 is included. A posting list holds at most ``frame_words`` words, unless its gap is a
    single code point, in which case all its words are one edit apart. The candidate count therefore scales with the
    number of words and true matches, regardless of how many words share a stem.
    """
    frequencies = _gram_frequencies(words)
    signature = map_text_batches(
        lambda texts: compute_signatures(texts, frequencies),
        SIGNATURE_SCHEMA,
        F.col("word"),
    ).alias("signature")
    signatures = words.select(F.struct(*words.columns).alias("row"), signature).select(
        "row", "signature.*"
    )
    signatures = freeze(
        signatures.withColumn("length", F.length("row.word")), "signatures"
    )

    oversized_by_level = _find_oversized_frames(signatures, frame_words)
    join_key = F.xxhash64("rank", "frame").alias("list")
    prefixes = _assign_frames(signatures, oversized_by_level).select(
        "*", F.inline(F.array_distinct("prefix"))
    )
    prefixes = prefixes.select(
        F.expr("row AS right"), F.expr("last_rank AS reach"), "first", "last", join_key
    )
    # An insertion shifts subsequent grams one position right; a deletion shifts them one position left.
    length_variants = signatures.withColumn(
        "growth", F.explode(F.lit([-1, 0, 1]))
    ).withColumn("length", F.expr("length + growth"))
    pivots = _assign_frames(length_variants, oversized_by_level).select(
        "*", F.inline("pivots")
    )
    pivots = pivots.select(
        F.expr("row AS left"), "last_rank", "place", "growth", join_key
    )
    position_in_range = F.expr(
        "place + greatest(growth, 0) >= first AND place + least(growth, 0) <= last"
    )

    left = F.col("left.word")
    right = F.col("right.word")
    is_canonical_order = (F.col("last_rank") < F.col("reach")) | (
        (F.col("last_rank") == F.col("reach")) & (left < right)
    )
    return (
        pivots.join(prefixes.hint("merge"), "list")
        .filter(is_canonical_order & position_in_range)
        .select("left", "right")
    )


def compute_signatures(words: pa.Array, frequencies: np.ndarray) -> pa.StructArray:
    """Return a ``SIGNATURE_SCHEMA`` struct per word, including each prefix gram's first and last position."""
    buckets, offsets = _gram_buckets(words)
    buckets_by_rank = np.argsort(frequencies, kind="stable")
    word_ids = segment_ids(offsets)
    ranks = np.argsort(buckets_by_rank)[buckets]
    sort_indices = np.argsort(word_ids * GRAM_BUCKETS + ranks, kind="stable")
    sorted_keys = (word_ids * GRAM_BUCKETS + ranks)[sort_indices]
    sorted_positions = sort_indices - offsets[word_ids]

    rarest_indices = offsets[:-1, None] + np.arange(PREFIX_GRAMS)
    last_ranks = sorted_keys[rarest_indices[:, -1]] % GRAM_BUCKETS
    prefix_indices = np.take_along_axis(
        rarest_indices, np.argsort(sorted_positions[rarest_indices], axis=1), axis=1
    )
    keys = sorted_keys[prefix_indices]
    positions = sorted_positions[prefix_indices]
    ranks = keys % GRAM_BUCKETS
    first_positions = sorted_positions[np.searchsorted(sorted_keys, keys, "left")]
    last_positions = sorted_positions[np.searchsorted(sorted_keys, keys, "right") - 1]
    pivot_indices = np.arange(len(words))[:, None], choose_pivots(
        positions, frequencies[buckets_by_rank[ranks]]
    )
    fields = {
        "last_rank": pa.array(last_ranks, pa.int32()),
        "prefix": _to_struct_lists(
            rank=ranks, first=first_positions, last=last_positions
        ),
        "pivots": _to_struct_lists(
            rank=ranks[pivot_indices], place=positions[pivot_indices]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def choose_pivots(
    positions: np.ndarray, weights: np.ndarray, num_pivots: int = PIVOTS
) -> np.ndarray:
    """Return the column indices of the ``num_pivots`` non-overlapping grams with minimum total weight in each row.

    Each row must be sorted by position. Uses dynamic programming: ``min_cost[w, i]`` is the minimum weight of a
    partial selection for word ``w`` that ends with gram ``i``.
    """
    can_follow = positions[:, :, None] >= positions[:, None, :] + GRAM_LENGTH
    min_cost = weights.astype(np.float64)
    backpointers = []
    for _ in range(num_pivots - 1):
        predecessor_costs = np.where(can_follow, min_cost[:, None, :], np.inf)
        backpointers.append(predecessor_costs.argmin(axis=2))
        min_cost = weights + predecessor_costs.min(axis=2)
    pivot_indices = [min_cost.argmin(axis=1)]
    for predecessors in reversed(backpointers):
        pivot_indices.append(predecessors[np.arange(len(positions)), pivot_indices[-1]])
    return np.column_stack(pivot_indices[::-1])


def _gram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every bigram in order, and the offsets of each word's bigrams."""
    characters = Characters.of(words)
    counts = np.diff(characters.offsets) - len(TEXT_END) - (GRAM_LENGTH - 1)
    starts = concat_ranges(characters.offsets[:-1], counts)
    codes = characters.codes.astype(np.int64)
    return (hash64(codes[starts] << 32 | codes[starts + 1]) % GRAM_BUCKETS).view(
        np.int64
    ), lengths_to_offsets(counts)


def _gram_frequencies(words: DataFrame) -> np.ndarray:
    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            buckets, counts = np.unique(
                _gram_buckets(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"class": buckets, "n": counts})

    partial_counts = words.select(F.col("word").alias("text")).mapInArrow(
        count_grams, "class long, n long"
    )
    totals = partial_counts.groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(GRAM_BUCKETS, np.int64)
    frequencies[totals["class"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _is_one_edit_apart(first: Column, second: Column) -> Column:
    """Check whether two words, which must be distinct, are at edit distance 1.

    Finds the common prefix length by binary search, skips the edit, and compares the remaining suffixes.
    """
    max_length = F.greatest(F.length(first), F.length(second))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        trial_length = prefix_length + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.left(first, trial_length) == F.left(second, trial_length), trial_length
        ).otherwise(prefix_length)

    suffix_length = (
        max_length
        - F.aggregate(
            F.sequence(F.log2(max_length).cast("int"), F.lit(0)),
            F.lit(0),
            extend_prefix,
        )
        - 1
    )
    return (F.abs(F.length(first) - F.length(second)) <= 1) & (
        F.right(first, suffix_length) == F.right(second, suffix_length)
    )


def _find_oversized_frames(signatures: DataFrame, frame_words: int) -> list[DataFrame]:
    """Return one DataFrame per split level, with each ``frame`` that needs splitting and its word ``count``."""
    word_frames = _assign_frames(signatures, [])
    oversized_by_level = []
    while True:
        counts = word_frames.filter("gap_end - gap_start > 1").groupBy("frame").count()
        oversized = freeze(
            counts.filter(F.col("count") > frame_words), "crowded_frames"
        )
        if oversized.isEmpty():
            return oversized_by_level
        oversized_by_level.append(oversized)
        word_frames = _split_gaps(
            word_frames.join(oversized, "frame", "left_semi"), F.lit(True)
        )


def _assign_frames(
    signatures: DataFrame, oversized_by_level: Sequence[DataFrame]
) -> DataFrame:
    """Explode each word into one row per ``frame``, using the ``length`` column as the word's length.

    The oversized frames are materialized, so Spark only broadcasts them if their actual size allows it.
    """
    word_frames = _split_gaps(
        signatures.withColumns({"gap_start": F.lit(0), "gap_end": F.col("length")}),
        F.lit(True),
    )
    for oversized in oversized_by_level:
        word_frames = _split_gaps(
            word_frames.join(oversized, "frame", "left"), F.isnotnull("count")
        ).drop("count")
    return word_frames


def _split_gaps(df: DataFrame, should_split: Column) -> DataFrame:
    """Explode rows matching ``should_split`` into one row per part of their gap.

    ``frame`` is a hash. Collisions are harmless because candidate pairs are verified later.
    """
    start = F.col("gap_start")
    end = F.col("gap_end")
    word = F.col("row.word")
    num_parts = F.when(should_split, F.least(end - start, F.lit(GAP_PARTS))).otherwise(
        1
    )
    part_start, part_end = (
        start
        + F.floor((end - start) * (F.col("part") + offset) / num_parts).cast("int")
        for offset in (0, 1)
    )
    df = df.withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    frame = F.xxhash64(
        "length", start, end, F.left(word, start), F.right(word, F.col("length") - end)
    )
    return (
        df.withColumns({"gap_start": part_start, "gap_end": part_end})
        .withColumn("frame", frame)
        .drop("part")
    )


def _to_struct_lists(**fields: np.ndarray) -> pa.ListArray:
    """Zip matrices of the same shape into one list of structs per row."""
    num_rows, num_columns = next(iter(fields.values())).shape
    records = pa.StructArray.from_arrays(
        [field.ravel().astype(np.int32) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_columns, records)
