"""Quality classifier trained on graded ratings, using ordinal regression on hashed text features."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import as_text, with_derived_columns
from marketlake.llm.ordinal import (
    SparseFeatures,
    OrdinalModel,
    fit_on_sample,
    sample_labelled_documents,
)
from marketlake.llm.ragged import occurrence_numbers, segment_ids, hash64
from marketlake.llm.texts import BASIC_PLANE, IS_SPACE, Characters, map_text_batches

# Each feature type has its own range of hash buckets, so a rare word can't collide with an informative word shape.
BUCKETS_PER_FEATURE_TYPE = 1 << 13
FEATURE_TYPES = ("word", "shape", "shape pair", "repetition")
CHAR_SHAPES = np.array(
    [
        *(
            ord(
                "A"
                if c.isupper()
                else "a" if c.isalpha() else "0" if c.isdigit() else c
            )
            for c in BASIC_PLANE
        ),
        ord("a"),
    ],
    np.uint16,
)
LONG_WORD_LENGTH = 6
REPEATED_WINDOW_WORDS = 3


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_examples: int = 8000,
    penalty: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> OrdinalModel:
    """Fit a quality model to ``ratings``, with grades ranging from 0 (worst) to ``grades - 1``.

    At most ``max_examples`` rated ids are sampled by hash. Only their features are collected, at 8 bytes each.
    Ratings with a null id, a null grade or no matching document are ignored. If an id has multiple ratings, the
    lowest is used, and identical texts are deduplicated. An out-of-range grade raises ``ValueError``. With no
    ratings, all grades are equally likely.
    """
    sample = sample_labelled_documents(
        docs, ratings, F.col(grade_column), max_examples, id_column, text_column
    )
    return fit_on_sample(
        sample,
        quality_features,
        len(FEATURE_TYPES) * BUCKETS_PER_FEATURE_TYPE,
        grades,
        penalty,
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` columns to ``docs``.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if it is at least ``min_probability``.
    Null, empty and blank texts get grade 0 with probability 1. Each row is scored independently on its full
    text, without a shuffle.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        features = quality_features(texts)
        tail_probs = (
            model.tail_probabilities(features)
            * (np.bincount(features.rows, minlength=len(texts)) > 0)[:, None]
        )
        return pa.StructArray.from_arrays(
            [tail_probs.sum(axis=1), tail_probs[:, min_grade - 1].copy()],
            ["expected", "tail"],
        )

    def build_output_columns(prediction: Column) -> dict[str, Column]:
        tail_prob = prediction["tail"]
        return {
            "expected_grade": prediction["expected"],
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }

    return with_derived_columns(
        docs,
        map_text_batches(
            predict_batch, "expected double, tail double", as_text(text_column)
        ),
        build_output_columns,
    )


def quality_features(texts: pa.Array) -> SparseFeatures:
    """Extract four hashed features per word, normalized by word count so that text length doesn't bias the grade.

    The features are the word, its shape (case, digits and punctuation at both ends), the shape bigram with the next
    word, and whether it repeats the previous word or starts an n-gram seen earlier in the text.
    """
    characters = Characters.of(texts)
    words = characters.words(~IS_SPACE)
    hashes = words.hashes()
    last_positions = words.ends - 1
    shapes = (words.ends - words.starts >= LONG_WORD_LENGTH).astype(np.uint64)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, last_positions),
        np.maximum(last_positions - 1, words.starts),
        last_positions,
    ):
        shapes = shapes * np.uint64(1 << 16 | 1) + CHAR_SHAPES.take(
            characters.codes[positions], mode="clip"
        )
    shapes = hash64(shapes)
    rows = segment_ids(words.offsets)
    repeats_previous = np.zeros(len(rows), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    prior_ngram_counts = occurrence_numbers(
        words.windows(hashes, REPEATED_WINDOW_WORDS), words.offsets
    )
    features = (
        hashes,
        shapes,
        words.windows(shapes, 2),
        2 * np.minimum(prior_ngram_counts, 3) + repeats_previous,
    )
    columns = [
        (feature % BUCKETS_PER_FEATURE_TYPE).astype(np.int64)
        + i * BUCKETS_PER_FEATURE_TYPE
        for i, feature in enumerate(features)
    ]
    counts = SparseFeatures.counted(
        len(texts), np.tile(rows, len(features)), np.concatenate(columns)
    )
    return replace(counts, values=counts.values / np.diff(words.offsets)[counts.rows])
