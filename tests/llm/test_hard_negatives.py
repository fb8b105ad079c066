import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm.hard_negatives import mine_hard_negatives
from marketlake.llm.threshold_search import SortedLists
from tests.support import assert_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"
FULL_SCORE_RANGE = np.array([-(2**53)]), np.array([2**53])


def brute_force_triplets(rows):
    vectors = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    for anchor, (anchor_vector, anchor_label) in vectors.items():
        ranked = sorted(
            (-math.sumprod(anchor_vector, vector), candidate, label == anchor_label)
            for candidate, (vector, label) in vectors.items()
            if anchor % 5 == 0
            and candidate != anchor
            and len(vector) == len(anchor_vector)
        )
        for negated_pos_score, positive, _ in [row for row in ranked if row[2]][:5]:
            negatives = [
                row
                for row in ranked
                if not row[2]
                and 50 * negated_pos_score >= 100 * row[0] >= 95 * negated_pos_score
            ]
            for rank, (negated_score, negative, _) in enumerate(negatives[:3], 1):
                yield anchor, positive, rank, negative, -negated_pos_score, -negated_score


@settings(max_examples=300)
@given(st.integers(0, 10**6), st.integers(1, 300), st.integers(1, 4), st.integers(1, 4))
def test_search_matches_full_sort_with_many_ties(seed, num_vectors, dim, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (num_vectors, dim))
    anchor = rng.integers(-2, 3, dim)
    eligible = rng.random(num_vectors) < 0.7
    min_scores = rng.integers(-12, 6, 3)
    max_scores = rng.integers(-3, 20, 3)
    top_k, _ = SortedLists(vectors).search(anchor, eligible, min_scores, max_scores, k)
    ranked = sorted(
        (-score, row) for row, score in enumerate(vectors @ anchor) if eligible[row]
    )
    for (rows, scores), low, high in zip(top_k, min_scores, max_scores):
        assert (
            list(zip(-scores, rows))
            == [entry for entry in ranked if low <= -entry[0] <= high][:k]
        )


def test_search_terminates_early_but_scans_past_ties():
    random_vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    assert (
        SortedLists(random_vectors).search(
            np.array([3, -2]), np.ones(20_000, bool), *FULL_SCORE_RANGE, 3
        )[1]
        < 1000
    )
    tied_vectors = np.array([[5]] * 100 + [[1]] * 900)
    ((rows, _),), depth = SortedLists(tied_vectors).search(
        np.array([1]), np.ones(1000, bool), *FULL_SCORE_RANGE, 3
    )
    assert list(rows) == [0, 1, 2] and 100 < depth < 200


@pytest.mark.parametrize("block_rows, block_anchors", [(4096, 512), (40, 25)])
def test_triplets_match_brute_force_with_label_skew_and_duplicates(
    frame, block_rows, block_anchors
):
    rng = random.Random(0)
    pool = (
        [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(150)]
        + [[0.5] * 6] * 70
        + [[0.0] * 6] * 10
    )
    rows = [
        (vec_id, rng.choice(pool), rng.choice("aaaabcdef"))
        for vec_id in range(-20, 280)
    ]
    embeddings = frame(EMBEDDINGS_SCHEMA, *rows, partitions=3)
    block_sizes = {"block_rows": block_rows, "block_anchors": block_anchors}
    assert_rows(
        mine_hard_negatives(embeddings, F.col("vec_id") % 5 == 0, **block_sizes),
        brute_force_triplets(rows),
    )


def test_handles_edge_case_rows(frame):
    unit = 1 / 256
    valid_rows = [
        # Scores 95 and 50 are on the bounds of the range set by the positive; 96 and 49 are just outside.
        (0, [unit], "a"),
        (1, [100 * unit], "a"),
        *(
            (score + 1000 + (score % 5 == 0) * 1001, [score * unit], "b")
            for score in (96, 95, 50, 49)
        ),
        # One anchor whose only positive scores below zero, and one with no positives.
        *[
            (5, [1.0, 0.0], "a"),
            (6, [-1.0, 0.0], "a"),
            (7, [-0.7, 0.0], "b"),
            (10, [1.0, 1.0], "alone"),
        ],
        *[(15, [], "a"), (16, [], "a"), (17, [], "b")],
        *[(20, [2e5] * 3, "a"), (21, [2e5] * 3, "a"), (22, [2e5, 2e5, unit], "b")],
    ]
    invalid_vectors = [
        [None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [1e300],
        [4e5],
        None,
    ]
    invalid_rows = [
        *((100 + 5 * i, vector, "a") for i, vector in enumerate(invalid_vectors)),
        (None, [0.3], "b"),
        (3, [0.3], None),
    ]
    rows = [*valid_rows, *valid_rows[:3], (1, [0.3], "b"), *invalid_rows]
    embeddings = frame(
        f"{EMBEDDINGS_SCHEMA}, id int, vector int, windows int",
        *((*row, 0, 0, 0) for row in rows),
    )
    expected = list(brute_force_triplets(valid_rows))
    assert [row[-1] for row in expected if row[0] == 0] == [95, 50] and {
        row[0] for row in expected
    } == {0, 15, 20}
    assert_rows(mine_hard_negatives(embeddings, F.col("vec_id") % 5 == 0), expected)


def test_returns_empty_without_rows_or_anchors(frame):
    assert mine_hard_negatives(frame(EMBEDDINGS_SCHEMA), F.lit(True)).isEmpty()
    assert mine_hard_negatives(
        frame(EMBEDDINGS_SCHEMA, (1, [1.0], "a"), (2, [1.0], "a")), F.lit(None)
    ).isEmpty()
