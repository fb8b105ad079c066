"""Test spelling variant grouping against a brute-force pairwise comparison. Words and misspellings are synthetic."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.pivotal_grams import (
    FRAME_WORDS,
    find_candidate_pairs,
    choose_pivots,
    find_one_edit_pairs,
)
from marketlake.llm.spelling import group_spelling_variants, extract_word_occurrences
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import assert_rows


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_variants(counts):
    vocab = {
        word: n for word, n in counts.items() if word and len(word) >= 5 and n >= 3
    }
    neighbors = {
        word: sorted(
            (-n, other) for other, n in vocab.items() if one_edit_apart(word, other)
        )
        for word in vocab
    }
    canonical_forms = {
        word: ranked[0][1]
        for word, ranked in neighbors.items()
        if ranked and -ranked[0][0] >= 2 * vocab[word]
    }
    for word, n in vocab.items():
        root = word
        while root in canonical_forms:
            root = canonical_forms[root]
        yield word, canonical_forms.get(word), root, n, len(neighbors[word]), vocab.get(
            canonical_forms.get(word)
        )


def make_occurrences_df(frame, counts):
    counts_df = frame("word string, n int", *counts.items(), partitions=2)
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS n", "'mine' AS form", "'mine' AS row"
    )


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 9), min_size=5, max_size=7), st.randoms(), st.integers(1, 3)
)
def test_pivots_minimize_total_weight_without_overlap(weights, rng, num_pivots):
    positions = sorted(rng.sample(range(9), len(weights)))
    subsets = combinations(range(len(positions)), num_pivots)
    valid_subsets = [
        subset
        for subset in subsets
        if all(positions[b] - positions[a] >= 2 for a, b in pairwise(subset))
    ]
    pivots = tuple(
        choose_pivots(np.array([positions]), np.array([weights]), num_pivots)[0]
    )
    assert pivots in valid_subsets
    assert sum(weights[i] for i in pivots) == min(
        sum(weights[i] for i in subset) for subset in valid_subsets
    )


@pytest.mark.parametrize("frame_words", [FRAME_WORDS, 2])
@pytest.mark.parametrize("letters", ["ab", "aaaaabbcdé🚀"])
def test_finds_each_one_edit_pair_exactly_once(frame, letters, frame_words):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(900)}
    )
    actual = find_one_edit_pairs(
        frame("word string", *zip(words), partitions=3), frame_words
    ).collect()
    expected = [pair for pair in combinations(words, 2) if one_edit_apart(*pair)]
    assert len(expected) > 500
    assert_rows([sorted((row.left.word, row.right.word)) for row in actual], expected)


def make_shared_prefix_words(num_samples, suffix_lengths):
    """Return distinct words with a long common prefix and a random suffix, like auto-generated names."""
    rng = random.Random(0)
    return sorted(
        {
            "abcd" * 6 + "".join(rng.choices("abcd", k=rng.choice(suffix_lengths)))
            for _ in range(num_samples)
        }
    )


def test_repeated_gap_splitting_preserves_all_pairs(frame):
    words = make_shared_prefix_words(700, [4, 5, 6])
    actual = find_one_edit_pairs(
        frame("word string", *zip(words), partitions=3), frame_words=3
    ).collect()
    expected = [pair for pair in combinations(words, 2) if one_edit_apart(*pair)]
    assert len(expected) > 1000
    assert_rows([sorted((row.left.word, row.right.word)) for row in actual], expected)


def test_splitting_limits_candidate_pairs_for_shared_prefix(frame):
    words = frame(
        "word string", *zip(make_shared_prefix_words(8000, [12])), partitions=3
    )
    unsplit_count, split_count = (
        find_candidate_pairs(words, frame_words).count()
        for frame_words in (10**6, FRAME_WORDS)
    )
    assert unsplit_count > 100 * 8000 and split_count < 10 * 8000


def test_resolves_canonical_forms_and_roots_for_edge_case_words(frame):
    long_word = "ab" * 30_000
    counts = {
        **{"chain" + "x" * step: 3 * 2**step for step in range(9)},
        # A frequency tie broken by code point order, and a count just below the 2x frequency threshold.
        **{"tiede": 3, "tiedz": 6, "tiedé": 6, "ratio": 4, "ratia": 7},
        **{
            "swapped": 3,
            "swpaped": 30,
            "shor": 50,
            "short": 3,
            "rarest": 2,
            "rarer": 3,
            "": 5,
            None: 5,
        },
        **{
            long_word: 6,
            long_word[:30_001] + long_word[30_002:]: 3,
            long_word + "cc": 3,
        },
    }
    expected = list(brute_force_variants(counts))
    assert ("tiede", "tiedz", "tiedz", 3, 2, 6) in expected and (
        "ratio",
        None,
        "ratio",
        4,
        1,
        None,
    ) in expected
    assert ("chain", "chainx", "chain" + "x" * 8, 3, 1, 6) in expected
    assert_rows(group_spelling_variants(make_occurrences_df(frame, counts)), expected)


def test_lowercases_only_ascii_letters(frame):
    rows = [
        (1, "ÉCOLE Straße2GO a×b ĀB"),
        (1, "GO"),
        (None, "x"),
        (2, None),
        (3, ""),
        (4, "z " * 50_000),
    ]
    docs = frame(f"{DOCS_SCHEMA}, word string", *((*row, "mine") for row in rows))
    expected = [
        (1, "École", 1),
        (1, "straße", 1),
        (1, "go", 2),
        (1, "a×b", 1),
        (1, "b", 1),
        (None, "x", 1),
    ]
    assert_rows(
        extract_word_occurrences(docs).groupBy("doc_id", "word").count(),
        [*expected, (4, "z", 50_000)],
    )


def test_handles_empty_input(frame):
    assert group_spelling_variants(
        extract_word_occurrences(frame(DOCS_SCHEMA))
    ).isEmpty()
