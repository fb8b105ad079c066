import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import alignment
from marketlake.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_component_labels,
)
from marketlake.llm.near_duplicates import cluster_near_duplicates
from marketlake.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    longest_common_subsequence,
    random_text,
    brute_force_components,
)
from tests.support import assert_rows


def brute_force_clusters(texts):
    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        ]

    shingles_by_doc = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}

    def is_similar(left, right):
        left = shingles_by_doc[left]
        right = shingles_by_doc[right]
        has_overlap = not set(left).isdisjoint(right)
        return has_overlap and 10 * longest_common_subsequence(left, right) >= 4 * (
            len(left) + len(right)
        )

    return brute_force_components(list(texts), is_similar)


@pytest.mark.parametrize("block_bytes", [2 << 20, 12_000])
def test_clusters_match_brute_force_alignment(frame, block_bytes):
    original = random_text(1, 90)
    shared_prefix = random_text(2, 55)
    edit_chain = [random_text(3, 80)]
    for step in range(10):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    texts = [
        *(apply_random_edits(original, seed, seed % 7) for seed in range(45)),
        *(f"{shared_prefix} {random_text(100 + seed, 6 + seed)}" for seed in range(30)),
        *edit_chain,
        *[original.upper().replace(" ", ",\n")] * 3,
        *(random_text(4, count) for count in (3, 4, 6, 7, 12)),
        *("word " * count for count in (60, 66, 200)),
    ]
    random.Random(0).shuffle(texts)
    docs = frame(DOCS_SCHEMA, *enumerate(texts), partitions=3)
    actual = cluster_near_duplicates(docs, block_bytes=block_bytes).select(
        "doc_id", "class_id", "kept"
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 10 < len(set(expected.values())) < 70
    assert_rows(
        actual,
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in expected.items()
        ],
    )


def test_handles_edge_case_rows(frame):
    long_text = random_text(5, 60_000)
    halves = (random_text(6, 50), random_text(7, 50))
    rows = [
        *[(1, None), (2, ""), (3, " ?! ")],
        *[
            (4, long_text),
            (5, apply_random_edits(long_text, 0, 900)),
            (6, f"{long_text[:150_000]} {random_text(8, 35_000)}"),
        ],
        *[(7, " ".join(halves)), (8, " ".join(reversed(halves)))],
        *[(9, "twice"), (9, "twice"), (None, "twice"), (-1, "Twice!")],
    ]
    docs = frame(
        f"{DOCS_SCHEMA}, kept string, id string, node string",
        *((*row, "mine", "x", "y") for row in rows),
    )
    actual = cluster_near_duplicates(docs)
    assert actual.columns == [*docs.columns, "class_id"]
    cluster_ids = [1, 1, 1, 4, 4, 6, 7, 8, -1, -1, None, -1]
    assert_rows(
        actual.drop("text"),
        [
            (row[0], row[0] == cluster_id, "x", "y", cluster_id)
            for row, cluster_id in zip(rows, cluster_ids)
        ],
    )


def test_handles_empty_input(frame):
    assert cluster_near_duplicates(frame(DOCS_SCHEMA)).isEmpty()


def test_sketches_are_order_sensitive_and_batch_independent():
    minhash = OrderMinHash(sketches=400)
    lines = [random_text(seed, 100) for seed in range(8)]
    texts = [
        " ".join(lines),
        " ".join(reversed(lines)),
        apply_random_edits(" ".join(lines), 0, 4),
    ]
    original, reordered, edited = (
        set(row["sketches"]) for row in minhash.sketch(pa.array(texts)).to_pylist()
    )
    assert len(original & reordered) < 40 and len(original & edited) > 300
    assert set(minhash.sketch(pa.array(texts[2:]))[0].as_py()["sketches"]) == edited


@pytest.mark.parametrize("words", [6, 10, 20, 28, 60])
def test_pairs_at_similarity_threshold_share_a_sketch_at_any_length(words):
    longer = [random_text(seed, 4 + (words - 4) * 3 // 2) for seed in range(500)]
    shorter = [" ".join(text.split()[:words]) for text in longer]
    sketches = (
        OrderMinHash().sketch(pa.array(texts)).field("sketches").to_pylist()
        for texts in (longer, shorter)
    )
    collisions = np.equal(*map(np.array, sketches))
    assert collisions.any(axis=1).mean() > 0.99 and collisions.mean() == pytest.approx(
        (2 / 3) ** 3, abs=0.02
    )


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=40),
    st.lists(st.integers(0, 3), min_size=1, max_size=40),
)
def test_alignment_is_exact_with_narrow_bands(left, right):
    lcs_length = longest_common_subsequence(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "STRIP_ROWS", 3)
        patch.setattr(alignment, "FIRST_SLACK", 1)
        assert alignment.has_common_subsequence(
            np.array(left), np.array(right), lcs_length
        )
        assert not alignment.has_common_subsequence(
            np.array(left), np.array(right), lcs_length + 1
        )


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(1)
    edges = [
        *((node, node + 1) for node in range(40)),
        *((99, node) for node in range(50, 70)),
        *((rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(50)),
    ]
    expected = brute_force_components(
        range(160), lambda *pair: pair in edges or pair[::-1] in edges
    )
    assert_rows(
        connected_components(frame(EDGE_SCHEMA, *edges)),
        [pair for pair in expected.items() if pair[0] != pair[1]],
    )
    labels = np.arange(160)
    merge_component_labels(labels, *np.array(edges).T)
    assert labels.tolist() == list(expected.values())
