import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm.mixing import fit_budget, mix_sources, repeat_by_copies
from tests.llm.corpus import DOCS_WITH_SOURCE_SCHEMA
from tests.support import assert_rows


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_minimizes_absolute_error(histogram, budget_fraction):
    sizes = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = int(budget_fraction * (sizes @ counts))
    selected_counts = fit_budget(sizes, counts, budget)
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert abs(sizes @ selected_counts - budget) == min_error


def test_fit_budget_meets_large_budget_exactly_with_uniform_sampling_rate():
    sizes = np.arange(50, 5050)
    counts = np.full(5000, 10**6)
    budget = int(sizes @ counts) // 3
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget and np.allclose(
        selected_counts / counts, 1 / 3, atol=0.01
    )


def test_targets_are_capped_redistributed_and_met_deterministically(frame):
    rng = random.Random(0)
    sources = {"small": 40, "medium": 150, "hot": 600, None: 200, "unweighted": 10}
    rows = [
        (source, "w " * rng.choice([7, 7, 7, rng.randint(0, 30)]))
        for source in Counter(sources).elements()
    ]
    docs = frame(
        DOCS_WITH_SOURCE_SCHEMA,
        *((doc_id, text, source) for doc_id, (source, text) in enumerate(rows)),
    )
    weights = {"small": 5, "medium": 3, "hot": 1, None: 0.25, "absent": 9}
    sizes = {
        source: sum(
            len(text.split()) for row_source, text in rows if row_source == source
        )
        for source in sources
    }
    remaining_budget = sum(sizes.values()) - 2 * sizes["small"] - 2 * sizes["medium"]
    targets = {
        "small": 2 * sizes["small"],
        "medium": 2 * sizes["medium"],
        "hot": 0.8 * remaining_budget,
        None: 0.2 * remaining_budget,
    }

    mixed_df = mix_sources(docs, weights)
    assert_rows(
        mixed_df.groupBy("source", "source_size", "target").agg(
            F.sum(F.col("size") * F.col("copies"))
        ),
        [
            (
                source,
                sizes[source],
                float(targets.get(source, 0)),
                round(targets.get(source, 0)),
            )
            for source in sources
        ],
    )
    copies = mixed_df.select("doc_id", "copies").collect()
    assert_rows(
        mix_sources(docs.repartition(5), weights).select("doc_id", "copies"), copies
    )
    assert set(
        mix_sources(docs, weights, seed=1).select("doc_id", "copies").collect()
    ) != set(copies)
    assert_rows(
        repeat_by_copies(mixed_df).groupBy("doc_id").count(),
        [row for row in copies if row.copies],
    )


def test_handles_edge_case_rows(frame):
    rows = [
        (1, None, "a"),
        (2, "", "blank"),
        (None, "x y", "a"),
        *[(3, "x", "a")] * 2,
        (4, "w " * 200_000, "b"),
    ]
    docs = frame(
        f"{DOCS_WITH_SOURCE_SCHEMA}, size string, draw string",
        *((*row, "mine", "x") for row in rows),
    )
    mixed_df = mix_sources(docs, {"a": 1, "b": 1, "blank": 1}, budget_ratio=5)
    assert_rows(
        mixed_df.select("doc_id", "size", "copies", "draw"),
        [
            (1, 0, 0, "x"),
            (2, 0, 0, "x"),
            (None, 2, 2, "x"),
            (3, 1, 2, "x"),
            (3, 1, 2, "x"),
            (4, 200_000, 2, "x"),
        ],
    )
    assert mix_sources(frame(DOCS_WITH_SOURCE_SCHEMA), {}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(docs, {}, max_repeats=0)
