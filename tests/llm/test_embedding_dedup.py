import math

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm.embedding_dedup import (
    PivotCells,
    _choose_cells,
    find_embedding_duplicates,
)
from tests.llm.corpus import brute_force_components
from tests.support import assert_rows


@pytest.mark.parametrize("sizes", [{}, {"cell_vectors": 2, "block_values": 60}])
def test_duplicates_match_brute_force(frame, sizes):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(240, 5))
    dense_cluster = random_vectors[0] + 0.2 * rng.normal(size=(100, 5))
    vectors = rng.permutation(
        np.concatenate(
            [random_vectors, dense_cluster, random_vectors[:5], 4 * random_vectors[:5]]
        )
    ).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    components = brute_force_components(
        range(len(unit_vectors)), lambda i, j: is_similar[i, j]
    )

    df = frame(
        "vec_id long, embedding array<float>",
        *enumerate(vectors.tolist()),
        partitions=3
    )
    assert_rows(
        find_embedding_duplicates(df, **sizes).drop("embedding"),
        [
            (
                vec_id,
                int(is_similar[vec_id].sum()) - 1,
                component_id,
                vec_id == component_id,
            )
            for vec_id, component_id in components.items()
        ],
    )


def test_bounds_prune_distant_cells():
    angles = np.linspace(0, 2 * math.pi, 24, endpoint=False)
    pivots = np.column_stack([np.cos(angles), np.sin(angles)])
    assignments = (
        PivotCells(pivots, radius=0.2).assign(pa.array(pivots.tolist())).to_pylist()
    )
    assert [row["home"] for row in assignments] == list(range(24))
    assert sum(len(row["visits"]) for row in assignments) == 24


def test_small_table_uses_multiple_cells(frame):
    points = frame(
        "point long, vector array<double>",
        *((n, [math.cos(n), math.sin(n)]) for n in range(20))
    )
    assert len(_choose_cells(points, 0.95, 4096, 1024).pivots) == 4


def test_cosine_threshold_is_exact_and_inclusive(frame):
    # The second vector has norm 20, so its cosine similarity with the first is 19 / 20.
    vectors = [
        [1.0, 0.0, 0.0, 0.0, 0.0],
        [19.0, 5.0, 3.0, 2.0, 1.0],
        [19.0 - 1e-13, -5.0, -3.0, -2.0, -1.0],
    ]
    result_df = find_embedding_duplicates(
        frame("vec_id long, embedding array<double>", *enumerate(vectors))
    )
    assert_rows(result_df.select("vec_id", "n_links"), [(0, 1), (1, 1), (2, 0)])


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1e300, 1e300]),
            (11, [1e-320, 1e-320]),
            (None, [1.0, 1.0]),
            (12, [1.0, 1.0, 0.0]),
        ],
        *[(13, [-1.0, 0.0])] * 2,
        *[(14, [1.0] * 5000), (15, [1.0] * 4999 + [0.0])],
    ]
    schema = "vec_id long, embedding array<double>, kept string, point string"
    df = frame(schema, *((*row, "mine", "x") for row in rows))
    assert_rows(
        find_embedding_duplicates(df, cell_vectors=2).select(
            "vec_id", "n_links", "component_id", "kept"
        ),
        [
            *((vec_id, 0, vec_id, True) for vec_id in (*range(8), None, 12)),
            *(
                (vec_id, 1, component_id, vec_id == component_id)
                for vec_id, component_id in [(10, 10), (11, 10), (14, 14), (15, 14)]
            ),
            *[(13, 1, 13, True)] * 2,
        ],
    )
    assert find_embedding_duplicates(df.limit(0)).isEmpty()
