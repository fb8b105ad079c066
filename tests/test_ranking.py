import math

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake import operators as op
from marketlake.operators import ranking
from tests.support import assert_rows, get_physical_plan

GROUPS = st.sampled_from(["a", "b", None])
NEAR_EQUAL_FLOATS = [
    1.0,
    math.nextafter(1, 2),
    math.nextafter(1, 0),
    1 + 2**-31,
    1 + 2**-10,
    2.0,
    -1.0,
    0.0,
    -0.0,
]
METRICS = st.one_of(
    st.none(), st.sampled_from(NEAR_EQUAL_FLOATS), st.floats(allow_nan=False)
)
ROWS = st.lists(st.tuples(GROUPS, METRICS), min_size=20, max_size=60)
EXTREME_VALUE_ROWS = [
    ("a", value)
    for value in (
        math.inf,
        -math.inf,
        5e-324,
        -5e-324,
        1.7e308,
        -1.7e308,
        *NEAR_EQUAL_FLOATS,
    )
]


def compute_expected_ranks(rows):
    for group, value in rows:
        group_values = [
            other
            for other_group, other in rows
            if other_group == group and other is not None
        ]
        if value is None:
            yield group, value, None, None
        else:
            yield group, value, 1 + sum(
                other > value for other in group_values
            ), 1 + sum(other < value for other in group_values)


@given(ROWS)
@example(EXTREME_VALUE_ROWS)
@example([])
def test_ranks_count_greater_and_smaller_values(frame, rows):
    ranked_df = op.rank_both_ways(
        frame("g string, x double", *rows, partitions=3), "g", "x"
    )
    assert_rows(ranked_df, compute_expected_ranks(rows))


def test_global_ranks_preserve_bigint_precision(frame):
    large_value = 2**62
    df = frame(
        "`the {value}` bigint, value string",
        (large_value, "p"),
        (large_value + 1, "q"),
        (large_value, "r"),
        (-large_value, "s"),
    )
    ranked_df = op.rank_both_ways(df, [], "the {value}").select(
        "value", "rank_by_gain", "rank_by_loss"
    )
    assert_rows(ranked_df, [("p", 2, 2), ("q", 1, 4), ("r", 2, 2), ("s", 4, 1)])


def test_nan_ranks_above_infinity(frame):
    ranked_df = op.rank_both_ways(
        frame("x double", (math.nan,), (math.inf,), (1.0,)), [], "x"
    )
    assert_rows(ranked_df, [(math.nan, 1, 3), (math.inf, 2, 2), (1.0, 3, 1)])


@pytest.mark.parametrize("pruning_limit", [1000, 0])
def test_top_k_per_group_keeps_ties(frame, setting, pruning_limit):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", pruning_limit)
    rows = [
        ("a", 9.0),
        *[("a", 5.0)] * 4,
        ("a", 1.0),
        (None, -1.0),
        (None, None),
        ("b", 0.0),
        ("b", -0.0),
        ("b", -2.0),
    ]
    top_df = op.top_k_per_group(
        frame("g string, x double", *rows, partitions=3), "g", "x", k=2
    )
    assert_rows(
        top_df,
        [
            (g, x, gain_rank)
            for g, x, gain_rank, _ in compute_expected_ranks(rows)
            if gain_rank and gain_rank <= 2
        ],
    )


@pytest.mark.parametrize("k", [1000, 1001])
def test_top_k_per_group_supports_large_k_on_dates(spark, k):
    dates_df = spark.range(1200).selectExpr(
        "'a' AS g", "date_add(DATE '2020-01-01', int(id)) AS day"
    )
    top_df = op.top_k_per_group(dates_df, "g", "day", k).selectExpr(
        "datediff(day, DATE '2020-01-01')", "rank"
    )
    assert_rows(top_df, [(1200 - rank, rank) for rank in range(1, k + 1)])


def test_top_k_per_group_prunes_before_first_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ranking, "freeze", lambda df, _: plans.append(get_physical_plan(df)) or df
    )
    op.top_k_per_group(spark.range(100).selectExpr("id % 3 AS g", "id"), "g", "id")
    assert "WindowGroupLimit" in plans[0].rpartition("Exchange")[2]


def test_deduplicate_keeps_whole_rows_with_nulls(frame):
    df = frame(
        "k string, version int, note string",
        *[
            ("a", 1, "old"),
            ("a", 2, None),
            ("a", None, "unversioned"),
            ("A", 1, "other"),
            (None, 1, "x"),
            (None, 1, "x"),
        ],
        partitions=3,
    )
    assert_rows(
        op.deduplicate(df, "k", "version desc nulls last"),
        [("a", 2, None), ("A", 1, "other"), (None, 1, "x")],
    )
    assert_rows(
        op.deduplicate(df, "lower(k)", ["version desc"]),
        [("a", None, "unversioned"), (None, 1, "x")],
    )
    assert_rows(
        op.deduplicate(df.filter("k = 'a'"), ["k"], F.col("version")),
        [("a", None, "unversioned")],
    )


def test_sorting_and_top_k(frame):
    df = frame("x int", (2,), (None,), (1,), (3,), partitions=2)
    assert [row.x for row in op.sort_report(df, "x").collect()] == [1, 2, 3, None]
    assert [
        tuple(row) for row in op.top_k(df, 2, "x desc nulls last", "place").collect()
    ] == [(1, 3), (2, 2)]
    assert op.top_k(df, 3).count() == 3
