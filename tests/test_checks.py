from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake import quality
from marketlake.quality import freshness
from tests.support import assert_rows

NOW = datetime(2025, 3, 10, 12)


def make_single_column_df(frame, dtype, *values):
    return frame(f"x {dtype}", *((value,) for value in values))


def test_not_null(frame):
    assert_rows(
        quality.not_null(make_single_column_df(frame, "string", "", None, None), "x"),
        [(None,), (None,)],
    )


def test_accepted_range(frame):
    numbers = make_single_column_df(frame, "int", -1, 11, None)
    assert_rows(quality.accepted_range(numbers, "x", -1, 11), [])
    assert_rows(
        quality.accepted_range(numbers, "x", -1, 11.1, inclusive=False), [(-1,)]
    )
    assert_rows(quality.accepted_range(numbers, "x", max_value=0), [(11,)])
    assert_rows(quality.accepted_range(numbers, "x"), [])
    bounds_df = frame(
        "x int, low int, high int", (5, None, 4), (5, 6, None), (5, None, None)
    )
    assert quality.accepted_range(bounds_df, "x", "low", F.col("high")).count() == 2
    days = make_single_column_df(frame, "date", date(2025, 1, 1), date(2025, 1, 2))
    assert_rows(
        quality.accepted_range(days, "x", date(2025, 1, 2)), [(date(2025, 1, 1),)]
    )


def test_expression_is_true(frame):
    df = frame("a int, b int", (0, 1), (1, 1), (None, 1))
    assert_rows(quality.expression_is_true(df, "a + b = 1"), [(1, 1)])
    assert_rows(quality.expression_is_true(df, ">= 1", column="a"), [(0, 1)])
    assert_rows(
        quality.expression_is_true(df, (F.col("a") > 0) & (F.col("b") > 1)),
        df.collect(),
    )


def test_not_empty_string(frame):
    texts = make_single_column_df(frame, "string", "", "   ", "\t", " ", "a", None)
    assert_rows(quality.not_empty_string(texts, "x"), [("",), ("   ",)])
    assert_rows(quality.not_empty_string(texts, "x", trim_whitespace=False), [("",)])


def test_uniqueness_null_handling(frame):
    df = frame("a string, b int", ("x", 1), ("x", 2), (None, 1), (None, 1), ("X", 1))
    assert_rows(quality.unique(df, "a"), [("x", 2)])
    assert_rows(quality.unique_combination_of_columns(df, ["a", "b"]), [(None, 1)])


def test_accepted_and_not_accepted_values(frame):
    cities = make_single_column_df(frame, "string", "Rome", "rome", "rome", "", None)
    assert_rows(
        quality.accepted_values(cities, "x", ["Rome", None]), [("rome", 2), ("", 1)]
    )
    assert quality.accepted_values(cities, "x", []).count() == 3
    assert_rows(quality.not_accepted_values(cities, "x", ["rome", "Oslo"]), [("rome",)])


def test_at_least_one(frame):
    df = frame("g string, x int", ("a", 0), ("a", None), ("b", None), (None, None))
    assert_rows(quality.at_least_one(df, "x", by="g"), [("b", 0), (None, 0)])
    assert_rows(quality.at_least_one(df, "x"), [])
    assert_rows(quality.at_least_one(df.limit(0), "x"), [(0,)])
    assert_rows(quality.at_least_one(df.limit(0), "x", by="g"), [])


def test_not_constant(frame):
    df = frame(
        "g string, x double",
        ("zero", 0.0),
        ("zero", -0.0),
        ("zero", None),
        ("two", 1.0),
        ("two", 2.0),
        ("no", None),
    )
    assert_rows(quality.not_constant(df, "x", by="g"), [("zero", 1)])
    assert_rows(quality.not_constant(df, "x"), [])


def test_not_null_proportion_bounds_are_inclusive(frame):
    df = make_single_column_df(frame, "int", *[1] * 19, None)
    assert_rows(quality.not_null_proportion(df, "x", 0.95), [])
    assert_rows(quality.not_null_proportion(df, "x", 0.5, at_most=0.9), [(0.95,)])
    assert_rows(quality.not_null_proportion(df.limit(0), "x", 0.95), [])


def test_sequential_numbers(frame):
    numbers = make_single_column_df(frame, "int", 8, 2, 4, 4, 4, None, 10)
    violations = quality.sequential_values(numbers, "x", interval=2)
    assert violations.columns == ["x", "previous_x"]
    assert_rows(violations, [(4, 4), (4, 4), (8, 4)])


def test_sequential_timestamps_per_group(frame):
    df = frame(
        "g string, x timestamp_ntz",
        *(("a", NOW + timedelta(hours=n)) for n in (0, 1, 3)),
        (None, NOW),
    )
    assert_rows(
        quality.sequential_values(df, "x", datepart="hour", by="g"),
        [("a", NOW + timedelta(hours=3), NOW + timedelta(hours=1))],
    )
    months = make_single_column_df(
        frame, "date", date(2025, 1, 31), date(2025, 2, 28), date(2025, 3, 31)
    )
    assert_rows(
        quality.sequential_values(months, "x", datepart="month"),
        [(date(2025, 3, 31), date(2025, 2, 28))],
    )


@pytest.mark.parametrize(
    "gaps, zero_length, failing_lower_bounds",
    [
        ("allowed", False, [3, 5]),
        ("allowed", True, [5]),
        ("not_allowed", True, [1, 3, 5]),
        ("required", True, [0, 5]),
    ],
)
def test_mutually_exclusive_ranges_enforces_gap_policy(
    frame, gaps, zero_length, failing_lower_bounds
):
    ranges = frame("low int, high int", (6, 9), (0, 1), (1, 2), (3, 3), (5, 7))
    violations = quality.mutually_exclusive_ranges(
        ranges, "low", "high", gaps=gaps, zero_length_range_allowed=zero_length
    )
    assert (
        sorted(row.lower_bound for row in violations.collect()) == failing_lower_bounds
    )


def test_ranges_with_null_bounds_fail(frame):
    ranges = frame(
        "g string, low int, high int",
        ("a", 0, 1),
        ("a", None, 5),
        ("b", 0, None),
        ("c", 0, 1),
    )
    assert_rows(
        quality.mutually_exclusive_ranges(ranges, "low", "high", "g"),
        [
            ("a", 0, 1, None, True, False),
            ("a", None, 5, None, False, True),
            ("b", 0, None, None, False, True),
        ],
    )
    with pytest.raises(ValueError):
        quality.mutually_exclusive_ranges(ranges, "low", "high", gaps="sometimes")


def test_relationships(frame):
    child_df = make_single_column_df(frame, "int", 1, 2, 4, 4, None)
    parent_df = make_single_column_df(frame, "bigint", 1, 1, 2, None)
    assert_rows(
        quality.relationships_where(child_df, "x", parent_df, "x"),
        [(4, None), (4, None)],
    )
    assert_rows(
        quality.relationships_where(child_df, "x", parent_df, "x", "x <> 4", "x > 1"),
        [(1, None)],
    )


def test_equal_rowcount_skips_unmatched_groups_unless_strict(frame):
    df_a = make_single_column_df(frame, "string", "p", "p", "q", None)
    df_b = make_single_column_df(frame, "string", "p", "r", None, None)
    assert_rows(
        quality.equal_rowcount(df_a, df_b, by="x"),
        [
            ("p", "p", 2, 1, 1),
            ("q", None, 1, None, None),
            (None, "r", None, 1, None),
            (None, None, 1, None, None),
            (None, None, None, 2, None),
        ],
    )
    assert_rows(
        quality.equal_rowcount(df_a, df_b, by="x", strict=True),
        [
            ("p", 2, 1, 1),
            ("q", 1, 0, 1),
            ("r", 0, 1, 1),
            (None, 1, 2, 1),
        ],
    )
    assert_rows(quality.equal_rowcount(df_a, df_b), [(4, 4, 0)])
    assert_rows(quality.equal_rowcount(df_a, df_b.limit(0)), [(4, None, None)])
    assert_rows(quality.equal_rowcount(df_a, df_b.limit(0), strict=True), [(4, 0, 4)])


@pytest.mark.parametrize("ours, theirs, delta", [(3, 4, 0), (4, 4, 1), (7, 4, 3)])
def test_fewer_rows_than(spark, ours, theirs, delta):
    assert_rows(
        quality.fewer_rows_than(spark.range(ours), spark.range(theirs)),
        [(ours, theirs, delta)],
    )


def test_equality_compares_sets(frame):
    df_a = frame(
        "k int, v string, note string", (1, None, "x"), (1, None, "x"), (2, "b", "x")
    )
    df_b = frame("NOTE string, v string, k bigint", ("y", None, 1), ("y", "B", 2))
    expected = [("a_minus_b", 2, "b"), ("b_minus_a", 2, "B")]
    assert_rows(quality.equality(df_a, df_b, exclude_columns=["Note"]), expected)
    assert_rows(
        quality.equality(df_a, df_b.drop("note"), compare_columns=["k", "v"]), expected
    )
    assert quality.equality(df_a, df_b).count() == 4
    with pytest.raises(ValueError, match="only one of the tables"):
        quality.equality(df_a.drop("note"), df_b)
    with pytest.raises(ValueError, match="not both"):
        quality.equality(df_a, df_b, ["k"], ["v"])


def test_equality_rounds_to_precision(frame):
    df_a = make_single_column_df(frame, "double", 68.6029434, 0.00004996, 1e40)
    df_b = make_single_column_df(frame, "double", 68.6029435, 0.0001, 1e40)
    assert_rows(quality.equality(df_a, df_b, precision=4), [])
    assert (
        quality.equality(df_a, df_b, precision=8).count()
        == quality.equality(df_a, df_b, precision=0).count()
        == 4
    )


def test_cardinality_equality(frame):
    df_a = make_single_column_df(frame, "int", 1, 2, 2, None, 5)
    df_b = frame("y int", (2,), (1,), (None,))
    assert_rows(
        quality.cardinality_equality(df_a, "x", df_b, "y"), [(2, 2), (2, 1), (5, 1)]
    )


def test_recency_by_timestamp_and_by_date(frame):
    yesterday = datetime(2025, 3, 9)
    df = frame(
        "g string, x timestamp_ntz",
        ("old", yesterday),
        ("edge", NOW - timedelta(days=1)),
        ("none", None),
    )
    assert_rows(
        quality.recency(df, "x", "day", 1, by="g", now=NOW),
        [("old", yesterday, NOW - timedelta(days=1))],
    )
    assert_rows(
        quality.recency(df, "x", "day", 1, ignore_time_component=True, by="g", now=NOW),
        [],
    )
    assert_rows(quality.recency(df.limit(0), "x", "day", 1), [])
    assert quality.recency(df, "x", "day", 1).count() == 1


def test_verify_ingestion_requires_recent_load(frame):
    loads = make_single_column_df(
        frame, "timestamp_ntz", NOW - timedelta(hours=2), NOW - timedelta(hours=1)
    )
    assert quality.verify_ingestion(loads, "x", now=NOW) == (2, 1)
    for stale_df in (loads, loads.limit(0)):
        with pytest.raises(freshness.StaleDataError):
            quality.verify_ingestion(stale_df, "x", now=NOW + timedelta(microseconds=1))


def test_freshness_status_changes_only_above_thresholds(frame):
    loads = make_single_column_df(frame, "timestamp_ntz", NOW)
    epsilon = timedelta(microseconds=1)
    ages = [
        -epsilon,
        timedelta(hours=24),
        timedelta(hours=24) + epsilon,
        timedelta(hours=48),
        timedelta(hours=48) + epsilon,
    ]
    results = quality.source_freshness(
        loads, "x", now=[NOW + age for age in ages]
    ).collect()
    assert [row.status for row in results] == ["pass", "pass", "warn", "warn", "error"]
    assert [row.age_seconds for row in results] == [age.total_seconds() for age in ages]
    assert_rows(
        quality.source_freshness(loads.limit(0), "x", now=NOW),
        [(NOW, None, None, "error")],
    )


@pytest.mark.parametrize(
    "minutes", [[-3000, -61, -60, -60, 0, 1, 119, 120, 4000, 6000], [130], []]
)
def test_freshness_history_matches_hourly_checks(frame, minutes):
    load_times = [NOW + timedelta(minutes=minute) for minute in minutes]
    expected = []
    for hour in range(72):
        checked_at = NOW + timedelta(hours=hour)
        last_loaded_at = max(
            (loaded_at for loaded_at in load_times if loaded_at <= checked_at),
            default=None,
        )
        recent_count = sum(
            checked_at - timedelta(hours=1) <= loaded_at <= checked_at
            for loaded_at in load_times
        )
        age = checked_at - last_loaded_at if last_loaded_at else timedelta.max
        status = (
            "error"
            if age > timedelta(hours=48)
            else "warn" if age > timedelta(hours=24) else "pass"
        )
        expected.append((checked_at, last_loaded_at, recent_count, status))
    history = freshness.freshness_history(
        make_single_column_df(frame, "timestamp_ntz", *load_times),
        "x",
        NOW,
        NOW + timedelta(hours=72),
    )
    assert_rows(history, expected)
