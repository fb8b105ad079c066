from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators import with_next, with_previous
from marketlake.operators.neighbours import _partition_by_range
from tests.support import assert_rows, get_physical_plan

SMALL_INTS = st.one_of(st.none(), st.integers(0, 4))
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b", None]), SMALL_INTS, SMALL_INTS),
    min_size=15,
    max_size=50,
)


def compute_expected_neighbours(rows, grouped, offset):
    def get_group_key(row):
        return repr(row[0]) if grouped else ""

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            get_group_key(row),
            *((value is None, value or 0) for value in row[1:]),
        ),
    )
    for _, group_rows in groupby(sorted_rows, get_group_key):
        values = [row[1:] for row in group_rows]
        for index, current in enumerate(values):
            yield (
                *current,
                values[index + offset] if 0 <= index + offset < len(values) else None,
            )


@pytest.mark.parametrize(
    "operator, step, by",
    [
        (with_next, 1, ["g"]),
        (with_previous, -1, ["g"]),
        (with_next, 1, []),
        (with_previous, -1, []),
    ],
)
@given(rows=ROWS)
@example(rows=[])
@example(rows=[("a", 1, 1)] * 30)
def test_neighbours_match_sorted_list_reference(frame, operator, step, by, rows):
    df = frame("g string, x int, y int", *rows, partitions=3)
    result_rows = operator(df, by, ["x", "y"], "other").collect()
    actual = [(row.x, row.y, row.other and tuple(row.other)) for row in result_rows]
    assert_rows(actual, compute_expected_neighbours(rows, bool(by), step))


def test_range_partitioning_distributes_duplicate_rows(spark):
    df = spark.range(0, 9000, numPartitions=9).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("x")
    )
    partition_sizes = (
        _partition_by_range(df, "struct(x)", 8).groupBy("_slice").count().collect()
    )
    assert max(row["count"] for row in partition_sizes) < 9000 / 4


def test_range_partitioning_distributes_duplicates_from_single_input_partition(spark):
    df = spark.range(0, 9000, numPartitions=1).select(F.lit(7).alias("x"))
    assert (
        max(
            row["count"]
            for row in _partition_by_range(df, "struct(x)", 8)
            .groupBy("_slice")
            .count()
            .collect()
        )
        < 9000 / 4
    )


@pytest.mark.parametrize(
    "operator, plain", [(with_previous, F.lag), (with_next, F.lead)]
)
@pytest.mark.parametrize(
    "value",
    [
        "n",
        "IF(n = 7, double('NaN'), n / 7)",
        "CAST(n / 7 AS decimal(30, 12))",
        "concat('é\"', n)",
        "timestamp_micros(1741500000000000 + n * 700001)",
        "timestampadd(MICROSECOND, n * 700001, TIMESTAMP_NTZ '2025-03-09 01:59:00')",
    ],
)
def test_skewed_key_with_many_ties_matches_builtin_window_function(
    spark, setting, operator, plain, value
):
    setting("spark.sql.session.timeZone", "America/New_York")
    numbers_df = spark.range(0, 6000, numPartitions=3).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 4 > 0 THEN id END AS n"
    )
    df = numbers_df.selectExpr(
        "IF(id % 5 > 0, NULL, string(id % 50)) AS `a.b`", f"{value} AS x", "n % 2 AS y"
    )
    window = Window.partitionBy("`a.b`").orderBy(
        F.asc_nulls_last("x"), F.asc_nulls_last("y")
    )
    expected = df.withColumn("other", plain(F.struct("x", "y")).over(window))
    actual = operator(df, ["a.b"], ["x", "y"], "other")
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_input_is_shuffled_once_and_not_materialized(spark):
    plan = get_physical_plan(with_previous(spark.range(5000), [], ["id"], "other"))
    assert (
        plan.count("Exchange") == plan.count("Range (") == 1
        and "Join" not in plan
        and "FileScan" not in plan
    )
