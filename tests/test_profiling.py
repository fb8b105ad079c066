import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake.quality import profiling
from marketlake.queries import monitoring
from marketlake.queries.inputs import read_table
from tests.support import assert_rows, data_dir, sample_folders


def assert_profile_matches_table(profile, df):
    rows = df.collect()
    assert [row.column_name for row in profile] == df.columns
    for stats in profile:
        values = [row[stats.column_name] for row in rows]
        distinct_count = len({value for value in values if value is not None})
        assert (stats.n_rows, stats.n_null, stats.is_constant) == (
            len(rows),
            values.count(None),
            distinct_count == 1,
        )
        assert abs(stats.approx_distinct - distinct_count) <= (
            max(2, 0.05 * distinct_count) if distinct_count else 0
        )


def assert_quantiles_match_data(summaries, pairs):
    groups = defaultdict(list)
    for group, value in pairs:
        if value is not None:
            groups[group].append(value)
    assert len(summaries) == len(groups)
    for group, count, min_value, max_value, *estimates in summaries:
        values = sorted(groups[group])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_profile_handles_edge_case_columns(frame):
    df = frame(
        "`a.b` string, nothing int, zero double",
        ("", None, 0.0),
        (None, None, -0.0),
        ("", None, None),
    )
    assert_profile_matches_table(profiling.profile_columns(df).collect(), df)
    assert_profile_matches_table(
        profiling.profile_columns(df.limit(0)).collect(), df.limit(0)
    )


def test_profile_handles_high_cardinality_column(spark):
    (stats,) = profiling.profile_columns(
        spark.range(0, 500_000, numPartitions=7)
    ).collect()
    assert stats.approx_distinct == pytest.approx(500_000, rel=0.02)


def test_quantiles_of_skewed_groups(spark):
    df = spark.range(0, 90_000, numPartitions=6).select(
        F.least(F.col("id") % 9, F.lit(2)).alias("g"),
        F.expr(
            "CASE WHEN id % 9 = 0 THEN NULL WHEN id % 4 = 0 THEN 0D ELSE tan(id) END"
        ).alias("x"),
    )
    summaries = profiling.quantile_bounds(
        df, "x", {"low": 0.01, "mid": 0.5, "high": 0.99}, "g"
    ).collect()
    assert_quantiles_match_data(summaries, df.collect())


@pytest.mark.parametrize("folder", sample_folders())
def test_profile_and_quantile_estimates_match_sample_data(spark, folder):
    snapshots_df = read_table(spark, data_dir(folder), "market_snapshots")
    assert_profile_matches_table(
        monitoring.snapshot_profile(spark, data_dir(folder)).collect(), snapshots_df
    )
    assert_quantiles_match_data(
        monitoring.daily_change_quantiles(spark, data_dir(folder)).collect(),
        snapshots_df.select("ingestion_date", "price_change_pct_24h").collect(),
    )


def test_fitted_ranges_flag_outliers_in_holdout_data(frame):
    noisy_values = [math.sin(i) for i in range(10)]
    training_rows = [
        *(("noisy", x) for x in noisy_values),
        *[("flat", 0.1)] * 10,
        *[("short", 1.0)] * 9,
        ("short", None),
        *[(None, 1.0)] * 10,
    ]
    bounds_df = profiling.fit_ranges(
        frame("k string, x double", *training_rows, partitions=3), "x", "k"
    )
    mean = statistics.mean(noisy_values)
    margin = 3 * statistics.stdev(noisy_values)
    assert_rows(
        bounds_df, [("noisy", mean - margin, mean + margin), ("flat", 0.1, 0.1)]
    )

    holdout_rows = [
        ("noisy", 1.0, False),
        ("noisy", -9.0, True),
        ("flat", 0.1, False),
        ("flat", 0.1001, True),
    ]
    holdout_rows += [("flat", None, False), ("short", 99.0, False), (None, 99.0, False)]
    flagged_df = profiling.apply_ranges(
        frame("k string, x double", *(row[:2] for row in holdout_rows)),
        bounds_df,
        "x",
        "k",
    )
    assert_rows(flagged_df.select("k", "x", "out_of_range"), holdout_rows)
