"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re
from datetime import datetime, timedelta

import pytest

from marketlake.operators import incremental_filter, rank_both_ways
from marketlake.plans import marts, standing_checks
from marketlake.plans.staging import import_history, stg_crypto_market, parse_quotes
from marketlake.queries import checks, comparisons, derived_columns, shaping
from marketlake.queries.inputs import read_table
from marketlake.sources.raw import append_raw
from tests.support import RAW_ROWS_SCHEMA, data_dir, get_physical_plan, quote


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def count_shuffles(plan):
    return len(re.findall(r"Exchange (?:hash|range|Single|Round)", plan))


def get_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_staging_prunes_rows_before_single_shuffle(spark, folder):
    plan = get_physical_plan(stg_crypto_market(read_table(spark, folder, "raw_market")))
    assert count_shuffles(plan) == 1
    assert "Partial" in plan.partition("Exchange")[2] and "Python" not in plan


def test_filters_on_typed_columns_do_not_reparse_json(spark, folder):
    quotes_df = parse_quotes(read_table(spark, folder, "raw_backfill"), strict=False)
    filtered_df = quotes_df.filter("bad_keys = '' AND current_price_usd > 0")
    assert (
        get_physical_plan(filtered_df).count("from_json(")
        == get_physical_plan(quotes_df).count("from_json(")
        > 0
    )


def test_incremental_filter_prunes_old_raw_partitions(warehouse, frame):
    start = datetime(2025, 3, 1, 6)
    append_raw(
        frame(
            RAW_ROWS_SCHEMA,
            *((start + timedelta(days=day), quote("a")) for day in range(3)),
        ),
        warehouse.raw,
    )
    staged_df = frame("ingestion_timestamp timestamp_ntz", (start + timedelta(days=1),))
    plan = get_physical_plan(
        incremental_filter(
            warehouse.raw.read(), staged_df, "ingestion_timestamp", "load_date"
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*load_date#\d+ >= 2025-03-02", plan)


def test_ranking_with_many_ties_uses_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "md5(string(id)) AS k", "1 AS day", "IF(id % 3 = 0, 0, id) AS x"
    )
    ranked_df = rank_both_ways(df, "day", "x")
    assert sum(row.rank_by_loss == 1 for row in ranked_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(ranked_df)


def test_dominance_uses_broadcast_join_to_avoid_shuffling_snapshots(
    spark, folder, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        marts.market_dominance(read_table(spark, folder, "market_snapshots"))
    )
    assert (
        "BroadcastHashJoin" in plan
        and count_shuffles(plan) == 1
        and "Window" not in plan
    )


def test_date_filter_on_movers_view_scans_one_partition(spark, folder, warehouse):
    import_history(read_table(spark, folder, "market_snapshots"), warehouse.staging)
    plan = get_physical_plan(
        marts.publish_movers(warehouse).filter("report_date = DATE '2025-02-01'")
    )
    assert get_file_scans(plan) and all(
        re.search(r"PartitionFilters: \[[^\]]*= 2025-02-01", scan)
        for scan in get_file_scans(plan)
    )


def test_movers_view_computes_tie_counts_once(spark, folder, warehouse):
    import_history(read_table(spark, folder, "market_snapshots"), warehouse.staging)
    movers_df = marts.publish_movers(warehouse)
    movers_df.collect()
    assert (
        len(
            get_file_scans(
                get_physical_plan(movers_df).partition("== Initial Plan ==")[0]
            )
        )
        == 2
    )


def test_storing_check_failures_scans_each_model_once(
    spark, folder, warehouse, monkeypatch
):
    def read_with_row_count(warehouse, model, dates):
        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        df = original_read(warehouse, model, dates)
        counter = row_counters[model]
        return df.mapInArrow(count_rows, df.schema)

    import_history(read_table(spark, folder, "market_snapshots"), warehouse.staging)
    marts.publish_marts(warehouse)
    original_read = standing_checks._rows_of
    row_counters = {
        model: spark.sparkContext.accumulator(0) for model in standing_checks.MODELS
    }
    monkeypatch.setattr(standing_checks, "_rows_of", read_with_row_count)
    assert (
        standing_checks.run_standing_checks(warehouse, store_failures=True).count()
        == 19
    )
    for model, counter in row_counters.items():
        assert counter.value == original_read(warehouse, model, None).count() > 0


def test_unpivot_scans_table_once(spark, folder):
    plan = get_physical_plan(shaping.snapshot_metrics(spark, folder))
    assert len(get_file_scans(plan)) == 1 and count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "query",
    [
        comparisons.replica_differences,
        comparisons.symbol_frequency_differences,
        comparisons.row_counts_by_date,
    ],
)
def test_comparisons_use_one_shuffle_and_no_join(spark, folder, query):
    plan = get_physical_plan(query(spark, folder))
    assert (
        count_shuffles(plan) == 1
        and "Join" not in plan
        and len(get_file_scans(plan)) == 2
    )


def test_row_check_predicates_are_pushed_down(spark, folder):
    assert "PushedFilters: [IsNull(current_price_usd)]" in get_physical_plan(
        checks.snapshots_without_price(spark, folder)
    )


def test_unused_columns_are_pruned(spark, folder):
    assert "ReadSchema: struct<visit_id:bigint,page_url:string>" in get_physical_plan(
        derived_columns.visited_hosts(spark, folder)
    )
