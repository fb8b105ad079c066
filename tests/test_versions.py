"""Tests for table version history, version diffs and rollback. All market quotes are synthetic."""

import math
import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlake.catalog import files
from marketlake.operators import row_changes, table_changes
from marketlake.plans import refresh
from marketlake.plans.staging import backfill_staging
from marketlake.sources.raw import append_raw
from tests.support import RAW_ROWS_SCHEMA, assert_rows, quote

SCHEMA = "id int, n int, part string"
FIRST_VERSION_ROWS = [(1, 10, "a"), (2, 20, "b"), (3, 30, "b"), (4, 40, None)]
SECOND_VERSION_ROWS = [(1, 10, "a"), (2, 21, "b"), (3, 30, "b"), (5, 50, "c")]
TABLE_STATES = st.dictionaries(
    st.none() | st.integers(0, 8), st.none() | st.integers(0, 1)
)


@pytest.fixture
def table(warehouse, frame):
    table = replace(warehouse.table("marts", "things"), partition_by=("part",))
    table.replace(frame(SCHEMA, *FIRST_VERSION_ROWS), {"input": 1})
    table.replace_partitions(
        frame(SCHEMA, *SECOND_VERSION_ROWS[1:]), {"input": 2}, dropped={(None,)}
    )
    return table


@given(TABLE_STATES, TABLE_STATES)
def test_row_changes_matches_dict_diff(frame, old, new):
    expected = [
        *((key, "removed", (old[key],), None) for key in old.keys() - new),
        *((key, "added", None, (new[key],)) for key in new.keys() - old),
        *(
            (key, "revised", (old[key],), (new[key],))
            for key in old.keys() & new
            if old[key] != new[key]
        ),
    ]
    actual = row_changes(
        *(frame("key int, old int", *state.items()) for state in (old, new)), "key"
    ).collect()
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_row_changes_handles_added_column_duplicate_keys_and_nan(frame):
    old_df = frame("id int, x double", (1, math.nan), (2, 1.0), (2, 1.0), (3, 1.0))
    new_df = frame(
        "id int, x double, `a.b` string",
        (1, math.nan, None),
        (2, 1.0, None),
        (3, 1.0, "more"),
        (4, 0.0, None),
    )
    assert row_changes(old_df, new_df, "id").sort("id").collect() == [
        (3, "revised", (1.0, None), (1.0, "more")),
        (4, "added", None, (0.0, None)),
    ]
    assert_rows(
        row_changes(old_df.select("id"), new_df.select("id"), "id").select(
            "id", "change"
        ),
        [(4, "added")],
    )


def test_table_changes_reads_only_changed_partitions(table):
    changes_df = table_changes(table, "id", since=1)
    expected = [
        (2, "revised", 20, 21),
        (4, "removed", 40, None),
        (5, "added", None, 50),
    ]
    assert_rows(changes_df.select("id", "change", "old.n", "new.n"), expected)
    assert not any("part=a" in path for path in changes_df.inputFiles())
    assert table_changes(table, "id", since=2).isEmpty()
    assert_rows(
        table_changes(table, "id", since=0, until=1).select("id", "new.*"),
        FIRST_VERSION_ROWS,
    )
    with pytest.raises(ValueError, match="no version 3"):
        table_changes(table, "id", since=3)


def test_rollback_restores_rows_schema_and_metadata_and_is_reversible(
    spark, table, frame
):
    table.replace(frame("other string, part string", ("x", "z")))
    for version, expected_rows in ((1, FIRST_VERSION_ROWS), (2, SECOND_VERSION_ROWS)):
        table.roll_back(version)
        assert_rows(spark.table(table.identifier), expected_rows)
        assert (
            table.version().notes == {"input": version}
            and table.fingerprints() == table.version(version).folders
        )
    expected_history = [
        (1, 3, 3, 0),
        (2, 3, 2, 1),
        (3, 1, 1, 3),
        (4, 3, 3, 1),
        (5, 3, 2, 1),
    ]
    assert_rows(table.history().drop("published_at"), expected_history)
    assert_rows(table.history(limit=2).drop("published_at"), expected_history[-2:])


def test_rollback_is_atomic_when_interrupted(spark, table, killed_at):
    for step in count():
        if not killed_at(step, lambda: table.roll_back(1)):
            break
        for df in (table.read(), spark.table(table.identifier)):
            assert sorted(map(tuple, df.collect())) in (
                FIRST_VERSION_ROWS,
                SECOND_VERSION_ROWS,
            )
    assert step > 1
    assert_rows(spark.table(table.identifier), FIRST_VERSION_ROWS)


def test_cleanup_respects_retention_and_rollback_rejects_unavailable_versions(table):
    assert table.unused_folders(keep_versions=2) == []
    unused_folder, _ = table.unused_folders()
    shutil.rmtree(files.strip_scheme_and_host(unused_folder))
    for version, expected_error in (
        (1, FileNotFoundError),
        (0, ValueError),
        (3, ValueError),
    ):
        with pytest.raises(expected_error):
            table.roll_back(version)
    assert table.version().number == 2


def test_backfill_rollback_preserves_earlier_backfills_and_later_loads(
    warehouse, frame
):
    def make_raw_df(*quotes):
        start = datetime(2025, 3, 10, 6)
        return frame(
            RAW_ROWS_SCHEMA,
            *(
                (start + timedelta(days=day), quote("a", market_cap=cap))
                for day, cap in quotes
            )
        )

    def load_and_refresh(*quotes):
        append_raw(make_raw_df(*quotes), warehouse.raw)
        return refresh.transform_and_test(warehouse, now=refresh.newest_load)

    def count_negative_market_caps(report):
        return report.filter("column_name = 'market_cap_usd'").first().failures

    quarantine = warehouse.table("audit", "backfill_quarantine")
    backfill_staging(make_raw_df((-5, 5)), warehouse.staging, quarantine)
    load_and_refresh((0, 10))
    last_good_version = warehouse.staging.version().number
    backfill_staging(make_raw_df((-1, -1), (0, -1)), warehouse.staging, quarantine)
    assert count_negative_market_caps(load_and_refresh((1, 11))) == 2

    assert (
        count_negative_market_caps(
            refresh.roll_back_staging(warehouse, last_good_version)
        )
        == 0
    )
    for mart in ("daily_market_summary", "market_dominance"):
        market_caps_df = warehouse.scan_layer("marts", mart).selectExpr(
            "day(report_date)", "market_cap_usd"
        )
        assert_rows(market_caps_df, [(5, 5.0), (10, 10.0), (11, 11.0)])
