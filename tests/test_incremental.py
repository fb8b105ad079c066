from dataclasses import replace
from datetime import datetime
from itertools import count

import pytest
from pyspark.sql import functions as F

from marketlake.operators import incremental_filter, upsert
from tests.support import assert_rows

SCHEMA = "key string, version int, day string"
MERGE_KEY = ["key", "day"]
EXISTING_ROWS = [("a", 1, "mon"), ("b", 1, "mon"), (None, 1, "mon"), ("a", 1, "sun")]
UPDATE_ROWS = [("a", None, "mon"), (None, 2, "mon"), ("c", 2, "tue")]
MERGED_ROWS = [*UPDATE_ROWS, ("b", 1, "mon"), ("a", 1, "sun")]


@pytest.fixture
def table(warehouse):
    return replace(warehouse.table("staging", "things"), partition_by=("day",))


def rows_on_disk(table):
    """Count all rows in the table directory, including those from unpublished writes."""
    return table.spark.read.parquet(table.location).count()


def test_incremental_filter_keeps_only_rows_after_watermark(frame):
    source = frame(
        "at timestamp_ntz",
        *((datetime(2025, 1, 1, 6, 0, 0, micros),) for micros in (1, 2, 3)),
        (None,),
    )
    target = source.filter("at <= TIMESTAMP_NTZ '2025-01-01 06:00:00.000002'")
    assert_rows(
        incremental_filter(source, target, "at"), [(datetime(2025, 1, 1, 6, 0, 0, 3),)]
    )
    assert incremental_filter(source, target.limit(0), "at").count() == 4


def test_upsert_merges_rows_and_rewrites_only_affected_partitions(table, frame):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    original_fingerprint = table.fingerprints()[("sun",)]
    for _ in range(2):
        assert upsert(frame(SCHEMA, *UPDATE_ROWS), table, MERGE_KEY) == {
            ("mon",),
            ("tue",),
        }
        assert_rows(table.read(), MERGED_ROWS)
    assert table.fingerprints()[("sun",)] == original_fingerprint


def test_upsert_into_unpartitioned_table(warehouse, frame):
    table = warehouse.table("staging", "flat")
    for rows in (EXISTING_ROWS, UPDATE_ROWS, []):
        upsert(frame(SCHEMA, *rows), table, MERGE_KEY)
    assert_rows(table.read(), MERGED_ROWS)


def test_upsert_keeps_existing_row_when_preferred(table, frame):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    upsert(
        frame(SCHEMA, *UPDATE_ROWS, ("c", 3, "tue")),
        table,
        MERGE_KEY,
        prefer="version desc nulls last",
    )
    assert_rows(
        table.read(),
        [
            ("a", 1, "mon"),
            ("b", 1, "mon"),
            (None, 2, "mon"),
            ("a", 1, "sun"),
            ("c", 3, "tue"),
        ],
    )


@pytest.mark.parametrize("rows", [UPDATE_ROWS, []])
def test_full_refresh_discards_existing_rows(table, frame, rows):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    upsert(frame(SCHEMA, *rows), table, MERGE_KEY, full_refresh=True)
    assert_rows(table.read(), rows)


def test_schema_changes_only_on_full_refresh(table, frame):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    new_schema_df = frame(
        "day string, key string, version double, note string", ("sun", "a", 2.0, "new")
    )
    upsert(new_schema_df, table, MERGE_KEY)
    assert_rows(table.read({("sun",)}), [("a", 2, "sun")])
    upsert(new_schema_df, table, MERGE_KEY, full_refresh=True)
    assert_rows(table.read(), [("a", 2.0, "new", "sun")])


def test_upsert_preserves_rows_written_by_another_session(table, frame):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    table.read().collect()
    upsert(
        frame(SCHEMA, *UPDATE_ROWS),
        replace(table, database=f"{table.database}_other"),
        MERGE_KEY,
    )
    upsert(frame(SCHEMA, ("z", 1, "mon"), ("z", 1, "tue")), table, MERGE_KEY)
    assert_rows(table.read(), [*MERGED_ROWS, ("z", 1, "mon"), ("z", 1, "tue")])


@pytest.mark.parametrize("full_refresh", [False, True])
def test_failed_upsert_leaves_table_unchanged(table, frame, full_refresh):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    failing_df = frame(SCHEMA, *UPDATE_ROWS).withColumn(
        "version", F.raise_error("no good").cast("int")
    )
    with pytest.raises(Exception, match="no good"):
        upsert(failing_df, table, MERGE_KEY, full_refresh)
    assert_rows(table.read(), EXISTING_ROWS)
    assert rows_on_disk(table) == len(EXISTING_ROWS)


@pytest.mark.parametrize("prefer", [None, "version desc nulls first"])
def test_upsert_writes_each_affected_partition_once(table, frame, prefer):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    upsert(frame(SCHEMA, *UPDATE_ROWS), table, MERGE_KEY, prefer=prefer)
    assert_rows(table.read(), MERGED_ROWS)
    assert rows_on_disk(table) == len(EXISTING_ROWS) + sum(
        day != "sun" for _, _, day in MERGED_ROWS
    )


def test_upsert_rejects_rows_outside_specified_partitions(table, frame):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    with pytest.raises(ValueError, match="mon"):
        upsert(
            frame(SCHEMA, *UPDATE_ROWS),
            table,
            MERGE_KEY,
            prefer="version",
            within={("tue",)},
        )
    assert_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("full_refresh", [False, True])
def test_interrupted_upsert_commits_rows_and_notes_atomically(
    table, frame, killed_at, full_refresh
):
    def run_upsert():
        upsert(
            frame(SCHEMA, *UPDATE_ROWS),
            table,
            MERGE_KEY,
            full_refresh,
            notes={"merged": True},
        )

    expected = UPDATE_ROWS if full_refresh else MERGED_ROWS
    for step in count():
        table.replace(frame(SCHEMA, *EXISTING_ROWS))
        interrupted = killed_at(step, run_upsert)
        assert_rows(table.read(), expected if table.version().notes else EXISTING_ROWS)
        if not interrupted:
            break
        run_upsert()
        assert_rows(table.spark.table(table.identifier), expected)


def test_uncommitted_rows_stay_invisible_after_later_writes(table, frame, killed_at):
    upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY)
    assert killed_at(1, lambda: upsert(frame(SCHEMA, *UPDATE_ROWS), table, MERGE_KEY))
    upsert(frame(SCHEMA, ("c", 9, "tue")), table, MERGE_KEY)
    assert_rows(table.read(), [*EXISTING_ROWS, ("c", 9, "tue")])


def test_interrupted_initial_load_leaves_table_empty(table, frame, killed_at):
    table.create(SCHEMA)
    assert killed_at(1, lambda: upsert(frame(SCHEMA, *EXISTING_ROWS), table, MERGE_KEY))
    assert table.read().isEmpty()
