import shutil
from dataclasses import replace
from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from marketlake.catalog import files
from marketlake.catalog.ledger import ConcurrentWriteError, CommitLog
from marketlake.catalog.tables import (
    TableTransaction,
    materialize_table,
    materialize_view,
)
from marketlake.catalog.warehouse import Warehouse, register_external_table
from marketlake.session import unique_name
from tests.support import assert_rows

SCHEMA = "n int, part string"


@pytest.fixture
def table(warehouse):
    return replace(warehouse.table("marts", "things"), partition_by=("part",))


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(
    table, frame, setting, session_mode
):
    setting("spark.sql.sources.partitionOverwriteMode", session_mode)
    table.replace(frame(SCHEMA, (1, "a"), (2, "it's {b}/c:d"), (3, None)))
    assert table.partitions() == {("a",), ("it's {b}/c:d",), (None,)}
    assert_rows(table.read({(None,), ("it's {b}/c:d",)}).select("n"), [(2,), (3,)])

    table.replace_partitions(frame(SCHEMA, (4, "a")))
    for df in (table.read(), table.spark.table(table.identifier)):
        assert_rows(df, [(2, "it's {b}/c:d"), (3, None), (4, "a")])

    assert_rows(
        materialize_table(frame(SCHEMA, (5, "a"), (6, "e")), table),
        [(5, "a"), (6, "e")],
    )
    assert table.partitions() == {("a",), ("e",)}

    table.replace(frame(SCHEMA))
    assert (
        table.read().isEmpty()
        and not table.partitions()
        and table.spark.table(table.identifier).isEmpty()
    )


def test_failed_query_leaves_partitioned_table_unchanged(table, frame):
    table.replace(frame(SCHEMA, (1, "a"), (2, "b")))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            frame(SCHEMA, (0, "a")).withColumn("n", (1 / F.col("n")).cast("int"))
        )
    assert_rows(table.read(), [(1, "a"), (2, "b")])


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_replace_is_atomic_when_interrupted_at_any_step(
    spark, table, frame, killed_at, partition_by
):
    table, observed_states = replace(table, partition_by=partition_by), set()
    old_rows = [(1, "a"), (2, "b")]
    new_rows = [("x", 3.5, "b"), ("y", 4.5, "c")]
    for step in count():
        table.replace(frame(SCHEMA, *old_rows))
        killed = killed_at(
            step,
            lambda: table.replace(
                frame("note string, n double, part string", *new_rows)
            ),
        )
        snapshots = [
            sorted(df.collect()) for df in (table.read(), spark.table(table.identifier))
        ]
        assert all(snapshot in (old_rows, new_rows) for snapshot in snapshots)
        observed_states.add(tuple(snapshot == new_rows for snapshot in snapshots))
        table.attach()
        assert_rows(spark.table(table.identifier), snapshots[0])
        if not killed:
            break
    assert observed_states == {(False, False), (True, False), (True, True)}


def test_self_overwrite_preserves_snapshot_isolation(table, frame):
    original_df = materialize_table(frame(SCHEMA, (1, "007")), table)
    assert_rows(
        materialize_table(original_df.withColumn("n", F.col("n") + 1), table),
        [(2, "007")],
    )
    assert_rows(original_df, [(1, "007")])


def test_concurrent_write_rejects_later_commit(table, frame):
    table.replace(frame(SCHEMA, (1, "a")))
    pending_txn = TableTransaction(table).write(frame(SCHEMA, (2, "b")))
    table.replace_partitions(frame(SCHEMA, (3, "c")))
    with pytest.raises(ConcurrentWriteError):
        pending_txn.publish()
    assert_rows(table.read(), [(1, "a"), (3, "c")])


def test_deleting_unused_folders_preserves_table_and_pending_write(
    warehouse, table, frame
):
    table.replace(frame(SCHEMA, (0, "a")))
    table.replace(frame(SCHEMA, (1, "a"), (2, "b")))
    table.replace_partitions(frame(SCHEMA, (3, "a")))
    pending_txn = TableTransaction(table).write(frame(SCHEMA, (4, "c")))
    unused_folders = warehouse.unused_folders()
    assert len(unused_folders) == 2
    for folder in unused_folders:
        shutil.rmtree(files.strip_scheme_and_host(folder))
    pending_txn.publish()
    assert_rows(table.read(), [(3, "a"), (2, "b"), (4, "c")])
    assert warehouse.unused_folders() == []


def test_unversioned_files_are_not_treated_as_empty_table(table, frame):
    frame(SCHEMA, (1, "a")).write.parquet(table.location, partitionBy="part")
    with pytest.raises(ValueError, match="without a version"):
        table.replace_partitions(frame(SCHEMA, (2, "b")))


def test_commit_log_finds_latest_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 19):
        assert commit_log.last_number() == version - 1
        commit_log.add(version, {"text": f"é{version}"})
    assert commit_log.entry(17) == {"text": "é17"}


def test_replace_allows_schema_changes(warehouse, frame):
    table = warehouse.table("marts", "wide")
    table.replace(frame("a int", (1,)))
    stored_df = materialize_table(
        frame("b string, c struct<`x y`: int>", ("x", {"x y": 1})), table
    )
    assert stored_df.columns == ["b", "c"] and stored_df.first().c["x y"] == 1


def test_fingerprints_change_only_for_rewritten_partitions(table, frame):
    table.replace(frame(SCHEMA, (1, "a"), (2, "b")))
    before = table.fingerprints()
    table.replace_partitions(frame(SCHEMA, (2, "b")))
    after = table.fingerprints()
    assert after[("a",)] == before[("a",)] and after[("b",)] != before[("b",)]


def test_view_reflects_source_table_updates(warehouse, table, frame):
    table.replace(frame(SCHEMA, (1, "a")))
    materialize_view(
        f"SELECT sum(n) AS total FROM {table.identifier}",
        warehouse.table("marts", "total"),
    )
    table.replace_partitions(frame(SCHEMA, (2, "b")))
    assert_rows(warehouse.scan_layer("marts", "total"), [(3,)])


def test_attach_registers_existing_tables_in_new_catalog(spark, warehouse, frame):
    warehouse.staging.replace(
        frame("n int, ingestion_date date", (1, date(2025, 1, 1)))
    )
    reopened = Warehouse(spark, warehouse.root, unique_name("again"))
    reopened.attach()
    assert_rows(
        spark.sql(f"SELECT * FROM {reopened.name}_staging.stg_crypto_market"),
        [(1, date(2025, 1, 1))],
    )


def test_two_warehouses_cannot_share_a_name(spark, frame, tmp_path):
    first = Warehouse(spark, str(tmp_path / "first 100%"), unique_name("shared"))
    first.table("marts", "x").replace(frame("n int", (1,)))
    assert Warehouse(spark, f"{tmp_path}/first 100%/", first.name) == first
    with pytest.raises(ValueError, match="another name"):
        Warehouse(spark, str(tmp_path / "second"), first.name)


def test_external_table_is_read_only(warehouse, frame, tmp_path):
    frame("n int", (1,)).write.parquet(str(tmp_path / "elsewhere"))
    table = warehouse.table("raw", "linked")
    register_external_table(table, str(tmp_path / "elsewhere"))
    with pytest.raises(Exception, match="view"):
        table.replace(frame("n int", (2,)))
    assert_rows(table.read(), [(1,)])


@pytest.mark.parametrize("layer, name", [("gold", "x"), ("raw", "../x"), ("raw", "")])
def test_rejects_invalid_layer_or_table_name(warehouse, layer, name):
    with pytest.raises(ValueError):
        warehouse.table(layer, name)


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        files.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"
