import json
from datetime import datetime

import pytest

from marketlake.quality import (
    Check,
    CheckFault,
    audit,
    check_report,
    checks_from_json,
    require_no_faults,
)
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def tables(frame):
    return {
        "orders": frame(
            "id int, amount int, note string",
            (1, 5, "a"),
            (1, -1, ""),
            (2, None, "b"),
            (9, -7, None),
        ),
        "known": frame("id int", (1,), (2,)),
    }


def get_check_results(report):
    return {row.check_name: (row.failures, row.status) for row in report.collect()}


def negative(check_name, **options):
    return Check(
        "orders",
        "accepted_range",
        {"column": "amount", "min_value": 0},
        name=check_name,
        **options,
    )


def test_thresholds_and_severity(tables):
    checks = [
        negative("default"),
        negative("only_warns", severity="warn"),
        negative("tolerated", warn_if="> 1", error_if="> 2"),
        negative("accepted", warn_if="> 2", error_if="> 2"),
        negative("narrowed", where="id = 2"),
        negative("must_fail", error_if="< 1", warn_if="< 0"),
        negative("weighed", failure_count="-sum(amount)"),
    ]
    assert get_check_results(check_report(tables, checks)) == {
        "default": (2, "error"),
        "only_warns": (2, "warn"),
        "tolerated": (2, "warn"),
        "accepted": (2, "pass"),
        "narrowed": (0, "pass"),
        "must_fail": (2, "pass"),
        "weighed": (8, "error"),
    }


def test_failure_counts_by_check_type(tables):
    def odd_ids(orders, modulus):
        return orders.filter(f"id % {modulus} = 1")

    checks = [
        Check("orders", "unique", {"column": "id"}),
        Check("orders", "not_empty_string", {"column": "note"}),
        Check(
            "orders",
            "relationships_where",
            {"column": "id", "to": "known", "field": "id"},
        ),
        Check("orders", "equal_rowcount", {"other": "known"}),
        Check("orders", "fewer_rows_than", {"other": "known", "by": "id"}),
        Check("orders", "equality", {"other": "known", "compare_columns": ["id"]}),
        Check("orders", odd_ids, {"modulus": 2}, where="amount < 0"),
    ]
    assert {
        name: failures
        for name, (failures, _) in get_check_results(
            check_report(tables, checks)
        ).items()
    } == {
        "unique_orders_id": 1,
        "not_empty_string_orders_note": 1,
        "relationships_where_orders_id": 1,
        "equal_rowcount_orders": 2,
        "fewer_rows_than_orders": 2,
        "equality_orders": 2,
        "odd_ids_orders": 2,
    }


def test_row_checks_on_same_table_use_single_scan(spark):
    checks = [
        Check(
            "numbers",
            "expression_is_true",
            {"expression": f"id < {limit}"},
            name=f"c{limit}",
        )
        for limit in range(5)
    ]
    assert (
        get_physical_plan(check_report({"numbers": spark.range(9)}, checks)).count(
            "Range ("
        )
        == 1
    )


@pytest.mark.parametrize("store", [False, True])
def test_check_execution_error_does_not_block_other_checks(tables, warehouse, store):
    results_table = warehouse.table("audit", "results")
    checks = [
        Check("orders", "not_null", {"column": "no_such_column"}, name="misspelt"),
        Check(
            "orders",
            "expression_is_true",
            {"expression": "CAST(note AS int) > 0"},
            name="crashes",
        ),
        Check("missing", "unique", {"column": "id"}, name="no_table"),
        negative("negative"),
    ]
    report = audit(tables, checks, results_table, warehouse.failures if store else None)
    expected_faults = dict.fromkeys(
        ["misspelt", "crashes", "no_table"], (None, "fault")
    )
    assert (
        get_check_results(report)
        == get_check_results(results_table.read())
        == {**expected_faults, "negative": (2, "error")}
    )
    with pytest.raises(CheckFault, match="misspelt could not run: .*no_such_column"):
        require_no_faults(report)
    if store:
        assert_rows(warehouse.failures("negative").read(), [(1, -1, ""), (9, -7, None)])


def test_stores_full_row_for_each_failed_check(tables, warehouse):
    not_null_check = Check("orders", "not_null", {"column": "note"}, name="unnamed")
    checks = [negative("negative"), not_null_check, negative("passes", where="id = 2")]
    report = audit(
        tables, checks, warehouse.table("audit", "results"), warehouse.failures
    )
    assert get_check_results(report) == {
        "negative": (2, "error"),
        "unnamed": (1, "error"),
        "passes": (0, "pass"),
    }
    for check in checks:
        failures_df = warehouse.spark.table(warehouse.failures(check.name).identifier)
        assert failures_df.dtypes == tables["orders"].dtypes
        assert_rows(failures_df, check.violations(tables).collect())


def test_arbitrary_check_names_map_to_unique_failure_tables(tables, warehouse):
    names = ["price-present", "price present", "marts_built_from", "3 × größer?"]
    report = audit(
        tables,
        [*map(negative, names)],
        warehouse.table("audit", "results"),
        warehouse.failures,
    )
    assert get_check_results(report) == dict.fromkeys(names, (2, "error"))
    assert (
        len({warehouse.failures(name).name for name in names} - {"marts_built_from"})
        == 4
    )


def test_freshness_thresholds_are_read_from_config(frame):
    def make_check_config(name, warn_days, error_days, **fields):
        thresholds = {
            "warn_after": {"days": warn_days},
            "error_after": {"days": error_days},
        }
        arguments = {
            "loaded_at_field": "at",
            "now": "2025-03-04T01:00:00+01:00",
            **thresholds,
        }
        return {
            "name": name,
            "table": "loads",
            "test": "source_freshness",
            "arguments": arguments,
            **fields,
        }

    config = [
        make_check_config("fresh", 3, 4),
        make_check_config("late", 2, 3),
        make_check_config("stale", 1, 2),
        make_check_config("mild", 1, 2, severity="warn"),
    ]
    loads_df = frame("at timestamp_ntz", (datetime(2025, 3, 1),))
    report = check_report({"loads": loads_df}, checks_from_json(json.dumps(config)))
    assert get_check_results(report) == {
        "fresh": (0, "pass"),
        "late": (1, "warn"),
        "stale": (1, "error"),
        "mild": (1, "warn"),
    }


def test_rejects_invalid_config(tables):
    with pytest.raises(ValueError, match="unknown test"):
        Check("orders", "not_nul")
    with pytest.raises(ValueError, match="severity"):
        Check("orders", "not_null", severity="fatal")
    with pytest.raises(ValueError, match="names of their own"):
        check_report(tables, [negative("twice"), negative("twice")])
