"""Run a suite of data quality checks and combine the results into one report."""

from __future__ import annotations

import json
import logging
import operator
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.catalog.files import TempDirectory, escape_glob
from marketlake.catalog.tables import TableTransaction, Table, materialize_table
from marketlake.functions.arguments import Columns, as_columns
from marketlake.functions.names import named, quote_sql_string, slugify
from marketlake.functions.times import as_datetime
from marketlake.operators.unions import union_all
from marketlake.quality import comparisons, freshness, groups, rows, sequences
from marketlake.session import run_concurrently, create_small_df, unique_name

log = logging.getLogger(__name__)

ROW_TESTS: dict[str, Callable[..., Column]] = {
    "not_null": rows.is_missing,
    "accepted_range": rows.is_out_of_range,
    "expression_is_true": rows.is_false,
    "not_empty_string": rows.is_empty_string,
}
TABLE_TESTS: dict[str, Callable[..., DataFrame]] = {
    "unique": groups.unique,
    "unique_combination_of_columns": groups.unique_combination_of_columns,
    "accepted_values": groups.accepted_values,
    "not_accepted_values": groups.not_accepted_values,
    "at_least_one": groups.at_least_one,
    "not_constant": groups.not_constant,
    "not_null_proportion": groups.not_null_proportion,
    "recency": freshness.recency,
    "source_freshness": freshness.stale_source,
    "sequential_values": sequences.sequential_values,
    "mutually_exclusive_ranges": sequences.mutually_exclusive_ranges,
    "relationships_where": comparisons.relationships_where,
    "equal_rowcount": comparisons.equal_rowcount,
    "fewer_rows_than": comparisons.fewer_rows_than,
    "equality": comparisons.equality,
    "cardinality_equality": comparisons.cardinality_equality,
}
FAILURE_COUNTS = {
    "equal_rowcount": comparisons.ROWCOUNT_FAILURES,
    "fewer_rows_than": comparisons.FEWER_ROWS_FAILURES,
    "equality": comparisons.EQUALITY_FAILURES,
}
# Arguments that reference a second table by name.
TABLE_ARGUMENTS = ("to", "other")
# Parsers for types JSON lacks: timestamps are ISO strings, and durations are objects such as {"hours": 24}.
JSON_ARGUMENT_PARSERS: dict[str, Callable[[Any], Any]] = {
    "now": lambda text: as_datetime(datetime.fromisoformat(text)),
    "warn_after": lambda duration: timedelta(**duration),
    "error_after": lambda duration: timedelta(**duration),
}

FAULT = "fault"
REPORT_SCHEMA = (
    "check_name string, table_name string, column_name string, test string, "
    "failures bigint, status string, cause string"
)


class CheckFault(RuntimeError):
    """Raised when one or more checks could not be evaluated, leaving their results unknown."""


@dataclass(frozen=True)
class Check:
    """A data quality test on a table, with thresholds that map its failure count to a status.

    ``test`` is the name of a built-in check, or a function that takes the table and returns its
    violations; either is called with ``arguments``. ``where`` filters the table first. ``failure_count``
    is a SQL aggregate over the violations, defaulting to the test's own aggregate or ``count(*)``.
    ``error_if`` and ``warn_if`` are SQL comparisons applied to that count. A check with severity ``warn``
    never reports an error. ``source_freshness`` derives its status from its own thresholds instead.
    """

    table: str
    test: str | Callable[..., DataFrame]
    arguments: Mapping[str, Any] = field(default_factory=dict)
    name: str = ""
    where: str | None = None
    severity: str = "error"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    failure_count: str | None = None

    def __post_init__(self) -> None:
        if (
            isinstance(self.test, str)
            and self.test not in ROW_TESTS
            and self.test not in TABLE_TESTS
        ):
            raise ValueError(
                f"unknown test {self.test!r}; choose from {[*ROW_TESTS, *TABLE_TESTS]}"
            )
        if self.severity not in ("warn", "error"):
            raise ValueError(
                f"severity must be 'warn' or 'error', got {self.severity!r}"
            )
        if not self.name:
            name_parts = (self.test_name, self.table.replace(".", " "), self.column)
            object.__setattr__(
                self, "name", slugify(" ".join(filter(None, name_parts)))
            )

    @property
    def test_name(self) -> str:
        """The name of the built-in test or custom function."""
        return (
            self.test
            if isinstance(self.test, str)
            else getattr(self.test, "__name__", "custom")
        )

    @property
    def column(self) -> str | None:
        """The name of the column under test, or None if the check doesn't name a single column."""
        column = self.arguments.get("column")
        return column if isinstance(column, str) else None

    @property
    def tables(self) -> list[str]:
        """The names of all tables that the check reads."""
        other_tables = (self.arguments.get(argument) for argument in TABLE_ARGUMENTS)
        return [self.table, *(name for name in other_tables if isinstance(name, str))]

    @property
    def counts_rows(self) -> bool:
        """Whether the failure count is the number of rows matching a row-level predicate."""
        return self.test in ROW_TESTS and self.failure_count is None

    def condition(self) -> Column:
        """Return the predicate that matches failing rows. Only valid for row-level tests."""
        is_violation = ROW_TESTS[self.test](**self.arguments)
        return F.expr(self.where) & is_violation if self.where else is_violation

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Apply the test to its table and return the resulting rows."""
        df = tables[self.table]
        if self.test in ROW_TESTS:
            return df.filter(self.condition())
        arguments = {
            name: (
                tables[value]
                if name in TABLE_ARGUMENTS and isinstance(value, str)
                else value
            )
            for name, value in self.arguments.items()
        }
        test_fn = TABLE_TESTS.get(self.test, self.test)
        return test_fn(df.filter(self.where) if self.where else df, **arguments)


def checks_from_json(text: str) -> list[Check]:
    """Parse a JSON array of objects into :class:`Check` instances."""

    def parse_arguments(arguments: Mapping[str, Any]) -> dict[str, Any]:
        return {
            name: (
                JSON_ARGUMENT_PARSERS[name](value)
                if name in JSON_ARGUMENT_PARSERS
                else value
            )
            for name, value in arguments.items()
        }

    return [
        Check(**{**entry, "arguments": parse_arguments(entry.get("arguments", {}))})
        for entry in json.loads(text)
    ]


def check_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its metadata, ``failures`` and ``status`` (pass, warn or error).

    The query is lazy and writes nothing. All row-level checks on a table share one scan.
    """
    return union_all(
        [_run_check_batch(tables, batch) for batch in _batch_checks(checks)]
    )


def row_check_counts(
    df: DataFrame, checks: Sequence[Check], by: Columns = ()
) -> DataFrame:
    """Report row-level checks per group, with ``rows_checked``. Uses one aggregation, so ``df`` may be streaming."""
    counts = [
        F.count_if(check.condition()).alias(f"_failures_{index}")
        for index, check in enumerate(checks)
    ]
    totals = df.groupBy(*as_columns(by)).agg(
        F.count("*").alias("rows_checked"), *counts
    )
    return _report_from_totals(totals, checks)


def report_of_counts(
    results: Table, checks: Sequence[Check], failures: Mapping[str, int]
) -> DataFrame:
    """Write and return a report for row-level checks from precomputed ``failures``, keyed by check name."""
    report = _report_from_counts(
        results.spark, checks, [failures.get(check.name, 0) for check in checks]
    )
    return materialize_table(
        report.withColumn("cause", F.lit(None).cast("string")), results
    )


def audit(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    results: Table,
    get_failure_table: Callable[[str], Table] | None = None,
) -> DataFrame:
    """Run the checks eagerly, write the report to ``results`` and return it.

    ``get_failure_table`` maps a check name to the table that is overwritten with its violations.
    All row-level checks on a table share one scan, whether or not violations are stored.

    A check that can't be evaluated doesn't block the others and isn't a data quality failure. It gets
    the status ``fault``, null failures and a ``cause``, and :func:`require_no_faults` raises on it.
    """

    def evaluate_batch(batch: Sequence[Check]) -> list[tuple]:
        try:
            if get_failure_table is None:
                report = _run_check_batch(tables, batch)
            elif batch[0].counts_rows:
                report = _store_row_failures(
                    tables[batch[0].table], batch, get_failure_table
                )
            else:
                (check,) = batch
                report = _count(
                    materialize_table(
                        check.violations(tables), get_failure_table(check.name)
                    ),
                    check,
                )
            return [(*row, None) for row in report.collect()]
        except Exception as exc:
            if len(batch) > 1:
                return [row for check in batch for row in evaluate_batch([check])]
            (check,) = batch
            log.exception("check %s could not be evaluated", check.name)
            error_message = f"{type(exc).__name__}: {exc}".splitlines()[0]
            return [
                (
                    check.name,
                    check.table,
                    check.column,
                    check.test_name,
                    None,
                    FAULT,
                    error_message,
                )
            ]

    batch_results = run_concurrently(
        results.spark,
        [partial(evaluate_batch, batch) for batch in _batch_checks(checks)],
    )
    report = create_small_df(
        results.spark, [row for batch in batch_results for row in batch], REPORT_SCHEMA
    )
    return materialize_table(report, results)


def require_no_faults(report: DataFrame) -> DataFrame:
    """Return an :func:`audit` report unchanged, or raise :class:`CheckFault` if any check could not run."""
    faults = (
        report.filter(F.col("status") == FAULT).select("check_name", "cause").collect()
    )
    if faults:
        raise CheckFault(
            "; ".join(f"check {name} could not run: {cause}" for name, cause in faults)
        )
    return report


def _batch_checks(checks: Sequence[Check]) -> list[list[Check]]:
    """Group the checks into batches that can each run as a single query."""
    if not checks:
        raise ValueError("expected at least one check")
    duplicate_names = [
        name
        for name, count in Counter(check.name.lower() for check in checks).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(f"give these checks names of their own: {duplicate_names}")
    batches: dict[tuple[str, str], list[Check]] = {}
    for check in checks:
        batches.setdefault(
            (check.table, "" if check.counts_rows else check.name), []
        ).append(check)
    return list(batches.values())


def _run_check_batch(
    tables: Mapping[str, DataFrame], batch: Sequence[Check]
) -> DataFrame:
    first_check = batch[0]
    if first_check.counts_rows:
        return row_check_counts(tables[first_check.table], batch).drop("rows_checked")
    return _count(first_check.violations(tables), first_check)


def _store_row_failures(
    df: DataFrame, checks: Sequence[Check], get_failure_table: Callable[[str], Table]
) -> DataFrame:
    """Write failing rows in one scan, partitioned by check, and publish each partition as that check's table.

    Failure counts are computed from the written rows, so the report always matches the stored data.
    """
    spark = df.sparkSession
    check_col = unique_name("check")
    targets = [get_failure_table(check.name) for check in checks]
    conditions = [check.condition() for check in checks]
    failed_checks = F.array_compact(
        F.array(
            *(F.when(condition, index) for index, condition in enumerate(conditions))
        )
    )
    # The filter doesn't change the result, but it allows predicate pushdown.
    violations = df.filter(reduce(operator.or_, conditions)).withColumn(
        check_col, F.explode(failed_checks)
    )
    with TempDirectory(
        spark, targets[0].location.rpartition("/")[0], "failures.work"
    ) as staging_dir:
        violations.write.parquet(staging_dir.path, mode="append", partitionBy=check_col)
        staged_violations = spark.read.schema(violations.schema).parquet(
            escape_glob(staging_dir.path)
        )
        counts = dict(staged_violations.groupBy(check_col).count().collect())

        def publish_partition(index: int) -> None:
            transaction = TableTransaction(targets[index], df.schema)
            (
                transaction.take(f"{staging_dir.path}/{check_col}={index}")
                if index in counts
                else transaction
            ).publish()

        run_concurrently(
            spark, [partial(publish_partition, index) for index in range(len(checks))]
        )
    return _report_from_counts(
        spark, checks, [counts.get(index, 0) for index in range(len(checks))]
    )


def _count(violations: DataFrame, check: Check) -> DataFrame:
    aggregate = check.failure_count or FAILURE_COUNTS.get(check.test, "count(*)")
    status_exprs = ["min(status) AS _grade"] if check.test == "source_freshness" else []
    totals = violations.selectExpr(
        *status_exprs, f"CAST(coalesce({aggregate}, 0) AS bigint) AS _failures_0"
    )
    return _report_from_totals(totals, [check]).drop("_grade")


def _report_from_counts(
    spark: SparkSession, checks: Sequence[Check], counts: Sequence[int]
) -> DataFrame:
    count_exprs = [
        f"{count}L AS _failures_{index}" for index, count in enumerate(counts)
    ]
    return _report_from_totals(
        spark.range(1, numPartitions=1).selectExpr(*count_exprs), checks
    )


def _report_from_totals(totals: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Unpivot the trailing ``_failures_<index>`` columns of ``totals`` into one report row per check."""
    structs_sql = ", ".join(
        _report_row_sql(check, f"_failures_{index}")
        for index, check in enumerate(checks)
    )
    return totals.select(
        *map(named, totals.columns[: -len(checks)]),
        F.expr(f"inline(array({structs_sql}))"),
    )


def _report_row_sql(check: Check, failures: str) -> str:
    """Build the SQL struct for a check's report row. ``failures`` names its failure count column."""
    column_sql = (
        quote_sql_string(check.column) if check.column else "CAST(NULL AS string)"
    )
    error_condition = (
        "_grade = 'error'"
        if check.test == "source_freshness"
        else f"{failures} {check.error_if}"
    )
    error_clause = (
        f"WHEN {error_condition} THEN 'error'" if check.severity == "error" else ""
    )
    return f"""struct(
        {quote_sql_string(check.name)} AS check_name, {quote_sql_string(check.table)} AS table_name, {column_sql} AS column_name,
        {quote_sql_string(check.test_name)} AS test, {failures} AS failures,
        CASE {error_clause} WHEN {failures} {check.warn_if} THEN 'warn' ELSE 'pass' END AS status)"""
