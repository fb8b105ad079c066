"""Data quality checks.

Each check returns its violations as a DataFrame, so an empty result means it passed. The two
row-count checks return every group instead. A comparison with null is not a violation, except in
``mutually_exclusive_ranges``. :mod:`marketlake.quality.suite` combines multiple checks into one report.
"""

from marketlake.quality.comparisons import (
    cardinality_equality,
    equal_rowcount,
    equality,
    fewer_rows_than,
    relationships_where,
)
from marketlake.quality.freshness import recency, source_freshness, verify_ingestion
from marketlake.quality.groups import (
    accepted_values,
    at_least_one,
    not_accepted_values,
    not_constant,
    not_null_proportion,
    unique,
    unique_combination_of_columns,
)
from marketlake.quality.rows import (
    accepted_range,
    expression_is_true,
    not_empty_string,
    not_null,
)
from marketlake.quality.sequences import mutually_exclusive_ranges, sequential_values
from marketlake.quality.suite import (
    Check,
    CheckFault,
    audit,
    check_report,
    checks_from_json,
    require_no_faults,
)

__all__ = [
    "Check",
    "CheckFault",
    "accepted_range",
    "accepted_values",
    "at_least_one",
    "audit",
    "cardinality_equality",
    "check_report",
    "checks_from_json",
    "equal_rowcount",
    "equality",
    "expression_is_true",
    "fewer_rows_than",
    "mutually_exclusive_ranges",
    "not_accepted_values",
    "not_constant",
    "not_empty_string",
    "not_null",
    "not_null_proportion",
    "recency",
    "relationships_where",
    "require_no_faults",
    "sequential_values",
    "source_freshness",
    "unique",
    "unique_combination_of_columns",
    "verify_ingestion",
]
