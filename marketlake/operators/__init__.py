"""Reusable DataFrame operators with no market-specific logic."""

from marketlake.operators.aggregates import (
    get_column_values,
    group_by,
    group_total,
    histogram,
    join_group_total,
)
from marketlake.operators.changes import row_changes, table_changes
from marketlake.operators.columns import (
    filter_not_null,
    get_filtered_columns,
    nullcheck,
    nullcheck_table,
    star,
)
from marketlake.operators.incremental import incremental_filter, upsert
from marketlake.operators.neighbours import with_next, with_previous
from marketlake.operators.payloads import JsonField, flatten_payload, require_json_key
from marketlake.operators.ranking import (
    deduplicate,
    rank_both_ways,
    sort_report,
    top_k,
    top_k_per_group,
)
from marketlake.operators.reshape import pivot, pivot_discovered, unpivot
from marketlake.operators.series import date_spine, generate_series
from marketlake.operators.unions import (
    find_relations,
    union_by_pattern,
    union_by_prefix,
    union_relations,
)

__all__ = [
    "JsonField",
    "date_spine",
    "deduplicate",
    "filter_not_null",
    "find_relations",
    "flatten_payload",
    "generate_series",
    "get_column_values",
    "get_filtered_columns",
    "group_by",
    "group_total",
    "histogram",
    "incremental_filter",
    "join_group_total",
    "nullcheck",
    "nullcheck_table",
    "pivot",
    "pivot_discovered",
    "rank_both_ways",
    "require_json_key",
    "row_changes",
    "sort_report",
    "star",
    "table_changes",
    "top_k",
    "top_k_per_group",
    "union_by_pattern",
    "union_by_prefix",
    "union_relations",
    "unpivot",
    "upsert",
    "with_next",
    "with_previous",
]
