"""Helpers for SQL quoting and converting free text to column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.arguments import ColumnLike, as_column

# Applied in order to lowercased text: replace word separators, drop invalid characters, prefix a leading digit.
SLUG_RULES = (("[ -]+", "_"), ("[^a-z0-9_]+", ""), ("^(?=[0-9])", "_"))


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_name(name))


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names that are not in ``excluded`` (case-insensitive), preserving order."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def slugify(text: str) -> str:
    """Convert text to a column name that needs no quoting, e.g. ``"3rd Widget's"`` to ``_3rd_widgets``."""
    text = text.lower()
    for pattern, replacement in SLUG_RULES:
        text = re.sub(pattern, replacement, text)
    return text


def slug(text: ColumnLike) -> Column:
    """Apply the :func:`slugify` rules to a string column."""
    result = F.lower(as_column(text))
    for pattern, replacement in SLUG_RULES:
        result = F.regexp_replace(result, pattern, replacement)
    return result
