"""Functions for extracting URL components from web traffic logs.

These split strings without validating them. Unlike ``parse_url``, they don't require a scheme and
never fail. Case, ports, fragments and percent-encoding are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.arguments import ColumnLike, as_column

# Schemes to strip, in this order, wherever they occur in a URL.
HOST_SCHEMES = ("android-app://", "http://", "https://")
PATH_SCHEMES = ("http://", "https://")


def get_url_host(field: ColumnLike) -> Column:
    """Extract the host: the substring before the first ``/`` or ``?`` after stripping schemes."""
    return _substring_before(
        _substring_before(_strip_schemes(field, HOST_SCHEMES), "/"), "?"
    )


def get_url_path(field: ColumnLike) -> Column:
    """Extract the path: the substring between the first ``/`` and the next ``?`` after stripping schemes.

    If there is no ``/``, returns an empty string when the URL has a query string, and the host otherwise.
    """
    url = _strip_schemes(field, PATH_SCHEMES)
    slash_pos = F.instr(url, "/")
    return (
        F.when(slash_pos > 0, _substring_before(F.substr(url, slash_pos + 1), "?"))
        .when(url.contains("?"), "")
        .otherwise(url)
    )


def get_url_parameter(field: ColumnLike, url_parameter: str) -> Column:
    """Extract a query parameter's value, or null if it is missing or empty.

    The value starts after the first ``name=`` and ends at the next ``&`` or ``name=``.
    The name is matched as a substring, so ``id`` also matches ``uid=``.
    """
    after_name = F.split_part(as_column(field), F.lit(f"{url_parameter}="), F.lit(2))
    return F.nullif(_substring_before(after_name, "&"), F.lit(""))


def _strip_schemes(field: ColumnLike, schemes: tuple[str, ...]) -> Column:
    url = as_column(field)
    for scheme in schemes:
        url = F.replace(url, F.lit(scheme))
    return url


def _substring_before(text: Column, delimiter: str) -> Column:
    return F.substring_index(text, delimiter, 1)
