"""Hash-based surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.arguments import Columns, as_columns

# These define the hash input format. Changing either breaks compatibility with stored keys.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
FIELD_SEPARATOR = "-"


def generate_surrogate_key(field_list: Columns, nulls_as_empty: bool = False) -> Column:
    """Return the MD5 hex digest of the fields, cast to strings and concatenated. The result is never null.

    Nulls and empty strings produce different keys unless ``nulls_as_empty`` enables the legacy
    format. The separator is not escaped, so ``("a-b", "c")`` and ``("a", "b-c")`` collide.
    """
    fields = as_columns(field_list)
    if not fields:
        raise ValueError("a key needs at least one field")
    null_replacement = F.lit("" if nulls_as_empty else NULL_PLACEHOLDER)
    return F.md5(
        F.concat_ws(
            FIELD_SEPARATOR,
            *(F.coalesce(field.cast("string"), null_replacement) for field in fields),
        )
    )
