"""Column expressions built from native Spark functions, with no per-row Python calls."""

from marketlake.functions.arithmetic import (
    percent_of,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from marketlake.functions.geo import haversine_distance
from marketlake.functions.json_values import (
    array_elements,
    has_key,
    is_document,
    is_json_array,
    object_fields,
    parse_document,
)
from marketlake.functions.keys import generate_surrogate_key
from marketlake.functions.names import slug, slugify
from marketlake.functions.times import add_units, boundaries_between
from marketlake.functions.urls import get_url_host, get_url_parameter, get_url_path

__all__ = [
    "add_units",
    "array_elements",
    "boundaries_between",
    "generate_surrogate_key",
    "get_url_host",
    "get_url_parameter",
    "get_url_path",
    "has_key",
    "haversine_distance",
    "is_document",
    "is_json_array",
    "object_fields",
    "parse_document",
    "percent_of",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "slug",
    "slugify",
    "width_bucket",
]
