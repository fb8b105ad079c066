"""DuckDB SQL implementations of the models, used to build the ``*_SQL`` constants."""

from __future__ import annotations

from marketlake.functions.keys import NULL_PLACEHOLDER

# Payload key, column name and type of each field, defined independently of the code that this SQL validates.
FIELDS = [line.split() for line in """
        id coin_id VARCHAR
        symbol symbol VARCHAR
        name coin_name VARCHAR
        current_price current_price_usd DOUBLE
        high_24h high_24h_usd DOUBLE
        low_24h low_24h_usd DOUBLE
        price_change_24h price_change_24h_usd DOUBLE
        price_change_percentage_24h price_change_pct_24h DOUBLE
        market_cap market_cap_usd DOUBLE
        market_cap_rank market_cap_rank BIGINT
        total_volume total_volume_usd DOUBLE
        circulating_supply circulating_supply DOUBLE
        total_supply total_supply DOUBLE
        max_supply max_supply DOUBLE
        ath ath_usd DOUBLE
        ath_change_percentage ath_change_pct DOUBLE
        ath_date ath_date TIMESTAMP
        atl atl_usd DOUBLE
        atl_change_percentage atl_change_pct DOUBLE
        atl_date atl_date TIMESTAMP
        last_updated coin_last_updated_at TIMESTAMP
    """.strip().splitlines()]
TYPED_COLUMNS = [column for _, column, _ in FIELDS]
QUOTE_COLUMNS_SQL = ", ".join([*TYPED_COLUMNS, "ingestion_timestamp", "ingestion_date"])
KEY_SQL = f"md5(coalesce(coin_id, '{NULL_PLACEHOLDER}') || '-' || strftime(ingestion_date, '%Y-%m-%d'))"
# The nine staging checks, as (column, check type, violation predicate).
STAGING_VIOLATIONS = [
    *(
        (column, "not_null", f"{column} IS NULL")
        for column in (
            "coin_id",
            "symbol",
            "coin_name",
            "current_price_usd",
            "market_cap_rank",
            "ingestion_date",
        )
    ),
    ("current_price_usd", "accepted_range", "current_price_usd < 0"),
    ("market_cap_usd", "accepted_range", "market_cap_usd < 0"),
    ("market_cap_rank", "accepted_range", "market_cap_rank NOT BETWEEN 1 AND 100"),
]


def extract_json_text(payload: str, key: str) -> str:
    """Build an expression that extracts a JSON field as a string, or null for a missing key or invalid JSON."""
    return f"CASE WHEN json_valid({payload}) THEN json_extract_string({payload}, '$.{key}') END"


def has_id(payload: str) -> str:
    """Build a predicate that checks whether ``payload`` is a JSON object with an ``id`` key."""
    return f"CASE WHEN json_valid({payload}) THEN json_exists({payload}, '$.id') ELSE false END"


def is_array(body: str) -> str:
    """Build a predicate that checks whether ``body`` is a single valid JSON array."""
    return (
        f"CASE WHEN json_valid({body}) THEN json_type({body}) = 'ARRAY' ELSE false END"
    )


def rounded(expr: str, *scales: int) -> str:
    """Build an expression that rounds a double's shortest decimal form to each scale in turn, half away from zero."""
    decimal_expr = f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18))"
    for scale in scales:
        decimal_expr = f"round({decimal_expr}, {scale})"
    return f"coalesce(CAST(CAST({decimal_expr} AS VARCHAR) AS DOUBLE), {expr})"


def _cast_field(key: str, data_type: str) -> str:
    text_expr = extract_json_text("raw_payload", key)
    if data_type == "TIMESTAMP":
        return rf"TRY_CAST(regexp_replace({text_expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    return f"TRY_CAST({text_expr} AS {data_type})"


def typed(raw_table: str) -> str:
    """Build a subquery of raw rows with an ``id`` key, adding the typed fields, ``ingestion_date`` and ``bad_keys``."""
    columns = ", ".join(
        f"{_cast_field(key, data_type)} AS {column}"
        for key, column, data_type in FIELDS
    )
    cast_failures = ", ".join(
        f"CASE WHEN {extract_json_text('raw_payload', key)} IS NOT NULL AND {column} IS NULL THEN '{key}' END"
        for key, column, _ in sorted(FIELDS)
    )
    return f"""(
        SELECT *, concat_ws(',', {cast_failures}) AS bad_keys
        FROM (SELECT *, {columns}, CAST(ingestion_timestamp AS DATE) AS ingestion_date
              FROM {raw_table} WHERE {has_id("raw_payload")}))"""


def deduplicate_quotes(quotes: str) -> str:
    """Build a subquery of the latest quote per asset and load date, with the ``market_snapshots`` schema."""
    order_by = ["ingestion_timestamp", "coin_last_updated_at", *TYPED_COLUMNS]
    return f"""(
        SELECT {QUOTE_COLUMNS_SQL} FROM {quotes}
        QUALIFY row_number() OVER (
            PARTITION BY coin_id, ingestion_date
            ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in order_by)}) = 1)"""


def loaded_after_snapshots(raw_table: str) -> str:
    """Build a subquery of raw rows loaded after the high watermark of ``market_snapshots``."""
    watermark = (
        "coalesce((SELECT max(ingestion_timestamp) FROM market_snapshots), '-infinity')"
    )
    return f"(SELECT * FROM {raw_table} WHERE ingestion_timestamp > {watermark})"


def upsert_snapshots(updates: str, target: str = "market_snapshots") -> str:
    """Build a subquery that returns the result of upserting ``updates`` into the ``target`` snapshots."""
    return f"""(
        SELECT {QUOTE_COLUMNS_SQL}
        FROM (SELECT *, 1 AS priority FROM {updates} UNION ALL BY NAME SELECT *, 2 AS priority FROM {target})
        QUALIFY row_number() OVER (PARTITION BY coin_id, ingestion_date ORDER BY priority) = 1)"""


def marts(staging_table: str) -> str:
    """Build a subquery that adds the derived columns of all three marts to the staging rows."""

    def build_rank_expr(direction: str) -> str:
        return f"""CASE WHEN price_change_pct_24h IS NOT NULL THEN rank() OVER (
            PARTITION BY ingestion_date ORDER BY price_change_pct_24h {direction} NULLS LAST) END"""

    return f"""(
        SELECT *, {rounded("market_cap_usd / nullif(total_market_cap_usd, 0) * 100", 4)} AS market_dominance_pct
        FROM (
            SELECT *, ingestion_date AS report_date, high_24h_usd - low_24h_usd AS price_range_usd,
                   CASE WHEN max_supply > 0 THEN {rounded("circulating_supply / max_supply * 100", 2)} END
                       AS pct_supply_in_circulation,
                   sum(market_cap_usd) OVER (PARTITION BY ingestion_date) AS total_market_cap_usd,
                   {build_rank_expr("DESC")} AS rank_by_gain, {build_rank_expr("ASC")} AS rank_by_loss
            FROM {staging_table}))"""
