"""Tests for the staging and mart models, using a small feed with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.catalog.warehouse import Warehouse
from marketlake.operators import JsonField
from marketlake.plans import marts, staging
from marketlake.plans.staging import (
    backfill_staging,
    merge_new_loads,
    stg_crypto_market,
    update_staging,
)
from marketlake.plans.standing_checks import STANDING_CHECKS, run_standing_checks
from marketlake.sources.raw import append_raw
from tests.support import RAW_ROWS_SCHEMA, assert_rows, quote

MORNING, NOON, EVENING = (datetime(2024, 1, 1, hour) for hour in (6, 12, 18))
NEXT_MORNING = datetime(2024, 1, 2, 6)
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def make_asset_quote(coin_id, market_cap, price_change_pct, **fields):
    return quote(
        coin_id,
        market_cap=market_cap,
        price_change_percentage_24h=price_change_pct,
        **fields
    )


LOADS = [
    [
        (MORNING, make_asset_quote("a", 500, 1.0)),
        (MORNING, make_asset_quote("b", 200, 5.0, max_supply=0, circulating_supply=1)),
        (MORNING, make_asset_quote("c", 100, -2.0)),
        (MORNING, make_asset_quote("d", None, None)),
        (MORNING, '{"market_cap": 50}'),
    ],
    [
        (
            EVENING,
            make_asset_quote(
                "a",
                600,
                5.0,
                high_24h=110,
                low_24h=90,
                circulating_supply=19,
                max_supply=21,
            ),
        )
    ],
    [(NEXT_MORNING, make_asset_quote("a", 0, 0.0))],
]
LATE_LOAD = [
    (NOON, make_asset_quote("b", 999, 5.0)),
    (NEXT_MORNING, make_asset_quote("at the mark", 1, 1.0)),
]


def load(warehouse, frame, rows, **options):
    append_raw(frame(RAW_ROWS_SCHEMA, *rows), warehouse.raw)
    return update_staging(warehouse.raw.read(), warehouse.staging, **options)


@pytest.fixture
def loaded(warehouse, frame):
    for rows in LOADS:
        load(warehouse, frame, rows)
    return warehouse


def get_market_caps(warehouse, layer="staging", table_name="stg_crypto_market"):
    return sorted(
        row.market_cap_usd or 0
        for row in warehouse.scan_layer(layer, table_name).collect()
    )


def test_marts_and_checks(loaded):
    marts.publish_marts(loaded)
    key_columns = ["report_date", "coin_id"]
    assert_rows(
        loaded.scan_layer("marts", "market_dominance").select(
            *key_columns, "market_dominance_pct"
        ),
        [
            (FIRST, "a", 66.6667),
            (FIRST, "b", 22.2222),
            (FIRST, "c", 11.1111),
            (FIRST, "d", None),
            (SECOND, "a", None),
        ],
    )
    movers_df = loaded.scan_layer("marts", "top_movers_daily")
    assert_rows(
        movers_df.select(*key_columns, "rank_by_gain", "rank_by_loss"),
        [
            (FIRST, "a", 1, 2),
            (FIRST, "b", 1, 2),
            (FIRST, "c", 3, 1),
            (SECOND, "a", 1, 1),
        ],
    )
    assert_rows(marts.top_movers_daily(loaded.staging.read()), movers_df.collect())
    assert_rows(
        loaded.scan_layer("marts", "daily_market_summary").select(
            "price_range_usd", "pct_supply_in_circulation"
        ),
        [(20.0, 90.48), *[(None, None)] * 4],
    )
    failures = {
        row.check_name: row.failures for row in run_standing_checks(loaded).collect()
    }
    assert len(failures) == len(STANDING_CHECKS) == 19
    assert failures["not_null_market_dominance_market_dominance_pct"] == 2
    assert failures["not_null_stg_crypto_market_symbol"] == 5


def test_late_arriving_rows_are_skipped_until_full_refresh(loaded, frame):
    assert load(loaded, frame, LATE_LOAD) == set()
    assert get_market_caps(loaded) == [0, 0, 100, 200, 600]
    update_staging(loaded.raw.read(), loaded.staging, full_refresh=True)
    assert get_market_caps(loaded) == [0, 0, 1, 100, 600, 999]


@pytest.mark.parametrize(
    "late_rows, expected",
    [(True, [0, 0, 1, 100, 600, 999]), (False, [0, 0, 100, 200, 600])],
)
def test_each_load_is_processed_once_even_with_late_arriving_rows(
    warehouse, frame, late_rows, expected
):
    for rows in (*LOADS, [*LATE_LOAD, (NOON, make_asset_quote("a", 7, 1.0))]):
        append_raw(frame(RAW_ROWS_SCHEMA, *rows), warehouse.raw)
        merge_new_loads(warehouse.raw, warehouse.staging, late_rows=late_rows)
    assert get_market_caps(warehouse) == expected
    version_before = warehouse.staging.version()
    assert (
        merge_new_loads(warehouse.raw, warehouse.staging) == set()
        and warehouse.staging.version() == version_before
    )


def test_loads_from_rebuilt_raw_table_are_treated_as_new(spark, warehouse, frame):
    for raw_table, rows in (
        (warehouse.raw, LOADS[1]),
        (Warehouse.scratch(spark).raw, LATE_LOAD),
    ):
        append_raw(frame(RAW_ROWS_SCHEMA, *rows), raw_table)
        merge_new_loads(raw_table, warehouse.staging)
    assert get_market_caps(warehouse) == [1, 600, 999]


def test_only_changed_mart_partitions_are_rebuilt(loaded, frame):
    assert marts.publish_marts(loaded) == {("2024-01-01",), ("2024-01-02",)}
    assert marts.publish_marts(loaded) == set()
    load(
        loaded,
        frame,
        [(NEXT_MORNING + timedelta(hours=1), make_asset_quote("e", 50, 9.0))],
    )
    assert (
        loaded.scan_layer("marts", "top_movers_daily")
        .filter("coin_id = 'e'")
        .first()
        .rank_by_gain
        == 1
    )

    assert marts.publish_marts(loaded) == {("2024-01-02",)}
    assert (
        get_market_caps(loaded, "marts", "market_dominance")
        == get_market_caps(loaded, "marts", "daily_market_summary")
        == get_market_caps(loaded)
    )

    update_staging(frame(RAW_ROWS_SCHEMA, *LOADS[2]), loaded.staging, full_refresh=True)
    marts.publish_marts(loaded)
    assert get_market_caps(loaded, "marts", "market_dominance") == [0]


def test_next_run_completes_interrupted_mart_rebuild(loaded, monkeypatch):
    all_partitions = marts.publish_marts(loaded)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "publish_dominance", lambda *_: 1 / 0)
        marts.publish_marts(loaded, rebuild=True)
    assert marts.publish_marts(loaded) == all_partitions


def test_full_refresh_adds_new_column(loaded, frame, monkeypatch):
    marts.publish_marts(loaded)
    monkeypatch.setattr(
        staging,
        "MARKET_FIELDS",
        (*staging.MARKET_FIELDS, JsonField("image", "image_url", "string")),
    )
    monkeypatch.setattr(staging, "QUOTE_COLUMNS", [*staging.QUOTE_COLUMNS, "image_url"])
    load(
        loaded,
        frame,
        [(NEXT_MORNING, make_asset_quote("e", 5, 1.0, image="e.png"))],
        full_refresh=True,
    )
    marts.publish_marts(loaded, rebuild=True)
    assert_rows(
        loaded.staging.read().filter("image_url IS NOT NULL").select("coin_id"),
        [("e",)],
    )
    assert loaded.scan_layer("marts", "top_movers_daily").count() == 5


def test_backfill_overwrites_later_loads_and_quarantines_invalid_rows(loaded, frame):
    invalid_payload = make_asset_quote("c", "n/a", 1.0)
    archives_df = frame(
        RAW_ROWS_SCHEMA,
        (MORNING, make_asset_quote("a", 7, 1.0)),
        (NOON, invalid_payload),
        (MORNING - timedelta(days=9), make_asset_quote("z", 8, 1.0)),
    )
    quarantine = loaded.table("audit", "quarantine")
    for _ in range(2):
        backfill_staging(archives_df, loaded.staging, quarantine)
        assert get_market_caps(loaded) == [0, 0, 7, 8, 100, 200]
        assert_rows(quarantine.read(), [(NOON, invalid_payload, "market_cap")])


def test_deduplication_breaks_load_time_ties_deterministically(frame):
    rows = [
        (MORNING, quote("a", last_updated="2024-01-01T05:00:00Z", symbol="x")),
        (MORNING, quote("a", last_updated="2024-01-01T04:00:00Z", symbol="z")),
        (MORNING, quote("a", symbol="zz")),
        (MORNING, quote(None, symbol="m", current_price=1)),
        (MORNING, quote(None, symbol="m")),
        (MORNING, quote("A ", symbol="other")),
    ]
    for input_rows in (rows, rows[::-1]):
        staged_df = stg_crypto_market(frame(RAW_ROWS_SCHEMA, *input_rows, partitions=2))
        assert_rows(
            staged_df.select("coin_id", "symbol", "current_price_usd"),
            [
                ("a", "x", None),
                (None, "m", 1.0),
                ("A ", "other", None),
            ],
        )


def test_invalid_value_fails_build_even_in_discarded_duplicate(frame):
    raw_df = frame(
        RAW_ROWS_SCHEMA,
        (MORNING, make_asset_quote("a", "n/a", 1.0)),
        (NOON, make_asset_quote("a", 1, 1.0)),
    )
    with pytest.raises(Exception, match="market_cap does not convert"):
        stg_crypto_market(raw_df).collect()


QUOTES = st.tuples(
    st.integers(0, 71),
    st.sampled_from(["a", "b", None]),
    st.one_of(st.none(), st.integers(-5, 5)),
)


@settings(max_examples=3)
@given(st.lists(QUOTES, min_size=12, max_size=25), st.integers(10, 60))
def test_in_order_loads_match_full_refresh(spark, frame, quotes, cutoff_hours):
    rows = [
        (MORNING + timedelta(hours=hour), make_asset_quote(coin_id, market_cap, 1.0))
        for hour, coin_id, market_cap in quotes
    ]
    warehouse = Warehouse.scratch(spark)
    cutoff = MORNING + timedelta(hours=cutoff_hours)
    load(warehouse, frame, [row for row in rows if row[0] < cutoff])
    load(warehouse, frame, [row for row in rows if row[0] >= cutoff])

    staged_rows = warehouse.staging.read().collect()
    assert_rows(staged_rows, stg_crypto_market(frame(RAW_ROWS_SCHEMA, *rows)).collect())
    assert len({row.surrogate_key for row in staged_rows}) == len(staged_rows)


@settings(max_examples=3)
@given(st.lists(st.lists(QUOTES, min_size=4, max_size=9), min_size=3, max_size=3))
def test_out_of_order_loads_match_full_refresh(spark, frame, loads):
    warehouse = Warehouse.scratch(spark)
    for load_index, quotes in enumerate(loads):
        rows = [
            (
                MORNING + timedelta(hours=hour),
                make_asset_quote(coin_id, market_cap, 1.0),
            )
            for hour, coin_id, market_cap in quotes
        ]
        append_raw(frame(RAW_ROWS_SCHEMA, *rows), warehouse.raw)
        if load_index != 1:
            merge_new_loads(warehouse.raw, warehouse.staging)
    assert_rows(
        warehouse.staging.read(), stg_crypto_market(warehouse.raw.read()).collect()
    )
