from calendar import monthrange
from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st

from marketlake.plans.activity import active_listings, campaign_traffic
from marketlake.plans.reconciliation import (
    find_missing_days,
    reconcile_layers,
    reconcile_replica,
)
from tests.support import RAW_ROWS_SCHEMA, assert_rows, quote

DAY = date(2025, 3, 1)
NOON = datetime(2025, 3, 1, 12)
DAYS = st.one_of(
    st.none(),
    st.dates(date(2014, 1, 1), date(2028, 1, 1)),
    st.just(date(2020, 2, 29)),
    st.just(date(2020, 3, 30)),
)
PERIODS = st.lists(
    st.tuples(st.sampled_from("ab"), st.sampled_from([1, 2, 9, None]), DAYS, DAYS),
    min_size=8,
    max_size=20,
)


@given(PERIODS, st.sampled_from([1, 30, 31]))
def test_active_listings_match_brute_force_monthly_counts(frame, periods, day):
    months = [
        date(year, month, min(day, monthrange(year, month)[1]))
        for year in range(2015, 2027)
        for month in range(1, 13)
    ]

    def get_active_coins(venue, as_of):
        return {
            coin
            for coin, listing_venue, start, end in periods
            if listing_venue == venue and start and start <= as_of < (end or date.max)
        }

    counts_df = active_listings(
        frame(
            "coin_id string, venue_id bigint, valid_from date, valid_to date", *periods
        ),
        frame("venue_id bigint", (1,), (2,), (3,)),
        months[0],
        date(2027, 1, 1),
    )
    assert_rows(
        counts_df,
        [
            (month, venue, len(get_active_coins(venue, month)))
            for month in months
            for venue in (1, 2, 3)
        ],
    )


def test_campaign_traffic_deduplicates_visits(frame):
    url = "https://a.example/?utm_source=mail"
    visits = [
        (1, NOON, 7, url),
        (1, NOON, 7, url),
        (2, NOON, 7, url),
        (3, NOON, None, url),
        (4, NOON, None, None),
    ]
    assert_rows(
        campaign_traffic(
            frame(
                "visit_id bigint, visited_at timestamp_ntz, visitor_id bigint, page_url string",
                *visits,
            )
        ),
        [(DAY, "a.example", "mail", 3, 1, 3.0), (DAY, None, None, 1, 0, None)],
    )


def test_reconcile_layers_accounts_for_every_raw_row(frame):
    quote_with_change = quote("a", price_change_percentage_24h=1)
    raw_rows = [
        (datetime(2025, 3, 1, 6), quote_with_change),
        (NOON, quote("a")),
        (NOON, quote("a")),
        (NOON, "[]"),
    ]
    raw_rows += [
        (NOON, quote(None, price_change_percentage_24h=0)),
        (datetime(2025, 3, 2), '{"current_price": "n/a"}'),
    ]
    assert_rows(
        reconcile_layers(frame(RAW_ROWS_SCHEMA, *raw_rows)),
        [(DAY, 5, 1, 2, 2, 1), (date(2025, 3, 2), 1, 1, 0, 0, 0)],
    )


def test_reconcile_replica_counts_matching_changed_missing_and_extra_keys(frame):
    schema = "coin_id string, ingestion_date date, current_price_usd double, market_cap_usd double"
    history_df = frame(
        schema,
        ("noise", DAY, 1.0, None),
        ("drift", DAY, 1.0, 1.0),
        ("lost", DAY, 1.0, 1.0),
        (None, DAY, 0.0, 0.0),
    )
    replica_df = frame(
        f"{schema}, synced_at timestamp_ntz",
        ("noise", DAY, 1 + 1e-12, None, NOON),
        ("noise", DAY, 5.0, 5.0, None),
        ("drift", DAY, 1.0, None, NOON),
        (None, DAY, 0.0, 0.0, NOON),
        (None, None, None, None, None),
    )
    assert_rows(
        reconcile_replica(history_df, replica_df),
        [(DAY, 2, 1, 1, 0, 1), (None, 0, 0, 0, 1, 0)],
    )


def test_find_missing_days_distinguishes_outages_from_coin_gaps(frame):
    coin_days = [("a", 1), ("a", 4), ("a", 5), ("b", 4), (None, 2), (None, 9)]
    history_df = frame(
        "coin_id string, ingestion_date date",
        *((coin, date(2025, 3, day)) for coin, day in coin_days),
    )
    assert_rows(
        find_missing_days(history_df),
        [("a", date(2025, 3, 2), False), ("a", date(2025, 3, 3), True)],
    )
