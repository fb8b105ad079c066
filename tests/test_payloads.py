"""Tests that flattening behaves the same for JSON string and VARIANT payloads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlake.operators import JsonField, flatten_payload, require_json_key
from tests.support import assert_rows, quote

FIELDS = [
    JsonField("id", "coin", "string"),
    JsonField("price", "price usd", "double"),
    JsonField("rank", "rank", "bigint"),
    JsonField("at", "seen", "timestamp_ntz"),
    JsonField("live", "live", "boolean"),
]


@pytest.fixture(params=["text", "variant"])
def payloads(request, frame):
    def make_payload_df(*json_strings):
        df = frame("raw_payload string", *((payload,) for payload in json_strings))
        return (
            df
            if request.param == "text"
            else df.select(F.parse_json("raw_payload").alias("raw_payload"))
        )

    return make_payload_df


def test_values_are_cast_to_declared_types(payloads):
    raw_df = payloads(
        quote(
            " Ä ",
            price=1.25e-07,
            rank=3,
            at="2025-03-01T05:58:11.123Z",
            live=True,
            extra={"id": "inner"},
        ),
        quote(7, price="12.5", rank="4", at="2025-03-01T05:58:11+02:00"),
        quote("c", price=None, rank=2.5, Price=1),
    )
    assert_rows(
        flatten_payload(raw_df, FIELDS).drop("raw_payload"),
        [
            (" Ä ", 1.25e-07, 3, datetime(2025, 3, 1, 5, 58, 11, 123000), True),
            ("7", 12.5, 4, datetime(2025, 3, 1, 5, 58, 11), None),
            ("c", None, 3, None, None),
        ],
    )


def test_lenient_flattening_reports_keys_with_invalid_values(payloads):
    invalid_prices = ["n/a", "", "1,204", "7d", "NaN", "1.2.3", [1], {"usd": 1}, True]
    invalid_timestamps = ["2025-02-30T00:00:00Z", "2025", 2025, "unknown"]
    raw_df = payloads(
        *(quote("p", price=price, rank=1) for price in invalid_prices),
        *(
            quote("t", at=timestamp, rank="unranked", price=2)
            for timestamp in invalid_timestamps
        ),
        quote("fine"),
    )
    flattened_df = flatten_payload(raw_df, FIELDS, strict=False).select(
        "coin", "`price usd`", "rank", "seen", "bad_keys"
    )
    assert_rows(
        flattened_df,
        [("p", None, 1, None, "price")] * len(invalid_prices)
        + [("t", 2.0, None, None, "at,rank")] * len(invalid_timestamps)
        + [("fine", None, None, None, "")],
    )


def test_strict_flattening_fails_even_if_the_column_is_unused(payloads):
    with pytest.raises(
        Exception, match="payload key price does not convert to double: n/a"
    ):
        flatten_payload(payloads(quote("a", price="n/a")), FIELDS).select(
            "coin"
        ).collect()


def test_rows_missing_required_key_are_dropped_before_validation(payloads):
    raw_df = payloads(
        quote("a"),
        quote(None),
        '{"ID":"b","price":"n/a"}',
        f"[{quote('c')}]",
        '"id"',
        "null",
    )
    assert_rows(
        flatten_payload(raw_df, FIELDS, required_key="id").select("coin"),
        [("a",), (None,)],
    )
    assert_rows(
        flatten_payload(raw_df, FIELDS[1:2], required_key="id").select("`price usd`"),
        [(None,), (None,)],
    )
    assert require_json_key(raw_df).count() == 2
