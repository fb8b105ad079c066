import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from marketlake import functions as fn
from marketlake.functions.arguments import literal, split_sort_order
from marketlake.functions.names import quote_sql_string


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_surrogate_key_matches_stored_format(frame):
    df = frame("a string, b string, c string", ("a", "b", "c"), ("a", None, "c"))
    assert values(df, fn.generate_surrogate_key(["a", "b", "c"])) == [
        "7b193b3d33184464106f41ddf733783b",
        "4f32a73dc87b7bbb7a654d8898d58c7e",
    ]
    assert (
        values(df, fn.generate_surrogate_key("b"))[1]
        == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    )


def test_null_and_empty_string_collide_only_in_legacy_key(frame):
    df = frame("a string, day date", (None, date(2025, 3, 1)), ("", date(2025, 3, 1)))
    assert len(set(values(df, fn.generate_surrogate_key(["a", "day"])))) == 2
    legacy_keys = values(
        df, fn.generate_surrogate_key(["a", "day"], nulls_as_empty=True)
    )
    assert legacy_keys == [md5(b"-2025-03-01").hexdigest()] * 2


def test_safe_add_and_subtract_treat_null_as_zero(frame):
    df = frame("a int, b int, c int", (4, None, 3), (None, None, 2), (None, None, None))
    assert values(df, fn.safe_add(["a", "b", "c"])) == [7, 2, 0]
    assert values(df, fn.safe_subtract(["a", "b", "c"])) == [1, -2, 0]


def test_rejects_invalid_field_lists(spark):
    with pytest.raises(TypeError):
        fn.safe_subtract("a")
    with pytest.raises(ValueError):
        fn.safe_add([])
    with pytest.raises(ValueError):
        fn.generate_surrogate_key([])


def test_safe_divide(frame):
    df = frame("a int, b int", (6, 0), (10, 5), (0, 5), (None, 1), (1, None))
    assert values(df, fn.safe_divide("a", "b")) == [None, 2, 0, None, None]
    assert values(df, fn.safe_divide("a + 2", "b - 5"))[:2] == [-1.6, None]


def test_percent_of_rounds_half_away_from_zero(frame):
    df = frame(
        "part double, whole double",
        (1.0, 800.0),
        (-1.0, 800.0),
        (1.0, 0.0),
        (1.0, -4.0),
    )
    assert values(df, fn.percent_of("part", "whole", 2)) == [0.13, -0.13, None, -25.0]
    assert values(df, fn.percent_of("part", "whole", 2, positive_only=True)) == [
        0.13,
        -0.13,
        None,
        None,
    ]


def test_width_bucket_lower_bounds_are_inclusive(frame):
    amounts = [190000.0, 200000.0, 399999.99, 400000.0, 600000.0, 610000.0, None]
    df = frame("amount double", *((amount,) for amount in amounts))
    assert values(df, fn.width_bucket("amount", 200000, 600000, 4)) == [
        0,
        1,
        2,
        3,
        5,
        5,
        None,
    ]


def test_width_bucket_is_exact_just_below_boundary(frame):
    df = frame(
        "x double", (-1e-17,), (-0.0,), (math.nextafter(8, 0),), (-8.0,), (-1e300,)
    )
    assert values(df, fn.width_bucket("x", -8, 8, 16)) == [8, 9, 16, 1, 0]


def test_haversine_distance(frame):
    df = frame(
        "a double, b double, c double, d double",
        (48.864716, 2.349014, 52.379189, 4.899431),
        (12.5, 7.0, 12.5, 7.0),
        (8.0, 0.0, -8.0, 180.0),
        (None, 1.0, 2.0, 3.0),
    )
    miles = values(df, fn.haversine_distance("a", "b", "c", "d"))
    assert [round(miles[0]), miles[1], miles[2], miles[3]] == [
        267,
        0,
        pytest.approx(3961 * math.pi),
        None,
    ]
    assert round(values(df, fn.haversine_distance("a", "b", "c", "d", "km"))[0]) == 430
    with pytest.raises(ValueError, match="unit"):
        fn.haversine_distance("a", "b", "c", "d", "m")


@pytest.mark.parametrize(
    "url, host, path, parameter",
    [
        ("https://a.example", "a.example", "a.example", None),
        ("a.example?id=1", "a.example", "", "1"),
        ("http://A.example:80/p/q/?uid=7&id=8", "A.example:80", "p/q/", "7"),
        ("https://a.example/?id=x%20y#f", "a.example", "", "x%20y#f"),
        ("android-app://a.example/p", "a.example", "/a.example/p", None),
        ("a.example?next=https://b.example/é&id=&x", "a.example", "é&id=&x", None),
        ("a.example/?id=1id=2", "a.example", "", "1"),
        ("", "", "", None),
        (None, None, None, None),
    ],
)
def test_url_parts(frame, url, host, path, parameter):
    parts = frame("url string", (url,)).select(
        fn.get_url_host("url"),
        fn.get_url_path("url"),
        fn.get_url_parameter("url", "id"),
    )
    assert tuple(parts.first()) == (host, path, parameter)


def test_python_and_spark_slugs_match(frame):
    expected_slugs = {
        "Mobile  Web": "mobile_web",
        "3rd Widget's": "_3rd_widgets",
        "a - b": "a_b",
        "Réseau!": "rseau",
        "": "",
    }
    assert [fn.slugify(text) for text in expected_slugs] == list(
        expected_slugs.values()
    )
    assert values(
        frame("text string", *((text,) for text in expected_slugs)), fn.slug("text")
    ) == list(expected_slugs.values())


@pytest.mark.parametrize(
    "start, end, unit, crossed",
    [
        (date(2021, 1, 31), date(2021, 3, 1), "month", 2),
        (date(2020, 12, 31), date(2021, 1, 1), "year", 1),
        (date(2021, 1, 1), date(2021, 3, 31), "quarter", 0),
        (date(2025, 3, 2), date(2025, 3, 3), "week", 1),
        (datetime(2025, 1, 1, 0, 0, 59), datetime(2025, 1, 1, 0, 1, 1), "MINUTE", 1),
        (date(2025, 1, 3), date(2025, 1, 1), "day", -2),
    ],
)
def test_boundaries_between(start, end, unit, crossed):
    assert fn.boundaries_between(start, end, unit) == crossed


def test_timestamps_ignore_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    tz_aware_time = datetime(2025, 3, 9, 3, 30, tzinfo=timezone(timedelta(hours=1)))
    row = (
        spark.range(1)
        .select(literal(tz_aware_time), fn.add_units(dst_gap_time, "hour", 1))
        .first()
    )
    assert tuple(row) == (dst_gap_time, datetime(2025, 3, 9, 3, 30))


def test_sort_order_treats_null_as_largest_by_default():
    assert split_sort_order("a + b") == ("a + b", "asc_nulls_last")
    assert split_sort_order("price DESC") == ("price", "desc_nulls_first")
    assert split_sort_order("count(*) desc nulls last") == (
        "count(*)",
        "desc_nulls_last",
    )


def test_quote_sql_string_round_trips(spark):
    text = 'it\'s \\ "{x}" \\n'
    assert spark.range(1).select(F.expr(quote_sql_string(text))).first()[0] == text


# Synthetic examples of invalid JSON.
MALFORMED_JSON = [
    "",
    " ",
    "{bad",
    '{"id":"a"',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}] x',
    "12 m",
]
NONSTANDARD_JSON = ["{'id':'a'}", '{"id":NaN}', '{"id":"a",}', None]


def test_parse_document_requires_single_complete_json_value(frame):
    valid_json = ['{"id":"a"}', "[1,2]", '"text"', "null", "7"]
    df = frame(
        "text string",
        *((text,) for text in [*valid_json, " 7 ", *MALFORMED_JSON, *NONSTANDARD_JSON])
    )
    parsed = values(df, F.to_json(fn.parse_document("text")))
    assert parsed == [
        *valid_json,
        "7",
        *[None] * len(MALFORMED_JSON + NONSTANDARD_JSON),
    ]
    assert values(df, fn.is_document("text")) == [text is not None for text in parsed]


def test_object_fields_requires_single_complete_json_object(frame):
    texts = [
        '{"id":"a","x":[1]}',
        '{"id":"a","n":"1"}',
        '[{"id":"a"}]',
        '"a"',
        "null",
        *MALFORMED_JSON,
        *NONSTANDARD_JSON,
    ]
    fields = fn.object_fields("text", {"id": "string", "n": "double"})
    assert values(frame("text string", *((text,) for text in texts)), fields["id"]) == [
        "a",
        *[None] * (len(texts) - 1),
    ]


@pytest.mark.parametrize(
    "text, document, array, with_id",
    [
        ('{"id":null}', True, False, True),
        (' {"id":1,"id":2} ', True, False, True),
        ('{"ID":1,"x":{"id":1}}', True, False, False),
        ('[{"id":1}]', True, True, False),
        ("\t[]", True, True, False),
        ("[] []", False, False, False),
        ("null", True, False, False),
        ('1,"id":2', False, False, False),
        ('{"id":1,"x":"\\q"}', False, False, False),
        ('[{"id":"a","x":1,"x":2}]', True, True, False),
        ('{"id":null,"a":1,"a":2}', True, False, True),
        ('{"id":"a"}],"pair":[{"id":"b"}', False, False, False),
        ('{"id":"a"}],"parts":[{"id":"b"},{"id":"b"}', False, False, False),
        (None, False, False, False),
    ],
)
def test_json_predicates(frame, text, document, array, with_id):
    predicates = (
        fn.is_document("text"),
        fn.is_json_array("text"),
        fn.has_key("text", "id"),
    )
    assert tuple(frame("text string", (text,)).select(*predicates).first()) == (
        document,
        array,
        with_id,
    )


def test_json_functions_match_strict_parser_on_fuzzed_input(frame):
    rng = random.Random(0)
    tokens = [
        *"{}[],:",
        '"id"',
        '"a\\"]"',
        "null",
        "1",
        "-0.5e1",
        "01",
        "true",
        " ",
        "\n",
        "'",
        '"',
        "NaN",
    ]
    valid_json = [
        '{ "id" : null , "a" : [ 1 , { "a" : 1 , "a" : "" } ] }',
        '[ { "id" : "x" , "id" : 2 } , "{}" , "" , null , [ ] ]',
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(1500)]
    for _ in range(2500):
        parts = rng.choice(valid_json).split()
        index = rng.randrange(len(parts))
        parts[index : index + rng.randint(0, 3)] = rng.choices(
            tokens, k=rng.randint(0, 2)
        )
        texts.append("".join(parts))

    def parse_strict(text):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return False, False, False, None
        is_array = isinstance(value, list)
        return (
            True,
            is_array,
            isinstance(value, dict) and "id" in value,
            value if is_array else None,
        )

    json_exprs = (
        fn.is_document("text"),
        fn.is_json_array("text"),
        fn.has_key("text", "id"),
        fn.array_elements("text"),
    )
    for text, *flags, elements in (
        frame("text string", *zip(texts)).select("text", *json_exprs).collect()
    ):
        assert (*flags, elements and list(map(json.loads, elements))) == parse_strict(
            text
        ), text
        assert "\n" not in "".join(elements or [])
