"""Column builders on small rows built here, odd values included."""

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.dates import (
    epoch_to_timestamp,
    normalize_partial_date,
    release_date_outcome,
    repair_release_date,
)
from landfall.functions.messages import encode_keyed_json
from landfall.functions.nested import first_element, flatten_struct, join_values, pluck

RELEASE_DATES = [
    ("1994", "1994-01-01", dt.date(1994, 1, 1), "year"),
    ("1994-05", "1994-05-01", dt.date(1994, 5, 1), "month"),
    ("1994-02-02", "1994-02-02", dt.date(1994, 2, 2), "day"),
    ("\t1994\n", "1994-01-01", dt.date(1994, 1, 1), "year"),
    ("  2001-07 ", "2001-07-01", dt.date(2001, 7, 1), "month"),
    ("2020-02-29", "2020-02-29", dt.date(2020, 2, 29), "day"),
    ("2021-02-30", "2021-02-30", None, "invalid_date"),
    ("1994-13", "1994-13-01", None, "invalid_date"),
    ("0000", "0000-01-01", None, "invalid_date"),
    ("1500", "1500-01-01", None, "invalid_date"),
    ("1677-09-21", "1677-09-21", None, "invalid_date"),
    ("1677-09-22", "1677-09-22", dt.date(1677, 9, 22), "day"),
    ("2262-04-11", "2262-04-11", dt.date(2262, 4, 11), "day"),
    ("2262-04-12", "2262-04-12", None, "invalid_date"),
    ("1994-5-3", None, None, "bad_shape"),
    ("1994-05-03T10", None, None, "bad_shape"),
    ("19945", None, None, "bad_shape"),
    ("１９９４", None, None, "bad_shape"),  # full-width digits are not ASCII digits
    ("", None, None, "bad_shape"),
    (None, None, None, "null"),
]


def test_release_date_repair(spark):
    df = spark.createDataFrame([(r[0],) for r in RELEASE_DATES], "raw string")
    got = df.select(
        "raw",
        normalize_partial_date("raw").alias("n"),
        repair_release_date("raw").alias("d"),
        release_date_outcome("raw").alias("o"),
    ).collect()
    assert [(r.raw, r.n, r.d, r.o) for r in got] == RELEASE_DATES


def test_epoch_seconds_are_utc_wall_time_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.createDataFrame([(1748433600,)], "dt long").select(
            epoch_to_timestamp("dt").alias("t")
        ).first()
        assert row.t == dt.datetime(2025, 5, 28, 12, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_pluck_and_join_keep_order_and_repeats(spark):
    schema = "w array<struct<main string>>"
    df = spark.createDataFrame(
        [([("Rain",), ("Mist",), ("Rain",)],), ([],), (None,)], schema
    )
    got = [r[0] for r in df.select(join_values(pluck(F.col("w"), "main"))).collect()]
    assert got == ["Rain, Mist, Rain", "", ""]


def test_first_element_of_empty_array_is_null(spark):
    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
    assert [r[0] for r in df.select(first_element(F.col("a"))).collect()] == [1, None, None]


def test_flatten_struct_names_and_collisions(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("doc", T.StructType([
            T.StructField("a", T.LongType()),
            T.StructField("b", T.StructType([T.StructField("c", T.DoubleType())])),
            T.StructField("arr", T.ArrayType(T.LongType())),
        ])),
    ])
    df = spark.createDataFrame([(1, (2, (3.5,), [1])), (2, None)], schema)
    flat = flatten_struct(df, "doc")
    assert flat.columns == ["id", "a", "b_c"]
    assert [tuple(r) for r in flat.collect()] == [(1, 2, 3.5), (2, None, None)]

    clash = T.StructType([
        T.StructField("doc", T.StructType([
            T.StructField("a_b", T.LongType()),
            T.StructField("a", T.StructType([T.StructField("b", T.LongType())])),
        ])),
    ])
    with pytest.raises(ValueError):
        flatten_struct(spark.createDataFrame([((1, (2,)),)], clash), "doc")


def test_keyed_json_writes_null_fields_and_dates(spark):
    import json

    df = spark.createDataFrame(
        [("a1", None, 3, dt.date(1994, 1, 1), decimal.Decimal("1.50"))],
        "id string, name string, n int, d date, x decimal(5,2)",
    )
    row = encode_keyed_json(df, ["id"]).first()
    assert row.key == "a1"
    assert json.loads(row.value) == {"id": "a1", "name": None, "n": 3, "d": "1994-01-01", "x": 1.5}


@st.composite
def _release_dates(draw):
    """A made-up raw release date, its repaired text and its date."""
    pad = draw(st.sampled_from(["", " ", "\t", "\n "]))
    day = draw(st.dates(dt.date(1700, 1, 1), dt.date(2200, 12, 28)))
    kind = draw(st.sampled_from(["day", "month", "year", "impossible", "short", "text", "null"]))
    raw, text, date = {
        "day": (f"{day}", f"{day}", day),
        "month": (f"{day:%Y-%m}", f"{day:%Y-%m}-01", day.replace(day=1)),
        "year": (f"{day:%Y}", f"{day:%Y}-01-01", day.replace(month=1, day=1)),
        "impossible": (f"{day:%Y}-02-30", f"{day:%Y}-02-30", None),
        "short": (f"{day:%Y}-5-3", None, None),
        "text": (f"{day}x", None, None),
        "null": (None, None, None),
    }[kind]
    return (None if raw is None else pad + raw + pad), text, date


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(_release_dates(), min_size=1, max_size=40))
def test_release_dates_are_repaired(spark, rows):
    df = spark.createDataFrame([(r[0],) for r in rows], "raw string")
    got = df.select(normalize_partial_date("raw"), repair_release_date("raw")).collect()
    assert [tuple(r) for r in got] == [r[1:] for r in rows]
