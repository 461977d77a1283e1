"""Hand-worked cases for the text rule, the date rules and the cleaning funnel."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wordtide.functions.dates import parse_basket_day, parse_post_day, parse_post_time
from wordtide.functions.text import clean_tokens
from wordtide.operators.cleaning import clean_posts, extraction_funnel, quarantine_posts

# A small stop list for the cases below (the real one is read from the stop word table).
STOPS = ["a", "and", "as", "cases", "deaths", "have", "home", "re", "s", "stay", "the", "won"]

TEXT_CASES = [
    ("Wear a MASK #COVID19 @CDC", ["cdc", "covid", "mask", "wear"]),
    ("mask mask  Mask.", ["mask"]),
    ("new cases, deaths!", ["new"]),
    ("covid-19 covid_19 covid/19", ["covid19"]),
    ("#covid19india", ["covidindia"]),
    ("read https://t.co/AbC", ["read"]),
    ("read https://example.com/a", ["coma", "read"]),
    ("microsoft.com and/or 24/7", ["247", "andor", "microsoftcom"]),
    ("U.S. 3.5 1,000", ["3", "5", "u"]),
    ("stay\nhome safe\n today", ["today"]),
    ("Café 東京 mask😷", ["café", "東京"]),
    ("could would won re don't", ["could", "would"]),
    ("the and !!!", []),
    ("tab\tjoined nbsp plain", ["plain"]),
]


@pytest.mark.parametrize("text,expected", TEXT_CASES)
def test_text_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text STRING")
    assert df.select(clean_tokens("text", STOPS).alias("t")).first().t == expected


POST_DAYS = [
    ("2020-07-01 00:00:00", dt.date(2020, 7, 1)),
    ("2020-08-31 23:59:59", dt.date(2020, 8, 31)),
    ("2020-7-5", dt.date(2020, 7, 5)),
    ("2020-07-25T10:00:00", dt.date(2020, 7, 25)),
    ("web", None), ("2020-07", None), (" 2020-07-25", None), ("a-b-c", None),
    ("2020-07-99", None), ("2020-08-00", None), ("2020-02-30", None), ("", None), (None, None),
    ("2020-07-25\n", None), ("99999999999-07-01", None),
]


@pytest.mark.parametrize("text,expected", POST_DAYS)
def test_post_day(spark, text, expected):
    df = spark.createDataFrame([(text,)], "date STRING")
    assert df.select(parse_post_day("date").alias("d")).first().d == expected


def test_basket_day_rejects_time_suffix(spark):
    df = spark.createDataFrame([("2020-8-6",), ("2020-08-06T01:00",), ("2020-07-99",)], "date STRING")
    assert [r.d for r in df.select(parse_basket_day("date").alias("d")).collect()] == [dt.date(2020, 8, 6), None, None]


def test_post_time(spark):
    df = spark.createDataFrame([("2020-8-6 7:05",), ("2020-08-06T07:05:09",), ("2020-08-06",),
                                ("2020-08-06 25:00",), ("2020-08-06 07:05:09 extra",)], "date STRING")
    got = [r.t for r in df.select(parse_post_time("date").alias("t")).collect()]
    assert got[0] == dt.datetime(2020, 8, 6, 7, 5)
    assert got[1] == dt.datetime(2020, 8, 6, 7, 5, 9)
    assert got[2] == dt.datetime(2020, 8, 6)
    assert got[3] is None and got[4] is None


FUNNEL_DATES = ["2020-07-01 00:00:00", "2020-08-31 23:59:59", "2020-7-5", "2020-07-25T10:00:00", None,
                "web", "2020-07", " 2020-07-25", "a-b-c", "2020-06-30 23:59:59", "2020-09-01 00:00:00",
                "2019-07-25 10:00:00", "2020-07-99"]


def test_funnel_counts_and_quarantine_law(spark):
    rows = [(i, "mask wear", d) for i, d in enumerate(FUNNEL_DATES)]
    rows += [(100, None, "2020-07-02"), (101, "the and", "2020-07-02")]
    raw = spark.createDataFrame(rows, "post_id BIGINT, text STRING, date STRING").withColumn(
        "ingest_ts", F.current_timestamp())
    f = extraction_funnel(raw, STOPS).first()
    assert tuple(f) == (15, 13, 10, 5, 4)
    kept = clean_posts(raw, STOPS).count()
    dropped = quarantine_posts(raw, STOPS)
    assert kept + dropped.count() == 15
    reasons = {r.post_id: r.reason for r in dropped.collect()}
    assert reasons[100] == "missing_text" and reasons[4] == "missing_date"
    assert reasons[5] == "bad_date" and reasons[12] == "bad_date" and reasons[9] == "out_of_period"
    assert reasons[101] == "no_words"
