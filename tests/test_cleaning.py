"""Cleaning and checks: ISO-8601 texts, keys, white space and the per-row
checks, against stated examples, SQL and a plain-Python parser."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import iso_reference
from helpers import duck, duck_rows, rows
from hirelytics import jobs
from hirelytics.functions.keys import int_key_value
from hirelytics.functions.text import clean_field, clean_text
from hirelytics.functions.timestamps import with_iso_instant
from hirelytics.operators import cleaning, cleaning_sql

FEED_TABLES = ["hire_feed", "departments", "jobs", "hired_employees"]


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


ISO_CASES = [
    ("20211107", utc(2021, 11, 7)),
    ("2021-W44-7", utc(2021, 11, 7)),
    ("2021W447", utc(2021, 11, 7)),
    ("2021-311", utc(2021, 11, 7)),
    ("2021311", utc(2021, 11, 7)),
    ("2021-11-07T02:48Z", utc(2021, 11, 7, 2, 48)),
    ("2021-11-07T02:48:42,5z", utc(2021, 11, 7, 2, 48, 42, 500000)),
    ("20211107T024842Z", utc(2021, 11, 7, 2, 48, 42)),
    ("2021-12-31T24:00:00Z", utc(2022, 1, 1)),
    ("2021-12-31T23:30:00-05:00", utc(2022, 1, 1, 4, 30)),
    ("2021-06-01 10:00:00+0530", utc(2021, 6, 1, 4, 30)),
    ("2021-06-01T10", utc(2021, 6, 1, 10)),
    ("2021-06", utc(2021, 6, 1)),
    ("2021", utc(2021, 1, 1)),
    ("2021-06-01T10:00:00.1234567Z", utc(2021, 6, 1, 10, 0, 0, 123456)),
    ("2021-1-7", None),
    ("2021-02-30", None),
    ("02:48:42", None),
    ("2021-12-31T23:59:60Z", None),
    ("not-a-date", None),
    ("2021-W54", None),
    ("2021-366", None),
    ("2021-06-01T10:00:00+19:00", None),
    ("2021-06-01T24:00:01Z", None),
]


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = with_iso_instant(df, "t", "ts").collect()
    return {r["t"]: r["ts"] for r in got}


def test_iso_examples(spark):
    got = _parse(spark, [t for t, _ in ISO_CASES])
    for text, want in ISO_CASES:
        value = got[text]
        if value is not None:
            value = value.replace(tzinfo=timezone.utc)
        assert value == want, text


def test_iso_agrees_with_plain_parser_on_all_feed_texts(spark, data_root):
    texts = set()
    for sf in ("sf0.01", "odd"):
        feed = spark.read.parquet(f"{data_root}/{sf}/hire_feed.parquet")
        cleaned = feed.select(clean_text(F.col("datetime")).alias("t")).distinct()
        texts |= {r["t"] for r in cleaned.collect() if r["t"]}
    got = _parse(spark, sorted(texts))
    bad = []
    for t in texts:
        value = got[t]
        value = value.replace(tzinfo=timezone.utc) if value is not None else None
        if value != iso_reference.parse(t):
            bad.append((t, value, iso_reference.parse(t)))
    assert not bad, bad[:10]


def test_iso_does_not_follow_session_zone(spark):
    texts = [t for t, _ in ISO_CASES]
    utc_result = _parse(spark, texts)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = _parse(spark, texts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == utc_result


def test_usual_form_keeps_to_the_grammar(spark):
    ends = ["Z", "+05:30", "-00:00", "+17:59", "+18:00", "-18:01", "+10:60", "z", ""]
    starts = ["2021-02-28T10:00:00", "2021-02-30T10:00:00", "2020-02-29T23:59:59.123456", "0000-05-01T10:00:00",
              "0001-01-05T00:00:00", "2021-12-31T24:00:00", "2021-12-31T23:59:60", "1582-10-10T01:02:03.5",
              "2021-13-01T10:00:00", "2021-01-00T10:00:00", "2021-01-01T10:00:00.1234567"]
    texts = [start + end for start in starts for end in ends]
    for text, value in _parse(spark, texts).items():
        value = value.replace(tzinfo=timezone.utc) if value is not None else None
        assert value == iso_reference.parse(text), text


def test_fields_are_cleaned_like_any_text(spark):
    texts = [None, "", "a", " ", " a", "a\t", "a b", "\u00a0a", "é", "é ", "a\u2003", "\x1cb", "~!", "a\n", "\x7f "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(clean_field("t") != clean_text("t")).count() == 0
    assert df.where(clean_field("t").isNull()).count() == 0


def test_keys_and_white_space(spark):
    # Made-up key texts, including non-ASCII digits and edge white space.
    texts = ["+25", "0017", " 7\t", "1.0", "1e3", "x12", "1_000", "2147483648",
             "-2147483648", "٣", "1 2", " 5 ", "\x1c9\x1f", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["c"], r["v"]) for r in
           df.select("t", clean_text(F.col("t")).alias("c"),
                     int_key_value(clean_text(F.col("t"))).alias("v")).collect()}
    assert got["+25"][1] == 25 and got["0017"][1] == 17 and got[" 7\t"] == ("7", 7)
    assert got["-2147483648"][1] == -2147483648
    for bad in ("1.0", "1e3", "x12", "1_000", "2147483648", "٣", "1 2"):
        assert got[bad][1] is None, bad
    assert got[" 5 "] == ("5", 5) and got["\x1c9\x1f"] == ("9", 9)
    assert got[""] == ("", None)


@pytest.mark.parametrize("name", sorted(cleaning_sql.ORACLE))
def test_cleaning_matches_sql(spark, small, name):
    con = duck(small, FEED_TABLES)
    assert rows(getattr(jobs, name)(spark, small)) == duck_rows(con, cleaning_sql.ORACLE[name])


def test_cleaning_is_idempotent_and_strips_edges(spark, odd):
    once = jobs.normalize_fields(spark, odd)
    twice = once.select("upload_id", "row_no", *[clean_text(F.col(c)).alias(c) for c in
                                                 ("id", "name", "datetime", "department_id", "job_id")])
    assert rows(once) == rows(twice)


def test_first_error_is_one_per_upload_and_lowest(spark, small):
    v = jobs.validate_rows(spark, small)
    firsts = v.where("first").groupBy("upload_id").count()
    assert firsts.where("count != 1").count() == 0
    assert firsts.count() == v.select("upload_id").distinct().count()
    typed = jobs.type_hire_feed(spark, small)
    with_errors = typed.where(F.size("errors") > 0).select("upload_id", "row_no").distinct()
    assert rows(with_errors) == rows(v.select("upload_id", "row_no").distinct())


def test_typed_feed_has_one_row_per_submitted_row(spark, odd):
    typed = jobs.type_hire_feed(spark, odd)
    feed = spark.read.parquet(f"{odd}/hire_feed.parquet")
    assert typed.count() == feed.select("upload_id", "row_no").distinct().count()
    copies = jobs.drop_landing_duplicates(spark, odd)
    assert copies.agg(F.sum("copies")).first()[0] == feed.count()


def test_partitions_stay_bounded_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "SPREAD_ROWS", 100)
    rows = spark.range(5000)
    sizes = [r["n"] for r in cleaning.spread(rows, "id").groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n")).collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200
