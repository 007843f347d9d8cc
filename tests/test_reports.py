"""Reports: a hand-built golden in row order, SQL statements of every
report on the small tables, zone independence, laws and plan shape."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import duck, duck_rows, ordered_rows, rows
from hirelytics import jobs
from hirelytics.operators.cleaning import type_hire_rows
from hirelytics.plans import report_sql
from hirelytics.plans import reports as R

STORED = ["departments", "jobs", "hired_employees"]

# A tiny hiring history whose UTC quarters depend on offsets: row 2 moves
# into the second quarter, row 5 into 2021, row 11 out of it, row 12 has
# no date.
GOLDEN_HIRES = [
    ("1", "Ana", "2021-01-01T00:00:00Z", "1", "1"),
    ("2", "Ben", "2021-03-31T23:30:00-05:00", "1", "1"),
    ("3", "Cy", "2021-07-01T00:00:00Z", "1", "2"),
    ("4", "Dee", "2021-12-31T23:59:59Z", "2", "3"),
    ("5", "Eli", "2022-01-01T01:00:00+02:00", "2", "3"),
    ("6", "", "2021-06-30T23:59:59Z", "2", "1"),
    ("7", "Gus", "2021-02-10T09:00:00Z", "3", "3"),
    ("8", "Hal", "2021-09-30T12:00:00Z", "3", "3"),
    ("9", "Ivy", "2021-10-01T00:00:00Z", "4", "2"),
    ("10", "Jo", "2021-05-05", "5", "1"),
    ("11", "Kai", "2021-12-31T23:30:00-05:00", "3", "1"),
    ("12", "Lu", "", "6", "1"),
    ("13", "Max", "2020-12-31T23:59:59Z", "6", "2"),
]


@pytest.fixture(scope="module")
def golden(spark):
    departments = spark.createDataFrame(
        [(1, "Sales"), (2, "Support"), (3, "Legal"), (4, "Training"), (5, "Marketing"),
         (6, "Accounting")], "id bigint, department string")
    job_table = spark.createDataFrame(
        [(1, "General Manager"), (2, "GIS Technical Architect"), (3, "Nurse")],
        "id bigint, job string")
    staged = spark.createDataFrame(
        [("t", 1, None, "hired_employees", i + 1, *r) for i, r in enumerate(GOLDEN_HIRES)],
        "source string, submission_id bigint, arrival timestamp, target string, row_no int, "
        "id string, name string, datetime string, department_id string, job_id string")
    hires = type_hire_rows(staged).select("id", "name", "hire_datetime", "department_id", "job_id")
    return hires, departments, job_table


def test_hires_by_quarter_golden_in_order(golden):
    got = ordered_rows(R.hires_by_quarter(*golden, 2021))
    assert got == [
        ("Legal", "Nurse", 1, 0, 1, 0),
        ("Marketing", "General Manager", 0, 1, 0, 0),
        ("Sales", "General Manager", 1, 1, 0, 0),
        ("Sales", "GIS Technical Architect", 0, 0, 1, 0),
        ("Support", "General Manager", 0, 1, 0, 0),
        ("Support", "Nurse", 0, 0, 0, 2),
        ("Training", "GIS Technical Architect", 0, 0, 0, 1),
    ]


def test_departments_above_mean_golden(golden):
    hires, departments, _ = golden
    assert ordered_rows(R.departments_above_mean(hires, departments, 2021)) == [
        (1, "Sales", 3), (2, "Support", 3)]
    # Over all six departments the mean is 10/6, so Legal (2) joins.
    assert ordered_rows(R.departments_above_mean_with_empty(hires, departments, 2021)) == [
        (1, "Sales", 3), (2, "Support", 3), (3, "Legal", 2)]


def test_empty_year_gives_empty_reports(golden):
    hires, departments, job_table = golden
    assert R.hires_by_quarter(hires, departments, job_table, 1990).count() == 0
    assert R.departments_above_mean(hires, departments, 1990).count() == 0


def test_sentinel_hire_is_undated(golden):
    got = rows(R.undated_hires(*golden))
    assert got == [(12, "Lu", 6, 1, "Accounting", "General Manager")]


def test_utc_year_quarter_of_boundaries(spark):
    df = spark.createDataFrame(
        [(1, datetime(2021, 3, 31, 23, 30, tzinfo=timezone.utc)),
         (2, datetime(2021, 4, 1, 0, 0, tzinfo=timezone.utc)),
         (3, datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc))],
        "id bigint, hire_datetime timestamp")
    assert rows(R.utc_year_quarter(df)) == [(1, 2021, 1), (2, 2021, 2), (3, 9999, 4)]


@pytest.mark.parametrize("name", sorted(report_sql.ORACLE))
def test_report_matches_sql(spark, small, name):
    con = duck(small, STORED)
    got = rows(getattr(jobs, name)(spark, small))
    assert got == duck_rows(con, report_sql.ORACLE[name])


def test_reports_do_not_follow_session_zone(spark, small):
    utc = rows(jobs.hires_by_quarter_all_years(spark, small))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(jobs.hires_by_quarter_all_years(spark, small)) == utc
        assert rows(jobs.utc_year_quarter(spark, small)) == rows(
            jobs.utc_year_quarter(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quarters_sum_to_hires_per_department(spark, small):
    q = jobs.hires_by_quarter(spark, small)
    per = (q.groupBy("department").agg((F.sum("q1") + F.sum("q2") + F.sum("q3") + F.sum("q4"))
                                       .alias("n")))
    expected = jobs.hires_per_department(spark, small).select("department", F.col("hired").alias("n"))
    assert rows(per) == rows(expected)


def test_sort_positions_follow_collation(spark, small):
    ranked = ordered_rows(jobs.sort_alphabetical(spark, small).orderBy("position"))
    report = ordered_rows(jobs.hires_by_quarter(spark, small))
    assert [r[:6] for r in ranked] == report
    assert [r[6] for r in ranked] == list(range(1, len(report) + 1))


def test_year_filter_reaches_the_scan_and_no_python(spark, small):
    plan = jobs.hires_by_quarter(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hire_datetime), GreaterThanOrEqual(hire_datetime" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
