"""Versions of hires and changes of the yearly report, against the tables that a load leaves.

The small uploads are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from hirelytics import jobs
from hirelytics.plans import replay_log as RL

HIRE = "id bigint, name string, hire_datetime timestamp, department_id bigint, job_id bigint"


def at(year: int, month: int = 1, day: int = 1, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def small_load(spark):
    """Stored hires 1 and 2, and five submissions that write 1 to 4."""
    stored = spark.createDataFrame([(1, "Ana", at(2021), 1, 1), (2, "Bo", at(2020), 1, 1)], HIRE)
    values = [(1, 1, 1, "Ana", at(2021), 1, 1),          # the same values again
              (2, 1, 1, "Ana", at(2021, 4), 1, 1),       # twice in one upload: the last row counts
              (2, 2, 1, "Ana", at(2021, 7), 2, 1),
              (2, 3, 3, "Cy", at(2021, 12, 31, 23), 2, 1),
              (4, 1, 1, "ana", at(2021, 8), 2, 1),       # stays in its quarter
              (5, 1, 3, "Cy", at(2022), 2, 1),           # leaves the year
              (5, 2, 4, "", at(2021), 1, 1)]
    writes = spark.createDataFrame(
        values, "position int, row_no int, id bigint, name string, hire_datetime timestamp, "
                "department_id bigint, job_id bigint").select(
                    "*", F.lit("hire_feed").alias("source"),
                    (F.col("position") + 100).cast("bigint").alias("submission_id"))
    return stored, writes


def counts(hires, year=2021):
    quarter = F.quarter("hire_datetime")  # the test session is in UTC
    return {tuple(r)[:3]: r["n"] for r in hires.where(F.year("hire_datetime") == year)
            .groupBy("department_id", "job_id", quarter.alias("quarter"))
            .agg(F.count("*").alias("n")).collect()}


def test_file_without_rows_lacks_its_columns(spark):
    from hirelytics.plans import submissions as SB
    header = b"id,name,datetime,department_id,job_id\n"
    files = spark.createDataFrame(
        [(1, "hired_employees", at(2024), header), (2, "hired_employees", at(2024), b"")],
        "file_id bigint, target string, uploaded_at timestamp, content binary").withColumn(
            "file_name", F.lit("a.csv"))
    rules = SB.csv_files(files).subs.select("pre_error.rule").collect()
    assert [r[0] for r in rules] == ["missing_columns"] * 2
