"""Tables in a SQL database: values whatever the time zone, names of any length, faulty tables,
and a load that is stopped and goes on.  The small tables are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from helpers import rows
from hirelytics import jobs
from hirelytics.specs import DEPARTMENTS_SCHEMA, HIRES_SCHEMA, JOBS_SCHEMA


@pytest.fixture
def new_york(spark):
    """The session's Java process in a zone that changes its clocks."""
    zones = spark.sparkContext._jvm.java.util.TimeZone
    before = zones.getDefault()
    zones.setDefault(zones.getTimeZone("America/New_York"))
    yield
    zones.setDefault(before)


def write_stored(spark, folder, hires, departments, job_names):
    for name, data, schema in (("hired_employees", hires, HIRES_SCHEMA),
                               ("departments", departments, DEPARTMENTS_SCHEMA),
                               ("jobs", job_names, JOBS_SCHEMA)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def test_instants_and_long_names_survive(spark, out_dir, new_york):
    autumn, spring = (datetime(2021, 11, 7, 5, 30, tzinfo=timezone.utc),
                      datetime(2021, 3, 14, 2, 30, 0, 123456, tzinfo=timezone.utc))
    times = [autumn, autumn + timedelta(hours=1), spring, spring + timedelta(hours=5),
             datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)]
    hires = [(i, "Åsa\n" * i, t, 1, 2) for i, t in enumerate(times)]
    write_stored(spark, out_dir, hires, [(1, "Ops " * 10_000), (3, "Ops")], [(2, "Nurse")])
    got = jobs.publish_tables_sql(spark, out_dir).where("table_name = 'hired_employees'")
    assert [r["hire_datetime"] for r in got.orderBy("id").collect()] == [
        t.strftime("%Y-%m-%dT%H:%M:%S.%fZ") for t in times]
    assert rows(got.select("id", "name")) == rows(spark.createDataFrame(
        [h[:2] for h in hires], "id long, name string"))
    reports = jobs.publish_reports_sql(spark, out_dir).select("department", "q1", "q4").dropna()
    assert rows(reports) == [("Ops " * 10_000, 2, 2)]
    assert rows(jobs.read_tables_sql(spark, out_dir)) == rows(jobs.hires_by_quarter(spark, out_dir))


def test_only_sound_tables_are_published(spark, out_dir):
    now = datetime(2021, 1, 1, tzinfo=timezone.utc)
    write_stored(spark, out_dir, [(1, "Ana", now, 1, 1)], [(1, "Ops"), (2, "Ops")], [(1, "Nurse")])
    got = jobs.publish_tables_sql(spark, out_dir)
    assert rows(got.select("table_name", "id", "name")) == [("jobs", 1, "Nurse")]
    assert jobs.load_submissions_sql(spark, out_dir).count() == 0
