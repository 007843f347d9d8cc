"""What jobs return for a few submissions whose results can be worked out by hand.

All names and submissions are made up for the tests."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import rows
from hirelytics import jobs
from hirelytics.specs import SENTINEL

T0 = datetime(2024, 7, 1, tzinfo=timezone.utc)
HEADER = "id,name,datetime,department_id,job_id\n"


def day(month: int) -> datetime:
    return datetime(2021, month, 1, tzinfo=timezone.utc)


def hires(*values) -> list[tuple]:
    """Rows as the tests' helper gives them."""
    return sorted([tuple(v.isoformat() if isinstance(v, datetime) else v for v in r) for r in values],
                  key=repr)


@pytest.fixture(scope="module")
def folder(spark):
    out = tempfile.mkdtemp(prefix="run-")

    def write(name, data, schema):
        spark.createDataFrame(data, schema).write.parquet(f"{out}/{name}.parquet")

    write("departments", [(1, "Ops"), (2, "Legal")], "id long, department string")
    write("jobs", [(1, "Nurse")], "id long, job string")
    write("hired_employees", [(1, "Ana", day(2), 1, 1), (5, "Bo", day(5), 1, 1)],
          "id long, name string, hire_datetime timestamp, department_id long, job_id long")
    feed = [(10, 1, "5", "Bob", "2021-06-01", "2", "1"), (10, 2, "", " New\t", "", "1", "1"),
            (11, 1, "9", "Cy", "2021-07-01", "1", "1"), (11, 2, "x", "Di", "never", "7", ""),
            (12, 1, "+7", "Cyd", "2021-08-01", "1", "1"), (12, 2, "5", "Bobby", "2021-09-01", "1", "1"),
            (12, 3, " ", "Last", "2021-10-01", "1", "1"),
            (13, 1, "8", "Ed", "2021-01-01", "1", "1"), (13, 2, "8", "Ed", "2021-01-01", "1", "1")]
    write("hire_feed", [(u, n, T0 + timedelta(hours=u), *f) for u, n, *f in feed],
          "upload_id long, row_no int, received_at timestamp, id string, name string, datetime string, "
          "department_id string, job_id string")
    record = dict(id="20", name="Fay", datetime="2021-03-01", department_id="1", job_id="1")
    partial = {k: v for k, v in record.items() if k not in ("name", "job_id")}
    batches = [("Hired_Employees", [record, {**record, "id": ""}]), ("hired_employees", [partial, record]),
               ("hired_employees", []), ("unknown", [record])]
    write("hire_batches", [(n, t, T0, json.dumps({"rows": r})) for n, (t, r) in enumerate(batches, 1)],
          "batch_id long, target string, received_at timestamp, payload string")
    row = "{},Gus,2021-11-01,2,1\n"
    files = [("departments", "department,id\nArt,3\nOps Team,1\n"),
             ("hired_employees", HEADER + "30,Hal,2021-12-01,3,1\n"),
             ("hired_employees", HEADER + "".join(row.format(i) for i in range(100, 10_101))),
             ("hired_employees", HEADER + row.format(31)),
             ("jobs", "id\n4\n"), ("jobs", "")]
    write("upload_files", [(n, t, "f.csv", T0 + timedelta(hours=n), bytearray(c.encode()))
                           for n, (t, c) in enumerate(files, 1)],
          "file_id long, target string, file_name string, uploaded_at timestamp, content binary")
    return out


def test_upserted_hires(spark, folder):
    # Valid rows count even in uploads that a load refuses; the latest of an id wins.
    assert rows(jobs.upsert_hires(spark, folder)) == hires(
        (1, "Ana", day(2), 1, 1), (5, "Bobby", day(9), 1, 1), (7, "Cyd", day(8), 1, 1),
        (8, "Ed", day(1), 1, 1), (9, "Cy", day(7), 1, 1))


def test_generated_ids(spark, folder):
    assert rows(jobs.append_with_generated_ids(spark, folder)) == hires(
        (10, "New", SENTINEL, 1, 1, 10, 2), (11, "Last", day(10), 1, 1, 12, 3))


def test_loaded_hires_and_their_counts(spark, folder):
    # Upload 12 gets the new id 8, so upload 13 may write it twice.
    assert rows(jobs.load_hire_feed(spark, folder)) == hires(
        (1, "Ana", day(2), 1, 1), (5, "Bobby", day(9), 1, 1), (6, "New", SENTINEL, 1, 1),
        (7, "Cyd", day(8), 1, 1), (8, "Ed", day(1), 1, 1))
    counts = jobs.upsert_change_counts(spark, folder).select(
        "upload_id", "updated", "inserted", "generated", "submitted")
    assert rows(counts) == [(10, 1, 0, 1, 2), (12, 1, 1, 1, 3), (13, 1, 0, 0, 2)]


def test_missing_dates(spark, folder):
    got = jobs.fill_missing_timestamps(spark, folder).where("upload_id < 12")
    assert rows(got) == hires((10, 1, day(6), False), (10, 2, SENTINEL, True), (11, 1, day(7), False),
                              (11, 2, None, False))


def test_summary_of_violations(spark, folder):
    assert rows(jobs.violation_summary(spark, folder).select("rule", "field", "rows", "uploads")) == [
        ("duplicate_key", "id", 2, 1), ("invalid", "datetime", 1, 1), ("invalid", "id", 1, 1),
        ("unknown_reference", "department_id", 1, 1), ("unknown_reference", "job_id", 1, 1)]


def test_required_columns(spark, folder):
    got = {(r["source"], r["submission_id"]): r["missing"]
           for r in jobs.check_required_columns(spark, folder).where("not ok").collect()}
    fields = ["id", "name", "datetime", "department_id", "job_id"]
    assert got == {("upload_files", 5): ["job"], ("upload_files", 6): ["id", "job"],
                   ("hire_batches", 2): ["name", "job_id"], ("hire_batches", 3): fields}


def test_batch_sizes(spark, folder):
    got = jobs.check_batch_size(spark, folder).select("source", "submission_id", "rows", "ok")
    assert rows(got) == sorted([
        ("hire_feed", 10, 2, True), ("hire_feed", 11, 2, True), ("hire_feed", 12, 3, True),
        ("hire_feed", 13, 2, True), ("hire_batches", 1, 2, True), ("hire_batches", 2, 2, True),
        ("hire_batches", 3, 0, False), ("hire_batches", 4, 1, True), ("upload_files", 1, 2, True),
        ("upload_files", 2, 1, True), ("upload_files", 3, 10_001, False), ("upload_files", 4, 1, True),
        ("upload_files", 5, 1, True), ("upload_files", 6, 0, False)], key=repr)


def test_load_of_files_stops_at_the_first_failure(spark, folder, out_dir):
    got = jobs.load_all(spark, folder, f"{out_dir}/out").orderBy("position")
    assert [tuple(r) for r in got.collect()] == [
        (1, 1, "loaded", 2), (2, 2, "loaded", 1), (3, 3, "rejected", None),
        *[(n, n, "not_attempted", None) for n in (4, 5, 6)]]
    left = spark.read.parquet(f"{out_dir}/out/hired_employees.parquet")
    assert rows(left.select("id")) == [(1,), (30,), (5,)]


def test_streams_of_batches_and_files(spark, folder):
    loaded = hires((1, "Ana", day(2), 1, 1), (5, "Bo", day(5), 1, 1), (20, "Fay", day(3), 1, 1),
                   (21, "Fay", day(3), 1, 1))
    assert rows(jobs.stream_json_batches_load(spark, folder)) == loaded
    files = jobs.stream_csv_files_load(spark, folder)
    assert rows(files.select("table_name", "id", "name")) == sorted([
        ("departments", 1, "Ops Team"), ("departments", 2, "Legal"), ("departments", 3, "Art"),
        ("hired_employees", 1, "Ana"), ("hired_employees", 5, "Bo"), ("hired_employees", 30, "Hal"),
        ("hired_employees", 31, "Gus"), ("jobs", 1, "Nurse")], key=repr)


def test_outcomes_of_files_and_batches(spark, folder):
    sub = jobs.all_submissions(spark, folder, ("hire_batches", "upload_files")).subs
    got = {(r["source"], r["submission_id"]): r["rule"] for r in sub.select(
        "source", "submission_id", F.col("pre_error.rule").alias("rule")).collect() if r["rule"]}
    assert got == {("hire_batches", 2): "missing_columns", ("hire_batches", 3): "batch_size",
                   ("hire_batches", 4): "unknown_table", ("upload_files", 3): "batch_size",
                   ("upload_files", 5): "missing_columns", ("upload_files", 6): "missing_columns"}
