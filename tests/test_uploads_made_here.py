"""CSV files that the library writes and its loader must accept: moved tables and rows of
rejected uploads.  The small tables are made up for the tests."""

from __future__ import annotations

import csv
import glob
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from helpers import rows
from hirelytics import jobs
from hirelytics.plans import migration as MG
from hirelytics.plans import replay_log as RL
from hirelytics.sources.tables import read_stored
from hirelytics.specs import DEPARTMENTS_SCHEMA, HIRES_SCHEMA, JOBS_SCHEMA


def test_moved_tables_keep_every_value(spark, small, out_dir):
    hires, departments, job_table = read_stored(spark, small)
    when = [datetime(2021, 3, 4, 5, 6, 7, 89, tzinfo=timezone.utc),
            datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)]
    names = ['a "b", c\r\nd', "", " \t padded ", "\\", "é😀\n", '"', ",", "'x'\\\"", "lone\rreturn"]
    more = spark.createDataFrame([(10**9 + i, n, when[i % 2], 1, 1) for i, n in enumerate(names)],
                                 HIRES_SCHEMA)
    tables = (hires.unionByName(more).repartition(3), departments, job_table)
    moved = MG.move_tables(*tables, out_dir, max_rows=500)
    assert rows(RL.table_rows(*moved)) == rows(RL.table_rows(*MG.trimmed_tables(*tables)))
    sizes = []
    for path in glob.glob(f"{out_dir}/files/**/*.csv", recursive=True):
        with open(path, encoding="utf-8", newline="") as file:
            sizes.append(len(list(csv.reader(file))) - 1)
    assert min(sizes) >= 1 and max(sizes) == 500
    assert {r["inserted"] for r in spark.read.parquet(f"{out_dir}/store/outcomes").collect()} == set(sizes)


def test_faulty_tables_stay(spark, out_dir):
    now = datetime(2021, 1, 1, tzinfo=timezone.utc)
    job_table = spark.createDataFrame([(1, "Nurse")], JOBS_SCHEMA)
    for hire, departments in (((1, "Ana", now, 1, 1), [(1, "Ops"), (2, " Ops")]),
                              ((2**40, "Ana", now, 1, 1), [(1, "Ops")])):
        moved = MG.move_tables(spark.createDataFrame([hire], HIRES_SCHEMA),
                               spark.createDataFrame(departments, DEPARTMENTS_SCHEMA), job_table, out_dir)
        assert RL.table_rows(*moved).count() == 0 and not os.listdir(out_dir)


def test_rows_of_rejected_uploads(spark, out_dir):
    now = datetime(2021, 1, 1, tzinfo=timezone.utc)
    stored = (spark.createDataFrame([(1, "Ana", now, 1, 1), (2, "Bo", now, 1, 1)], HIRES_SCHEMA),
              spark.createDataFrame([(1, "Ops")], DEPARTMENTS_SCHEMA),
              spark.createDataFrame([(1, "Nurse")], JOBS_SCHEMA))
    feed = [(1, 1, " 1", "Ana A", "2021", "1", "1"), (1, 2, "x", "Cy", "never", "9", " "),
            (1, 3, "2", "Bo B", "", "1", "1"), (1, 4, "", "new, \"one\"\nname", "2021", "1", "1"),
            (2, 1, "7", "Di", "2021", "1", "1"), (2, 2, "7", "Di", "2021", "1", "1"),
            (2, 3, "1", "Ana", "2021", "1", "1"), (2, 4, "1", "Ann", "2021", "1", "1"),
            (3, 1, "2", "Bob", "2022", "1", "1")]
    feed = spark.createDataFrame(feed, "upload_id long, row_no int, id string, name string, datetime string, "
                                       "department_id string, job_id string").withColumn(
                                           "received_at", F.lit(now) + F.make_dt_interval("upload_id"))
    for name, df in zip(("hired_employees", "departments", "jobs"), stored):
        df.write.parquet(f"{out_dir}/{name}.parquet")
    feed.write.parquet(f"{out_dir}/hire_feed.parquet")
    got = jobs.prepare_resubmission(spark, out_dir, f"{out_dir}/out")
    assert rows(got) == sorted([
        (1, 1, "resend", ()), (1, 2, "repair", ("datetime", "department_id", "job_id", "id")),
        (1, 3, "superseded", ()), (1, 4, "resend", ()), (2, 1, "repair", ("id",)),
        (2, 2, "repair", ("id",)), (2, 3, "resend", ()), (2, 4, "resend", ())], key=repr)
    assert spark.read.parquet(f"{out_dir}/out/repair").count() == 3
    files = sorted(glob.glob(f"{out_dir}/out/resend/**/*.csv", recursive=True))
    with open(files[0], encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["id", "name", "datetime", "department_id", "job_id"], [" 1", "Ana A", "2021", "1", "1"],
            ["", 'new, "one"\nname', "2021", "1", "1"]]
