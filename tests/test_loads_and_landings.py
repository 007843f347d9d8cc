"""Reading landed data in every form, and what loads leave behind.  All small
inputs here are made up for the tests."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from hirelytics import jobs
from hirelytics.plans import submissions as SB
from hirelytics.sources import csv_files as CF


@pytest.mark.parametrize("record", [",a,b", ",,x", "a,,", '"",b,c', ",", '"a,1",,"q""q"', ",a,b,c,d"])
def test_blank_fields_keep_their_place(spark, record):
    got = spark.createDataFrame([(record,)], "r string").select(CF._fields(F.col("r"))).first()[0]
    assert got == next(csv.reader([record]))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_files_read_like_the_csv_module(spark, data_root, name):
    files = spark.read.parquet(os.path.join(data_root, name, "upload_files.parquet"))
    rows = {}
    for r in CF._data_rows(CF.parse_files(files).where("valid_utf8")).select(
            "file_id", "row_no", "values").collect():
        rows.setdefault(r["file_id"], {})[r["row_no"]] = r["values"]
    for f in files.collect():
        try:
            text = bytes(f["content"]).decode("utf-8-sig")
        except UnicodeDecodeError:
            continue
        want = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
        assert [rows.get(f["file_id"], {})[i + 1] for i in range(len(want))] == want


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_of_files_are_split_once(spark, small):
    rows = SB.csv_files(spark.read.parquet(f"{small}/upload_files.parquet")).hire_rows
    assert "regexp_extract_all" not in _plan(rows) and "Join" not in _plan(rows)


def test_rejected_upload_writes_only_its_outcome(spark, small, out_dir):
    jobs.load_hire_feed(spark, small, out=f"{out_dir}/all")
    outcomes = spark.read.parquet(f"{out_dir}/all_outcomes").collect()
    rejected = next(o for o in outcomes if not o["accepted"])
    assert rejected["error_rule"] and rejected["inserted"] is None
    after = jobs.load_batch(spark, small, rejected["upload_id"], out=f"{out_dir}/one")
    assert not os.path.exists(f"{out_dir}/one")
    assert after.exceptAll(jobs.read_hires(spark, small)).isEmpty()
    assert spark.read.parquet(f"{out_dir}/one_outcomes").first()["accepted"] is False


def test_dimension_load_never_reads_hires(spark, small, out_dir):
    for table in ("departments", "jobs", "department_feed", "job_feed"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{out_dir}/{table}.parquet")
    assert (sorted(map(tuple, jobs.upsert_dimension(spark, out_dir).collect()))
            == sorted(map(tuple, jobs.upsert_dimension(spark, small).collect())))


def test_key_conversion_parses_no_dates(spark, small):
    plan = jobs.coerce_int_keys(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "datetime" not in plan.split("ReadSchema")[1]


def test_exports_replace_their_own_reports(spark, small, out_dir):
    first = jobs.export_metrics(spark, small, out=out_dir).collect()
    assert jobs.export_metrics(spark, small, out=out_dir).collect() == first
    empty = jobs.export_metrics(spark, small, out=out_dir, year=1950).collect()
    assert {r["rows"] for r in empty} == {0}
    with open(f"{out_dir}/metrics_hires_by_quarter_1950.json", encoding="utf-8") as file:
        assert file.read().strip() == "[]"
