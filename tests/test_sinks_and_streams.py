"""Report files byte for byte, the SQL database round trip, and streaming
loads that must end where the batch load ends."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from helpers import rows
from hirelytics import jobs
from hirelytics.plans import reports as R
from hirelytics.sinks import files as FS
from hirelytics.sources.tables import read_table


def _report(spark):
    # Made-up report rows with every character that needs quoting.
    return spark.createDataFrame(
        [("Sales, EMEA", 'say "hi"', 1, 0, 0, 2), ("Ops", "two\nlines", 0, 1, 0, 0),
         ("Ops", "carriage\rreturn", 3, 0, 0, 0), ("Árbol", "", 0, 0, 1, 0)],
        "department string, job string, q1 bigint, q2 bigint, q3 bigint, q4 bigint")


def test_csv_report_bytes(spark, out_dir):
    report = _report(spark)
    path = FS.write_report_csv(report, R.alphabetical_order("department", "job"), out_dir, "r.csv")
    with open(path, "rb") as f:
        body = f.read()
    assert body == ("department,job,q1,q2,q3,q4\r\n"
                    "Árbol,,0,0,1,0\r\n"
                    'Ops,"carriage\rreturn",3,0,0,0\r\n'
                    'Ops,"two\nlines",0,1,0,0\r\n'
                    '"Sales, EMEA","say ""hi""",1,0,0,2\r\n').encode("utf-8")


def test_empty_reports_keep_header_and_array(spark, out_dir):
    empty = _report(spark).where("false")
    path = FS.write_report_csv(empty, R.alphabetical_order("department", "job"), out_dir, "e.csv")
    with open(path, "rb") as f:
        assert f.read() == b"department,job,q1,q2,q3,q4\r\n"
    path = FS.write_report_json(empty, R.alphabetical_order("department", "job"), out_dir, "e.json")
    with open(path, encoding="utf-8") as f:
        assert json.load(f) == []


def test_json_report_is_an_ordered_array(spark, out_dir):
    path = FS.write_report_json(_report(spark), R.alphabetical_order("department", "job"),
                                out_dir, "r.json")
    with open(path, encoding="utf-8") as f:
        text = f.read()
    assert "Árbol" in text and text.startswith("[\n  {\n    \"department\": ")
    items = json.loads(text)
    assert [list(i) for i in items] == [["department", "job", "q1", "q2", "q3", "q4"]] * 4
    assert [i["job"] for i in items] == ["", "carriage\rreturn", "two\nlines", 'say "hi"']


def test_export_metrics_counts_rows(spark, small, out_dir):
    got = {r["report"]: (r["file"], r["rows"]) for r in
           jobs.export_metrics(spark, small, os.path.join(out_dir, "metrics")).collect()}
    assert got["hires_by_quarter_2021"][1] == jobs.hires_by_quarter(spark, small).count()
    assert got["departments_above_mean_2021"][1] == jobs.departments_above_mean(spark, small).count()
    assert sorted(os.listdir(os.path.join(out_dir, "metrics"))) == sorted(
        f for f in os.listdir(os.path.join(out_dir, "metrics")) if not f.startswith("_"))


def _split_feed(spark, folder, target, pieces=5):
    """Write the hire feed as several shuffled files, each holding parts of
    many uploads, so the stream sees uploads in pieces and out of order."""
    feed = spark.read.parquet(f"{folder}/hire_feed.parquet").toPandas()
    feed = feed.sample(frac=1.0, random_state=3).reset_index(drop=True)
    os.makedirs(target, exist_ok=True)
    table = spark.read.parquet(f"{folder}/hire_feed.parquet").schema
    size = (len(feed) + pieces - 1) // pieces
    for i in range(pieces):
        part = spark.createDataFrame(feed.iloc[i * size:(i + 1) * size], table)
        part.coalesce(1).write.parquet(os.path.join(target, f"piece-{i}"))
        for name in os.listdir(os.path.join(target, f"piece-{i}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(target, f"piece-{i}", name),
                          os.path.join(target, f"hire_feed-{i:02d}.parquet"))


def test_empty_stream_leaves_the_tables(spark, small, out_dir):
    for table in ("departments", "jobs", "hired_employees"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{out_dir}/{table}.parquet")
    spark.read.parquet(f"{small}/hire_feed.parquet").limit(0).write.parquet(f"{out_dir}/hire_feed.parquet")
    stored = rows(jobs.read_hires(spark, small))
    assert rows(jobs.stream_hire_feed_load(spark, out_dir)) == stored
    assert jobs.stream_upload_outcomes(spark, out_dir).count() == jobs.stream_lag(spark, out_dir).count() == 0
    assert rows(jobs.load_batch(spark, out_dir)) == stored


def test_stopped_loads_end_like_whole_ones(spark, small, out_dir):
    whole = rows(jobs.load_hire_feed(spark, small))
    state = os.path.join(out_dir, "stream")
    assert rows(jobs.stream_restart_from_checkpoint(spark, small, state, stop_after=3)) == whole
    want = rows(jobs.replay_load_log(spark, small))
    assert rows(jobs.resume_load_after_stop(spark, small, chunk_size=13, stop_after=9)) == want
