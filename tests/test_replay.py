"""Ordered all-or-nothing loads against a plain one-by-one replay, plus the
laws of the load: rejected uploads change nothing, partitioning does not
matter, reloading only adds blank-id rows again, and a stopped load resumes
to the same tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from dataclasses import fields, replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import sequential_replay as S
from helpers import rows
from hirelytics import jobs
from hirelytics.operators import cleaning as C
from hirelytics.operators.replay import replay_dimensions
from hirelytics.plans import replay_log as RL
from hirelytics.sources.tables import read_stored, read_table

TYPED = ["source", "submission_id", "row_no", "id", "id_blank", "name", "hire_datetime",
         "department_id", "job_id", "errors"]


def _hire_tuple(r):
    return (r["name"], r["hire_datetime"], r["department_id"], r["job_id"])


def _brute_hire_feed(spark, feed, hires, d, j):
    typed = C.type_hire_rows(C.hire_feed_staging(feed)).select(*TYPED, "arrival").collect()
    uploads, keys = defaultdict(list), {}
    for r in typed:
        uploads[r["submission_id"]].append(r.asDict())
        keys[r["submission_id"]] = (r["arrival"], r["submission_id"])
    stored = {r["id"]: _hire_tuple(r) for r in hires.collect()}
    return S.replay([(keys[u], u, rs) for u, rs in uploads.items()], stored,
                    {r["id"] for r in d.collect()}, {r["id"] for r in j.collect()})


def test_all_sources_replay_equals_one_by_one(spark, small):
    sub = jobs.all_submissions(spark, small)
    hires, d, j = read_stored(spark, small)
    result = RL.replay_submissions(sub, hires, d, j)
    outcomes = {(r["source"], r["submission_id"]): (r["accepted"], r["error_rule"])
                for r in RL.outcome_rows(result.outcomes).collect()}
    known = ("departments", "jobs", "hired_employees")
    rows_of = defaultdict(list)
    for r in C.type_hire_rows(sub.hire_rows).select(*TYPED).collect():
        rows_of[(r["source"], r["submission_id"])].append(r.asDict())
    for r in sub.dim_rows.collect():
        rows_of[(r["source"], r["submission_id"])].append(r.asDict())
    subs = []
    for s in sub.subs.collect():
        k = (s["source"], s["submission_id"])
        target = s["target"] if s["target"] in known else None
        pre = s["pre_error"]["rule"] if s["pre_error"] else (None if target else "unknown_table")
        subs.append(dict(key=(s["arrival"], s["source"], s["submission_id"]), source=k[0],
                         sid=k[1], target=target, pre_error=pre, rows=rows_of.get(k, [])))
    stored = {r["id"]: _hire_tuple(r) for r in hires.collect()}
    dims = {"departments": {r["id"]: r["department"] for r in d.collect()},
            "jobs": {r["id"]: r["job"] for r in j.collect()}}
    want_hires, want_dims, want_outcomes = S.replay_all(subs, stored, dims)
    assert outcomes == want_outcomes
    assert {r["id"]: _hire_tuple(r) for r in result.hires.collect()} == want_hires
    assert {r["id"]: r["department"] for r in result.departments.collect()} == want_dims["departments"]
    assert {r["id"]: r["job"] for r in result.jobs.collect()} == want_dims["jobs"]


def test_tables_before_a_position_equal_a_load_that_ends_there(spark, small):
    sub = jobs.all_submissions(spark, small)
    stored = read_stored(spark, small)
    full = RL.replay_submissions(sub, *stored)
    stop = full.outcomes.where("accepted").agg(F.percentile_approx("position", 0.5)).first()[0]
    keys = ["source", "submission_id"]
    done = full.outcomes.where(F.col("position") < stop).select(*keys)
    part = replace(sub, **{f.name: getattr(sub, f.name).join(done, keys, "left_semi")
                           for f in fields(sub)})
    want, got = RL.replay_submissions(part, *stored), RL.result_before(full, stop, *stored)
    for table in ("hires", "departments", "jobs"):
        assert rows(getattr(got, table)) == rows(getattr(want, table))
    assert rows(RL.outcome_rows(got.outcomes)) == rows(RL.outcome_rows(want.outcomes))


def test_dimension_history_and_generated_ids(spark, small):
    sub = jobs.all_submissions(spark, small)
    hires, d, j = read_stored(spark, small)
    result = RL.replay_submissions(sub, hires, d, j)
    history = RL.dimension_history(result, d, j)
    last = (history.groupBy("dimension", "id")
            .agg(F.max_by("name", "position").alias("name")))
    final = (result.departments.select(F.lit("departments").alias("dimension"), "id",
                                       F.col("department").alias("name"))
             .unionByName(result.jobs.select(F.lit("jobs").alias("dimension"), "id",
                                             F.col("job").alias("name"))))
    assert rows(last) == rows(final)
    generated = RL.generated_id_assignments(result)
    assert generated.select("id").distinct().count() == generated.count()
    assert generated.join(hires, "id", "left_semi").count() == 0
    # A key is free when it is generated; later submissions may well update its hire.
    writes = result.hire_replay.writes
    made = writes.where("generated").select("id", F.col("position").alias("made_at"))
    earlier = writes.where(~F.col("generated")).select("id", "position")
    assert made.join(earlier, "id").where("position <= made_at").count() == 0
    ids = sorted(r["id"] for r in generated.collect())
    if ids:
        assert ids[0] > hires.agg(F.max("id")).first()[0]


@pytest.mark.parametrize("block", [1, 2, 3, 7, 4096])
def test_prefix_scan_of_generated_ids_across_blocks(spark, block):
    import random

    from hirelytics.operators.replay import generated_bases
    rng = random.Random(block)
    subs = []
    for position in range(1, 41):
        if rng.random() < 0.3:
            continue  # rejected submissions leave gaps in the positions
        k = rng.choice([0, 0, 1, 2, 5])
        a = rng.choice([None, rng.randint(0, 120), rng.randint(1000, 1200)])
        subs.append((position, k, a))
    m0 = 50
    want, top = {}, m0
    for position, k, a in subs:
        base = max(top, a if a is not None else -1)
        want[position] = base
        top = base + k
    df = spark.createDataFrame(subs, "position int, k bigint, a bigint")
    got = {r["position"]: r["base"] for r in generated_bases(df, m0, block).collect()}
    assert got == want


def test_stored_name_clash_blocks_uploads_until_resolved(spark):
    from hirelytics.plans.submissions import DIM_STAGING, Submissions, _empty_hire_rows
    # Made-up departments where ids 1 and 2 already share a name, and three
    # uploads: one leaves the clash (rejected), one renames id 2 (accepted),
    # and a later one is judged against the repaired table.
    departments = spark.createDataFrame([(1, "Sales"), (2, "Sales"), (3, "Legal")],
                                        "id bigint, department string")
    job_table = spark.createDataFrame([(1, "Nurse")], "id bigint, job string")
    hires = spark.createDataFrame([], "id bigint, name string, hire_datetime timestamp, "
                                      "department_id bigint, job_id bigint")
    t = datetime(2024, 7, 1)
    rows_ = [("department_feed", 1, t, "departments", 1, "4", 4, "Ops"),
             ("department_feed", 2, t + timedelta(hours=1), "departments", 1, "2", 2, "Support"),
             ("department_feed", 3, t + timedelta(hours=2), "departments", 1, "5", 5, "Sales")]
    dim_rows = spark.createDataFrame(rows_, "source string, submission_id bigint, arrival timestamp, "
                                            "target string, row_no int, txt_id string, id bigint, "
                                            "name string").select(*DIM_STAGING)
    subs = (dim_rows.groupBy("source", "submission_id", "target")
            .agg(F.min("arrival").alias("arrival"), F.count(F.lit(1)).alias("rows"))
            .withColumn("pre_error", F.lit(None).cast("struct<rule:string,row:int,field:string>")))
    sub = Submissions(subs, _empty_hire_rows(spark), dim_rows)
    result = RL.replay_submissions(sub, hires, departments, job_table)
    got = {r["submission_id"]: (r["accepted"], r["error_rule"])
           for r in RL.outcome_rows(result.outcomes).collect()}
    assert got == {1: (False, "duplicate_name"), 2: (True, None), 3: (False, "duplicate_name")}
    assert rows(result.departments) == [(1, "Sales"), (2, "Support"), (3, "Legal")]


def test_names_sent_again_and_again_stay_taken(spark):
    # Made-up uploads: ten send the same two departments, one takes a name in use, one
    # renames its holder, after which the name is free, and the old holder wants it back.
    lists = [[(1, "Sales"), (2, "Legal")]] * 10 + [
        [(3, "Sales")], [(1, "Trade")], [(3, "Sales")], [(1, "Sales")]]
    start = datetime(2024, 7, 1)
    staged = spark.createDataFrame(
        [("department_feed", n, n, str(i), i, name) for n, sent in enumerate(lists, 1)
         for i, name in sent],
        "source string, submission_id bigint, row_no int, txt_id string, id bigint, name string")
    subs = spark.createDataFrame(
        [("department_feed", n, start + timedelta(hours=n), "departments", len(sent), n)
         for n, sent in enumerate(lists, 1)],
        "source string, submission_id bigint, arrival timestamp, target string, rows bigint, "
        "position int").withColumn(
            "pre_error", F.lit(None).cast("struct<rule:string,row:int,field:string>"))
    current = spark.createDataFrame([("departments", 1, "Sales")], "target string, id bigint, name string")
    staged = staged.withColumn("target", F.lit("departments"))
    result = replay_dimensions(subs, staged, current)
    refused = result.outcomes.where(~F.col("accepted")).select("position")
    assert rows(refused) == [(11,), (14,)]
    assert rows(result.final.select("id", "name")) == [(1, "Trade"), (2, "Legal"), (3, "Sales")]


@pytest.mark.parametrize("seed", [1, 2])
def test_names_that_move_between_ids(spark, seed):
    # Made-up uploads that pass four names around five ids, many of them refused.
    draw = random.Random(seed)
    current = {1: "a", 2: "b", 3: "c"}
    uploads = [[(draw.randint(1, 5), draw.choice("abcd")) for _ in range(draw.choice([1, 1, 2, 2, 3]))]
               for _ in range(40)]
    staged = spark.createDataFrame(
        [("department_feed", n, k, "departments", str(i), i, name) for n, sent in enumerate(uploads, 1)
         for k, (i, name) in enumerate(sent)],
        "source string, submission_id bigint, row_no int, target string, txt_id string, id bigint, name string")
    subs = spark.createDataFrame(
        [("department_feed", n, "departments", len(sent), n, None) for n, sent in enumerate(uploads, 1)],
        "source string, submission_id bigint, target string, rows bigint, position int, "
        "pre_error struct<rule:string,row:int,field:string>")
    stored = spark.createDataFrame([("departments", *d) for d in current.items()],
                                   "target string, id bigint, name string")
    result = replay_dimensions(subs, staged, stored)
    want = {n for n, sent in enumerate(uploads, 1)
            if S._dimension_step(current, [dict(row_no=k, id=i, name=name)
                                           for k, (i, name) in enumerate(sent)]) is None}
    assert {r["position"] for r in result.outcomes.where("accepted").collect()} == want
    assert {r["id"]: r["name"] for r in result.final.collect()} == current
    assert 3 < len(want) < 37


def test_check_unique_names_reports_kept_stored_clash(spark):
    from hirelytics.operators import checks as K
    # Made-up departments where ids 1 and 2 share a name; upload 1 leaves
    # them, upload 2 renames id 2, upload 3 adds a third holder.
    departments = spark.createDataFrame([(1, "Sales"), (2, "Sales")], "id bigint, department string")
    job_table = spark.createDataFrame([(1, "Nurse")], "id bigint, job string")
    t = datetime(2024, 7, 1)
    feed = spark.createDataFrame(
        [(1, 1, t, "4", "Ops"), (2, 1, t, "2", "Support"), (3, 1, t, "5", "Sales")],
        "upload_id bigint, row_no int, received_at timestamp, id string, department string")
    empty_jobs = spark.createDataFrame([], "upload_id bigint, row_no int, received_at timestamp, "
                                           "id string, job string")
    dept = K.dimension_feed_staging(feed, "departments", "department", "department_feed")
    job = K.dimension_feed_staging(empty_jobs, "jobs", "job", "job_feed")
    got = {(r["upload_id"], r["name"]): list(r["ids"]) for r in
           K.check_unique_names(dept, departments, job, job_table).collect()}
    assert got == {(1, "Sales"): [1, 2], (3, "Sales"): [1, 2, 5]}
