"""The monthly cycle against one load of everything."""

from __future__ import annotations

import json
import os

from helpers import rows
from hirelytics import jobs
from hirelytics.plans import monthly as MO
from hirelytics.plans import reports as R


def test_months_end_like_one_load(spark, small, out_dir, monkeypatch):
    want = rows(jobs.replay_load_log(spark, small, out=f"{out_dir}/whole"))
    outcomes = spark.read.parquet(f"{out_dir}/whole/outcomes")
    first = jobs.all_submissions(spark, small).subs.selectExpr("min(arrival)").first()[0]

    # The first attempt breaks off while the reports of the second month are written.
    write, calls = R.departments_above_mean, []

    def break_off(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(*args)

    monkeypatch.setattr(R, "departments_above_mean", break_off)
    try:
        jobs.monthly_load_and_export(spark, small, f"{out_dir}/out")
        raise AssertionError("was not stopped")
    except RuntimeError:
        monkeypatch.undo()
    runs = MO.completed_runs(spark, f"{out_dir}/out/runs")
    assert list(runs) == [first.year * 100 + first.month]

    ledger = jobs.monthly_load_and_export(spark, small, f"{out_dir}/out").orderBy("month").collect()
    runs = MO.completed_runs(spark, f"{out_dir}/out/runs")
    assert [int(r["month"].replace("-", "")) for r in ledger] == sorted(runs) and len(runs) > 1
    assert sum(r["accepted"] for r in ledger) == outcomes.where("accepted").count()
    assert sum(r["rejected"] for r in ledger) == outcomes.where("not accepted").count()
    assert sum(r["inserted"] for r in ledger) == outcomes.selectExpr("sum(inserted)").first()[0]
    last = runs[max(runs)]
    got = jobs.RL.table_rows(*[spark.read.parquet(f"{last}/{t}.parquet")
                               for t in ("hired_employees", "departments", "jobs")])
    assert rows(got) == want
    with open(f"{out_dir}/out/metrics_hires_by_quarter_2021.json", encoding="utf-8") as file:
        assert len(json.load(file)) == ledger[-1]["quarter_rows"]
    assert not [f for f in os.listdir(f"{out_dir}/out") if f.startswith("_")]
