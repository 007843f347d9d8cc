"""The scheduled cycle: each month's submissions loaded into the tables of the month before.

Every run has a folder ``run-<month>-...`` with the three tables as it left them, the outcome of
each of its submissions and, written last, its line of the ledger.  A run without that line was
interrupted; its month runs again, from the tables of the last complete run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelytics.functions.timestamps import utc_wall_clock
from hirelytics.plans import replay_log as RL
from hirelytics.plans.changelog import children, completed_at
from hirelytics.plans.submissions import Submissions
from hirelytics.session import materialize, scratch_path
from hirelytics.specs import DEPARTMENTS, HIRES, JOBS

LEDGER = "ledger"


def _by_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of submissions, saved in one folder for each month, so that a run reads its own."""
    path = scratch_path(rows.sparkSession, "months")
    rows.join(months, ["source", "submission_id"]).write.partitionBy("month").parquet(path)
    return rows.sparkSession.read.schema(f"{_ddl(rows)}, month int").parquet(path)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def completed_runs(spark, state: str) -> dict[int, str]:
    """The folder of each month (such as 202407) whose run is complete."""
    paths = [p for p in children(spark, state, "run-") if completed_at(spark, f"{p}/{LEDGER}")]
    return {int(p.rsplit("/", 1)[1].split("-")[1]): p for p in paths}


def run_months(sub: Submissions, stored: tuple[DataFrame, DataFrame, DataFrame], state: str,
               export: Callable[[DataFrame, DataFrame, DataFrame], tuple[int, int]]) -> DataFrame:
    """Run every UTC month in which submissions arrived and that has no complete run, oldest
    first.  ``export`` publishes the reports on the tables and returns how many records each
    has.  Returns the ledger: month, accepted, rejected, inserted, hires, quarter_rows and
    above_mean_rows."""
    spark, state = stored[0].sparkSession, state.rstrip("/")
    clock = utc_wall_clock(F.col("arrival"))
    subs = materialize(sub.subs.withColumn("month", (F.year(clock) * 100 + F.month(clock)).cast("int")))
    months = subs.select("source", "submission_id", "month")
    hire_rows, dim_rows = _by_month(sub.hire_rows, months), _by_month(sub.dim_rows, months)
    done = completed_runs(spark, state)
    for month in sorted(r["month"] for r in subs.select("month").distinct().collect()):
        if month in done:
            continue
        if done:
            last = done[max(done)]
            stored = tuple(spark.read.parquet(f"{last}/{t}.parquet") for t in (HIRES, DEPARTMENTS, JOBS))
        own = [df.where(F.col("month") == month).drop("month") for df in (subs, hire_rows, dim_rows)]
        result = RL.replay_submissions(Submissions(*own), *stored)
        out = f"{state}/run-{month}-{uuid.uuid4().hex[:8]}"
        tables = RL.write_load(replace(result, outcomes=materialize(result.outcomes)), out)
        quarter_rows, above_mean_rows = export(*tables)
        outcomes, accepted = spark.read.parquet(f"{out}/outcomes"), F.col("accepted")
        outcomes.agg(
            F.lit(f"{month // 100:04d}-{month % 100:02d}").alias("month"),
            F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("rejected"),
            F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
            F.lit(tables[0].count()).cast("bigint").alias("hires"),
            F.lit(quarter_rows).cast("bigint").alias("quarter_rows"),
            F.lit(above_mean_rows).cast("bigint").alias("above_mean_rows"),
        ).write.parquet(f"{out}/{LEDGER}")
        done[month] = out
    if not done:
        return spark.createDataFrame([], "month string, accepted bigint, rejected bigint, inserted bigint, "
                                         "hires bigint, quarter_rows bigint, above_mean_rows bigint")
    return spark.read.parquet(*[f"{path}/{LEDGER}" for path in done.values()])
