"""Replay of every submission from every source against the stored tables.

Dimension submissions are decided first (they depend only on each other);
their history tells when each department and job came to exist, so hire
references are checked against the dimensions as they stood at each hire
submission's position.  Hire submissions are decided next.  Both use the
set-based replay of ``operators.replay``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelytics.operators import cleaning as C
from hirelytics.operators import replay as RP
from hirelytics.plans.submissions import Submissions, stored_dimensions
from hirelytics.session import materialize
from hirelytics.sources.json_batches import KNOWN_TABLES
from hirelytics.specs import DEPARTMENTS, DIMENSIONS, HIRES, JOBS, MAX_BATCH_ROWS


@dataclass
class LoadResult:
    outcomes: DataFrame     # per submission of any source
    hires: DataFrame
    departments: DataFrame
    jobs: DataFrame
    hire_replay: RP.HireReplay
    dimension_replay: RP.DimensionReplay


def replay_submissions(sub: Submissions, hires: DataFrame, departments: DataFrame,
                       jobs: DataFrame, max_rows: int | None = MAX_BATCH_ROWS) -> LoadResult:
    subs = materialize(RP.number_submissions(sub.subs))
    known = F.coalesce(F.col("target").isin(*KNOWN_TABLES), F.lit(False))
    dim_subs = subs.where(known & F.col("target").isin(*DIMENSIONS))
    hire_subs = subs.where(known & (F.col("target") == HIRES))
    other = subs.where(~known)

    dims = RP.replay_dimensions(dim_subs, sub.dim_rows, stored_dimensions(departments, jobs),
                                max_rows)
    typed = materialize(C.type_hire_rows(sub.hire_rows))
    hire = RP.replay_hires(hire_subs, typed, hires, dims.first, max_rows)

    other_out = (other.withColumn("error", F.coalesce("pre_error", RP._error("unknown_table")))
                 .withColumn("accepted", F.lit(False)).drop("pre_error"))
    cols = ["source", "submission_id", "position", "target", "rows", "accepted", "error"]
    outcomes = (dims.outcomes.select(*cols).unionByName(hire.outcomes.select(*cols))
                .unionByName(other_out.select(*cols)))
    return LoadResult(
        outcomes=outcomes,
        hires=hire.final,
        **_dimension_tables(materialize(dims.final)),
        hire_replay=hire,
        dimension_replay=dims,
    )


def result_before(result: LoadResult, stop: int, hires: DataFrame, departments: DataFrame,
                  jobs: DataFrame) -> LoadResult:
    """The load as it stood just before position ``stop``, from the stored tables and
    the writes decided already.  Later submissions never change earlier decisions."""
    earlier = F.col("position") < stop
    hire = replace(result.hire_replay, writes=result.hire_replay.writes.where(earlier))
    dims = replace(result.dimension_replay, writes=result.dimension_replay.writes.where(earlier))
    named = (stored_dimensions(departments, jobs).withColumn("position", F.lit(0))
             .unionByName(dims.writes.select("target", "id", "name", "position"))
             .groupBy("target", "id").agg(F.max_by("name", "position").alias("name")))
    return LoadResult(
        outcomes=result.outcomes.where(earlier), hires=RP.apply_writes(hires, hire.writes),
        **_dimension_tables(named), hire_replay=hire, dimension_replay=dims)


def _dimension_tables(named: DataFrame) -> dict[str, DataFrame]:
    """The departments and jobs in (target, id, name)."""
    return {
        "departments": named.where(F.col("target") == DEPARTMENTS)
        .select("id", F.col("name").alias("department")),
        "jobs": named.where(F.col("target") == JOBS).select("id", F.col("name").alias("job")),
    }


def replay_dimension_submissions(sub: Submissions, departments: DataFrame, jobs: DataFrame,
                                 max_rows: int | None = MAX_BATCH_ROWS) -> RP.DimensionReplay:
    """Apply submissions to departments and jobs alone, without reading any hires."""
    subs = materialize(RP.number_submissions(sub.subs))
    return RP.replay_dimensions(subs, sub.dim_rows, stored_dimensions(departments, jobs), max_rows)


def outcome_rows(outcomes: DataFrame) -> DataFrame:
    """Outcomes in report form: receipt for accepted submissions, first
    error for rejected ones."""
    return outcomes.select(
        "source", "submission_id", "position", "accepted",
        F.when(F.col("accepted"), F.col("rows")).cast("bigint").alias("inserted"),
        F.col("error.rule").alias("error_rule"), F.col("error.row").alias("error_row"),
        F.col("error.field").alias("error_field"))


def table_rows(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The three tables in one long form: table_name, id, name and, for
    hires, hire_datetime, department_id and job_id."""
    none_ts = F.lit(None).cast("timestamp")
    none_id = F.lit(None).cast("bigint")
    return (hires.select(F.lit(HIRES).alias("table_name"), "id", "name", "hire_datetime",
                         "department_id", "job_id")
            .unionByName(departments.select(F.lit(DEPARTMENTS).alias("table_name"), "id",
                                            F.col("department").alias("name"),
                                            none_ts.alias("hire_datetime"),
                                            none_id.alias("department_id"), none_id.alias("job_id")))
            .unionByName(jobs.select(F.lit(JOBS).alias("table_name"), "id",
                                     F.col("job").alias("name"), none_ts.alias("hire_datetime"),
                                     none_id.alias("department_id"), none_id.alias("job_id"))))


def write_tables(result: LoadResult, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the three final tables under ``out`` and return them read back."""
    spark = result.hires.sparkSession
    written = []
    for name, df in ((HIRES, result.hires), (DEPARTMENTS, result.departments),
                     (JOBS, result.jobs)):
        path = f"{out.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        written.append(spark.read.parquet(path))
    return written[0], written[1], written[2]


def write_load(result: LoadResult, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like ``write_tables``, with a table ``outcomes`` beside the others that holds each
    submission's receipt or first error."""
    outcome_rows(result.outcomes).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/outcomes")
    return write_tables(result, out)


def dimension_history(result: LoadResult, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every state of every department and job id: the stored name
    (position 0) and each accepted write, marked 'stored', 'inserted',
    'renamed' or 'kept'."""
    stored = (departments.select(F.lit(DEPARTMENTS).alias("dimension"), "id",
                                 F.col("department").alias("name"))
              .unionByName(jobs.select(F.lit(JOBS).alias("dimension"), "id",
                                       F.col("job").alias("name")))
              .select("*", F.lit(0).alias("position"), F.lit(None).cast("string").alias("source"),
                      F.lit(None).cast("bigint").alias("submission_id")))
    writes = result.dimension_replay.writes.select(
        F.col("target").alias("dimension"), "id", "name", "position", "source", "submission_id")
    states = stored.unionByName(writes)
    # One window partition per dimension id: its states number at most the
    # dimension submissions that wrote it.
    w = Window.partitionBy("dimension", "id").orderBy("position")
    prev = F.lag("name").over(w)
    first = F.row_number().over(w) == 1
    change = (F.when(F.col("position") == 0, F.lit("stored"))
              .when(first, F.lit("inserted"))
              .when(~prev.eqNullSafe(F.col("name")), F.lit("renamed"))
              .otherwise(F.lit("kept")))
    return states.withColumn("change", change).select(
        "dimension", "id", "position", "source", "submission_id", "name", "change")


def generated_id_assignments(result: LoadResult) -> DataFrame:
    """The key each row without an id received, per accepted submission."""
    writes = result.hire_replay.writes.where(F.col("generated"))
    return writes.select("source", "submission_id", "position", "row_no", "id")
