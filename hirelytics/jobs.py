"""Runnable jobs: each reads the tables of a folder and returns a DataFrame.

Every function here takes ``(spark, folder)`` plus optional parameters, so a
scheduler or a notebook can call it directly.  The heavy lifting lives in
``plans``, ``operators``, ``sources`` and ``sinks``; these functions only
wire tables to operators.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelytics.operators import checks as K
from hirelytics.operators import cleaning as C
from hirelytics.plans import changelog as CL
from hirelytics.plans import database_load as DL
from hirelytics.plans import history as H
from hirelytics.plans import loads as L
from hirelytics.plans import migration as MG
from hirelytics.plans import monthly as MO
from hirelytics.plans import replay_log as RL
from hirelytics.plans import reports as R
from hirelytics.plans import resubmission as RB
from hirelytics.plans import resumable as RS
from hirelytics.plans import submissions as SB
from hirelytics.session import materialize, scratch_path, stopped_after
from hirelytics.sinks import files as FS
from hirelytics.sources import csv_files as CF
from hirelytics.sources import json_batches as JB
from hirelytics.sources import sql as SQ
from hirelytics.streaming import loader as ST
from hirelytics.sources.tables import (
    read_departments,
    read_hires,
    read_jobs,
    read_stored,
    read_table,
)
from hirelytics.functions.timestamps import iso_utc_text
from hirelytics.specs import DEFAULT_YEAR, DEPARTMENTS, HIRE_FIELDS, HIRES, JOBS, MAX_BATCH_ROWS

_log = logging.getLogger(__name__)

# -- reports over the stored tables ------------------------------------------------


def filter_hire_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.filter_hire_year(read_hires(spark, folder), year)


def utc_year_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return R.utc_year_quarter(read_hires(spark, folder))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return R.star_join(*read_stored(spark, folder))


def enrich_hires(spark: SparkSession, folder: str) -> DataFrame:
    return R.enrich_hires(*read_stored(spark, folder))


def quarter_pivot_counts(spark: SparkSession, folder: str,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    return R.quarter_pivot_counts(read_hires(spark, folder), year)


def hires_per_department(spark: SparkSession, folder: str,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    return R.hires_per_department(read_hires(spark, folder),
                                  read_departments(spark, folder), year)


def mean_hires(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.mean_hires(hires_per_department(spark, folder, year))


def above_mean_join(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.above_mean_join(hires_per_department(spark, folder, year))


def hires_by_quarter(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.hires_by_quarter(*read_stored(spark, folder), year)


def departments_above_mean(spark: SparkSession, folder: str,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    return R.departments_above_mean(read_hires(spark, folder),
                                    read_departments(spark, folder), year)


def sort_alphabetical(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.sort_alphabetical(hires_by_quarter(spark, folder, year))


def sort_by_count(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return R.sort_by_count(departments_above_mean(spark, folder, year))


def departments_above_mean_with_empty(spark: SparkSession, folder: str,
                                      year: int = DEFAULT_YEAR) -> DataFrame:
    return R.departments_above_mean_with_empty(read_hires(spark, folder),
                                               read_departments(spark, folder), year)


def hires_by_quarter_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return R.hires_by_quarter_all_years(*read_stored(spark, folder))


def hires_per_department_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.hires_per_department_by_year(read_hires(spark, folder),
                                          read_departments(spark, folder))


def departments_above_mean_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.departments_above_mean_by_year(read_hires(spark, folder),
                                            read_departments(spark, folder))


def undated_hires(spark: SparkSession, folder: str) -> DataFrame:
    return R.undated_hires(*read_stored(spark, folder))


# -- cleaning and checks over the hire feed ------------------------------------------

def _hire_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hire_feed")


def _typed_feed(spark: SparkSession, folder: str, keep: bool = False) -> DataFrame:
    """The typed hire feed.  Spark computes only the columns that are used.
    Jobs that read it several times ``keep`` it, as parsing is the costliest step."""
    typed = C.type_hire_rows(C.hire_feed_staging(_hire_feed(spark, folder)))
    return materialize(typed) if keep else typed


def drop_landing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_landing_duplicates(_hire_feed(spark, folder))


def normalize_fields(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalize_fields(C.hire_feed_staging(_hire_feed(spark, folder)))


def coerce_int_keys(spark: SparkSession, folder: str) -> DataFrame:
    return C.coerce_int_keys(_typed_feed(spark, folder))


def parse_hire_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_hire_timestamps(_typed_feed(spark, folder))


def fill_missing_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_missing_timestamps(_typed_feed(spark, folder))


def type_hire_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed staging table of the hire feed and return it read back."""
    out = out or scratch_path(spark, "typed_hire_feed")
    C.type_hire_feed(_typed_feed(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return K.validate_rows(_typed_feed(spark, folder, keep=True))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_foreign_keys(_typed_feed(spark, folder), read_departments(spark, folder),
                                read_jobs(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_primary_keys(_typed_feed(spark, folder), read_hires(spark, folder))


def load_receipt(spark: SparkSession, folder: str) -> DataFrame:
    return K.load_receipt(C.hire_feed_staging(_hire_feed(spark, folder)))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_not_null(read_hires(spark, folder))


def check_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_stored_tables(*read_stored(spark, folder))


def violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return K.violation_summary(_typed_feed(spark, folder, keep=True), read_departments(spark, folder),
                               read_jobs(spark, folder), read_hires(spark, folder))


def _dimension_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    dept = K.dimension_feed_staging(read_table(spark, folder, "department_feed"),
                                    DEPARTMENTS, "department", "department_feed")
    job = K.dimension_feed_staging(read_table(spark, folder, "job_feed"),
                                   JOBS, "job", "job_feed")
    return dept, job


def check_unique_names(spark: SparkSession, folder: str) -> DataFrame:
    dept, job = _dimension_feeds(spark, folder)
    return K.check_unique_names(dept, read_departments(spark, folder), job,
                                read_jobs(spark, folder))


# -- loads of the hire feed -------------------------------------------------------------

def _write_table(df: DataFrame, out: str) -> DataFrame:
    """Write ``df`` as Parquet at ``out`` (which must not exist yet) and
    return it read back, so later steps start from the written table."""
    df.write.mode("errorifexists").parquet(out)
    return df.sparkSession.read.parquet(out)


def _feed_load(spark: SparkSession, folder: str, feed: DataFrame | None = None):
    feed = feed if feed is not None else _hire_feed(spark, folder)
    hires, departments, jobs_df = read_stored(spark, folder)
    return L.load_hire_feed(feed, hires, departments, jobs_df)


def load_hire_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply every hire upload in arrival order; write and return the final
    hired_employees.  The table ``<out>_outcomes`` holds each upload's receipt or
    first error."""
    load = _feed_load(spark, folder)
    out = out or scratch_path(spark, "hired_employees")
    _write_table(L.hire_outcomes(load), f"{out.rstrip('/')}_outcomes")
    return _write_table(load.replay.final, out)


def load_batch(spark: SparkSession, folder: str, upload_id: int | None = None,
               out: str | None = None) -> DataFrame:
    """Merge one hire upload (by default the first to arrive) into the stored
    hires, all or nothing, and return the resulting table.  It is written only if
    the upload is accepted; ``<out>_outcomes`` holds its receipt or first error."""
    feed = _hire_feed(spark, folder)
    if upload_id is None:
        first = feed.agg(F.min(F.struct("received_at", "upload_id")).alias("f")).first()
        if first["f"] is None:
            return read_hires(spark, folder)
        upload_id = first["f"]["upload_id"]
    load = _feed_load(spark, folder, feed.where(F.col("upload_id") == upload_id))
    out = out or scratch_path(spark, "hired_employees")
    outcome = _write_table(L.hire_outcomes(load), f"{out.rstrip('/')}_outcomes").first()
    if not outcome or not outcome["accepted"]:
        return read_hires(spark, folder)
    return _write_table(load.replay.final, out)


def hire_upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return L.hire_outcomes(_feed_load(spark, folder))


def quarantine_rejected_uploads(spark: SparkSession, folder: str,
                                out: str | None = None) -> DataFrame:
    """Load the hire feed; write the loaded hires and the quarantined rows of
    rejected uploads; return the quarantined rows."""
    load = _feed_load(spark, folder)
    base = out or scratch_path(spark, "quarantine_load")
    _write_table(load.replay.final, f"{base}/hired_employees")
    return _write_table(L.quarantine(load), f"{base}/quarantine")


def prepare_resubmission(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the hire feed, then sort the rows of rejected uploads: those to send again are
    written as CSV files that will load, those to repair to a table with their faults.
    Return each row's status and faults."""
    load = _feed_load(spark, folder)
    judged = materialize(RB.sort_rejected_rows(load, read_departments(spark, folder),
                                               read_jobs(spark, folder)))
    RB.write_resubmission(load, judged, (out or scratch_path(spark, "resubmission")).rstrip("/"))
    return judged.select(F.col("submission_id").alias("upload_id"), "row_no", "status", "faults")


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return L.upsert_change_counts(_feed_load(spark, folder), read_hires(spark, folder))


def upsert_hires(spark: SparkSession, folder: str) -> DataFrame:
    return L.upsert_hires(_hire_feed(spark, folder), read_hires(spark, folder))


def append_with_generated_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.append_with_generated_ids(_hire_feed(spark, folder), read_hires(spark, folder))


# -- JSON batches and CSV files ---------------------------------------------------------------

def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hire_batches")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    # A file id appears once per file; rows landed twice are one file.
    return read_table(spark, folder, "upload_files").dropDuplicates(["file_id"])


def json_batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return JB.json_batch_ingest(_batches(spark, folder))


def conform_to_table(spark: SparkSession, folder: str) -> DataFrame:
    return JB.conform_to_table(_batches(spark, folder))


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return CF.csv_ingest(_files(spark, folder))


def check_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    checks = CF.file_checks(_files(spark, folder))
    return checks.select("file_id", F.col("reason").isNull().alias("ok"), "reason")


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    known = JB.KNOWN_TABLES
    files = CF.file_checks(_files(spark, folder)).where(F.col("target_table").isin(*known))
    file_missing = JB.missing_required(
        F.col("target_table"),
        F.when(F.col("valid_utf8") & ~F.col("long_row") & (F.col("data_rows") > 0),
               F.col("header")).otherwise(F.array().cast("array<string>")))
    from_files = files.select(F.lit("upload_files").alias("source"),
                              F.col("file_id").alias("submission_id"),
                              F.col("target_table").alias("target"), file_missing.alias("missing"))
    batches = JB.batch_summary(_batches(spark, folder)).where(F.col("target").isin(*known))
    from_batches = batches.select(F.lit("hire_batches").alias("source"),
                                  F.col("batch_id").alias("submission_id"), "target",
                                  JB.missing_required(F.col("target"), F.col("first_keys"))
                                  .alias("missing"))
    out = from_files.unionByName(from_batches)
    return out.withColumn("ok", F.size("missing") == 0)


def check_batch_size(spark: SparkSession, folder: str) -> DataFrame:
    feed = (C.hire_feed_staging(_hire_feed(spark, folder))
            .groupBy("submission_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("hire_feed").alias("source"), "submission_id", "rows"))
    batches = JB.batch_summary(_batches(spark, folder)).select(
        F.lit("hire_batches").alias("source"), F.col("batch_id").alias("submission_id"), "rows")
    checks = CF.file_checks(_files(spark, folder))
    readable = F.col("valid_utf8") & ~F.col("long_row")
    files = checks.select(F.lit("upload_files").alias("source"),
                          F.col("file_id").alias("submission_id"),
                          F.when(readable, F.col("data_rows")).otherwise(F.lit(0)).alias("rows"))
    out = feed.unionByName(batches).unionByName(files)
    return out.select("source", "submission_id", F.col("rows").cast("bigint").alias("rows"),
                      F.col("rows").between(1, MAX_BATCH_ROWS).alias("ok"))


# -- replay of every source ------------------------------------------------------------------

ALL_SOURCES = ("department_feed", "job_feed", "hire_feed", "hire_batches", "upload_files")


def all_submissions(spark: SparkSession, folder: str,
                    sources: tuple[str, ...] = ALL_SOURCES) -> SB.Submissions:
    """The submissions of the named sources of a folder, in replay shape."""
    parts = []
    if "department_feed" in sources:
        parts.append(SB.dimension_feed(read_table(spark, folder, "department_feed"),
                                       DEPARTMENTS, "department", "department_feed"))
    if "job_feed" in sources:
        parts.append(SB.dimension_feed(read_table(spark, folder, "job_feed"),
                                       JOBS, "job", "job_feed"))
    if "hire_feed" in sources:
        parts.append(SB.hire_feed(_hire_feed(spark, folder)))
    if "hire_batches" in sources:
        parts.append(SB.json_batches(_batches(spark, folder)))
    if "upload_files" in sources:
        parts.append(SB.csv_files(_files(spark, folder)))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def _replay(spark: SparkSession, folder: str, sources=ALL_SOURCES) -> RL.LoadResult:
    return RL.replay_submissions(all_submissions(spark, folder, sources),
                                 *read_stored(spark, folder))


def replay_load_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply every submission of every source in arrival order; write and
    return the final departments, jobs and hired_employees."""
    result = _replay(spark, folder)
    tables = RL.write_load(result, out or scratch_path(spark, "replay"))
    return RL.table_rows(*tables)


def upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """For every submission: its place in the replay, whether it was
    accepted, its receipt, and the first error that rejected it."""
    return RL.outcome_rows(_replay(spark, folder).outcomes)


def load_json_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply every JSON batch in arrival order; write the final tables and
    return the final hired_employees."""
    result = _replay(spark, folder, ("hire_batches",))
    hires, _, _ = RL.write_load(result, out or scratch_path(spark, "json_load"))
    return hires


def load_csv_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply every uploaded CSV file in arrival order; write and return the
    final tables."""
    result = _replay(spark, folder, ("upload_files",))
    return RL.table_rows(*RL.write_load(result, out or scratch_path(spark, "csv_load")))


def load_all(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the CSV files one after another and stop at the first that
    fails; write the tables as the loaded files left them; report each
    file's status."""
    stored = read_stored(spark, folder)
    result = RL.replay_submissions(SB.csv_files(_files(spark, folder)), *stored)
    outcomes = result.outcomes
    stop = outcomes.where(~F.col("accepted")).agg(F.min("position").alias("p")).first()["p"]
    kept = result if stop is None else RL.result_before(result, stop, *stored)
    RL.write_load(kept, out or scratch_path(spark, "load_all"))
    status = F.lit("loaded") if stop is None else (
        F.when(F.col("position") < stop, F.lit("loaded"))
        .when(F.col("position") == stop, F.lit("rejected")).otherwise(F.lit("not_attempted")))
    return outcomes.select(F.col("submission_id").alias("file_id"), "position",
                           status.alias("status"),
                           F.when(status == "loaded", F.col("rows")).cast("bigint").alias("inserted"))


def upsert_dimension(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the department and job feeds upload by upload; write the final
    dimensions and return them as (dimension, id, name)."""
    sub = all_submissions(spark, folder, ("department_feed", "job_feed"))
    result = RL.replay_dimension_submissions(sub, read_departments(spark, folder),
                                             read_jobs(spark, folder))
    out = (out or scratch_path(spark, "dimensions")).rstrip("/")
    _write_table(RL.outcome_rows(result.outcomes), f"{out}/outcomes")
    final = materialize(result.final)
    for table, name in ((DEPARTMENTS, "department"), (JOBS, "job")):
        _write_table(final.where(F.col("target") == table).select("id", F.col("name").alias(name)),
                     f"{out}/{table}.parquet")
    return final.select(F.col("target").alias("dimension"), "id", "name")


def hires_by_quarter_after_load(spark: SparkSession, folder: str,
                                year: int = DEFAULT_YEAR) -> DataFrame:
    """Replay every submission, then report hires by quarter for ``year``
    over the resulting tables."""
    result = _replay(spark, folder)
    h, d, j = RL.write_load(result, scratch_path(spark, "replay"))
    return R.hires_by_quarter(h, d, j, year)


def resume_load(spark: SparkSession, folder: str, state: str, chunk_size: int | None = 25,
                max_chunks: int | None = None) -> DataFrame:
    """Load every submission resumably: progress is committed under ``state`` after the
    first ``chunk_size`` submissions and then in growing steps, and a run started again
    on the same state continues where the last committed step ended."""
    tables = RS.resume_load(all_submissions(spark, folder), *read_stored(spark, folder),
                            state, chunk_size, max_chunks)
    return RL.table_rows(*tables)


def resume_load_after_stop(spark: SparkSession, folder: str, state: str | None = None,
                           chunk_size: int | None = 25, stop_after: float = 15) -> DataFrame:
    """Rehearse a failure: stop the resumable load after so many seconds, wherever it is then,
    start it again on the same state, and return the final tables."""
    state, group = state or scratch_path(spark, "resumable"), f"load-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "load to be stopped")
    try:
        stopped_after(spark, stop_after, group, lambda: resume_load(spark, folder, state, chunk_size))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return resume_load(spark, folder, state, chunk_size)


def migrate_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Move the stored tables into new, empty ones through CSV files that the loader accepts,
    check that every row arrived, and return the new tables."""
    return RL.table_rows(*MG.move_tables(*read_stored(spark, folder),
                                         (out or scratch_path(spark, "migration")).rstrip("/")))


# -- report files -------------------------------------------------------------------------

_QUARTER_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()), T.StructField("job", T.StringType()),
    *[T.StructField(q, T.LongType()) for q in R.QUARTERS]])
_ABOVE_MEAN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("department", T.StringType()),
    T.StructField("hired", T.LongType())])


def _report_folder(spark: SparkSession, out: str | None, label: str) -> str:
    return out or scratch_path(spark, label)


def hires_by_quarter_csv(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                         out: str | None = None) -> DataFrame:
    """Write hires_by_quarter_<year>.csv and return its lines."""
    report = hires_by_quarter(spark, folder, year)
    path = FS.write_report_csv(report, R.alphabetical_order("department", "job"),
                               _report_folder(spark, out, "reports"), f"hires_by_quarter_{year}.csv")
    return FS.read_lines(spark, path, "\r\n")


def departments_above_mean_csv(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                               out: str | None = None) -> DataFrame:
    """Write departments_above_mean_<year>.csv and return its lines."""
    report = departments_above_mean(spark, folder, year)
    path = FS.write_report_csv(report, R.count_order(), _report_folder(spark, out, "reports"),
                               f"departments_above_mean_{year}.csv")
    return FS.read_lines(spark, path, "\r\n")


def _quarter_json(report: DataFrame, year: int, out_folder: str) -> str:
    return FS.write_report_json(report, R.alphabetical_order("department", "job"), out_folder,
                                f"metrics_hires_by_quarter_{year}.json")


def _above_mean_json(report: DataFrame, year: int, out_folder: str) -> str:
    return FS.write_report_json(report, R.count_order(), out_folder,
                                f"metrics_departments_above_mean_{year}.json")


def hires_by_quarter_json(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                          out: str | None = None) -> DataFrame:
    """Write metrics_hires_by_quarter_<year>.json and return it read back."""
    path = _quarter_json(hires_by_quarter(spark, folder, year), year, _report_folder(spark, out, "reports"))
    return FS.read_json_array(spark, path, _QUARTER_SCHEMA)


def departments_above_mean_json(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                                out: str | None = None) -> DataFrame:
    """Write metrics_departments_above_mean_<year>.json and return it read back."""
    path = _above_mean_json(departments_above_mean(spark, folder, year), year,
                            _report_folder(spark, out, "reports"))
    return FS.read_json_array(spark, path, _ABOVE_MEAN_SCHEMA)


def export_metrics(spark: SparkSession, folder: str, out: str | None = None,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """Write both yearly reports as JSON files into ``out`` (created if
    absent) and report how many records each holds."""
    out_folder = _report_folder(spark, out, "metrics")
    quarter = FS.read_json_array(spark, _quarter_json(hires_by_quarter(spark, folder, year), year,
                                                      out_folder), _QUARTER_SCHEMA)
    above = FS.read_json_array(spark, _above_mean_json(departments_above_mean(spark, folder, year),
                                                       year, out_folder), _ABOVE_MEAN_SCHEMA)
    counts = [
        quarter.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"hires_by_quarter_{year}").alias("report"),
            F.lit(f"metrics_hires_by_quarter_{year}.json").alias("file"), "rows"),
        above.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(f"departments_above_mean_{year}").alias("report"),
            F.lit(f"metrics_departments_above_mean_{year}.json").alias("file"), "rows"),
    ]
    return counts[0].unionByName(counts[1])


def monthly_load_and_export(spark: SparkSession, folder: str, out: str | None = None,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    """Run the monthly cycle for every month with submissions that has not run yet: load them
    into the tables left by the month before, then write both yearly reports into ``out``, over
    those of the month before.  Tables, outcomes and the ledger of the runs, which is returned,
    stay under ``<out>/runs``."""
    out = (out or scratch_path(spark, "monthly")).rstrip("/")

    def export(hires: DataFrame, departments: DataFrame, jobs_df: DataFrame) -> tuple[int, int]:
        quarter = _quarter_json(R.hires_by_quarter(hires, departments, jobs_df, year), year, out)
        above = _above_mean_json(R.departments_above_mean(hires, departments, year), year, out)
        return (FS.read_json_array(spark, quarter, _QUARTER_SCHEMA).count(),
                FS.read_json_array(spark, above, _ABOVE_MEAN_SCHEMA).count())

    return MO.run_months(all_submissions(spark, folder), read_stored(spark, folder),
                         f"{out}/runs", export)


# -- SQL database ---------------------------------------------------------------------------

def _database(spark: SparkSession, url: str | None) -> str:
    return url or SQ.embedded_url(f"hirelytics_{uuid.uuid4().hex[:8]}")


def _faulty_tables(stored: tuple[DataFrame, DataFrame, DataFrame]) -> set[str]:
    """The names of the stored tables that break a constraint."""
    names = K.check_stored_tables(*stored).select("table_name").distinct()
    return {r["table_name"] for r in names.collect()}  # at most three


def publish_tables_sql(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Publish the stored tables that pass their checks to a SQL database (keys, unique
    names and references declared) and return the rows read back, instants as ISO-8601 UTC
    text.  A table that breaks a constraint is held back and named in the log; so are the
    hires unless both dimensions are published."""
    url = _database(spark, url)
    stored = read_stored(spark, folder)
    held = _faulty_tables(stored)
    if held:
        held.add(HIRES)
        _log.warning("tables not published, as they or those they refer to fail their checks: %s",
                     ", ".join(sorted(held)))
    SQ.publish_tables(*stored, url, only=tuple({DEPARTMENTS, JOBS, HIRES} - held))
    rows = RL.table_rows(*SQ.read_tables(spark, url, partitions=spark.sparkContext.defaultParallelism))
    return rows.withColumn("hire_datetime", iso_utc_text(F.col("hire_datetime")))


def load_submissions_sql(spark: SparkSession, folder: str, url: str | None = None,
                         step_size: int = 1000, max_steps: int | None = None) -> DataFrame:
    """Load every submission into the hiring tables of a SQL database, in place, and return
    the tables read back.  A database without a load starts with the stored tables of the
    folder.  Progress is kept there with every ``step_size`` submissions, so a load that was
    stopped goes on when it is called again; ``max_steps`` stops it early.  If the stored
    tables break a constraint, nothing is loaded."""
    url = _database(spark, url)
    stored = read_stored(spark, folder)
    if faulty := _faulty_tables(stored):
        _log.warning("nothing loaded, as tables fail their checks: %s", ", ".join(sorted(faulty)))
        return RL.table_rows(*[t.limit(0) for t in stored])
    sub = all_submissions(spark, folder)
    DL.prepare_database(stored, sub.dim_rows.select("name"), url)
    DL.load_submissions(sub, url, step_size=step_size, max_steps=max_steps)
    return RL.table_rows(*SQ.read_tables(spark, url, partitions=spark.sparkContext.defaultParallelism))


def read_tables_sql(spark: SparkSession, folder: str, url: str | None = None,
                    year: int = DEFAULT_YEAR) -> DataFrame:
    """Publish the stored tables, read them back from the database in
    parallel ranges of id, and report hires by quarter over them."""
    url = _database(spark, url)
    SQ.publish_tables(*read_stored(spark, folder), url)
    h, d, j = SQ.read_tables(spark, url, partitions=spark.sparkContext.defaultParallelism)
    return R.hires_by_quarter(h, d, j, year)


def publish_reports_sql(spark: SparkSession, folder: str, url: str | None = None,
                        year: int = DEFAULT_YEAR) -> DataFrame:
    """Write both yearly reports to tables of a SQL database, replacing their
    contents, and return the rows read back."""
    url = _database(spark, url)
    quarter_table, above_table = f"hires_by_quarter_{year}", f"departments_above_mean_{year}"
    quarters, above = hires_by_quarter(spark, folder, year), departments_above_mean(spark, folder, year)
    label = SQ.text_type(url, SQ.longest_text(read_departments(spark, folder).select("department"),
                                              read_jobs(spark, folder).select("job")))
    SQ.replace_table(quarters, url, quarter_table,
                     f"CREATE TABLE {quarter_table} (department {label}, job {label}, "
                     "q1 BIGINT, q2 BIGINT, q3 BIGINT, q4 BIGINT)")
    SQ.replace_table(above, url, above_table,
                     f"CREATE TABLE {above_table} (id BIGINT, department {label}, hired BIGINT)")
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    q = SQ.read_table(spark, url, quarter_table).select(
        F.lit(quarter_table).alias("report"), "department", "job",
        *[F.col(c).cast("bigint").alias(c) for c in R.QUARTERS],
        none_l.alias("id"), none_l.alias("hired"))
    a = SQ.read_table(spark, url, above_table).select(
        F.lit(above_table).alias("report"), "department", none_s.alias("job"),
        *[none_l.alias(c) for c in R.QUARTERS],
        F.col("id").cast("bigint").alias("id"), F.col("hired").cast("bigint").alias("hired"))
    return q.unionByName(a)


# -- streaming loads --------------------------------------------------------------------------

_OUTCOMES = ("source string, submission_id bigint, accepted boolean, inserted bigint, "
             "error_rule string, error_row int, error_field string")
_QUARANTINE = ("source string, submission_id bigint, row_no int, "
               + ", ".join(f"{f} string" for f in HIRE_FIELDS) + ", reason string")


def _stream_load(spark: SparkSession, folder: str, source, state: str | None = None,
                 max_files: int | None = None, year: int = DEFAULT_YEAR,
                 stop_after: float | None = None) -> ST.StreamLoader:
    """Stream ``source`` from the folder into a fresh or given state folder
    until the available input is processed, or for ``stop_after`` seconds; return the loader."""
    state = state or scratch_path(spark, f"stream_{source.table}")
    loader = ST.StreamLoader(source, f"{state}/state", *read_stored(spark, folder), year=year)
    query = ST.run_stream(ST.table_stream(spark, folder, source.table, max_files), loader,
                          f"{state}/checkpoint")
    if stop_after is None:
        query.awaitTermination()
    else:
        stopped_after(spark, stop_after, loader.group, query.awaitTermination)
    return loader


def stream_hire_feed_load(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Load hire uploads as they land; return the current hired_employees."""
    return _stream_load(spark, folder, ST.HIRE_FEED, state).tables(spark)[0]


def stream_upload_outcomes(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each hire upload's outcome as decided by the streaming load."""
    loader = _stream_load(spark, folder, ST.HIRE_FEED, state)
    return loader.records(spark, CL.OUTCOMES, _OUTCOMES).select(
        F.col("submission_id").alias("upload_id"), "accepted", "inserted", "error_rule",
        "error_row", "error_field")


def stream_quarter_counts(spark: SparkSession, folder: str, state: str | None = None,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    """The hires-by-quarter report kept current by the streaming load.  Its state also holds
    the counts right after each upload."""
    return _stream_load(spark, folder, ST.HIRE_FEED, state, year=year).report(spark)


def stream_quarantine(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Rows of uploads rejected by the streaming load, with the reason."""
    loader = _stream_load(spark, folder, ST.HIRE_FEED, state)
    return loader.records(spark, ST.QUARANTINE, _QUARANTINE).select(
        F.col("submission_id").alias("upload_id"), "row_no", *HIRE_FIELDS, "reason")


def stream_restart_from_checkpoint(spark: SparkSession, folder: str, state: str | None = None,
                                   stop_after: float = 8) -> DataFrame:
    """Rehearse a failure: stop the streaming hire load after so many seconds, wherever it is
    then, start it again on the same checkpoint and state, and return the final hires."""
    state = state or scratch_path(spark, "stream_restart")
    _stream_load(spark, folder, ST.HIRE_FEED, state, stop_after=stop_after)
    return _stream_load(spark, folder, ST.HIRE_FEED, state).tables(spark)[0]


def stream_json_batches_load(spark: SparkSession, folder: str,
                             state: str | None = None) -> DataFrame:
    """Load JSON batches as they arrive; return the current hired_employees."""
    return _stream_load(spark, folder, ST.HIRE_BATCHES, state).tables(spark)[0]


def stream_csv_files_load(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Load CSV files as they are uploaded; return the three current tables."""
    return RL.table_rows(*_stream_load(spark, folder, ST.UPLOAD_FILES, state).tables(spark))


def stream_lag(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """How long each hire upload waited between its arrival and the first published state of
    the streaming load that had taken in all its rows."""
    loader = _stream_load(spark, folder, ST.HIRE_FEED, state)
    lags = ST.upload_lags(spark, loader, read_table(spark, folder, "hire_feed").schema)
    outcomes = loader.records(spark, CL.OUTCOMES, _OUTCOMES).select("submission_id", "accepted")
    return lags.join(outcomes, "submission_id").select(
        F.col("submission_id").alias("upload_id"), F.col("arrival").alias("received_at"),
        "accepted", "applied_at", "lag_ms")


# -- audits of a replay --------------------------------------------------------------------

def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every submission and list each state every department and job
    id passed through: stored, inserted, renamed or kept, with the
    submission and position that set it."""
    hires, departments, jobs_df = read_stored(spark, folder)
    result = RL.replay_submissions(all_submissions(spark, folder), hires, departments, jobs_df)
    return RL.dimension_history(result, departments, jobs_df)


def generated_id_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every submission and list the key given to each accepted row
    that was submitted without one."""
    return RL.generated_id_assignments(_replay(spark, folder))


def hire_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replay every submission; write and return every version of every hire, with the
    submission that set it and the positions between which it held."""
    history = H.hire_history(read_hires(spark, folder), _replay(spark, folder).hire_replay.writes)
    return _write_table(history, out or scratch_path(spark, "hire_history"))


def explain_report_changes(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Replay every submission and list how each one moved the hires-by-quarter counts of
    ``year``: hires that entered and left each department, job and quarter."""
    writes = _replay(spark, folder).hire_replay.writes
    return H.report_changes(read_hires(spark, folder), writes, year)
