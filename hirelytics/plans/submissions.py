"""Every source's submissions in the shapes the replay takes.

A submission is one upload of a row feed, one JSON batch or one CSV file.
Each becomes one row of a submission table::

    source, submission_id, arrival, target, rows, pre_error

(``pre_error`` is the first error found before any row is read: unreadable
input, unknown table, size or missing columns) and its rows go to either the
hire staging shape or the dimension staging shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelytics.functions.keys import reference_key
from hirelytics.functions.text import clean_text
from hirelytics.operators import checks as K
from hirelytics.operators import cleaning as C
from hirelytics.operators.replay import ERROR_TYPE, _error, no_error
from hirelytics.session import materialize
from hirelytics.sources import csv_files as CF
from hirelytics.sources import json_batches as JB
from hirelytics.specs import DEPARTMENTS, DIMENSIONS, HIRE_FIELDS, HIRES, JOBS, MAX_BATCH_ROWS

SUB_COLUMNS = ["source", "submission_id", "arrival", "target", "rows", "pre_error"]
HIRE_STAGING = ["source", "submission_id", "arrival", "target", "row_no", *HIRE_FIELDS]
DIM_STAGING = ["source", "submission_id", "arrival", "target", "row_no", "txt_id", "id", "name"]


@dataclass
class Submissions:
    subs: DataFrame          # SUB_COLUMNS, one row per submission of any source
    hire_rows: DataFrame     # HIRE_STAGING
    dim_rows: DataFrame      # DIM_STAGING

    def union(self, other: "Submissions") -> "Submissions":
        return Submissions(self.subs.unionByName(other.subs),
                           self.hire_rows.unionByName(other.hire_rows),
                           self.dim_rows.unionByName(other.dim_rows))


def without_submissions(sub: Submissions, applied: DataFrame) -> Submissions:
    """All but the submissions whose (source, submission_id) are in ``applied``."""
    keys = ["source", "submission_id"]
    return Submissions(sub.subs.join(applied, keys, "left_anti"),
                       sub.hire_rows.join(applied, keys, "left_anti"),
                       sub.dim_rows.join(applied, keys, "left_anti"))


def _size_error(rows: Column, max_rows: int | None) -> Column:
    bad = rows < 1
    if max_rows is not None:
        bad = bad | (rows > max_rows)
    return F.when(bad, _error("batch_size"))


def _empty_hire_rows(spark) -> DataFrame:
    return spark.range(0).select(
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("bigint").alias("submission_id"),
        F.lit(None).cast("timestamp").alias("arrival"), F.lit(None).cast("string").alias("target"),
        F.lit(None).cast("int").alias("row_no"),
        *[F.lit(None).cast("string").alias(f) for f in HIRE_FIELDS])


def _empty_dim_rows(spark) -> DataFrame:
    return spark.range(0).select(
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("bigint").alias("submission_id"),
        F.lit(None).cast("timestamp").alias("arrival"), F.lit(None).cast("string").alias("target"),
        F.lit(None).cast("int").alias("row_no"), F.lit(None).cast("string").alias("txt_id"),
        F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("name"))


def _subs_from_rows(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("source", "submission_id", "target")
            .agg(F.min("arrival").alias("arrival"), F.count(F.lit(1)).alias("rows"))
            .withColumn("pre_error", no_error())
            .select(*SUB_COLUMNS))


def hire_feed(feed: DataFrame) -> Submissions:
    rows = C.hire_feed_staging(feed).select(*HIRE_STAGING)
    # Counting needs the keys of the landed rows only, not the staged rows.
    keys = feed.groupBy("upload_id", "row_no").agg(F.min("received_at").alias("arrival")).select(
        F.lit("hire_feed").alias("source"), F.col("upload_id").alias("submission_id"),
        F.lit(HIRES).alias("target"), "arrival")
    return Submissions(_subs_from_rows(keys), rows, _empty_dim_rows(feed.sparkSession))


def dimension_feed(feed: DataFrame, dimension: str, label: str, source: str) -> Submissions:
    rows = K.dimension_feed_staging(feed, dimension, label, source).select(*DIM_STAGING)
    return Submissions(_subs_from_rows(rows), _empty_hire_rows(feed.sparkSession), rows)


#: Payloads or files that one task parses, about.
TASK_TEXTS = 500


def _dealt(texts: DataFrame, key: str) -> DataFrame:
    """Payloads or files dealt evenly to tasks.  Thousands of rows can be in few, small
    partitions, which would leave their parsing and typing to as few cores."""
    count = texts.count()
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(max(min(count, cores), count // TASK_TEXTS + 1), key)


def json_batches(batches: DataFrame, max_rows: int | None = MAX_BATCH_ROWS) -> Submissions:
    # Payloads are parsed once; the summary and both record sets read the
    # kept variant column.
    batches = materialize(JB.parse_payloads(_dealt(batches, "batch_id")))
    summary = JB.batch_summary(batches)
    missing = JB.missing_required(F.col("target"), F.col("first_keys"))
    # These rows are read for invalid names and again by the load.
    hire_rows = materialize(JB.hire_batch_staging(batches))
    dim_rows = JB.dimension_batch_staging(batches)
    bad_names = (hire_rows.where("bad_name").select("submission_id", "row_no")
                 .unionByName(dim_rows.where("bad_name").select("submission_id", "row_no"))
                 .groupBy("submission_id").agg(F.min("row_no").alias("_bad_row")))
    label = F.when(F.col("target") == HIRES, F.lit("name")).otherwise(
        F.when(F.col("target") == DEPARTMENTS, F.lit("department")).otherwise(F.lit("job")))
    pre = F.coalesce(
        F.when(~F.col("readable"), _error("unreadable")),
        F.when(~F.col("target").isin(*JB.KNOWN_TABLES), _error("unknown_table")),
        _size_error(F.col("rows"), max_rows),
        F.when(F.size(missing) > 0, _error("missing_columns")),
        F.when(F.col("_bad_row").isNotNull(), _error("invalid_field", F.col("_bad_row"), label)),
    ).cast(ERROR_TYPE)
    subs = (summary.join(bad_names, summary["batch_id"] == bad_names["submission_id"], "left")
            .select(F.lit("hire_batches").alias("source"), F.col("batch_id").alias("submission_id"),
                    F.col("received_at").alias("arrival"), "target", "rows", pre.alias("pre_error")))
    dims = dim_rows.select("source", "submission_id", "arrival", "target", "row_no",
                           clean_text(F.col("txt_id")).alias("txt_id"), "name")
    dims = dims.withColumn("id", reference_key(F.col("txt_id"))).select(*DIM_STAGING)
    return Submissions(subs, hire_rows.select(*HIRE_STAGING), dims)


_FILE_RULES = {"invalid_utf8": "unreadable", "long_row": "unreadable",
               "no_data_rows": "missing_columns", "unknown_table": "unknown_table",
               "missing_columns": "missing_columns", "too_many_rows": "batch_size"}


def csv_files(files: DataFrame, max_rows: int | None = MAX_BATCH_ROWS) -> Submissions:
    # Files are parsed once; checks and rows both read the kept records.
    checks = CF.checks_of(materialize(CF.parse_files(_dealt(files, "file_id"))))
    rule = F.lit(None).cast("string")
    for reason, r in _FILE_RULES.items():
        if reason == "too_many_rows" and max_rows is None:
            continue
        rule = F.when(F.col("reason") == reason, F.lit(r)).otherwise(rule)
    pre = F.when(rule.isNotNull(), F.struct(rule.alias("rule"), F.lit(None).cast("int").alias("row"),
                                            F.lit(None).cast("string").alias("field")))
    subs = checks.select(F.lit("upload_files").alias("source"), F.col("file_id").alias("submission_id"),
                         F.col("uploaded_at").alias("arrival"), F.col("target_table").alias("target"),
                         F.col("data_rows").alias("rows"), pre.cast(ERROR_TYPE).alias("pre_error"))
    base = [F.lit("upload_files").alias("source"), F.col("file_id").alias("submission_id"),
            F.col("uploaded_at").alias("arrival"), F.col("target_table").alias("target"), "row_no"]
    hire_rows = (CF.rows_of(checks.where(F.col("target_table") == HIRES), HIRE_FIELDS)
                 .select(*base, *HIRE_FIELDS))
    name = F.when(F.col("target_table") == DEPARTMENTS, F.col("department")).otherwise(F.col("job"))
    dim_rows = (CF.rows_of(checks.where(F.col("target_table").isin(*DIMENSIONS)), ("id", "department", "job"))
                .select(*base, F.col("id").alias("txt_id"), reference_key(F.col("id")).alias("id"),
                        name.alias("name")))
    return Submissions(subs, hire_rows, dim_rows)


def stored_dimensions(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """The stored dimensions as (target, id, name) rows."""
    return (departments.select(F.lit(DEPARTMENTS).alias("target"), "id",
                               F.col("department").alias("name"))
            .unionByName(jobs.select(F.lit(JOBS).alias("target"), "id", F.col("job").alias("name"))))
