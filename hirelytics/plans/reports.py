"""The yearly hiring reports and the operators they are built from.

Every function takes DataFrames and returns a lazy DataFrame.  Year filters
are written as UTC ranges so that they reach the Parquet scan as pushed
filters, and calendar parts are derived in UTC whatever the session zone.
The dimensions join as ordinary equi-joins: Spark broadcasts them while
their measured size stays under the broadcast threshold and falls back to a
shuffled join above it, so no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelytics.functions.timestamps import (
    in_utc_year,
    sentinel,
    utc_quarter,
    utc_quarter_in_year,
    utc_year,
)
from hirelytics.operators.ordinal import with_ordinal
from hirelytics.specs import DEFAULT_YEAR

QUARTERS = ("q1", "q2", "q3", "q4")


# -- filters and calendar parts ---------------------------------------------

def filter_hire_year(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires whose instant, read in UTC, falls in ``year``."""
    return hires.where(in_utc_year(F.col("hire_datetime"), year))


def utc_year_quarter(hires: DataFrame) -> DataFrame:
    """Each hire's calendar year and quarter in UTC."""
    ts = F.col("hire_datetime")
    return hires.select("id", utc_year(ts).alias("year"), utc_quarter(ts).alias("quarter"))


def undated_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires carrying the missing-date sentinel, with their dimension names."""
    undated = hires.where(F.col("hire_datetime") == sentinel())
    return (enrich_hires(undated, departments, jobs)
            .select("id", "name", "department_id", "job_id", "department", "job"))


# -- joins ---------------------------------------------------------------------

def _dims(departments: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    d = departments.select(F.col("id").alias("_d_id"), "department")
    j = jobs.select(F.col("id").alias("_j_id"), "job")
    return d, j


def star_join(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires with department and job names; unmatched hires are left out."""
    d, j = _dims(departments, jobs)
    return (hires
            .join(d, hires["department_id"] == d["_d_id"], "inner")
            .join(j, hires["job_id"] == j["_j_id"], "inner")
            .drop("_d_id", "_j_id"))


def enrich_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire with department and job names, null when unresolved."""
    d, j = _dims(departments, jobs)
    return (hires
            .join(d, hires["department_id"] == d["_d_id"], "left")
            .join(j, hires["job_id"] == j["_j_id"], "left")
            .drop("_d_id", "_j_id"))


# -- aggregations --------------------------------------------------------------

def _quarter_counts(quarter: Column) -> list[Column]:
    return [F.count_if(quarter == i + 1).alias(q) for i, q in enumerate(QUARTERS)]


def quarter_pivot_counts(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of ``year`` per (department_id, job_id) in four quarter columns."""
    in_year = filter_hire_year(hires, year)
    quarter = utc_quarter_in_year(F.col("hire_datetime"), year)
    return in_year.groupBy("department_id", "job_id").agg(*_quarter_counts(quarter))


def hires_per_department(hires: DataFrame, departments: DataFrame,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of ``year`` per department that hired, by id and name.

    Hires are counted per department id before the join, so the join sees
    one row per department rather than one per hire."""
    counts = (filter_hire_year(hires, year)
              .groupBy("department_id").agg(F.count(F.lit(1)).alias("hired")))
    return (counts.join(departments, counts["department_id"] == departments["id"], "inner")
            .select(departments["id"], departments["department"], counts["hired"]))


def mean_hires(per_department: DataFrame) -> DataFrame:
    """One row: departments, their total hires and the mean (null if none)."""
    return per_department.agg(
        F.count(F.lit(1)).alias("departments"),
        F.coalesce(F.sum("hired"), F.lit(0)).cast("bigint").alias("hired"),
        (F.sum("hired") / F.count(F.lit(1))).cast("double").alias("mean_hired"),
    )


def _with_totals(per_department: DataFrame) -> DataFrame:
    """Attach n (rows) and total (sum of hired) over the whole input.

    The totals are one aggregated row, so the join broadcasts a single row
    whatever the input size; no window gathers the input into one task."""
    totals = per_department.agg(F.count(F.lit(1)).alias("_n"),
                                F.sum("hired").alias("_total"))
    return (per_department.withColumn("_k", F.lit(0))
            .join(F.broadcast(totals.withColumn("_k", F.lit(0))), "_k")
            .drop("_k"))


def above_mean_join(per_department: DataFrame) -> DataFrame:
    """Departments with ``hired * n > total``, compared exactly in integers,
    where n and total are the count and sum over ``per_department``."""
    return (_with_totals(per_department)
            .where(F.col("hired") * F.col("_n") > F.col("_total"))
            .select("id", "department", "hired"))


# -- ordering --------------------------------------------------------------------

def alphabetical_order(*cols: str) -> list[Column]:
    """Unicode Collation Algorithm root order, ties broken by code points."""
    keys = [F.collate(F.col(c), "UNICODE").asc() for c in cols]
    return keys + [F.col(c).asc() for c in cols]


def count_order() -> list[Column]:
    return [F.col("hired").desc(), F.col("id").asc()]


def _ranked(report: DataFrame, order: list[Column]) -> DataFrame:
    return (with_ordinal(report, order, "position")
            .withColumn("position", F.col("position").cast("int")))


def sort_alphabetical(report: DataFrame) -> DataFrame:
    """The hires-by-quarter rows with their position in alphabetical order."""
    return _ranked(report, alphabetical_order("department", "job"))


def sort_by_count(report: DataFrame) -> DataFrame:
    """The above-mean rows with their position, most hires first."""
    return _ranked(report, count_order())


# -- reports -----------------------------------------------------------------------

def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of ``year`` per department and job name in four UTC quarters,
    ordered alphabetically by department and job.

    Counting per (department_id, job_id) first shrinks the hires to at most
    one row per id pair before the dimension joins; names are then summed,
    since two ids could carry equal names in an unchecked table."""
    return name_quarter_counts(quarter_pivot_counts(hires, year), departments, jobs)


def name_quarter_counts(pairs: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Counts per (department_id, job_id) as the hires-by-quarter report."""
    d, j = _dims(departments, jobs)
    named = (pairs
             .join(d, pairs["department_id"] == d["_d_id"], "inner")
             .join(j, pairs["job_id"] == j["_j_id"], "inner"))
    report = named.groupBy("department", "job").agg(
        *[F.sum(q).cast("bigint").alias(q) for q in QUARTERS])
    return report.orderBy(*alphabetical_order("department", "job"))


def departments_above_mean(hires: DataFrame, departments: DataFrame,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments hiring more in ``year`` than the mean over departments that
    hired, most hires first and ties by id."""
    per_dept = hires_per_department(hires, departments, year)
    return above_mean_join(per_dept).orderBy(*count_order())


def departments_above_mean_with_empty(hires: DataFrame, departments: DataFrame,
                                      year: int = DEFAULT_YEAR) -> DataFrame:
    """As departments_above_mean, but the mean is over every department,
    those without hires counting as zero."""
    per_dept = hires_per_department(hires, departments, year)
    totals = (per_dept.agg(F.sum("hired").alias("_total"))
              .join(departments.agg(F.count(F.lit(1)).alias("_n")), how="inner"))
    # Both sides of that join are single aggregated rows.
    kept = (per_dept.withColumn("_k", F.lit(0))
            .join(F.broadcast(totals.withColumn("_k", F.lit(0))), "_k")
            .where(F.col("hired") * F.col("_n") > F.col("_total")))
    return kept.select("id", "department", "hired").orderBy(*count_order())


# -- every year at once --------------------------------------------------------------

def _dated(hires: DataFrame) -> DataFrame:
    ts = F.col("hire_datetime")
    return hires.withColumn("year", utc_year(ts)).withColumn("quarter", utc_quarter(ts))


def hires_by_quarter_all_years(hires: DataFrame, departments: DataFrame,
                               jobs: DataFrame) -> DataFrame:
    """hires_by_quarter for every hire year; sentinel-dated hires are out."""
    dated = _dated(hires.where(F.col("hire_datetime") != sentinel()))
    pairs = dated.groupBy("year", "department_id", "job_id").agg(
        *_quarter_counts(F.col("quarter")))
    d, j = _dims(departments, jobs)
    named = (pairs
             .join(d, pairs["department_id"] == d["_d_id"], "inner")
             .join(j, pairs["job_id"] == j["_j_id"], "inner"))
    return (named.groupBy("year", "department", "job")
            .agg(*[F.sum(q).cast("bigint").alias(q) for q in QUARTERS])
            .orderBy("year", *alphabetical_order("department", "job")))


def hires_per_department_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires per year and department; sentinel hires count in year 9999."""
    counts = (hires.withColumn("year", utc_year(F.col("hire_datetime")))
              .groupBy("year", "department_id").agg(F.count(F.lit(1)).alias("hired")))
    return (counts.join(departments, counts["department_id"] == departments["id"], "inner")
            .select("year", departments["id"], "department", "hired"))


def departments_above_mean_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """departments_above_mean for every real hire year, ranked within it."""
    per = hires_per_department_by_year(hires.where(F.col("hire_datetime") != sentinel()),
                                       departments)
    totals = per.groupBy("year").agg(F.count(F.lit(1)).alias("_n"),
                                     F.sum("hired").alias("_total"))
    kept = (per.join(totals, "year")
            .where(F.col("hired") * F.col("_n") > F.col("_total")))
    rank = Window.partitionBy("year").orderBy(*count_order())
    return (kept.withColumn("rank", F.row_number().over(rank))
            .select("year", "id", "department", "hired", "rank")
            .orderBy("year", "rank"))
