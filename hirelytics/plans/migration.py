"""The stored tables moved to another place through CSV files that the loader accepts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelytics.functions.text import clean_text
from hirelytics.functions.timestamps import iso_utc_text
from hirelytics.operators import checks as K
from hirelytics.plans import replay_log as RL
from hirelytics.plans import submissions as SB
from hirelytics.session import materialize
from hirelytics.sinks.csv_uploads import write_csv_uploads
from hirelytics.sources.csv_files import read_uploads
from hirelytics.specs import (DEPARTMENTS, DEPARTMENTS_SCHEMA, HIRES, HIRES_SCHEMA, JOBS, JOBS_SCHEMA,
                              MAX_BATCH_ROWS)

#: Tables in the order in which they load: hires refer to the others.
ORDER = (DEPARTMENTS, JOBS, HIRES)
_FIRST = datetime(2000, 1, 1, tzinfo=timezone.utc)


def trimmed_tables(hires: DataFrame, departments: DataFrame, jobs: DataFrame
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored tables with names as a load would keep them."""
    trim = lambda df, c: df.withColumn(c, F.when(F.col(c).isNotNull(), clean_text(c)))
    return trim(hires, "name"), trim(departments, "department"), trim(jobs, "job")


def can_move(tables: tuple[DataFrame, DataFrame, DataFrame]) -> bool:
    """Whether the tables keep all constraints and their ids fit 32 bits."""
    ids = tables[0].select("id").unionByName(tables[1].select("id")).unionByName(tables[2].select("id"))
    wide = ids.where((F.col("id") > 2**31 - 1) | (F.col("id") < -2**31))
    return wide.isEmpty() and K.check_stored_tables(*tables).isEmpty()


def export_tables(tables: tuple[DataFrame, DataFrame, DataFrame], folder: str,
                  max_rows: int = MAX_BATCH_ROWS) -> None:
    """Write the tables as CSV files with the fields of a submission."""
    hires, departments, jobs = tables
    fields = {DEPARTMENTS: departments.select("id", "department"), JOBS: jobs.select("id", "job"),
              HIRES: hires.select("id", "name", iso_utc_text(F.col("hire_datetime")).alias("datetime"),
                                  "department_id", "job_id")}
    for table, rows in fields.items():
        write_csv_uploads(rows.withColumn("task", F.spark_partition_id()), f"{folder}/{table}",
                          ["task"], max_rows)


def move_tables(hires: DataFrame, departments: DataFrame, jobs: DataFrame, out: str,
                max_rows: int = MAX_BATCH_ROWS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Export the tables to ``<out>/files``, load every file into new, empty tables, each all
    or nothing, and write these and the outcome of each file to ``<out>/store``.  Raises an
    error if a file was rejected or a row didn't arrive unchanged.  Tables that can't be moved
    give empty ones, and nothing is written."""
    spark = hires.sparkSession
    empty = [spark.createDataFrame([], s) for s in (HIRES_SCHEMA, DEPARTMENTS_SCHEMA, JOBS_SCHEMA)]
    tables = trimmed_tables(hires, departments, jobs)
    if not can_move(tables):
        return tuple(empty)
    export_tables(tables, f"{out}/files", max_rows)
    files = None
    for n, (table, rows) in enumerate(zip(ORDER, (tables[1], tables[2], tables[0]))):
        if not rows.isEmpty():
            own = read_uploads(spark, f"{out}/files/{table}", table, _FIRST + timedelta(hours=n))
            files = files.unionByName(own) if files else own
    if files is None:
        return tuple(empty)
    result = RL.replay_submissions(SB.csv_files(files), *empty)
    moved = RL.write_load(result, f"{out}/store")
    refused = spark.read.parquet(f"{out}/store/outcomes").where(~F.col("accepted")).count()
    before, after = (materialize(RL.table_rows(*t)) for t in (tables, moved))
    lost = before.exceptAll(after).count()
    if refused or lost or before.count() != after.count():
        raise RuntimeError(f"{refused} files were rejected and {lost} rows did not arrive unchanged")
    return moved
