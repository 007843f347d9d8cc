"""Readers for the stored tables and the raw submissions.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.specs import DEPARTMENTS, HIRES, JOBS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_hires(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, HIRES)
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("name"),
        F.col("hire_datetime").cast("timestamp").alias("hire_datetime"),
        F.col("department_id").cast("bigint").alias("department_id"),
        F.col("job_id").cast("bigint").alias("job_id"),
    )


def read_departments(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, DEPARTMENTS)
    return df.select(F.col("id").cast("bigint").alias("id"), F.col("department"))


def read_jobs(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, JOBS)
    return df.select(F.col("id").cast("bigint").alias("id"), F.col("job"))


def read_stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored (hires, departments, jobs) of a folder."""
    return (read_hires(spark, folder), read_departments(spark, folder),
            read_jobs(spark, folder))
