"""Table specs: the stored hiring schema, the submission fields and the limits.

One generic load path is driven by these specs, so the three tables differ
only in data, not in code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import types as T

# The instant given to hires submitted without a date; its UTC year is 9999,
# so such hires are stored but fall outside every yearly report.
SENTINEL = datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)

# Largest number of rows one submission may hold.
MAX_BATCH_ROWS = 10_000

DEFAULT_YEAR = 2021

HIRES = "hired_employees"
DEPARTMENTS = "departments"
JOBS = "jobs"

# Submission fields of a hire, in the order a file header names them.
HIRE_FIELDS = ("id", "name", "datetime", "department_id", "job_id")

# Fields checked for parse errors, in the order errors are reported.
ERROR_FIELD_ORDER = ("datetime", "department_id", "job_id", "id")


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its name, the submission fields it requires and the
    name of the column holding a dimension's label (None for hires)."""

    name: str
    required: tuple[str, ...]
    label: str | None


TABLES = {
    DEPARTMENTS: TableSpec(DEPARTMENTS, ("id", "department"), "department"),
    JOBS: TableSpec(JOBS, ("id", "job"), "job"),
    HIRES: TableSpec(HIRES, HIRE_FIELDS, None),
}

DIMENSIONS = (DEPARTMENTS, JOBS)

# Which dimension each hire reference points to.
REFERENCES = {"department_id": DEPARTMENTS, "job_id": JOBS}

HIRES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("hire_datetime", T.TimestampType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
])

DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("department", T.StringType()),
])

JOBS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("job", T.StringType()),
])
