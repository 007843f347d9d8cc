"""Cleaning and typing of submitted hire rows.

Submissions from every source (row feeds, JSON batches, CSV files) are
first brought to one staging shape::

    source, submission_id, arrival, target, row_no,
    id, name, datetime, department_id, job_id      (all text, as submitted)

and typed here with native expressions only.  Rows landed twice (same
submission and row number) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelytics.functions.keys import int_key_ok, int_key_value, reference_key
from hirelytics.functions.text import clean_field, clean_text
from hirelytics.functions.timestamps import sentinel, with_iso_instant
from hirelytics.specs import HIRE_FIELDS, HIRES

def drop_landing_duplicates(feed: DataFrame) -> DataFrame:
    """One row per (upload_id, row_no) with all columns as landed, and
    ``copies``, the number of landed rows with that pair.  Landed copies are
    identical, so any one is kept; the aggregation combines copies on the map
    side before the shuffle."""
    others = [c for c in feed.columns if c not in ("upload_id", "row_no")]
    return (feed.groupBy("upload_id", "row_no")
            .agg(*[F.any_value(c).alias(c) for c in others],
                 F.count(F.lit(1)).alias("copies"))
            .select("upload_id", "row_no", *others, "copies"))


#: Rows that one partition of ``spread`` holds, about.  A task sorts them in memory.
SPREAD_ROWS = 250_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition on ``keys`` into the session's shuffle partition count, or into more
    partitions if these would get over SPREAD_ROWS rows, so that a task's memory doesn't
    grow with the table.

    An explicit count is kept as is by adaptive execution, which would
    otherwise merge a small shuffle into one or two partitions and leave
    the row typing that follows (regular expressions per field) to one
    core.  A later grouping on the same keys reuses this partitioning."""
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            df.count() // SPREAD_ROWS + 1)
    return df.repartition(n, *keys)


def hire_feed_staging(feed: DataFrame) -> DataFrame:
    """Hire feed rows in staging shape, one per submitted row."""
    return (spread(feed, "upload_id", "row_no").dropDuplicates(["upload_id", "row_no"])
            .select(F.lit("hire_feed").alias("source"),
                    F.col("upload_id").alias("submission_id"),
                    F.col("received_at").alias("arrival"),
                    F.lit(HIRES).alias("target"),
                    F.col("row_no").cast("int").alias("row_no"),
                    *[F.col(f).cast("string").alias(f) for f in HIRE_FIELDS]))


def _cleaned(f: str) -> Column:
    return F.col(f"txt_{f}")


def type_hire_rows(staged: DataFrame) -> DataFrame:
    """Add cleaned text (``txt_<field>``) and typed values to staged rows.

    Typed columns: ``id`` (null when blank or invalid), ``id_blank``,
    ``name``, ``hire_datetime`` (sentinel when blank, null when invalid),
    ``department_id`` and ``job_id`` (blank is 0, null when invalid),
    ``datetime_missing`` and ``errors``, the invalid fields in reporting order.
    """
    texts = [clean_field(f).alias(f"txt_{f}") for f in HIRE_FIELDS]
    keys = [c for c in staged.columns if c not in HIRE_FIELDS]
    cleaned = with_iso_instant(staged.select(*keys, *texts), "txt_datetime", "_parsed")
    missing = _cleaned("datetime") == ""
    typed = cleaned.select(
        "*",
        int_key_value(_cleaned("id")).alias("id"),
        (_cleaned("id") == "").alias("id_blank"),
        _cleaned("name").alias("name"),
        F.when(missing, sentinel()).otherwise(F.col("_parsed")).alias("hire_datetime"),
        missing.alias("datetime_missing"),
        reference_key(_cleaned("department_id")).alias("department_id"),
        reference_key(_cleaned("job_id")).alias("job_id"),
    ).drop("_parsed")
    errors = F.array_compact(F.array(
        F.when(F.col("hire_datetime").isNull(), F.lit("datetime")),
        F.when(F.col("department_id").isNull(), F.lit("department_id")),
        F.when(F.col("job_id").isNull(), F.lit("job_id")),
        F.when(~F.col("id_blank") & F.col("id").isNull(), F.lit("id")),
    ))
    return typed.withColumn("errors", errors)


# -- per-field views over the hire feed -------------------------------------------------

def normalize_fields(staged: DataFrame) -> DataFrame:
    """Each submitted field with null as '' and surrounding white space removed."""
    return staged.select(F.col("submission_id").alias("upload_id"), "row_no",
                         *[clean_text(F.col(f)).alias(f) for f in HIRE_FIELDS])


def coerce_int_keys(typed: DataFrame) -> DataFrame:
    """The three keys as integers with a validity flag each."""
    out = [F.col("submission_id").alias("upload_id"), "row_no"]
    for f in ("id", "department_id", "job_id"):
        txt = _cleaned(f)
        value = int_key_value(txt)
        if f != "id":
            value = reference_key(txt)
        out += [value.alias(f), int_key_ok(txt).alias(f"{f}_ok")]
    return typed.select(*out)


def parse_hire_timestamps(typed: DataFrame) -> DataFrame:
    """Non-blank datetimes parsed as UTC instants, with their validity."""
    return (typed.where(_cleaned("datetime") != "")
            .select(F.col("submission_id").alias("upload_id"), "row_no",
                    F.col("hire_datetime"),
                    F.col("hire_datetime").isNotNull().alias("valid")))


def fill_missing_timestamps(typed: DataFrame) -> DataFrame:
    """Blank datetimes become the sentinel; others are parsed (null if bad)."""
    return typed.select(F.col("submission_id").alias("upload_id"), "row_no",
                        "hire_datetime", F.col("datetime_missing").alias("missing"))


def type_hire_feed(typed: DataFrame) -> DataFrame:
    """The typed staging rows of the hire feed."""
    return typed.select(F.col("submission_id").alias("upload_id"), "row_no",
                        F.col("arrival").alias("received_at"), "id", "id_blank", "name",
                        "hire_datetime", "department_id", "job_id", "errors")
