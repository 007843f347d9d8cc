"""Checks that report violations as rows instead of stopping at the first.

Every check is a set operation (anti-join, grouped count, aggregate) over
whole tables; nothing is gathered on the driver.  Where a per-upload answer
is needed (its first error), a per-upload aggregate is joined back, so a
large upload is never pulled into one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelytics.functions.keys import reference_key
from hirelytics.functions.text import clean_text
from hirelytics.specs import DEPARTMENTS, ERROR_FIELD_ORDER, HIRES, JOBS, MAX_BATCH_ROWS

def field_rank(field):
    """Position of a field in the order errors are reported (1 = first)."""
    return F.array_position(F.array(*[F.lit(f) for f in ERROR_FIELD_ORDER]), field)


def invalid_fields(typed: DataFrame) -> DataFrame:
    """One row per invalid field of a typed row: submission keys, row_no,
    field, its cleaned value and its rank in reporting order."""
    value = F.coalesce(*[F.when(F.col("field") == f, F.col(f"txt_{f}")) for f in ERROR_FIELD_ORDER])
    keys = [c for c in ("source", "submission_id", "arrival", "target") if c in typed.columns]
    # Exploding yields nothing for an empty list, so no filter on ``errors``
    # is needed; such a filter would be pushed into the parsing projections.
    return (typed.select(*keys, "row_no", *[f"txt_{f}" for f in ERROR_FIELD_ORDER],
                         F.explode("errors").alias("field"))
            .select(*keys, "row_no", "field", value.alias("value"),
                    field_rank(F.col("field")).alias("field_rank")))


def first_invalid(invalid: DataFrame, keys=("source", "submission_id")) -> DataFrame:
    """Per submission, its first invalid field: lowest row, then field order."""
    first = F.min(F.struct("row_no", "field_rank", "field"))
    return (invalid.groupBy(*keys).agg(first.alias("_first"))
            .select(*keys, F.col("_first.row_no").alias("error_row"),
                    F.col("_first.field").alias("error_field")))


def validate_rows(typed: DataFrame) -> DataFrame:
    """Every invalid field of every submitted row, marking each upload's first."""
    invalid = invalid_fields(typed)
    first = first_invalid(invalid)
    return (invalid.join(first, ["source", "submission_id"])
            .select(F.col("submission_id").alias("upload_id"), "row_no", "field", "value",
                    ((F.col("row_no") == F.col("error_row"))
                     & (F.col("field") == F.col("error_field"))).alias("first")))


def unknown_references(typed: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows whose valid department or job key is not an id of the given tables
    (a blank key is 0 and must exist too)."""
    keys = [c for c in ("source", "submission_id", "arrival") if c in typed.columns]
    out = None
    for field, dim in (("department_id", departments), ("job_id", jobs)):
        ids = dim.select(F.col("id").alias("_ref")).distinct()
        refs = (typed.where(F.col(field).isNotNull())
                .select(*keys, "row_no", F.lit(field).alias("field"), F.col(field).alias("value")))
        missing = refs.join(ids, refs["value"] == ids["_ref"], "left_anti")
        out = missing if out is None else out.unionByName(missing)
    return out


def check_foreign_keys(typed: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    return (unknown_references(typed, departments, jobs)
            .select(F.col("submission_id").alias("upload_id"), "row_no", "field", "value"))


def repeated_new_ids(typed: DataFrame, hires: DataFrame) -> DataFrame:
    """(submission, id, occurrences) for valid ids that occur on two or more
    rows of one submission and are not stored.  Repeats are found first, so
    only those few ids meet the stored table in the anti-join."""
    repeats = (typed.where(F.col("id").isNotNull())
               .groupBy("source", "submission_id", "id")
               .agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") >= 2))
    stored = hires.select("id").distinct()
    return repeats.join(stored, "id", "left_anti")


def check_primary_keys(typed: DataFrame, hires: DataFrame) -> DataFrame:
    return (repeated_new_ids(typed, hires)
            .select(F.col("submission_id").alias("upload_id"), "id", "occurrences"))


def submission_sizes(staged: DataFrame) -> DataFrame:
    """Rows submitted per submission (landed copies already count once)."""
    return staged.groupBy("source", "submission_id").agg(F.count(F.lit(1)).alias("rows"))


def load_receipt(staged: DataFrame) -> DataFrame:
    return (submission_sizes(staged)
            .select(F.col("submission_id").alias("upload_id"), F.col("rows").alias("inserted")))


def check_not_null(hires: DataFrame) -> DataFrame:
    """One row per stored hire and not-null column holding a null."""
    cols = ("name", "hire_datetime", "department_id", "job_id")
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (hires.where(F.size(nulls) > 0)
            .select("id", F.explode(nulls).alias("column_name")))


def check_stored_tables(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every violation of the declared constraints of the three tables."""
    out = []
    labelled = {HIRES: (hires, ("name", "hire_datetime", "department_id", "job_id")),
                DEPARTMENTS: (departments, ("department",)),
                JOBS: (jobs, ("job",))}
    for table, (df, cols) in labelled.items():
        dup = (df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
               .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), "id"))
        any_null = F.col("id").isNull()
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        nul = df.where(any_null).select(F.lit(table).alias("table_name"),
                                        F.lit("null").alias("rule"), "id")
        out += [dup, nul]
    for table, df, label in ((DEPARTMENTS, departments, "department"), (JOBS, jobs, "job")):
        shared = (df.where(F.col(label).isNotNull()).groupBy(label)
                  .agg(F.countDistinct("id").alias("_n")).where(F.col("_n") >= 2)
                  .select(label))
        clash = (df.join(shared, label).select(F.lit(table).alias("table_name"),
                                               F.lit("duplicate_name").alias("rule"), "id")
                 .distinct())
        out.append(clash)
    unknown = None
    for field, dim in (("department_id", departments), ("job_id", jobs)):
        ids = dim.select(F.col("id").alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        miss = hires.join(ids, hires[field] == ids["_ref"], "left_anti").select("id")
        unknown = miss if unknown is None else unknown.unionByName(miss)
    out.append(unknown.distinct().select(F.lit(HIRES).alias("table_name"),
                                         F.lit("unknown_reference").alias("rule"), "id"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def violation_summary(typed: DataFrame, departments: DataFrame, jobs: DataFrame,
                      hires: DataFrame) -> DataFrame:
    """Rows and uploads breaking each rule on each field."""
    k = ["submission_id", "row_no"]
    invalid = invalid_fields(typed).select(F.lit("invalid").alias("rule"), "field", *k)
    unknown = (unknown_references(typed, departments, jobs)
               .select(F.lit("unknown_reference").alias("rule"), "field", *k))
    dup_ids = repeated_new_ids(typed, hires).select("source", "submission_id", "id")
    dup = (typed.join(dup_ids, ["source", "submission_id", "id"])
           .select(F.lit("duplicate_key").alias("rule"), F.lit("id").alias("field"), *k))
    sizes = submission_sizes(typed).where(F.col("rows") > MAX_BATCH_ROWS)
    big = (typed.join(sizes.select("source", "submission_id"), ["source", "submission_id"])
           .select(F.lit("batch_size").alias("rule"), F.lit("*").alias("field"), *k))
    events = invalid.unionByName(unknown).unionByName(dup).unionByName(big)
    return (events.groupBy("rule", "field")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("submission_id").alias("uploads")))


# -- dimension submissions ------------------------------------------------------------------

def dimension_feed_staging(feed: DataFrame, dimension: str, label: str,
                           source: str) -> DataFrame:
    """A department or job feed in staging shape: one row per submitted row,
    with cleaned id text, its value (blank is 0) and the cleaned name."""
    rows = feed.dropDuplicates(["upload_id", "row_no"])
    txt_id = clean_text(F.col("id"))
    return rows.select(
        F.lit(source).alias("source"), F.col("upload_id").alias("submission_id"),
        F.col("received_at").alias("arrival"), F.lit(dimension).alias("target"),
        F.col("row_no").cast("int").alias("row_no"),
        txt_id.alias("txt_id"), reference_key(txt_id).alias("id"),
        clean_text(F.col(label)).alias("name"))


def last_row_per_id(staged_dim: DataFrame) -> DataFrame:
    """Each submission's final row per id: the one with the highest row_no."""
    last = F.max_by(F.struct("row_no", "name"), "row_no")
    return (staged_dim.where(F.col("id").isNotNull())
            .groupBy("source", "submission_id", "target", "id")
            .agg(last.alias("_l"))
            .select("source", "submission_id", "target", "id",
                    F.col("_l.row_no").alias("row_no"), F.col("_l.name").alias("name")))


def name_clashes(final_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Names held by two or more ids once each submission's final rows are
    merged onto the ``current`` (target, id, name) rows it applies to.

    Only names a submission writes can newly clash, so the stored rows meet
    the submission through an equi-join on (target, name) and ids the
    submission rewrites are dropped from the stored side."""
    written = final_rows.select("source", "submission_id", "target", "id", "name")
    stored = (current.select("target", F.col("id").alias("_sid"), "name")
              .join(written.select("source", "submission_id", "target", "name").distinct(),
                    ["target", "name"]))
    overridden = written.select("source", "submission_id", "target", F.col("id").alias("_sid"))
    stored = stored.join(overridden, ["source", "submission_id", "target", "_sid"], "left_anti")
    # Names two stored ids already share stay shared unless the submission
    # renames enough of them; only those few names meet every submission.
    shared = (current.groupBy("target", "name").agg(F.countDistinct("id").alias("_n"))
              .where(F.col("_n") >= 2).select("target", "name"))
    subs = written.select("source", "submission_id", "target").distinct()
    still = (subs.join(current.join(shared, ["target", "name"])
                       .select("target", F.col("id").alias("_sid"), "name"), "target")
             .join(overridden, ["source", "submission_id", "target", "_sid"], "left_anti"))
    holders = (written.unionByName(stored.withColumnRenamed("_sid", "id"))
               .unionByName(still.withColumnRenamed("_sid", "id")))
    return (holders.groupBy("source", "submission_id", "target", "name")
            .agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.size("ids") >= 2))


def invalid_dimension_submissions(staged_dim: DataFrame) -> DataFrame:
    """Dimension submissions with a key that is not a valid integer."""
    bad = staged_dim.where(F.col("id").isNull())
    return bad.groupBy("source", "submission_id").agg(F.min("row_no").alias("error_row"))


def check_unique_names(dept_staged: DataFrame, departments: DataFrame,
                       job_staged: DataFrame, jobs: DataFrame) -> DataFrame:
    """For each dimension upload merged alone onto the given table, the names
    that two or more ids would share."""
    current = (departments.select(F.lit(DEPARTMENTS).alias("target"), "id",
                                  F.col("department").alias("name"))
               .unionByName(jobs.select(F.lit(JOBS).alias("target"), "id",
                                        F.col("job").alias("name"))))
    staged = dept_staged.unionByName(job_staged)
    usable = staged.join(invalid_dimension_submissions(staged), ["source", "submission_id"],
                         "left_anti")
    clashes = name_clashes(last_row_per_id(usable), current)
    return clashes.select(F.col("target").alias("dimension"),
                          F.col("submission_id").alias("upload_id"), "name", "ids")

