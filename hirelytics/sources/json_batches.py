"""JSON batch submissions: ``{"rows": [record, ...]}`` documents in a column.

Payloads are parsed into Spark's variant type and the ``rows`` array is
exploded, so every record becomes a row on the executors; nothing is
decoded on the driver.  Values keep their JSON type long enough to tell a
string from a number, a boolean or a nested value.  A variant makes no
difference between ``17`` and ``17.0``, so payloads with such numbers keep
their text as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.functions.text import clean_text
from hirelytics.specs import DIMENSIONS, HIRE_FIELDS, HIRES, TABLES

KNOWN_TABLES = (HIRES, *DIMENSIONS)

# Stands in for a JSON value that is not a valid field (true, a non-integer
# number, a non-empty array or object).  It is not white space and fails
# every key and date grammar, so such a field is reported as invalid.
INVALID_VALUE = "\u0000"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """A key written twice in one JSON object keeps its last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payloads(batches: DataFrame) -> DataFrame:
    """Batches with their payload parsed once into a variant column
    ``_doc`` (null when it does not parse); later steps read the variant."""
    allow_duplicate_keys(batches.sparkSession)
    return batches.select("*", F.try_parse_json(F.col("payload")).alias("_doc"),
                          _record_texts(F.col("payload")).alias("_texts")).drop("payload")


def _record_texts(payload: Column) -> Column:
    """The JSON text of each record, if the payload may hold a number with a
    fraction or an exponent; else null, which spares a second parse."""
    return F.when(payload.rlike(r":\s*-?[0-9]+[.eE]"),
                  F.from_json(payload, "rows array<string>")["rows"])


def _doc(batches: DataFrame) -> Column:
    if "_doc" in batches.columns:
        return F.col("_doc")
    allow_duplicate_keys(batches.sparkSession)
    return F.try_parse_json(F.col("payload"))


def _records(batches: DataFrame) -> DataFrame:
    rows = F.try_variant_get(_doc(batches), "$.rows", "array<variant>")
    texts = F.col("_texts") if "_texts" in batches.columns else _record_texts(F.col("payload"))
    # Each record takes its own text along.  A row that kept the texts of its whole payload
    # would make memory and time grow with the square of the payload's records.
    own = F.coalesce(F.slice("_all_texts", 1, F.greatest(F.size("_rows"), F.lit(0))),
                     F.array().cast("array<string>"))
    return (batches.select("*", rows.alias("_rows"), texts.alias("_all_texts"))
            .withColumn("_both", F.arrays_zip(F.col("_rows").alias("rec"), own.alias("text")))
            .drop("_rows", "_doc", "_texts", "_all_texts", "payload")
            .select("*", F.posexplode("_both").alias("_pos", "_one"))
            .withColumn("record_no", (F.col("_pos") + 1).cast("int"))
            .withColumn("_obj", F.try_variant_get(F.col("_one.rec"), "$", "map<string,variant>"))
            .withColumn("_written", F.map_entries(F.from_json("_one.text", "map<string,string>")))
            .drop("_both", "_pos", "_one"))


def _number_text(key: Column, v: Column) -> Column:
    """A number as text, ``17.0`` told from ``17`` (of a repeated key, the last one)."""
    same = F.filter("_written", lambda entry: entry["key"] == key)
    return F.coalesce(F.try_element_at(same, F.lit(-1))["value"], F.to_json(v))


def _is_number(kind: Column) -> Column:
    return kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")


def _as_text(key: Column, v: Column) -> Column:
    """A JSON value as text: strings as they are, null as null, anything
    else as its compact JSON text (integers as decimal digits)."""
    kind = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), F.lit(None).cast("string"))
            .when(kind == "STRING", F.variant_get(v, "$", "string"))
            .when(_is_number(kind), _number_text(key, v))
            .otherwise(F.to_json(v)))


def json_batch_ingest(batches: DataFrame) -> DataFrame:
    """One row per element of each payload's ``rows`` array: batch_id,
    record_no and the record's fields as text (an empty map for elements
    that are not objects)."""
    rec = _records(batches)
    fields = F.coalesce(F.transform_values("_obj", _as_text),
                        F.create_map().cast("map<string,string>"))
    return rec.select("batch_id", "record_no", fields.alias("fields"))


def field_value(obj: Column, key: str) -> Column:
    """A record field judged by its JSON type: absent, null, false, [] and {}
    are blank; strings are cleaned; integers are their decimal text; true,
    non-integer numbers and non-empty arrays or objects are invalid (null)."""
    v = obj[key]
    kind = F.schema_of_variant(v)
    number = _number_text(F.lit(key), v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(""))
            .when(kind == "STRING", clean_text(F.variant_get(v, "$", "string")))
            .when(kind == "BOOLEAN",
                  F.when(F.variant_get(v, "$", "boolean"), F.lit(None).cast("string"))
                  .otherwise(F.lit("")))
            .when(_is_number(kind), F.when(number.rlike("^-?[0-9]+$"), number))
            .when(kind.startswith("ARRAY"),
                  F.when(F.size(F.variant_get(v, "$", "array<variant>")) == 0, F.lit("")))
            .when(kind.startswith("OBJECT"), F.when(kind == "OBJECT<>", F.lit(""))))


def batch_target(col: str = "target") -> Column:
    """The table a batch names: lower-cased, not trimmed."""
    return F.lower(F.col(col))


def conform_to_table(batches: DataFrame) -> DataFrame:
    """Records of hired_employees batches with exactly that table's fields,
    renamed to stored column names, as text (null for an invalid value)."""
    rec = _records(batches).where(batch_target() == HIRES)
    obj = F.coalesce(F.col("_obj"), F.create_map().cast("map<string,variant>"))
    rec = rec.withColumn("_obj", obj)
    return rec.select("batch_id", "record_no",
                      field_value(F.col("_obj"), "id").alias("id"),
                      field_value(F.col("_obj"), "name").alias("name"),
                      field_value(F.col("_obj"), "datetime").alias("hire_datetime"),
                      field_value(F.col("_obj"), "department_id").alias("department_id"),
                      field_value(F.col("_obj"), "job_id").alias("job_id"))


def batch_summary(batches: DataFrame) -> DataFrame:
    """Per batch: its target, whether the payload parsed with a ``rows``
    array, the record count, and the keys of its first record."""
    rows = F.try_variant_get(_doc(batches), "$.rows", "array<variant>")
    first = F.try_variant_get(F.element_at(rows, 1), "$", "map<string,variant>")
    return batches.select(
        "batch_id", "received_at", batch_target().alias("target"),
        rows.isNotNull().alias("readable"),
        F.coalesce(F.size(rows), F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.size(rows) > 0, F.coalesce(F.map_keys(first), F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>")).alias("first_keys"))


def missing_required(target: Column, present: Column) -> Column:
    """Required fields of the target table absent from ``present``, in the
    table's field order (null for an unknown table)."""
    out = F.lit(None).cast("array<string>")
    for name, spec in TABLES.items():
        req = F.array(*[F.lit(f) for f in spec.required])
        out = F.when(target == name, F.array_except(req, present)).otherwise(out)
    return out


def hire_batch_staging(batches: DataFrame) -> DataFrame:
    """Records of hired_employees batches in staging shape, invalid values
    replaced by INVALID_VALUE (so that they fail as invalid fields)."""
    rec = _records(batches).where(batch_target() == HIRES)
    obj = F.coalesce(F.col("_obj"), F.create_map().cast("map<string,variant>"))
    fields = []
    for f in HIRE_FIELDS:
        v = field_value(obj, f)
        if f == "name":
            fields.append(F.coalesce(v, F.lit("")).alias(f))
        else:
            fields.append(F.coalesce(v, F.lit(INVALID_VALUE)).alias(f))
    bad_name = field_value(obj, "name").isNull()
    return rec.select(F.lit("hire_batches").alias("source"),
                      F.col("batch_id").alias("submission_id"),
                      F.col("received_at").alias("arrival"),
                      batch_target().alias("target"),
                      F.col("record_no").alias("row_no"), *fields,
                      bad_name.alias("bad_name"))


def dimension_batch_staging(batches: DataFrame) -> DataFrame:
    """Records of departments or jobs batches: id text and name."""
    rec = _records(batches).where(batch_target().isin(*DIMENSIONS))
    obj = F.coalesce(F.col("_obj"), F.create_map().cast("map<string,variant>"))
    label = F.when(batch_target() == "departments", F.lit("department")).otherwise(F.lit("job"))
    name_v = F.when(label == "department", field_value(obj, "department")).otherwise(
        field_value(obj, "job"))
    return rec.select(F.lit("hire_batches").alias("source"),
                      F.col("batch_id").alias("submission_id"),
                      F.col("received_at").alias("arrival"),
                      batch_target().alias("target"),
                      F.col("record_no").alias("row_no"),
                      F.coalesce(field_value(obj, "id"), F.lit(INVALID_VALUE)).alias("txt_id"),
                      F.coalesce(name_v, F.lit("")).alias("name"),
                      name_v.isNull().alias("bad_name"))
