"""Report files: one CSV or JSON document per report, under a fixed name.

Reports are aggregated (at most one row per department and job), so each
is gathered into a single ordered partition only at the very end to make
one file.  Lines are built with native expressions and written with the
text writer, so quoting and line ends are exactly as specified:

* CSV: header first (also for an empty report), CRLF line ends, a field is
  quoted only when it holds a comma, quote, CR or LF, inner quotes doubled.
* JSON: one array of objects indented by two spaces, keys in column order,
  counts as integers and non-ASCII text written as itself.

Spark writes a folder of part files; the single part is moved to the fixed
file name and the folder, made in the same call, is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelytics.operators.ordinal import with_ordinal


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def ensure_folder(spark: SparkSession, folder: str) -> None:
    fs, p = _hadoop(spark, folder)
    if not fs.exists(p):
        fs.mkdirs(p)


def _write_single_file(lines: DataFrame, folder: str, name: str, line_sep: str) -> str:
    """Write the ``value`` column of ``lines`` (ordered by ``_pos``) as one
    text file ``folder/name``, in place of an earlier report of that name."""
    spark = lines.sparkSession
    ensure_folder(spark, folder)
    target = f"{folder.rstrip('/')}/{name}"
    fs, target_path = _hadoop(spark, target)
    tmp = f"{folder.rstrip('/')}/_{name}.{uuid.uuid4().hex[:8]}.tmp"
    (lines.orderBy("_pos").select("value").coalesce(1)
     .write.option("lineSep", line_sep).text(tmp))
    tmp_fs, tmp_path = _hadoop(spark, tmp)
    parts = [s.getPath() for s in tmp_fs.listStatus(tmp_path)
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {tmp}, found {len(parts)}")
    # The report is complete before the earlier one is written over.
    if not spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
            tmp_fs, parts[0], fs, target_path, False, True,
            spark.sparkContext._jsc.hadoopConfiguration()):
        raise RuntimeError(f"could not write the report to {target}")
    tmp_fs.delete(tmp_path, True)
    return target


# -- CSV ------------------------------------------------------------------------------------

def csv_field(c: Column) -> Column:
    """A value as a CSV field: quoted only when needed, numbers as digits."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def report_csv_lines(report: DataFrame, order: list[Column]) -> DataFrame:
    """Header and one line per row, with ``_pos`` giving the line order."""
    cols = report.columns
    body = with_ordinal(report, order, "_pos").select(
        "_pos", F.concat_ws(",", *[csv_field(F.col(c)) for c in cols]).alias("value"))
    spark = report.sparkSession
    header = spark.range(1).select(F.lit(0).alias("_pos"),
                                   F.lit(",".join(cols)).alias("value"))
    return header.unionByName(body)


def write_report_csv(report: DataFrame, order: list[Column], folder: str, name: str) -> str:
    return _write_single_file(report_csv_lines(report, order), folder, name, "\r\n")


def read_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """A text file as (line_no, line), split on ``line_sep``."""
    whole = spark.read.text(path, wholetext=True)
    parts = F.split(F.col("value"), line_sep, -1)
    rows = whole.select(F.posexplode(parts).alias("_i", "line"), F.size(parts).alias("_n"))
    # The file ends with a separator, so the last piece is empty.
    return (rows.where(F.col("_i") < F.col("_n") - 1)
            .select((F.col("_i") + 1).cast("int").alias("line_no"), "line"))


# -- JSON -----------------------------------------------------------------------------------

def _json_value(c: Column) -> Column:
    # to_json needs a struct; wrap the value and keep only its JSON text.
    wrapped = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    return F.regexp_extract(wrapped, r'(?s)^\{"v":(.*)\}$', 1)


def report_json_lines(report: DataFrame, order: list[Column]) -> DataFrame:
    """The lines of a two-space indented JSON array of the report rows."""
    cols = report.columns
    numbered = with_ordinal(report, order, "_n")
    total = numbered.agg(F.count(F.lit(1)).alias("_total"))
    members = [F.concat(F.lit(f'    "{c}": '), _json_value(F.col(c))) for c in cols]
    obj = F.concat(F.lit("  {\n"), F.concat_ws(",\n", *members), F.lit("\n  }"))
    # ``total`` is one aggregated row, joined on a constant key.
    body = (numbered.withColumn("_k", F.lit(0))
            .join(F.broadcast(total.withColumn("_k", F.lit(0))), "_k")
            .select(F.col("_n").alias("_pos"),
                    F.concat(obj, F.when(F.col("_n") < F.col("_total"), F.lit(","))
                             .otherwise(F.lit(""))).alias("value")))
    spark = report.sparkSession
    if numbered.isEmpty():
        return spark.range(1).select(F.lit(0).alias("_pos"), F.lit("[]").alias("value"))
    edges = spark.range(2).select(
        F.when(F.col("id") == 0, F.lit(0)).otherwise(F.lit(2**63 - 1)).alias("_pos"),
        F.when(F.col("id") == 0, F.lit("[")).otherwise(F.lit("]")).alias("value"))
    return edges.unionByName(body)


def write_report_json(report: DataFrame, order: list[Column], folder: str, name: str) -> str:
    return _write_single_file(report_json_lines(report, order), folder, name, "\n")


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A JSON array file read back as rows with their 1-based position."""
    whole = spark.read.text(path, wholetext=True)
    items = F.from_json(F.col("value"), T.ArrayType(schema))
    return (whole.select(F.posexplode(items).alias("_i", "_r"))
            .select((F.col("_i") + 1).cast("int").alias("position"), "_r.*"))
