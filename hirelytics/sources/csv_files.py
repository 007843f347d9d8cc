"""Uploaded CSV files held as bytes in a column.

A file is decoded and split into records and fields with native regular
expressions, so files are parsed in parallel on the executors and every
data row becomes its own Spark row.  Rules: comma separated; a field in
double quotes may hold commas, line breaks and doubled quotes; LF or CRLF
line ends; empty lines are skipped; the first line is the header; a leading
byte-order mark is dropped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.functions.text import clean_field, clean_text
from hirelytics.sources.json_batches import KNOWN_TABLES, missing_required
from hirelytics.specs import MAX_BATCH_ROWS

# A record: quoted sections (which may span lines) or runs of any other
# characters up to an unquoted line break.  Empty lines match nothing and
# are skipped.  Every repetition consumes a whole run possessively, so the
# regular-expression engine's depth grows with the number of quoted
# sections, never with the length of the text.
RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++)++'

# A field with the comma before it: a quoted section and whatever follows
# up to the next comma, or plain text up to the next comma.  Records get a
# comma in front, so that no match is empty: an empty match would hide the
# field after a blank first one.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def _unquote(f: Column) -> Column:
    inner = F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(f.startswith('"') & f.rlike(_QUOTED),
                  F.concat(inner, F.regexp_extract(f, _QUOTED, 2))).otherwise(f)


def _fields(record: Column) -> Column:
    """The fields of a record.  Without quotes, they are what stands between the commas."""
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), _unquote)
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ",", -1))


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: validity of its bytes, header (trimmed names), data records as field
    arrays, and whether one of them is longer than the header, with file metadata kept."""
    text = F.col("content").cast("string")
    body = F.regexp_replace(text, r"^\x{FEFF}", "")
    records = F.transform(F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0), _fields)
    parsed = files.select(*[c for c in files.columns if c != "content"],
                          F.is_valid_utf8(text).alias("valid_utf8"), records.alias("_records"))
    header = F.transform(F.try_element_at("_records", F.lit(1)), lambda x: clean_text(x))
    return parsed.select(
        "*",
        F.when(F.size("_records") > 0, header).otherwise(F.array().cast("array<string>"))
        .alias("header"),
        F.greatest(F.size("_records") - 1, F.lit(0)).cast("bigint").alias("data_rows"),
        # The header itself is never longer than the header.
        F.coalesce(F.exists("_records", lambda r: F.size(r) > F.size(F.col("_records")[0])), F.lit(False))
        .alias("long_row"))


def _data_rows(parsed: DataFrame, wanted: Column | None = None) -> DataFrame:
    """The data rows of all or the wanted files.  ``wanted`` is no filter, as that would be moved
    before the parsing and repeat it."""
    rows = F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(1)))
    return (parsed.select("*", F.posexplode(rows if wanted is None else F.when(wanted, rows)).alias("_i", "values"))
            .withColumn("row_no", (F.col("_i") + 1).cast("int"))
            .drop("_i", "_records"))


def checks_of(parsed: DataFrame) -> DataFrame:
    """Parsed files with their target (lower-cased), missing required columns, and the
    first failure."""
    target = F.lower(F.col("target"))
    checked = parsed.withColumn("target_table", target)
    readable = F.col("valid_utf8") & ~F.col("long_row") & (F.col("data_rows") > 0)
    present = F.when(readable, F.col("header")).otherwise(F.array().cast("array<string>"))
    missing = missing_required(F.col("target_table"), present)
    reason = (F.when(~F.col("valid_utf8"), F.lit("invalid_utf8"))
              .when(F.col("long_row"), F.lit("long_row"))
              .when(F.col("data_rows") == 0, F.lit("no_data_rows"))
              .when(~F.col("target_table").isin(*KNOWN_TABLES), F.lit("unknown_table"))
              .when(F.size(missing) > 0, F.lit("missing_columns"))
              .when(F.col("data_rows") > MAX_BATCH_ROWS, F.lit("too_many_rows")))
    return checked.select("*", missing.alias("missing"), reason.alias("reason"))


def file_checks(files: DataFrame) -> DataFrame:
    """Per file: the checks of ``checks_of`` on freshly parsed files."""
    return checks_of(parse_files(files))


def csv_ingest(files: DataFrame) -> DataFrame:
    """One row per data row of each readable file: file_id, row_no and the
    fields as a map from trimmed header name to trimmed value ('' when the
    row is short; a repeated header keeps its last column)."""
    rows = _data_rows(parse_files(files), F.col("valid_utf8") & ~F.col("long_row"))
    return rows.select("file_id", "row_no", row_map().alias("fields"))


def row_map() -> Column:
    """Header-to-value map of a parsed data row (``header``, ``values``)."""
    n = F.size("header")
    # ``values`` stands outside the lambda: inside, the record would be split once for each field.
    filled = F.concat(F.col("values"), F.array_repeat(F.lit(""), F.greatest(n, F.lit(1))))
    padded = F.transform(F.slice(filled, F.lit(1), F.greatest(n, F.lit(1))), clean_field)
    # Keep only the last column of a repeated header name.
    keep = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: ~F.array_contains(F.slice(F.col("header"), i + 1, n),
                                                   F.try_element_at(F.col("header"), i)))
    pairs = F.filter(F.arrays_zip(F.col("header").alias("k"), padded.alias("v"), keep.alias("keep")),
                     lambda p: p["keep"] & p["k"].isNotNull())
    return F.map_from_entries(F.transform(pairs, lambda p: F.struct(p["k"], p["v"])))


def rows_of(checks: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Data rows of the files that passed ``checks``, with metadata and the trimmed value of
    each named column ('' when the row is short; of a repeated header, the last column)."""
    # Columns are looked up once for each file.
    place = {n: F.size("header") - F.array_position(F.reverse("header"), n).cast("int") for n in names}
    rows = _data_rows(checks.withColumns({f"_at_{n}": at for n, at in place.items()}),
                      F.col("reason").isNull())
    base = ["file_id", "uploaded_at", "target_table", "row_no"]
    values = rows.select(*base, *[F.coalesce(F.get("values", F.col(f"_at_{n}")), F.lit("")).alias(n)
                                  for n in names])
    return values.select(*base, *[clean_field(n).alias(n) for n in names])


def read_uploads(spark: SparkSession, folder: str, target: str, uploaded_at: datetime) -> DataFrame:
    """All CSV files under ``folder`` in the shape of ``upload_files``, as sent to one table
    at one time.  A file's id follows from its place in the scan."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").load(folder))
    return files.select(F.monotonically_increasing_id().alias("file_id"), F.lit(target).alias("target"),
                        F.col("path").alias("file_name"), F.lit(uploaded_at).alias("uploaded_at"), "content")
