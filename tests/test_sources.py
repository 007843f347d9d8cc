"""CSV files and JSON batches against Python's own csv and json readers."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime

from pyspark.sql import functions as F

from hirelytics import jobs
from hirelytics.plans import submissions as SB
from hirelytics.sources import csv_files as CF
from hirelytics.sources import json_batches as JB

WHEN = datetime(2024, 7, 1)

# Made-up uploads covering the file rules: BOM, CRLF, padded and reordered
# headers, extra columns, quoted commas, doubled quotes, line breaks inside
# quotes, empty lines, short rows, a long row, a repeated header name,
# invalid UTF-8, header-only and empty files.
FILES = {
    1: ("hired_employees", b"\xef\xbb\xbfid,name,datetime,department_id,job_id\r\n"
                           b"1,Ana,2021-01-01T00:00:00Z,1,1\r\n\r\n"
                           b'2,"Doe, Jane",2021-02-01,1,2\r\n'),
    2: ("HIRED_EMPLOYEES", b" job_id , name,id,datetime,department_id,note\n"
                           b'3,"say ""hi""",7,2021-03-01,2,x\n'
                           b'4,"two\nlines",8,2021-03-02,2,y\n'
                           b"5,short\n"),
    3: ("hired_employees", b"id,name,datetime,department_id,job_id\n9,a,b,c,d,e\n"),
    4: ("hired_employees", b"id,name,datetime,department_id,job_id\n10,\xff\xfe,x,1,1\n"),
    5: ("departments", b"id,department\n"),
    6: ("jobs", b""),
    7: ("jobs", b"id,job,job\n1,first,last\n"),
    8: ("payroll", b"id,amount\n1,2\n"),
    9: ("hired_employees", b"ID,name,datetime,department_id,job_id\n1,a,2021,1,1\n"),
}


def _files(spark):
    return spark.createDataFrame(
        [(fid, target, f"f{fid}.csv", WHEN, bytearray(body)) for fid, (target, body) in FILES.items()],
        "file_id bigint, target string, file_name string, uploaded_at timestamp, content binary")


def _python_rows(body: bytes):
    """Rows as Python's csv module reads them, or None when unreadable."""
    try:
        text = body.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    reader = csv.reader(io.StringIO(text, newline=""))
    records = [r for r in reader if r]
    if not records:
        return []
    header = [h.strip() for h in records[0]]
    out = []
    for n, rec in enumerate(records[1:], start=1):
        if len(rec) > len(header):
            return None
        fields = {}
        for i, name in enumerate(header):
            fields[name] = rec[i].strip() if i < len(rec) else ""
        out.append((n, fields))
    return out


def test_csv_ingest_matches_python_reader(spark):
    got = {}
    for r in CF.csv_ingest(_files(spark)).collect():
        got.setdefault(r["file_id"], []).append((r["row_no"], dict(r["fields"])))
    for fid, (_, body) in FILES.items():
        want = _python_rows(body)
        assert sorted(got.get(fid, [])) == sorted(want or []), fid


def test_csv_file_checks(spark):
    got = {r["file_id"]: r["reason"] for r in CF.file_checks(_files(spark)).collect()}
    assert got == {1: None, 2: None, 3: "long_row", 4: "invalid_utf8", 5: "no_data_rows",
                   6: "no_data_rows", 7: None, 8: "unknown_table",
                   9: "missing_columns"}


# Made-up JSON batches: typed values, a repeated key, non-object elements,
# an empty list, a document that does not parse and one without rows.
BATCHES = {
    1: ("hired_employees", '{"rows": [{"id": 5, "name": " Ann ", "datetime": null, '
                           '"department_id": "2", "job_id": "3", "extra": [1]}, '
                           '{"name": "B\\u00e9", "name": "Bo", "id": "", "datetime": false, '
                           '"department_id": [], "job_id": {}}, 7]}'),
    2: ("Hired_Employees", '{"rows": [{"id": true, "name": 1.5, "datetime": [1], '
                           '"department_id": {"a": 1}, "job_id": 12345678901}]}'),
    3: ("hired_employees", '{"rows": []}'),
    4: ("hired_employees", '{"rows": [{"id": "1"'),
    5: ("hired_employees", '{"data": []}'),
    6: ("hired_employees", '{"rows": [{"id": 17.0, "name": "17.0", "datetime": "2021", '
                           '"department_id": 3, "job_id": 2.50}, 8, {"id": 4.0, "id": 4, '
                           '"name": "x", "datetime": -0.0, "department_id": 5, "job_id": 5.0}]}'),
}


def _batches(spark):
    return spark.createDataFrame(
        [(bid, target, WHEN, payload) for bid, (target, payload) in BATCHES.items()],
        "batch_id bigint, target string, received_at timestamp, payload string")


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def test_json_ingest_matches_python_reader(spark):
    got = {(r["batch_id"], r["record_no"]): dict(r["fields"]) for r in
           JB.json_batch_ingest(_batches(spark)).collect()}
    want = {}
    for bid, (_, payload) in BATCHES.items():
        try:
            doc = json.loads(payload)
        except json.JSONDecodeError:
            continue
        items = doc.get("rows") if isinstance(doc, dict) else None
        if not isinstance(items, list):
            continue
        for n, item in enumerate(items, start=1):
            want[(bid, n)] = ({k: _as_text(v) for k, v in item.items()}
                              if isinstance(item, dict) else {})
    assert got == want


def test_conform_to_table_judges_json_types(spark):
    got = {r["batch_id"] * 10 + r["record_no"]: tuple(r)[2:] for r in
           JB.conform_to_table(_batches(spark)).collect()}
    assert got[11] == ("5", "Ann", "", "2", "3")
    assert got[12] == ("", "Bo", "", "", "")
    assert got[13] == ("", "", "", "", "")
    assert got[21] == (None, None, None, None, "12345678901")
    assert got[61] == (None, "17.0", "2021", "3", None)
    assert got[63] == ("4", "x", None, "5", None)


def test_required_columns_and_sizes(spark, small):
    req = jobs.check_required_columns(spark, small)
    assert req.where(~F.col("ok") & (F.size("missing") == 0)).count() == 0
    sizes = jobs.check_batch_size(spark, small)
    feed = spark.read.parquet(f"{small}/hire_feed.parquet")
    want = {r["upload_id"]: r["n"] for r in
            feed.groupBy("upload_id").agg(F.countDistinct("row_no").alias("n")).collect()}
    got = {r["submission_id"]: r["rows"] for r in sizes.where("source = 'hire_feed'").collect()}
    assert got == want


def test_very_long_fields_parse(spark):
    # Made-up file whose fields are far longer than any regular-expression
    # stack would allow if each character were one repetition.
    quoted = "a,b " * 75_000 + '""' + "c" * 10
    plain = "x" * 300_000
    body = ("id,name,datetime,department_id,job_id\n"
            f'1,"{quoted}",2021,1,1\n2,{plain},2021,1,1\n').encode()
    files = spark.createDataFrame(
        [(1, "hired_employees", "long.csv", WHEN, bytearray(body))],
        "file_id bigint, target string, file_name string, uploaded_at timestamp, content binary")
    got = {r["row_no"]: r["fields"]["name"] for r in CF.csv_ingest(files).collect()}
    assert got == {1: quoted.replace('""', '"'), 2: plain}


def test_many_long_records_with_a_fraction_need_little_memory(spark):
    # Made-up records; 2000 copies of this payload would not fit the memory of the session.
    records = [{"id": i, "name": "x" * 2000, "job_id": 1.0} for i in range(2000)]
    batches = spark.createDataFrame([(1, json.dumps({"rows": records}))], "batch_id bigint, payload string")
    fields = JB.json_batch_ingest(JB.parse_payloads(batches)).select("record_no", "fields")
    got = fields.groupBy("fields.job_id").agg(F.count("*").alias("n"), F.max("record_no").alias("last"))
    assert [tuple(r) for r in got.collect()] == [("1.0", 2000, 2000)]


def test_payloads_and_files_of_one_partition_are_parsed_by_several_tasks(spark):
    # Made-up batches and files, all landed in a single partition.
    one = spark.range(0, 40, 1, 1)
    batches = one.select(F.col("id").alias("batch_id"), F.lit("hired_employees").alias("target"),
                         F.lit(WHEN).alias("received_at"),
                         F.lit('{"rows": [{"id": "1", "name": "Ana", "datetime": "2021-01-01", '
                               '"department_id": "1", "job_id": "1"}]}').alias("payload"))
    files = one.select(F.col("id").alias("file_id"), F.lit("hired_employees").alias("target"),
                       F.lit("a.csv").alias("file_name"), F.lit(WHEN).alias("uploaded_at"),
                       F.lit(b"id,name,datetime,department_id,job_id\n1,Ana,2021-01-01,1,1\n")
                       .alias("content"))
    for sub in (SB.json_batches(batches), SB.csv_files(files)):
        tasks = sub.hire_rows.groupBy(F.spark_partition_id()).count().collect()
        assert sum(t["count"] for t in tasks) == 40
        assert len(tasks) > 1
