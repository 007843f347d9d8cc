"""Cleaning and checks of the hire feed stated as plain SQL (DuckDB dialect).

An independent statement of what ``cleaning`` and ``checks`` return, used by
the tests.  White space is spelled out as the Unicode White_Space set plus
U+001C..U+001F, since the SQL engine's ``\\s`` is ASCII only.
"""

from __future__ import annotations

_WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]")


def _clean(col: str) -> str:
    return f"regexp_replace(coalesce({col}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


def _key(col: str) -> str:
    c = _clean(col)
    return f"(CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END)"


def _ref(col: str) -> str:
    c = _clean(col)
    return f"(CASE WHEN {c} = '' THEN 0 ELSE {_key(col)} END)"


_ROWS = "(SELECT DISTINCT ON (upload_id, row_no) * FROM hire_feed)"

DROP_LANDING_DUPLICATES = """
SELECT upload_id, row_no, any_value(received_at) AS received_at, any_value(id) AS id,
       any_value(name) AS name, any_value(datetime) AS datetime,
       any_value(department_id) AS department_id, any_value(job_id) AS job_id,
       count(*) AS copies
FROM hire_feed GROUP BY upload_id, row_no
"""

NORMALIZE_FIELDS = f"""
SELECT upload_id, row_no, {_clean('id')} AS id, {_clean('name')} AS name,
       {_clean('datetime')} AS datetime, {_clean('department_id')} AS department_id,
       {_clean('job_id')} AS job_id
FROM {_ROWS}
"""

COERCE_INT_KEYS = f"""
SELECT upload_id, row_no,
       CAST({_key('id')} AS BIGINT) AS id,
       ({_clean('id')} = '' OR {_key('id')} IS NOT NULL) AS id_ok,
       CAST({_ref('department_id')} AS BIGINT) AS department_id,
       ({_ref('department_id')} IS NOT NULL) AS department_id_ok,
       CAST({_ref('job_id')} AS BIGINT) AS job_id,
       ({_ref('job_id')} IS NOT NULL) AS job_id_ok
FROM {_ROWS}
"""

LOAD_RECEIPT = """
SELECT upload_id, CAST(count(DISTINCT row_no) AS BIGINT) AS inserted
FROM hire_feed GROUP BY upload_id
"""

CHECK_FOREIGN_KEYS = f"""
SELECT upload_id, row_no, 'department_id' AS field, CAST({_ref('department_id')} AS BIGINT) AS value
FROM {_ROWS}
WHERE {_ref('department_id')} IS NOT NULL
  AND {_ref('department_id')} NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
UNION ALL
SELECT upload_id, row_no, 'job_id', CAST({_ref('job_id')} AS BIGINT)
FROM {_ROWS}
WHERE {_ref('job_id')} IS NOT NULL
  AND {_ref('job_id')} NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
"""

CHECK_PRIMARY_KEYS = f"""
SELECT upload_id, CAST(k AS BIGINT) AS id, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT upload_id, row_no, {_key('id')} AS k FROM {_ROWS}) t
WHERE k IS NOT NULL AND k NOT IN (SELECT id FROM hired_employees WHERE id IS NOT NULL)
GROUP BY upload_id, k HAVING count(*) >= 2
"""

CHECK_NOT_NULL = """
SELECT id, 'name' AS column_name FROM hired_employees WHERE name IS NULL
UNION ALL SELECT id, 'hire_datetime' FROM hired_employees WHERE hire_datetime IS NULL
UNION ALL SELECT id, 'department_id' FROM hired_employees WHERE department_id IS NULL
UNION ALL SELECT id, 'job_id' FROM hired_employees WHERE job_id IS NULL
"""

CHECK_STORED_TABLES = """
SELECT 'hired_employees' AS table_name, 'duplicate_key' AS rule, id
FROM hired_employees GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'departments', 'duplicate_key', id FROM departments GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'jobs', 'duplicate_key', id FROM jobs GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT 'hired_employees', 'null', id FROM hired_employees
  WHERE id IS NULL OR name IS NULL OR hire_datetime IS NULL OR department_id IS NULL OR job_id IS NULL
UNION ALL SELECT 'departments', 'null', id FROM departments WHERE id IS NULL OR department IS NULL
UNION ALL SELECT 'jobs', 'null', id FROM jobs WHERE id IS NULL OR job IS NULL
UNION ALL SELECT DISTINCT 'departments', 'duplicate_name', id FROM departments
  WHERE department IN (SELECT department FROM departments GROUP BY department
                       HAVING count(DISTINCT id) >= 2)
UNION ALL SELECT DISTINCT 'jobs', 'duplicate_name', id FROM jobs
  WHERE job IN (SELECT job FROM jobs GROUP BY job HAVING count(DISTINCT id) >= 2)
UNION ALL SELECT DISTINCT 'hired_employees', 'unknown_reference', h.id FROM hired_employees h
  WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = h.department_id)
     OR NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = h.job_id)
"""

ORACLE = {
    "drop_landing_duplicates": DROP_LANDING_DUPLICATES,
    "normalize_fields": NORMALIZE_FIELDS,
    "coerce_int_keys": COERCE_INT_KEYS,
    "load_receipt": LOAD_RECEIPT,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_not_null": CHECK_NOT_NULL,
    "check_stored_tables": CHECK_STORED_TABLES,
}
