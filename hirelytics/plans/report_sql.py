"""The reports stated as plain SQL over the stored tables (DuckDB dialect).

They are an independent statement of what the DataFrame plans in
``reports`` return, used by the tests to compare the two.  Tables are
registered as views under their own names; instants are compared against
UTC literals and calendar parts are taken in UTC.
"""

from __future__ import annotations

_IN_2021 = ("hire_datetime >= TIMESTAMPTZ '2021-01-01 00:00:00+00' "
            "AND hire_datetime < TIMESTAMPTZ '2022-01-01 00:00:00+00'")
_SENTINEL = "TIMESTAMPTZ '9999-12-31 23:59:59+00'"

FILTER_HIRE_YEAR = f"""
SELECT id, name, hire_datetime, department_id, job_id
FROM hired_employees WHERE {_IN_2021}
"""

UTC_YEAR_QUARTER = """
SELECT id,
       CAST(extract(year FROM hire_datetime AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(extract(quarter FROM hire_datetime AT TIME ZONE 'UTC') AS INTEGER) AS quarter
FROM hired_employees
"""

STAR_JOIN = """
SELECT h.id, h.name, h.hire_datetime, h.department_id, h.job_id, d.department, j.job
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
"""

ENRICH_HIRES = """
SELECT h.id, h.name, h.hire_datetime, h.department_id, h.job_id, d.department, j.job
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
"""

_QUARTERS = ",\n".join(
    f"  CAST(count(*) FILTER (WHERE extract(quarter FROM hire_datetime AT TIME ZONE 'UTC') = {q})"
    f" AS BIGINT) AS q{q}" for q in (1, 2, 3, 4))

QUARTER_PIVOT_COUNTS = f"""
SELECT department_id, job_id,
{_QUARTERS}
FROM hired_employees WHERE {_IN_2021}
GROUP BY department_id, job_id
"""

HIRES_BY_QUARTER = f"""
SELECT d.department, j.job,
{_QUARTERS}
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE {_IN_2021}
GROUP BY d.department, j.job
"""

HIRES_PER_DEPARTMENT = f"""
SELECT d.id, d.department, CAST(count(*) AS BIGINT) AS hired
FROM hired_employees h JOIN departments d ON h.department_id = d.id
WHERE {_IN_2021}
GROUP BY d.id, d.department
"""

MEAN_HIRES = f"""
WITH per AS ({HIRES_PER_DEPARTMENT})
SELECT CAST(count(*) AS BIGINT) AS departments,
       CAST(coalesce(sum(hired), 0) AS BIGINT) AS hired,
       CAST(sum(hired) AS DOUBLE) / count(*) AS mean_hired
FROM per
"""

ABOVE_MEAN_JOIN = f"""
WITH per AS ({HIRES_PER_DEPARTMENT}),
     tot AS (SELECT count(*) AS n, sum(hired) AS total FROM per)
SELECT per.id, per.department, per.hired
FROM per, tot WHERE per.hired * tot.n > tot.total
"""

DEPARTMENTS_ABOVE_MEAN = ABOVE_MEAN_JOIN

SORT_BY_COUNT = f"""
SELECT id, department, hired,
       CAST(row_number() OVER (ORDER BY hired DESC, id ASC) AS INTEGER) AS position
FROM ({ABOVE_MEAN_JOIN})
"""

DEPARTMENTS_ABOVE_MEAN_WITH_EMPTY = f"""
WITH per AS ({HIRES_PER_DEPARTMENT}),
     tot AS (SELECT (SELECT count(*) FROM departments) AS n, sum(hired) AS total FROM per)
SELECT per.id, per.department, per.hired
FROM per, tot WHERE per.hired * tot.n > tot.total
"""

_NOT_SENTINEL = f"hire_datetime <> {_SENTINEL}"

HIRES_BY_QUARTER_ALL_YEARS = f"""
SELECT CAST(extract(year FROM hire_datetime AT TIME ZONE 'UTC') AS INTEGER) AS year,
       d.department, j.job,
{_QUARTERS}
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE {_NOT_SENTINEL}
GROUP BY 1, d.department, j.job
"""

HIRES_PER_DEPARTMENT_BY_YEAR = """
SELECT CAST(extract(year FROM hire_datetime AT TIME ZONE 'UTC') AS INTEGER) AS year,
       d.id, d.department, CAST(count(*) AS BIGINT) AS hired
FROM hired_employees h JOIN departments d ON h.department_id = d.id
GROUP BY 1, d.id, d.department
"""

DEPARTMENTS_ABOVE_MEAN_BY_YEAR = f"""
WITH per AS (
  SELECT CAST(extract(year FROM hire_datetime AT TIME ZONE 'UTC') AS INTEGER) AS year,
         d.id, d.department, count(*) AS hired
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE {_NOT_SENTINEL}
  GROUP BY 1, d.id, d.department),
tot AS (SELECT year, count(*) AS n, sum(hired) AS total FROM per GROUP BY year)
SELECT per.year, per.id, per.department, CAST(per.hired AS BIGINT) AS hired,
       CAST(row_number() OVER (PARTITION BY per.year ORDER BY per.hired DESC, per.id)
            AS INTEGER) AS rank
FROM per JOIN tot USING (year)
WHERE per.hired * tot.n > tot.total
"""

UNDATED_HIRES = f"""
SELECT h.id, h.name, h.department_id, h.job_id, d.department, j.job
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
WHERE h.hire_datetime = {_SENTINEL}
"""

ORACLE = {
    "filter_hire_year": FILTER_HIRE_YEAR,
    "utc_year_quarter": UTC_YEAR_QUARTER,
    "star_join": STAR_JOIN,
    "enrich_hires": ENRICH_HIRES,
    "quarter_pivot_counts": QUARTER_PIVOT_COUNTS,
    "hires_per_department": HIRES_PER_DEPARTMENT,
    "mean_hires": MEAN_HIRES,
    "above_mean_join": ABOVE_MEAN_JOIN,
    "hires_by_quarter": HIRES_BY_QUARTER,
    "departments_above_mean": DEPARTMENTS_ABOVE_MEAN,
    "sort_by_count": SORT_BY_COUNT,
    "departments_above_mean_with_empty": DEPARTMENTS_ABOVE_MEAN_WITH_EMPTY,
    "hires_by_quarter_all_years": HIRES_BY_QUARTER_ALL_YEARS,
    "hires_per_department_by_year": HIRES_PER_DEPARTMENT_BY_YEAR,
    "departments_above_mean_by_year": DEPARTMENTS_ABOVE_MEAN_BY_YEAR,
    "undated_hires": UNDATED_HIRES,
}
