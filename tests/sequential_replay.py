"""A plain, one-upload-at-a-time statement of the hire load, for tests.

It takes typed rows already collected from Spark and applies uploads in
order exactly as the rules read, so the set-based replay can be compared
with it on small inputs.
"""

from __future__ import annotations

MAX_ROWS = 10_000


def replay(uploads, stored, dept_ids, job_ids):
    """``uploads``: list of (order_key, upload_id, rows) in any order, rows
    being dicts with row_no, id, id_blank, name, hire_datetime,
    department_id, job_id, errors.  ``stored``: dict id -> row tuple.
    Returns (final table dict, {upload_id: (accepted, rule)})."""
    table = dict(stored)
    outcomes = {}
    for _, upload_id, rows in sorted(uploads, key=lambda u: u[0]):
        rows = sorted(rows, key=lambda r: r["row_no"])
        rule = None
        if not 1 <= len(rows) <= MAX_ROWS:
            rule = "batch_size"
        elif any(r["errors"] for r in rows):
            rule = "invalid_field"
        elif any(r["department_id"] not in dept_ids or r["job_id"] not in job_ids for r in rows):
            rule = "unknown_reference"
        else:
            seen = {}
            for r in rows:
                if not r["id_blank"]:
                    seen[r["id"]] = seen.get(r["id"], 0) + 1
            if any(n >= 2 and i not in table for i, n in seen.items()):
                rule = "duplicate_key"
        if rule is None:
            m = max([0, *table.keys(), *[r["id"] for r in rows if not r["id_blank"]]])
            for r in rows:
                value = (r["name"], r["hire_datetime"], r["department_id"], r["job_id"])
                if r["id_blank"]:
                    m += 1
                    table[m] = value
                else:
                    table[r["id"]] = value
        outcomes[upload_id] = (rule is None, rule)
    return table, outcomes


def _dimension_step(table, rows):
    """Apply one dimension submission to ``table`` (id -> name) or return
    the rule that rejects it."""
    if not 1 <= len(rows) <= MAX_ROWS:
        return "batch_size"
    if any(r["id"] is None for r in rows):
        return "invalid_field"
    counts = {}
    for r in rows:
        counts[r["id"]] = counts.get(r["id"], 0) + 1
    if any(n >= 2 and i not in table for i, n in counts.items()):
        return "duplicate_key"
    merged = dict(table)
    for r in sorted(rows, key=lambda r: r["row_no"]):
        merged[r["id"]] = r["name"]
    names = {}
    for i, n in merged.items():
        names.setdefault(n, set()).add(i)
    if any(len(ids) >= 2 for ids in names.values()):
        return "duplicate_name"
    table.clear()
    table.update(merged)
    return None


def replay_all(submissions, stored, dims):
    """``submissions``: dicts with key (order), source, sid, target,
    pre_error and rows (typed hire rows or dimension rows with row_no, id,
    name).  ``stored``: id -> hire tuple; ``dims``: target -> {id: name}.
    Returns (hires, dims, {(source, sid): (accepted, rule)})."""
    table = dict(stored)
    dims = {k: dict(v) for k, v in dims.items()}
    outcomes = {}
    for s in sorted(submissions, key=lambda s: s["key"]):
        rule = s["pre_error"]
        if rule is None and s["target"] in dims:
            rule = _dimension_step(dims[s["target"]], s["rows"])
        elif rule is None:
            rule = _hire_step(table, s["rows"], set(dims["departments"]), set(dims["jobs"]))
        outcomes[(s["source"], s["sid"])] = (rule is None, rule)
    return table, dims, outcomes


def _hire_step(table, rows, dept_ids, job_ids):
    rows = sorted(rows, key=lambda r: r["row_no"])
    if not 1 <= len(rows) <= MAX_ROWS:
        return "batch_size"
    if any(r["errors"] for r in rows):
        return "invalid_field"
    if any(r["department_id"] not in dept_ids or r["job_id"] not in job_ids for r in rows):
        return "unknown_reference"
    seen = {}
    for r in rows:
        if not r["id_blank"]:
            seen[r["id"]] = seen.get(r["id"], 0) + 1
    if any(n >= 2 and i not in table for i, n in seen.items()):
        return "duplicate_key"
    m = max([0, *table.keys(), *[r["id"] for r in rows if not r["id_blank"]]])
    for r in rows:
        value = (r["name"], r["hire_datetime"], r["department_id"], r["job_id"])
        if r["id_blank"]:
            m += 1
            table[m] = value
        else:
            table[r["id"]] = value
    return None
