"""Compare a job's rows with its reference SQL run by DuckDB over the same tables.

The job's rows are written as Parquet and both sides are compared inside
DuckDB as multisets (``EXCEPT ALL`` both ways). Rows with floating-point
columns that differ only in the last digits are then compared in Python
with a relative tolerance.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile
from collections import Counter

import duckdb


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        source = f"{path}/**/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return con


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over ``tables_dir``."""
    rel = connect(tables_dir).execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def diff(df, sql: str, tables_dir: str, show: int = 5) -> str:
    """Empty when the job's rows equal the SQL's as multisets, else a short report."""
    out = tempfile.mkdtemp(prefix="job-rows-")
    path = os.path.join(out, "rows")
    df.write.parquet(path)
    con = connect(tables_dir)
    con.execute(f"CREATE VIEW job AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE ref AS {sql}")
    job_cols = [d[0] for d in con.execute("SELECT * FROM job LIMIT 0").description]
    ref_cols = [d[0] for d in con.execute("SELECT * FROM ref LIMIT 0").description]
    if job_cols != ref_cols:
        return f"columns differ: job {job_cols} sql {ref_cols}"
    only_job = con.execute("SELECT * FROM job EXCEPT ALL SELECT * FROM ref").fetchall()
    only_ref = con.execute("SELECT * FROM ref EXCEPT ALL SELECT * FROM job").fetchall()
    if not only_job and not only_ref:
        return ""
    a = Counter(_norm(tuple(r)) for r in only_job)
    e = Counter(_norm(tuple(r)) for r in only_ref)
    if a == e:
        return ""
    return (
        f"{sum(a.values())} rows only in job: {list(a.elements())[:show]!r}; "
        f"{sum(e.values())} rows only in sql: {list(e.elements())[:show]!r}"
    )
