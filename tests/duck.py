"""Run DuckDB SQL over the Parquet tables of one folder."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ("fab_runs", "run_export_lines", "run_relabels")


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
    except Exception:
        pass
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)
