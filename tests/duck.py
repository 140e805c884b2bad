"""Running reference SQL in DuckDB over the Parquet tables of one folder."""

from __future__ import annotations

import os

import duckdb

TABLES = (
    "yellow_trips_2015_01",
    "yellow_trips_2016_01",
    "yellow_trips_2016_02",
    "yellow_trips_2016_03",
    "mobile_transactions",
    "transaction_csv_lines",
)


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(r) for r in cur.fetchall()]
    con.close()
    return cols, rows
