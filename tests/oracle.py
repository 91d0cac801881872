"""Running the reference SQL of a query on DuckDB over the project tables of a folder."""

import duckdb

TABLES = ["session_reports", "region_registry", "session_catalogue"]


def duck_rows(folder: str, sql: str, columns: list[str] | None = None):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    con.close()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return names, rows
