"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("service_requests", "tax_lots", "request_revisions", "request_reexports", "export_lines")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows)


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets over the reference's columns; else a short report."""
    cols, ref = duckdb_rows(data_dir, sql)
    got = [r.asDict() for r in spark_df.select(*cols).collect()]
    a = normalized(got, cols)
    b = Counter(tuple(_norm(v) for v in r) for r in ref)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return (
        f"spark rows={sum(a.values())} reference rows={sum(b.values())}\n"
        f"columns={cols}\nonly in spark: {only_spark}\nonly in reference: {only_ref}"
    )
