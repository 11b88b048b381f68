"""Comparison helpers: run SQL on DuckDB over the same Parquet tables, compare results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["payment_requests", "ledger_postings", "batch_commits", "raw_messages", "dogs",
          "account_holders", "balance_lookups", "balance_changelog"]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    pdf = df.select(*columns).toPandas()
    return rows_of(pdf, columns)


def assert_same(df, sql: str, tables_dir: str, float_cols: tuple = ()) -> None:
    columns = df.columns
    got = spark_rows(df, columns)
    want_pdf = duck(sql, tables_dir)
    for field in df.schema.fields:
        if field.dataType.typeName() == "date" and field.name in want_pdf.columns:
            want_pdf[field.name] = want_pdf[field.name].map(lambda v: None if v is None or v is pd.NaT else
                                                            pd.Timestamp(v).date())
    want = rows_of(want_pdf, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if float_cols:
        idx = [columns.index(c) for c in float_cols]
        for g, w in zip(got, want):
            for i, (a, b) in enumerate(zip(g, w)):
                if i in idx and a is not None and b is not None:
                    assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (g, w)
                else:
                    assert a == b, (g, w)
        return
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
