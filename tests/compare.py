"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("establishments", "inspections", "businesses", "reviews", "tone_responses", "verified_pairs",
          "crowd_labels", "second_city_rates", "risk_features", "abbreviations", "tone_lexicon", "tone_replies",
          "cluster_centres")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def mismatch(df, con, sql) -> str | None:
    """None when the Spark rows equal the DuckDB rows; otherwise a short description."""
    columns = df.columns
    rel_cols = con.sql(sql).columns
    if [c.lower() for c in rel_cols] != [c.lower() for c in columns]:
        return f"columns differ: {columns} vs {rel_cols}"
    a = spark_rows(df, columns)
    b = duck_rows(con, sql, rel_cols)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"rows {len(a)} vs {len(b)}; only spark: {sorted(sa - sb, key=_key)[:3]}; "
            f"only duckdb: {sorted(sb - sa, key=_key)[:3]}")
