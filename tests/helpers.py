"""Comparison helpers: order-insensitive row multisets, JSON-aware."""

import json
import math
from collections import Counter
from datetime import date, datetime

import duckdb

TABLES = [
    "post_messages", "profile_messages", "feed_pages", "crime_records", "vehicle_reports",
    "access_lines", "container_logs", "alerts", "spans", "metric_samples", "shop_customers",
    "shop_transactions", "documents", "events", "customer", "supplier", "nation", "orders",
]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, str) and v[:1] in "{[" and len(v) > 1:
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True))
        except ValueError:
            return v
    return v


def rows_of(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(data_dir):
    con = duckdb.connect()
    import os

    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
