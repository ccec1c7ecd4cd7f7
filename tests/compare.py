"""Row comparison helpers and a DuckDB runner for reference SQL over the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["universe", "price_bars", "news_hits", "article_pages", "lexicon", "sentiment_marks"]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9):
    a = sorted([tuple(_norm(x) for x in r) for r in actual], key=_key)
    e = sorted([tuple(_norm(x) for x in r) for r in expected], key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"width {ra} vs {re_}"
        for x, y in zip(ra, re_):
            assert same_value(x, y, rel), f"row {ra}\n  != {re_}"
