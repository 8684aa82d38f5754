"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

TABLES = ["statuses", "status_ratings", "lexicon", "stop_words", "watch_terms"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, data_dir: str, sql: str, places: int = 6) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when they agree)."""
    cols, ref = duckdb_rows(data_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
        return problems
    got = sorted((tuple(_norm(x, places) for x in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(x, places) for x in r) for r in ref), key=_key)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    got_counts, want_counts = Counter(got), Counter(want)
    missing = list((want_counts - got_counts).elements())
    extra = list((got_counts - want_counts).elements())
    if missing:
        problems.append(f"{len(missing)} rows only in sql, e.g. {missing[:2]}")
    if extra:
        problems.append(f"{len(extra)} rows only in spark, e.g. {extra[:2]}")
    return problems
