"""Compare a Spark result with DuckDB text over the same stored tables."""

import math

import duckdb

TABLES = ["plants", "hour_slots", "curtail_versions", "generation", "curtailment", "node_prices",
          "grid_nodes", "communes", "extract_lines"]


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(df, data_dir, sql):
    cols, expected = duck_rows(data_dir, sql)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert df.columns == cols
    assert got == want
