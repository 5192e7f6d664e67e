"""Comparison helpers shared by the tests."""

import decimal
import math

import duckdb

TABLES = ["claims", "vehicles", "coverage_lines", "letter_requests", "letter_templates"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def duck_frames(frames: dict):
    """A DuckDB connection with pandas frames registered as views."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def assert_same_rows(got, expected):
    g, e = canon(got), canon(expected)
    if g != e:
        only_g = [r for r in g if r not in set(e)][:3]
        only_e = [r for r in e if r not in set(g)][:3]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; "
                             f"only got: {only_g}; only expected: {only_e}")
