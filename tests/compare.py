"""Compare a Spark result with a DuckDB result of the same SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["activities", "assays", "target_dictionary", "target_components", "component_class",
          "protein_classification", "molecule_dictionary", "molecule_hierarchy", "compound_structures",
          "screen_compounds", "external_fingerprints", "release_files"]


def duck(location: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    return (1, v)


def rows_of(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x)
                         if not hasattr(x, "__len__") or isinstance(x, str) else _norm(list(x)) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    assert set(cols) <= set(expected.columns), (cols, list(expected.columns))
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
