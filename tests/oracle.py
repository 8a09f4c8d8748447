"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb


def duckdb_rows(sql, root):
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel, abs_):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple(("~" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def assert_same(df, sql, root, rel=1e-7, abs_=1e-9, key_cols=None):
    """Rows of ``df`` equal the SQL's rows, matched by key columns, numbers within tolerance."""
    cols, expected = duckdb_rows(sql, root)
    got_cols = df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    idx = [got_cols.index(k) for k in key_cols] if key_cols else None
    if idx is not None:
        kg = lambda r: tuple(str(r[i]) for i in idx)
        exp_by = {kg(r): r for r in exp}
        assert len(exp_by) == len(exp), "key columns are not unique in the SQL result"
        for r in got:
            e = exp_by.get(kg(r))
            assert e is not None, r
            assert _close(r, e, rel, abs_), (r, e)
    else:
        for r, e in zip(sorted(got, key=_key), sorted(exp, key=_key)):
            assert _close(r, e, rel, abs_), (r, e)
