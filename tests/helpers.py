import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def same_result(df, con, sql):
    """Spark result equals DuckDB's as a multiset of rounded rows, with equal column names."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    got = df.collect()
    assert list(df.columns) == cols
    assert bag(got) == bag(want), (len(got), len(want))
