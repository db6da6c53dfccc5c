import math

import pandas as pd


def spark_rows(df, keys):
    pdf = df.toPandas()
    return pdf.sort_values(list(keys)).reset_index(drop=True)


def duck_rows(con, sql, keys):
    pdf = con.execute(sql).fetchdf()
    return pdf.sort_values(list(keys)).reset_index(drop=True)


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-12):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.set_index(list(keys)) if keys else got
    w = want.set_index(list(keys)) if keys else want
    if keys:
        assert not g.index.duplicated().any(), "duplicate keys in result"
        w = w.loc[g.index]
    for col in g.columns:
        for a, b in zip(g[col].tolist(), w[col].tolist()):
            if a is None or (isinstance(a, float) and math.isnan(a)):
                assert b is None or (isinstance(b, float) and math.isnan(b)) or pd.isna(b), (col, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                assert b is not None and not pd.isna(b), (col, a, b)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (col, a, b)
            else:
                assert a == b, (col, a, b)
