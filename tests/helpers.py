import json
import math

import numpy as np
import pandas as pd


def _norm(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], json_cols=(), tol=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys).reset_index(drop=True)
    w = want.sort_values(keys).reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(g[col], w[col])):
            a, b = _norm(a), _norm(b)
            if col in json_cols and a is not None and b is not None:
                a, b = json.loads(a), json.loads(b)
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tol, (col, i, a, b)
            elif isinstance(a, tuple) and a and isinstance(a[0], float):
                assert len(a) == len(b) and max(abs(x - y) for x, y in zip(a, b)) <= tol, (col, i)
            else:
                assert a == b, (col, i, a, b, g.iloc[i].to_dict())
