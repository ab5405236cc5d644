"""Comparison of result tables from Spark and DuckDB, independent of row order."""

from __future__ import annotations

import math

import pandas as pd


def _number(v):
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    return v


def normalise(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].copy()
    for c in columns:
        col = frame[c]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            frame[c] = col.dt.tz_convert("UTC").dt.tz_localize(None)
    rows = []
    for row in frame.itertuples(index=False):
        out = []
        for v in row:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, pd.Timestamp):
                out.append(v.tz_convert("UTC").tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
            elif hasattr(v, "item") and not isinstance(v, (list, tuple)):
                v = v.item()
                out.append(_number(v))
            elif isinstance(v, float):
                out.append(_number(v))
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
