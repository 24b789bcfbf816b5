"""Monthly jobs on tracks against pandas."""

import numpy as np
import pandas as pd
import pytest

from vorona.operators.cleaning import TRACK_FEATURES
from vorona.plans import track_jobs


@pytest.fixture(scope="module")
def months(odd):
    """Clean feature rows of each month, in the order of the fits."""
    df = pd.read_parquet(f"{odd}/tracks.parquet")
    df = df[np.isfinite(df[TRACK_FEATURES].to_numpy(dtype=float, na_value=np.nan)).all(axis=1)]
    df = df.sort_values(track_jobs.ORDER)
    return {month: rows[TRACK_FEATURES].to_numpy(dtype=float) for month, rows in df.groupby(df["loaded_at"].dt.to_period("M"))}


def axes(X, mean, scale):
    vals, vecs = np.linalg.eigh(np.cov(((X - mean) / scale).T, bias=True))
    return vals[::-1], vecs[:, ::-1].T


def test_drift(spark, odd, months):
    first = next(iter(months.values()))
    mean, scale = first.mean(axis=0), np.where(first.std(axis=0) == 0, 1, first.std(axis=0))
    old = axes(first, mean, scale)[1][:3]
    got = {str(r["month"])[:7]: r for r in track_jobs.preparation_drift_by_month(spark, odd).collect()}
    assert set(got) == set(map(str, months))
    for month, X in months.items():
        r, Z = got[str(month)], (X - mean) / scale
        assert r["n"] == len(X) and r["shift"] == pytest.approx(np.linalg.norm(Z.mean(axis=0)), abs=1e-9)
        if len(X) > 1:
            assert r["kept"] == pytest.approx((Z @ old.T).var(axis=0).sum() / Z.var(axis=0).sum())
            assert r["best"] == pytest.approx(axes(X, mean, scale)[0][:3].sum() / Z.var(axis=0).sum()) and r["kept"] <= r["best"] + 1e-12


def test_refits_start_from_the_saved_model(spark, odd, months, tmp_path):
    got = {}
    for r in track_jobs.refresh_model_monthly(spark, odd, epochs=3, out=str(tmp_path)).collect():
        got.setdefault(str(r["month"])[:7], {})[r["cluster"]] = r
    assert set(got) == set(map(str, months)) == {p.name for p in tmp_path.iterdir()}
    n, before = 0, None
    for month, X in months.items():
        n += len(X)
        rows = [got[str(month)][j] for j in range(9)]
        now = np.array([[r["x"], r["y"], r["z"]] for r in rows])
        assert sum(r["n"] for r in rows) == n
        if before is None:
            assert {r["moved"] for r in rows} == {None}
        else:
            assert [r["moved"] for r in rows] == pytest.approx(((now - before) ** 2).sum(axis=1), abs=1e-12)
        before = now
