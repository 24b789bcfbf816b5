"""Silhouettes against all pairs of points, and the best of several starts."""

import numpy as np
import pytest

from test_lloyd import lloyd_reference, points_frame
from vorona.operators.lloyd import Layout, LloydFitter
from vorona.operators.silhouette import mean_silhouettes
from vorona.plans import points_jobs


def silhouette(X, labels):
    d = ((X[:, None] - X[None]) ** 2).sum(axis=2)
    scores = []
    for i, label in enumerate(labels):
        own = np.flatnonzero(labels == label)
        others = [d[i, labels == c].mean() for c in set(labels) - {label}]
        if len(own) == 1 or not others:
            scores.append(0.0)
            continue
        a, b = d[i, own].sum() / (len(own) - 1), min(others)
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(scores)


def test_matches_all_pairs(spark):
    """Repeated points, a point alone in its cluster, clusters without members, a dropped one."""
    rng = np.random.default_rng(5)
    X = np.vstack([c + rng.normal(size=(90, 3)) for c in rng.normal(scale=4, size=(4, 3))] + [np.full((5, 3), 2.0), [[90, 90, 90]]])
    sets = [(np.array([[0.0, 0, 0]]), np.array([True])),
            (np.vstack([X[::60], [[90, 91, 90], [-500, 0, 0]]]), np.array([True] * 9)),
            (np.vstack([X[::90], [[np.nan] * 3]]), np.array([True] * 5 + [False]))]
    df, cols = points_frame(spark, X)
    with LloydFitter(df, Layout.of_columns(cols)) as fitter:
        got = mean_silhouettes(fitter, sets)
    for (score, clusters), (C, active) in zip(got, sets):
        labels = ((X[:, None] - np.where(active[:, None], C, np.inf)[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert clusters == len(set(labels))
        assert score == pytest.approx(silhouette(X, labels), rel=1e-9)


def test_best_start_has_the_least_inertia(spark, odd, tmp_path):
    got = points_jobs.fit_best_of_starts(spark, odd, starts=3, epochs=10, report=str(tmp_path / "inertias")).collect()
    X = np.array([r[1:] for r in points_jobs.clean_points(spark, odd).orderBy("id").collect()])
    inertias = []
    for s in range(3):
        C = lloyd_reference(X, X[[j * (len(X) // 9) + s * (len(X) // 27) for j in range(9)]], 10)[0]
        inertias.append(((X[:, None] - C[None]) ** 2).sum(axis=2).min(axis=1).sum())
    written = dict(spark.read.parquet(str(tmp_path / "inertias")).collect())
    assert [written[s] for s in range(3)] == pytest.approx(inertias)
    assert {r["start"] for r in got} == {int(np.argmin(inertias))} and got[0]["inertia"] == pytest.approx(min(inertias))
