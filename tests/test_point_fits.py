"""Fit jobs over the points table against a brute-force NumPy Lloyd on the same rows.

The NumPy side reads the Parquet files with pandas, keeps the points whose
coordinates are present and finite, orders them by id and runs the textbook
loop; the jobs must give the same centroids, counts and traces, and the same
labels except for points whose two least distances nearly tie.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from test_lloyd import lloyd_reference
from vorona.plans import points_jobs

XYZ = ["x", "y", "z"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean(folder):
    df = pd.read_parquet(os.path.join(folder, "points.parquet"))
    ok = np.isfinite(df[XYZ].to_numpy(dtype=float, na_value=np.nan)).all(axis=1)
    df = df[ok].sort_values("id").reset_index(drop=True)
    return df["id"].to_numpy(), df[XYZ].to_numpy(dtype=float)


def start_set(folder, name):
    s = pd.read_parquet(os.path.join(folder, "start_centroids.parquet"))
    s = s[s.start_set == name].drop_duplicates(["start_set", "cluster"]).sort_values("cluster")
    return s[XYZ].to_numpy(dtype=float)


def even(X, k):
    step = len(X) // k
    return X[[j * step for j in range(k)]]


def sq(X, C):
    return ((X[:, None, :] - C[None]) ** 2).sum(axis=2)


def near_tie(X, C, rel=1e-9):
    """Points whose two least squared distances to ``C`` differ by under ``rel``."""
    d = np.sort(sq(X, C), axis=1)
    if d.shape[1] < 2:
        return np.zeros(len(X), dtype=bool)
    return d[:, 1] - d[:, 0] <= rel * np.maximum(1.0, d[:, 1])


def centroid_table(df):
    rows = sorted(df.collect(), key=lambda r: r["cluster"])
    return (np.array([[r[c] if r[c] is not None else np.nan for c in XYZ] for r in rows]),
            np.array([r["n"] for r in rows]))


def lagged_centroids(X, C0, epochs, empty="keep"):
    """Centroids used by the last assignment (after epochs - 1 updates)."""
    if epochs <= 1:
        return np.array(C0, dtype=float)
    return lloyd_reference(X, C0, epochs - 1, empty=empty)[0]


def test_fit_centroids(spark, folder, clean):
    _, X = clean
    C, _, _, counts, _ = lloyd_reference(X, even(X, 9), 100)
    got, n = centroid_table(points_jobs.fit_centroids(spark, folder))
    np.testing.assert_allclose(got, C, rtol=1e-9, atol=1e-9)
    assert list(n) == list(counts)
    assert n.sum() == len(X)


def test_fit_labels_lag_one_epoch(spark, folder, clean):
    ids, X = clean
    _, _, labels, _, _ = lloyd_reference(X, even(X, 9), 100)
    got = {r["id"]: r["cluster"] for r in points_jobs.fit_labels(spark, folder).collect()}
    assert len(got) == len(ids)
    tie = near_tie(X, lagged_centroids(X, even(X, 9), 100))
    bad = [i for i, (pid, lab) in enumerate(zip(ids, labels))
           if got[pid] != lab and not tie[i]]
    assert not bad


def test_move_trace(spark, folder, clean):
    _, X = clean
    C = even(X, 9)
    prev = None
    want = []
    for t in range(1, 101):
        d = sq(X, C)
        lab = d.argmin(axis=1)
        counts = np.bincount(lab, minlength=9)
        new = C.copy()
        for j in range(9):
            if counts[j]:
                new[j] = X[lab == j].mean(axis=0)
        changed = len(X) if prev is None else int((lab != prev).sum())
        want.append((t, float(((new - C) ** 2).sum(axis=1).max()),
                     float(d[np.arange(len(X)), lab].sum()), changed))
        C, prev = new, lab
    got = sorted(tuple(r) for r in points_jobs.centroid_move_trace(spark, folder).collect())
    assert [g[0] for g in got] == list(range(1, 101))
    for g, w in zip(got, want):
        assert math.isclose(g[1], w[1], rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(g[2], w[2], rel_tol=1e-9)
        assert g[3] == w[3]
    inertia = [g[2] for g in got]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(inertia, inertia[1:]))


def test_cluster_sizes_add_up(spark, folder, clean):
    _, X = clean
    _, _, labels, _, _ = lloyd_reference(X, even(X, 9), 100)
    got = {r["cluster"]: r["n"] for r in points_jobs.cluster_sizes(spark, folder).collect()}
    assert sorted(got) == list(range(9))
    assert sum(got.values()) == len(X)
    assert [got[j] for j in range(9)] == list(np.bincount(labels, minlength=9))


def test_fit_until_converged(spark, folder, clean):
    _, X = clean
    C0 = start_set(folder, "wide12")
    C, _, _, counts, trace = lloyd_reference(X, C0, 200, tol=1e-8)
    rows = sorted(points_jobs.fit_until_converged(spark, folder).collect(),
                  key=lambda r: r["cluster"])
    assert len(rows) == 12
    assert {r["epochs"] for r in rows} == {len(trace)}
    np.testing.assert_allclose([[r[c] for c in XYZ] for r in rows], C, rtol=1e-9, atol=1e-9)
    assert [r["n"] for r in rows] == list(counts)


def test_elbow_sweep(spark, folder, clean):
    _, X = clean
    got = {r["k"]: r for r in points_jobs.elbow_inertia_sweep(spark, folder).collect()}
    assert sorted(got) == list(range(1, 13))
    for k in range(1, 13):
        C = lloyd_reference(X, even(X, k), 50)[0]
        d = sq(X, C)
        lab = d.argmin(axis=1)
        assert math.isclose(got[k]["inertia"], float(d.min(axis=1).sum()), rel_tol=1e-9)
        assert got[k]["empty"] == int((np.bincount(lab, minlength=k) == 0).sum())


@pytest.mark.parametrize("empty", ["keep", "origin", "drop"])
def test_two_epochs_from_duplicated_start(spark, folder, clean, empty):
    _, X = clean
    C, active, _, counts, _ = lloyd_reference(X, start_set(folder, "dup9"), 2, empty=empty)
    job = getattr(points_jobs, f"update_centroids_{empty}")
    rows = sorted(job(spark, folder).collect(), key=lambda r: r["cluster"])
    got = np.array([[np.nan if r[c] is None else r[c] for c in XYZ] for r in rows])
    np.testing.assert_allclose(got, C, rtol=1e-9, atol=1e-9)
    assert [r["n"] for r in rows] == [int(c) if a else 0 for c, a in zip(counts, active)]
    if empty == "drop":
        assert [r["dropped"] for r in rows] == list(~active)


def test_resume_equals_uninterrupted(spark, folder):
    a, na = centroid_table(points_jobs.resume_fit_after_stop(spark, folder))
    b, nb = centroid_table(points_jobs.fit_centroids(spark, folder))
    np.testing.assert_allclose(a, b, rtol=1e-12, atol=1e-12)
    assert list(na) == list(nb)


def test_even_start_origin_rule_labels(spark, folder, clean):
    ids, X = clean
    _, _, labels, _, _ = lloyd_reference(X, even(X, 9), 100, empty="origin")
    got = {r["id"]: r["cluster"]
           for r in points_jobs.cluster_points_even_start(spark, folder).collect()}
    tie = near_tie(X, lagged_centroids(X, even(X, 9), 100, empty="origin"))
    assert len(got) == len(ids)
    assert not [i for i, pid in enumerate(ids) if got[pid] != labels[i] and not tie[i]]


def test_config_runs(spark, folder, clean):
    ids, X = clean
    cfg = pd.read_parquet(os.path.join(folder, "fit_configs.parquet"))
    cfg = cfg[cfg["init"].isin(["even", "given"])]
    got = {}
    for r in points_jobs.fit_config_runs(spark, folder).collect():
        got.setdefault(r["config"], {})[r["id"]] = r["cluster"]
    for c in cfg.itertuples():
        if c.init == "given" and c.start_set is None:
            assert set(got[c.config].values()) == {-1} and len(got[c.config]) == len(ids)
            continue
        C0 = even(X, c.k) if c.init == "even" else start_set(folder, c.start_set)
        tol = None if c.tol is None or np.isnan(c.tol) else c.tol
        labels = got[c.config]
        assert len(labels) == len(ids)
        if c.max_iters == 0:
            assert set(labels.values()) == {-1}
            continue
        C, active, want, _, trace = lloyd_reference(X, C0, c.max_iters, empty=c.empty, tol=tol)
        before = (lloyd_reference(X, C0, len(trace) - 1, empty=c.empty)[:2]
                  if len(trace) > 1 else (C0, np.ones(len(C0), dtype=bool)))
        live = before[0][before[1]] if not before[1].all() else before[0]
        tie = near_tie(X, live)
        bad = [i for i, pid in enumerate(ids) if labels[pid] != want[i] and not tie[i]]
        assert not bad, c.config


def final_fit(X):
    return lloyd_reference(X, even(X, 9), 100)


def test_cluster_inertia(spark, folder, clean):
    _, X = clean
    C = final_fit(X)[0]
    d = sq(X, C)
    lab = d.argmin(axis=1)
    got = {r["cluster"]: r for r in points_jobs.cluster_inertia(spark, folder).collect()}
    assert sorted(got) == list(range(9))
    for j in range(9):
        members = lab == j
        assert got[j]["n"] == int(members.sum())
        assert math.isclose(got[j]["sse"], float(d[members, j].sum()), rel_tol=1e-9, abs_tol=1e-12)
        if members.any():
            assert math.isclose(got[j]["mean_d2"], got[j]["sse"] / got[j]["n"], rel_tol=1e-12)
        else:
            assert got[j]["mean_d2"] is None


def test_label_lag_changes(spark, folder, clean):
    ids, X = clean
    C9 = lloyd_reference(X, even(X, 9), 9)[0]
    C10 = lloyd_reference(X, even(X, 9), 10)[0]
    lag, final = sq(X, C9).argmin(axis=1), sq(X, C10).argmin(axis=1)
    tie = near_tie(X, C9) | near_tie(X, C10)
    got = {r["id"]: (r["lag"], r["final"])
           for r in points_jobs.label_lag_changes(spark, folder).collect()}
    want = {int(ids[i]): (int(lag[i]), int(final[i])) for i in range(len(ids)) if lag[i] != final[i]}
    sure = {int(ids[i]) for i in range(len(ids)) if not tie[i]}
    assert {k: v for k, v in got.items() if k in sure} == {k: v for k, v in want.items() if k in sure}


def test_predict_labels_every_point(spark, folder, clean):
    _, X = clean
    C = final_fit(X)[0]
    raw = pd.read_parquet(os.path.join(folder, "points.parquet"))
    got = {r["id"]: r["cluster"] for r in points_jobs.predict_clusters(spark, folder).collect()}
    assert len(got) == len(raw)
    vals = raw[XYZ].to_numpy(dtype=float, na_value=np.nan)
    ok = np.isfinite(vals).all(axis=1)
    for pid, v, good in zip(raw["id"], vals, ok):
        if not good:
            assert got[pid] == -1
        elif not near_tie(v[None, :], C)[0]:
            assert got[pid] == int(sq(v[None, :], C).argmin())


def test_margin_and_pair_distances(spark, folder, clean):
    ids, X = clean
    C = final_fit(X)[0]
    d = np.sort(sq(X, C), axis=1)
    got = {r["id"]: r for r in points_jobs.assignment_margin(spark, folder).collect()}
    for pid, row in zip(ids, d):
        g = got[pid]
        assert math.isclose(g["d1"], row[0], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(g["d2"], row[1], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(g["margin"], g["d2"] - g["d1"], rel_tol=1e-12, abs_tol=1e-12)
    pairs = {(r["i"], r["j"]): r["d2"]
             for r in points_jobs.centroid_pair_distances(spark, folder).collect()}
    assert len(pairs) == 72
    for (i, j), v in pairs.items():
        assert math.isclose(v, float(((C[i] - C[j]) ** 2).sum()), rel_tol=1e-9)
        assert v == pairs[(j, i)]


def six_decimals(v):
    """Half away from zero on the shortest decimal form, minus sign kept."""
    from decimal import ROUND_HALF_UP, Decimal

    text = format(Decimal(repr(float(v))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP), "f")
    if v < 0 and not text.startswith("-"):
        text = "-" + text
    return text


def test_written_labels_and_points(spark, folder, clean, tmp_path):
    ids, X = clean
    labels = {r["id"]: r["cluster"] for r in points_jobs.fit_labels(spark, folder).collect()}
    out = os.path.join(str(tmp_path), "labels")
    back = points_jobs.write_labels_csv(spark, folder, out=out)
    assert {r["id"]: r["cluster"] for r in back.collect()} == labels
    written = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".csv"):
            with open(os.path.join(out, name)) as fh:
                lines = fh.read().splitlines()
            assert lines[0] == "id,cluster"
            written += [int(line.split(",")[0]) for line in lines[1:]]
    assert written == sorted(labels)

    pts = points_jobs.write_labelled_points_csv(spark, folder).collect()
    by_id = {int(i): x for i, x in zip(ids, X)}
    for r in pts:
        assert [r["x"], r["y"], r["z"]] == [six_decimals(v) for v in by_id[r["id"]]]
        assert r["cluster"] == labels[r["id"]]
    seq = sorted(points_jobs.write_labelled_points_no_id(spark, folder).collect(),
                 key=lambda r: r["seq"])
    assert [r["seq"] for r in seq] == list(range(len(ids)))
    for r, pid in zip(seq, ids):
        assert [r["x"], r["y"], r["z"]] == [six_decimals(v) for v in by_id[int(pid)]]
        assert r["cluster"] == labels[int(pid)]
