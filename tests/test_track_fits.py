"""Track preparation and fits against NumPy on the same rows.

NumPy side: the eleven features of every clean row (none null, NaN or
infinite), population standardisation, eigenvectors of the covariance with
the largest loading made positive, scores, rows ordered by track_id,
loaded_at and the features, even start and the textbook Lloyd loop.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from test_lloyd import lloyd_reference
from vorona.plans import track_jobs

FEATURES = ["danceability", "energy", "key", "loudness", "speechiness", "acousticness",
            "instrumentalness", "liveness", "valence", "tempo", "duration_ms"]
PROFILE = ["danceability", "energy", "loudness", "tempo", "duration_ms", "valence",
           "acousticness"]


def signed(axis):
    mags = np.abs(axis)
    lead = int(np.nonzero(mags >= mags.max() - 1e-9)[0][0])
    return axis if axis[lead] >= 0 else -axis


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tracks(folder):
    raw = pd.read_parquet(os.path.join(folder, "tracks.parquet"))
    V = raw[FEATURES].astype("float64").to_numpy(na_value=np.nan)
    clean = raw[np.isfinite(V).all(axis=1)].copy()
    clean[FEATURES] = clean[FEATURES].astype("float64")
    clean = clean.sort_values(["track_id", "loaded_at", *FEATURES], kind="mergesort")
    clean = clean.reset_index(drop=True)
    V = clean[FEATURES].to_numpy()
    mean, std = V.mean(axis=0), V.std(axis=0)
    Z = (V - mean) / np.where(std == 0, 1.0, std)
    vals, vecs = np.linalg.eigh(Z.T @ Z / len(Z))
    order = np.argsort(vals)[::-1]
    axes = np.array([signed(vecs[:, c]) for c in order[:3]])
    return clean, Z, Z @ axes.T


def even(X, k):
    return X[[j * (len(X) // k) for j in range(k)]]


def sq(X, C):
    return ((X[:, None, :] - C[None]) ** 2).sum(axis=2)


def near_tie(X, C, rel):
    d = np.sort(sq(X, C), axis=1)
    return d[:, 1] - d[:, 0] <= rel * np.maximum(1.0, d[:, 1])


@pytest.fixture(scope="module")
def fitted(tracks):
    _, _, S = tracks
    C, _, labels, _, _ = lloyd_reference(S, even(S, 9), 100)
    before = lloyd_reference(S, even(S, 9), 99)[0]
    return C, labels, near_tie(S, before, 1e-6)


def test_scores_match(spark, folder, tracks):
    clean, _, S = tracks
    got = sorted(tuple(r) for r in track_jobs.prepare_track_points(spark, folder).collect())
    want = sorted(zip(clean["track_id"], *S.T))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0]
        assert all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) for a, b in zip(g[1:], w[1:]))


def test_end_to_end_labels(spark, folder, tracks, fitted):
    clean, _, _ = tracks
    _, labels, tie = fitted
    got = {}
    for r in track_jobs.cluster_tracks_end_to_end(spark, folder).collect():
        got.setdefault((r["track_id"], r["loaded_at"]), []).append(r["cluster"])
    want, loose = {}, set()
    for key, lab, t in zip(zip(clean["track_id"], clean["loaded_at"]), labels, tie):
        k = (key[0], key[1].to_pydatetime())
        want.setdefault(k, []).append(int(lab))
        if t:
            loose.add(k)
    assert sorted(got) == sorted(want)
    bad = [k for k in want if k not in loose and sorted(got[k]) != sorted(want[k])]
    assert not bad


def test_eleven_dimensions(spark, folder, tracks):
    _, Z, _ = tracks
    C, _, _, counts, _ = lloyd_reference(Z, even(Z, 9), 20)
    rows = sorted(track_jobs.fit_track_features_11d(spark, folder).collect(),
                  key=lambda r: r["cluster"])
    np.testing.assert_allclose([r["centroid"] for r in rows], C, rtol=1e-7, atol=1e-9)
    assert [r["n"] for r in rows] == list(counts)


def test_profiles_shares_representatives(spark, folder, tracks, fitted):
    clean, _, S = tracks
    C, labels, tie = fitted
    if tie.any():
        pytest.skip("near ties make per-cluster figures ambiguous on this data")
    frame = clean.assign(cluster=labels)
    prof = {r["cluster"]: r for r in track_jobs.cluster_feature_profiles(spark, folder).collect()}
    for j, grp in frame.groupby("cluster"):
        assert prof[j]["n"] == len(grp)
        assert prof[j]["tracks"] == grp["track_id"].nunique()
        for f in PROFILE:
            assert math.isclose(prof[j][f], grp[f].mean(), rel_tol=1e-9)
    share = {(r["artist_id"], r["cluster"]): (r["n"], r["share"])
             for r in track_jobs.artist_cluster_share(spark, folder).collect()}
    counts = frame.groupby(["artist_id", "cluster"]).size()
    totals = frame.groupby("artist_id").size()
    assert len(share) == len(counts)
    for (a, j), n in counts.items():
        assert share[(a, j)][0] == n
        assert math.isclose(share[(a, j)][1], n / totals[a], rel_tol=1e-12)
    d = sq(S, C)
    near = d.argmin(axis=1)
    reps = {r["cluster"]: r for r in track_jobs.cluster_representatives(spark, folder).collect()}
    for j in np.unique(near):
        members = np.nonzero(near == j)[0]
        best = d[members, j].min()
        ids = sorted(clean["track_id"].iloc[i] for i in members if d[i, j] == best)
        assert math.isclose(reps[j]["d2"], best, rel_tol=1e-6, abs_tol=1e-12)
        assert reps[j]["track_id"] == ids[0]
