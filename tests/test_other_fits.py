"""Fits on order lines, embeddings, random starts, configuration summaries and the
principal axes, each against NumPy on the same rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from test_lloyd import lloyd_reference
from test_track_fits import FEATURES, signed
from vorona.plans import points_jobs, track_jobs, vector_jobs

XYZ = ["x", "y", "z"]
LINE_ORDER = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice",
              "l_shipdate", "l_quantity", "l_discount"]


def even(X, k):
    return X[[j * (len(X) // k) for j in range(k)]]


def sq(X, C):
    return ((X[:, None, :] - C[None]) ** 2).sum(axis=2)


def centroids_of(df, cols=XYZ):
    rows = sorted(df.collect(), key=lambda r: r["cluster"])
    if "centroid" in cols:
        return np.array([r["centroid"] for r in rows]), [r["n"] for r in rows]
    return np.array([[r[c] for c in cols] for r in rows]), [r["n"] for r in rows]


def test_lineitem_points(spark, sf001):
    li = pd.read_parquet(os.path.join(sf001, "lineitem.parquet"))
    vals = li[["l_quantity", "l_extendedprice", "l_discount"]].to_numpy(dtype=float,
                                                                        na_value=np.nan)
    li = li[np.isfinite(vals).all(axis=1)]
    li = li.sort_values(LINE_ORDER, kind="mergesort", na_position="first")
    X = np.column_stack([li["l_quantity"], li["l_extendedprice"] / 1000, li["l_discount"] * 100])
    C, _, _, counts, _ = lloyd_reference(X, even(X, 9), 10)
    got, n = centroids_of(vector_jobs.fit_lineitem_points(spark, sf001))
    np.testing.assert_allclose(got, C, rtol=1e-9, atol=1e-9)
    assert n == list(counts)


def test_embeddings(spark, sf001):
    emb = pd.read_parquet(os.path.join(sf001, "embeddings.parquet")).sort_values("vec_id")
    vecs = [None if v is None else np.asarray(v, dtype=float) for v in emb["embedding"]]
    usable = [v is not None and np.isfinite(v).all() for v in vecs]
    lengths = pd.Series([len(v) for v, ok in zip(vecs, usable) if ok]).value_counts()
    dim = min(d for d, c in lengths.items() if c == lengths.max())
    X = np.array([v for v, ok in zip(vecs, usable) if ok and len(v) == dim])
    C, _, _, counts, _ = lloyd_reference(X, even(X, 9), 5)
    got, n = centroids_of(vector_jobs.fit_embeddings_64d(spark, sf001), ["centroid"])
    np.testing.assert_allclose(got, C, rtol=1e-9, atol=1e-9)
    assert n == list(counts)


@pytest.fixture(scope="module")
def points(sf001):
    df = pd.read_parquet(os.path.join(sf001, "points.parquet"))
    ok = np.isfinite(df[XYZ].to_numpy(dtype=float, na_value=np.nan)).all(axis=1)
    return df[ok].sort_values("id")[XYZ].to_numpy(dtype=float)


def test_random_start(spark, sf001, points):
    cfg = pd.read_parquet(os.path.join(sf001, "fit_configs.parquet"))
    cfg = cfg[cfg["init"] == "random"].sort_values("config").iloc[0]
    pos = np.random.default_rng(int(cfg["random_state"])).integers(0, len(points), int(cfg["k"]))
    starts = sorted(points_jobs.init_random_centroids(spark, sf001).collect(),
                    key=lambda r: r["cluster"])
    assert [r["pos"] for r in starts] == [int(p) for p in pos]
    np.testing.assert_array_equal([[r[c] for c in XYZ] for r in starts], points[pos])
    C, _, _, counts, _ = lloyd_reference(points, points[pos], int(cfg["max_iters"]),
                                         empty=cfg["empty"])
    got, n = centroids_of(points_jobs.fit_random_start(spark, sf001))
    np.testing.assert_allclose(got, C, rtol=1e-9, atol=1e-9)
    assert n == list(counts)


def test_unfitted_configuration_keeps_its_row(spark, odd):
    """One configuration names no start set there."""
    with pytest.warns(UserWarning, match="not fitted"):
        got = {r["config"]: tuple(r)[1:] for r in points_jobs.fit_config_summary(spark, odd).collect()}
    assert got["k2_mirror"] == (None, None, None)
    assert got["k9_zero"] == (0, None, 9)


def test_config_summary(spark, sf001, points):
    cfg = pd.read_parquet(os.path.join(sf001, "fit_configs.parquet"))
    sets = pd.read_parquet(os.path.join(sf001, "start_centroids.parquet"))
    got = {r["config"]: r for r in points_jobs.fit_config_summary(spark, sf001).collect()}
    for c in cfg[cfg["init"].isin(["even", "given"])].itertuples():
        if c.init == "even":
            C0 = even(points, c.k)
        else:
            s = sets[sets.start_set == c.start_set].drop_duplicates("cluster").sort_values("cluster")
            C0 = s[XYZ].to_numpy(dtype=float)
        g = got[c.config]
        if c.max_iters == 0:
            assert (g["epochs"], g["inertia"]) == (0, None)
            continue
        tol = None if c.tol is None or np.isnan(c.tol) else c.tol
        C, active, _, counts, trace = lloyd_reference(points, C0, c.max_iters, empty=c.empty,
                                                      tol=tol)
        assert g["epochs"] == len(trace)
        inertia = float(sq(points, C[active]).min(axis=1).sum())
        assert math.isclose(g["inertia"], inertia, rel_tol=1e-9)
        assert g["empty"] == int((counts == 0).sum())


def test_principal_axes(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "tracks.parquet"))
    V = raw[FEATURES].astype("float64").to_numpy(na_value=np.nan)
    V = V[np.isfinite(V).all(axis=1)]
    std = V.std(axis=0)
    Z = (V - V.mean(axis=0)) / np.where(std == 0, 1.0, std)
    vals, vecs = np.linalg.eigh(Z.T @ Z / len(Z))
    order = np.argsort(vals)[::-1]
    loadings = {(c, i): signed(vecs[:, order[c]])[i] for c in range(3) for i in range(11)}
    got = {(r["component"], r["position"]): r for r in track_jobs.pca_axes(spark, sf001).collect()}
    assert set(got) == set(loadings)
    for key, want in loadings.items():
        assert got[key]["feature"] == FEATURES[key[1]]
        assert math.isclose(got[key]["loading"], want, rel_tol=1e-6, abs_tol=1e-9)
    var = {r["component"]: r for r in track_jobs.pca_explained_variance(spark, sf001).collect()}
    n = len(Z)
    for c in range(3):
        assert math.isclose(var[c]["variance"], vals[order[c]] * n / (n - 1), rel_tol=1e-9)
        assert math.isclose(var[c]["ratio"], vals[order[c]] / vals.sum(), rel_tol=1e-9)
