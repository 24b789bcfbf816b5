"""The Lloyd fitter against a brute-force NumPy Lloyd, plus hand-made edge cases."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from vorona.operators import lloyd
from vorona.operators.lloyd import FitStore, Layout, LloydFitter, RunSpec
from vorona.operators.nearest import nearest, squared_distances
from vorona.operators.starts import even_positions, random_positions


def lloyd_reference(X, C, epochs, empty="keep", tol=None):
    """Plain NumPy Lloyd: labels of the last assignment lag the centroids by one."""
    C = np.array(C, dtype=float)
    active = np.ones(len(C), dtype=bool)
    labels, counts, trace = None, np.zeros(len(C), dtype=int), []
    for _ in range(epochs):
        d = ((X[:, None, :] - C[None]) ** 2).sum(axis=2)
        d[:, ~active] = np.inf
        labels = d.argmin(axis=1)
        counts = np.bincount(labels, minlength=len(C))
        new = C.copy()
        for j in range(len(C)):
            if counts[j]:
                new[j] = X[labels == j].mean(axis=0)
            elif active[j] and empty == "origin":
                new[j] = 0.0
            elif active[j] and empty == "drop":
                active[j] = False
                new[j] = np.nan
        ok = ~np.isnan(new).any(axis=1) & ~np.isnan(C).any(axis=1)
        move = float(((new - C) ** 2).sum(axis=1)[ok].max())
        trace.append((move, float(d[np.arange(len(X)), labels].sum())))
        C = new
        if tol is not None and move <= tol:
            break
    return C, active, labels, counts, trace


def points_frame(spark, X):
    rows = [(i, *map(float, x)) for i, x in enumerate(X)]
    cols = [f"f{i}" for i in range(X.shape[1])]
    return spark.createDataFrame(rows, "id bigint, " + ", ".join(f"{c} double" for c in cols)), cols


def fit(spark, X, C, epochs, **kw):
    df, cols = points_frame(spark, X)
    with LloydFitter(df, Layout.of_columns(cols)) as f:
        res = f.fit([RunSpec("r", C, epochs, **kw)])["r"]
        labels = {r["id"]: r["c0"] for r in
                  f.labels([(res.label_centroids, res.label_active)]).collect()}
    return res, labels


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(7)
    centres = rng.normal(scale=5, size=(5, 3))
    return np.vstack([c + rng.normal(size=(60, 3)) for c in centres])


def test_matches_numpy_reference(spark, blobs):
    C0 = blobs[even_positions(len(blobs), 6)]
    res, labels = fit(spark, blobs, C0, 15)
    C, _, lab, counts, trace = lloyd_reference(blobs, C0, 15)
    assert np.allclose(res.centroids, C, atol=1e-12)
    assert [labels[i] for i in range(len(blobs))] == list(lab)
    assert list(res.counts) == list(counts)
    assert np.allclose([t.inertia for t in res.trace], [t[1] for t in trace])


def test_inertia_never_rises_under_keep(spark, blobs):
    res, _ = fit(spark, blobs, blobs[:7], 20)
    inertia = [t.inertia for t in res.trace]
    assert all(b <= a + 1e-9 for a, b in zip(inertia, inertia[1:]))


def test_tie_goes_to_lowest_index(spark):
    X = np.array([[0.0], [1.0], [2.0]])
    res, labels = fit(spark, X, [[0.0], [2.0]], 1)
    assert labels == {0: 0, 1: 0, 2: 1}


@pytest.mark.parametrize("empty", ["keep", "origin", "drop"])
def test_duplicate_centroid_leaves_later_index_empty(spark, blobs, empty):
    C0 = np.vstack([blobs[0], blobs[100], blobs[0]])
    once, _ = fit(spark, blobs, C0, 1, empty=empty)
    assert once.counts[2] == 0
    if empty == "keep":
        assert np.array_equal(once.centroids[2], blobs[0])
    if empty == "origin":
        assert np.array_equal(once.centroids[2], np.zeros(3))
    if empty == "drop":
        assert not once.active[2]
    twice, _ = fit(spark, blobs, C0, 2, empty=empty)
    C, active, _, counts, _ = lloyd_reference(blobs, C0, 2, empty=empty)
    same = ~np.isnan(C).any(axis=1)
    assert np.allclose(twice.centroids[same], C[same])
    assert list(twice.active) == list(active) and list(twice.counts) == list(counts)


def test_zero_epochs_labels_all_minus_one(spark, blobs):
    res, labels = fit(spark, blobs, blobs[:3], 0)
    assert res.epochs == 0 and set(labels.values()) == {-1}


def test_label_lag_uses_centroids_before_last_update(spark, blobs):
    C0 = blobs[:4]
    res, labels = fit(spark, blobs, C0, 3)
    C2, *_ = lloyd_reference(blobs, C0, 2)
    d = ((blobs[:, None, :] - C2[None]) ** 2).sum(axis=2)
    assert [labels[i] for i in range(len(blobs))] == list(d.argmin(axis=1))


def test_tol_stops_early(spark, blobs):
    res, _ = fit(spark, blobs, blobs[:5], 200, tol=1e-8)
    _, _, _, _, trace = lloyd_reference(blobs, blobs[:5], 200, tol=1e-8)
    assert res.epochs == len(trace) < 200
    assert res.trace[-1].max_move <= 1e-8


def test_runs_in_one_pass_equal_runs_alone(spark, blobs):
    df, cols = points_frame(spark, blobs)
    specs = [RunSpec("a", blobs[:3], 5), RunSpec("b", blobs[10:17], 8, empty="origin")]
    with LloydFitter(df, Layout.of_columns(cols)) as f:
        together = f.fit(specs)
        alone = {s.name: f.fit([s])[s.name] for s in specs}
    for s in specs:
        assert np.array_equal(together[s.name].centroids, alone[s.name].centroids)


def test_partitioning_does_not_change_the_fit(spark, blobs):
    df, cols = points_frame(spark, blobs)
    C0 = blobs[:6]
    with LloydFitter(df.coalesce(1), Layout.of_columns(cols)) as f:
        one = f.fit([RunSpec("r", C0, 10)])["r"]
    with LloydFitter(df.repartition(7), Layout.of_columns(cols)) as f:
        seven = f.fit([RunSpec("r", C0, 10)])["r"]
    assert np.allclose(one.centroids, seven.centroids, atol=1e-12)
    assert list(one.counts) == list(seven.counts)


def test_resume_equals_uninterrupted(spark, blobs, tmp_path):
    df, cols = points_frame(spark, blobs)
    C0 = blobs[:5]
    store = FitStore(spark, str(tmp_path / "state"))
    with LloydFitter(df, Layout.of_columns(cols)) as f:
        full = f.fit([RunSpec("r", C0, 12)])["r"]
        first = f.fit([RunSpec("r", C0, 12)], store=store, stop_after=5)["r"]
        resumed = f.fit([RunSpec("r", C0, 12)], store=store)["r"]
    assert first.epochs == 5 and resumed.epochs == 12
    assert np.array_equal(full.centroids, resumed.centroids)
    assert list(full.counts) == list(resumed.counts)


def test_vector_layout_equals_columns(spark, blobs):
    from pyspark.sql import functions as F

    df, cols = points_frame(spark, blobs)
    vec = df.select("id", F.array(*cols).alias("v"))
    C0 = blobs[:4]
    with LloydFitter(df, Layout.of_columns(cols)) as f:
        a = f.fit([RunSpec("r", C0, 6)])["r"]
    with LloydFitter(vec, Layout.of_vector("v", 3)) as f:
        b = f.fit([RunSpec("r", C0, 6)])["r"]
    assert np.allclose(a.centroids, b.centroids, atol=1e-12)


def test_fewer_rows_than_k_even_start_takes_row_zero():
    assert even_positions(5, 9) == [0] * 9


def test_random_positions_are_seeded_and_in_range():
    a, b = random_positions(100, 9, 42), random_positions(100, 9, 42)
    assert a == b and all(0 <= p < 100 for p in a)


def test_bad_specs_are_refused():
    with pytest.raises(ValueError):
        RunSpec("r", np.zeros((0, 3)), 5)
    with pytest.raises(ValueError):
        RunSpec("r", np.zeros((2, 3)), 5, empty="nan")


def test_broadcast_centroids_equal_those_of_the_job(spark, blobs, monkeypatch):
    import vorona.operators.lloyd as lloyd

    direct, labels_a = fit(spark, blobs, blobs[:5], 10)
    monkeypatch.setattr(lloyd, "PROPERTY_BYTES", 0)
    shared, labels_b = fit(spark, blobs, blobs[:5], 10)
    assert np.array_equal(direct.centroids, shared.centroids)
    assert labels_a == labels_b


def test_blocks_save_distances(spark):
    """Far groups: most blocks belong to one centroid, and nothing changes in the result."""
    rng = np.random.default_rng(2)
    X = np.vstack([c + rng.normal(size=(4000, 3)) for c in rng.normal(scale=20, size=(6, 3))])
    C = X[::4000]
    df, cols = points_frame(spark, X)
    with LloydFitter(df, Layout.of_columns(cols)) as f:
        res = f.fit([RunSpec("r", C, 15)], track_changes=True)["r"]
        assert f.distances < 15 * len(X) * len(C) / 4
    centroids, _, _, counts, trace = lloyd_reference(X, C, 15)
    assert np.allclose(res.centroids, centroids, rtol=1e-9) and np.array_equal(res.counts, counts)
    assert np.allclose([(t.max_move, t.inertia) for t in res.trace], trace, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("dims", [1, 3, 6])
def test_many_centroids_match_all_distances(spark, dims):
    """Ten thousand centroids on a grid: many exact ties, repeated and inactive centroids."""
    rng = np.random.default_rng(dims)
    C = rng.integers(0, 24, size=(10_000, dims)).astype(float)
    active = rng.random(len(C)) < 0.9
    X = rng.integers(0, 48, size=(700, dims)) / 2
    want = np.empty(len(X), dtype=int)
    for i, x in enumerate(X):
        d = ((x - C) ** 2).sum(axis=1)
        want[i] = np.where(active, d, np.inf).argmin()
    df, cols = points_frame(spark, X)
    with LloydFitter(df, Layout.of_columns(cols)) as f:
        got = {r["id"]: r["c0"] for r in f.labels([(C, active)]).collect()}
        (n, sse), = f.evaluate([(C, active)])
    assert got == dict(enumerate(want))
    assert np.array_equal(n, np.bincount(want, minlength=len(C)))
    assert np.isclose(sse.sum(), ((X - C[want]) ** 2).sum())


@pytest.mark.parametrize("dim", [3, 11])
def test_memory_of_an_epoch_does_not_grow_with_the_batch(dim):
    """Distances of 10,000 blocks in one batch are held for a few of them at a time."""
    layout, rng = lloyd.Layout.of_columns([f"c{i}" for i in range(dim)]), np.random.default_rng(1)
    X, C = rng.random((1 << 17, dim)), rng.random((9, dim))
    rows = pa.RecordBatch.from_arrays([pa.array(X[:, i]) for i in range(dim)], layout.columns)
    peaks = []
    for times in (1, 8):
        blocks = list(lloyd._pack_kernel(layout)([rows])) * times
        batch = pa.Table.from_batches(blocks).combine_chunks().to_batches()[0]
        tracemalloc.start()
        stats = next(lloyd._stats_kernel(layout, [(0, C, np.ones(9, bool), None, None)])([batch]))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert np.frombuffer(stats.column(1)[0].as_py())[:-1].reshape(9, dim + 3)[:, 0].sum() == times * len(X)
    assert peaks[1] < 1.5 * peaks[0]


def test_an_epoch_is_one_wave_of_tasks(spark):
    """However many partitions the points have, no core runs two tasks of an epoch."""
    cores = spark.sparkContext.defaultParallelism
    points = spark.range(0, 60_000 * cores, 1, 8 * cores).selectExpr("id", "rand(1) AS x", "rand(2) AS y", "rand(3) AS z")
    with LloydFitter(points, Layout.of_columns(["x", "y", "z"])) as fitter:
        assert fitter.n == 60_000 * cores
        assert len(fitter._run([(0, np.eye(3), np.ones(3, dtype=bool), None, None)])) <= cores


@pytest.mark.parametrize("dims", [1, 3, 11])
def test_few_centroids_give_the_least_of_all_distances(dims):
    rng = np.random.default_rng(dims)
    X = rng.integers(-4, 5, (20_000, dims)) / 3      # many exact ties
    C = np.concatenate([X[:5], X[:4]])
    d = squared_distances(X, C)
    label, least = nearest(X, C)
    assert (label == d.argmin(axis=1)).all() and (least == d.min(axis=1)).all()
