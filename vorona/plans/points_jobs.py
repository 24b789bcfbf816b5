"""Jobs over the 3-D ``points`` table: starts, assignment, fits and reports.

Every job reads the points table from ``folder`` and keeps the points whose
x, y and z are all present and finite.  The standard fit is K = 9, 100
epochs from evenly spaced rows (position = rank by id), empty clusters keep
their centroid.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorona import sinks, workspace
from vorona.operators.assign import all_distances, assign
from vorona.operators.cleaning import all_finite, drop_invalid
from vorona.operators.lloyd import FitResult, FitStore, Layout, LloydFitter, RunSpec
from vorona.operators.positions import rows_at_positions, with_positions
from vorona.operators.silhouette import mean_silhouettes
from vorona.operators.starts import (even_positions, even_start, given_start,
                                     random_positions, rows_for_positions, start_matrix)
from vorona.sources.centroid_csv import centroid_rows
from vorona.sources.tables import read_table

XYZ = ["x", "y", "z"]
K = 9
EPOCHS = 100

CENTROID_SCHEMA = "cluster int, x double, y double, z double, n bigint"


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points with all three coordinates present and finite."""
    return drop_invalid(read_table(spark, folder, "points").select("id", *XYZ), XYZ)


def start_centroids(spark: SparkSession, folder: str, name: str) -> np.ndarray:
    return given_start(read_table(spark, folder, "start_centroids"), name, XYZ)


def fit_configs(spark: SparkSession, folder: str) -> list[dict]:
    rows = read_table(spark, folder, "fit_configs").orderBy("config").collect()
    return [r.asDict() for r in rows]


class PointFit:
    """The clean points persisted once, with helpers for starts and fits."""

    def __init__(self, spark: SparkSession, folder: str, keep: Sequence[str] = ("id",)):
        self.spark = spark
        self.folder = folder
        self.fitter = LloydFitter(clean_points(spark, folder), Layout.of_columns(XYZ), keep)

    @property
    def points(self) -> DataFrame:
        return self.fitter.points

    @property
    def n(self) -> int:
        return self.fitter.n

    def even(self, k: int = K) -> np.ndarray:
        return even_start(self.points, ["id"], k, XYZ, n=self.n)[0]

    def even_many(self, ks: Sequence[int]) -> dict[int, np.ndarray]:
        """Even starts for several K from one positions pass."""
        wanted = sorted({p for k in ks for p in even_positions(self.n, k)})
        rows = rows_for_positions(self.points, ["id"], wanted, XYZ, n=self.n)
        at = {p: r for p, r in zip(wanted, rows)}
        return {k: np.array([[at[p][c] for c in XYZ] for p in even_positions(self.n, k)])
                for k in ks}

    def fit(self, runs: Sequence[RunSpec], **kw) -> dict[str, FitResult]:
        return self.fitter.fit(runs, **kw)

    def fit_one(self, spec: RunSpec, **kw) -> FitResult:
        return self.fit([spec], **kw)[spec.name]

    def close(self):
        self.fitter.close()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.close()


def _centroid_frame(spark: SparkSession, res: FitResult) -> DataFrame:
    rows = [(j, *(v if v is not None else [None] * 3), n) for j, v, n in res.centroid_rows()]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def standard_fit(pf: PointFit, epochs: int = EPOCHS, empty: str = "keep",
                 track_changes: bool = False) -> FitResult:
    spec = RunSpec("even", pf.even(K), epochs, empty=empty)
    return pf.fit_one(spec, track_changes=track_changes)


# -- cleaning and starts -------------------------------------------------------

def drop_invalid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose three coordinates are all present and finite."""
    return clean_points(spark, folder)


def _start_rows(spark: SparkSession, pf: PointFit, positions: list[int]) -> DataFrame:
    picked = rows_at_positions(pf.points, ["id"], positions, n=pf.n)
    slots = spark.createDataFrame(list(enumerate(positions)), "cluster int, pos bigint")
    return (slots.join(F.broadcast(picked), "pos")
                 .select("cluster", "pos", "id", *XYZ))


def init_even_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """K = 9 starting centroids at positions j * floor(n / 9) by id rank."""
    with PointFit(spark, folder) as pf:
        return _start_rows(spark, pf, even_positions(pf.n, K))


def init_random_centroids(spark: SparkSession, folder: str, k: int = K,
                          seed: int | None = None) -> DataFrame:
    """K positions drawn uniformly with replacement from [0, n), seeded.

    The seed defaults to the ``random_state`` of the first random
    configuration in ``fit_configs``.
    """
    if seed is None:
        seed = _random_config(spark, folder)["random_state"]
    with PointFit(spark, folder) as pf:
        return _start_rows(spark, pf, random_positions(pf.n, k, int(seed)))


def _random_config(spark: SparkSession, folder: str) -> dict:
    randoms = [c for c in fit_configs(spark, folder) if c["init"] == "random"]
    if not randoms:
        raise ValueError("no random configuration")
    return randoms[0]


# -- one assignment pass ----------------------------------------------------------

def point_centroid_distances(spark: SparkSession, folder: str,
                             start_set: str = "near9") -> DataFrame:
    """Squared distance of every clean point to every centroid of a start set."""
    C = start_centroids(spark, folder, start_set)
    return all_distances(clean_points(spark, folder), XYZ, C, keep=["id"])


def assign_nearest_centroid(spark: SparkSession, folder: str,
                            start_set: str = "near9") -> DataFrame:
    """Nearest centroid of a start set per clean point (lowest index on exact ties)."""
    C = start_centroids(spark, folder, start_set)
    return assign(clean_points(spark, folder), XYZ, C).select("id", "cluster")


def assign_with_distance(spark: SparkSession, folder: str,
                         start_set: str = "near9") -> DataFrame:
    """Nearest centroid of a start set per clean point, with its squared distance."""
    C = start_centroids(spark, folder, start_set)
    return (assign(clean_points(spark, folder), XYZ, C, distance="min_d2")
            .select("id", "cluster", "min_d2"))


def cluster_sums_once(spark: SparkSession, folder: str, start_set: str = "near9") -> DataFrame:
    """Members and coordinate sums per centroid index after one assignment."""
    C = start_centroids(spark, folder, start_set)
    stats = (assign(clean_points(spark, folder), XYZ, C)
             .groupBy("cluster")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"),
                  F.sum("y").alias("sy"), F.sum("z").alias("sz")))
    every = spark.range(len(C)).select(F.col("id").cast("int").alias("cluster"))
    return (every.join(stats, "cluster", "left")
                 .select("cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                         *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("sx", "sy", "sz")]))


def labelled_points(spark: SparkSession, folder: str, run: str = "gpu_block512") -> DataFrame:
    """Points joined on id to the distinct labels of one stored run."""
    labels = (read_table(spark, folder, "label_runs")
              .where(F.col("run") == run).select("id", "cluster").distinct())
    points = read_table(spark, folder, "points").select("id", *XYZ)
    return points.join(labels, "id", "inner").select("id", *XYZ, "cluster")


# -- empty-cluster rules ------------------------------------------------------------

def _two_epochs(spark: SparkSession, folder: str, empty: str) -> FitResult:
    with PointFit(spark, folder) as pf:
        spec = RunSpec(f"dup9_{empty}", start_centroids(spark, folder, "dup9"), 2, empty=empty)
        return pf.fit_one(spec)


def update_centroids_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Two epochs from a start with a duplicated centroid; an empty cluster keeps its centroid."""
    return _centroid_frame(spark, _two_epochs(spark, folder, "keep"))


def update_centroids_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Two epochs from a start with a duplicated centroid; an empty cluster moves to (0, 0, 0)."""
    return _centroid_frame(spark, _two_epochs(spark, folder, "origin"))


def update_centroids_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Two epochs from a start with a duplicated centroid; an empty cluster leaves for good."""
    res = _two_epochs(spark, folder, "drop")
    rows = [(j, *(v if v is not None else [None] * 3), n, bool(res.dropped[j]))
            for j, v, n in res.centroid_rows()]
    return spark.createDataFrame(rows, CENTROID_SCHEMA + ", dropped boolean")


# -- the standard fit -----------------------------------------------------------------

def fit_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Final centroids of the standard fit with members of the last assignment."""
    with PointFit(spark, folder) as pf:
        return _centroid_frame(spark, standard_fit(pf))


def fit_labels(spark: SparkSession, folder: str, epochs: int = EPOCHS) -> DataFrame:
    """Labels of the last assignment (centroids after epochs - 1 updates)."""
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf, epochs)
        return (pf.fitter.labels([(res.label_centroids, res.label_active)])
                .select("id", F.col("c0").alias("cluster")))


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members per cluster in the labels of the standard fit, empty ones as 0."""
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf)
    rows = [(j, int(n)) for j, n in enumerate(res.counts)]
    return spark.createDataFrame(rows, "cluster int, n bigint")


def centroid_move_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per epoch: largest squared centroid move, inertia and changed labels."""
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf, track_changes=True)
    rows = [(t.epoch, t.max_move, t.inertia, t.changed) for t in res.trace]
    return spark.createDataFrame(rows, "epoch int, max_move double, inertia double, changed bigint")


def fit_until_converged(spark: SparkSession, folder: str, start_set: str = "wide12",
                        tol: float = 1e-8, max_iters: int = 200) -> DataFrame:
    """Fit from a given start until the largest squared move is at most ``tol``."""
    with PointFit(spark, folder) as pf:
        res = pf.fit_one(RunSpec("tol", start_centroids(spark, folder, start_set),
                                 max_iters, tol=tol))
    rows = [(j, *(v if v is not None else [None] * 3), n, res.epochs)
            for j, v, n in res.centroid_rows()]
    return spark.createDataFrame(rows, CENTROID_SCHEMA + ", epochs int")


def elbow_inertia_sweep(spark: SparkSession, folder: str, ks: Sequence[int] = range(1, 13),
                        epochs: int = 50) -> DataFrame:
    """Inertia and empty clusters under the final centroids for each K.

    All K share one pass over the points per epoch.
    """
    with PointFit(spark, folder) as pf:
        starts = pf.even_many(list(ks))
        runs = [RunSpec(f"k{k}", starts[k], epochs) for k in ks]
        res = pf.fit(runs)
        final = [(res[r.name].centroids, res[r.name].active) for r in runs]
        evals = pf.fitter.evaluate(final)
    rows = [(int(k), float(sse.sum()), int((n == 0).sum())) for k, (n, sse) in zip(ks, evals)]
    return spark.createDataFrame(rows, "k int, inertia double, empty int")


def silhouette_by_k(spark: SparkSession, folder: str, ks: Sequence[int] = range(2, 13), epochs: int = 50) -> DataFrame:
    """Mean silhouette of all points and clusters with members for each K, to choose K by."""
    with PointFit(spark, folder) as pf:
        starts = pf.even_many(list(ks))
        res = pf.fit([RunSpec(f"k{k}", starts[k], epochs) for k in ks])
        scores = mean_silhouettes(pf.fitter, [(res[f"k{k}"].centroids, res[f"k{k}"].active) for k in ks])
    rows = [(int(k), float(s), clusters) for k, (s, clusters) in zip(ks, scores)]
    return spark.createDataFrame(rows, "k int, silhouette double, clusters int")


def fit_best_of_starts(spark: SparkSession, folder: str, starts: int = 10, epochs: int = EPOCHS,
                       report: str | None = None) -> DataFrame:
    """The best of several fits from shifted even starts, with its start and inertia on every row.

    Start s takes the points at positions j * floor(n / K) + s * floor(n / (K * starts)).
    All fits share one pass over the points per epoch.  The inertia of every start is
    written to ``report`` as start, inertia.  Of fits within 1e-9 of the least, the
    first start wins.
    """
    report = report or workspace.new_dir(spark, "inertia-by-start")
    with PointFit(spark, folder) as pf:
        shifted = [[p + s * (pf.n // (K * starts)) for p in even_positions(pf.n, K)] for s in range(starts)]
        wanted = sorted({p for positions in shifted for p in positions})
        at = dict(zip(wanted, start_matrix(rows_for_positions(pf.points, ["id"], wanted, XYZ, n=pf.n), XYZ)))
        res = pf.fit([RunSpec(f"start{s}", np.array([at[p] for p in positions]), epochs) for s, positions in enumerate(shifted)])
        fits = [res[f"start{s}"] for s in range(starts)]
        inertias = [float(sse.sum()) for _, sse in pf.fitter.evaluate([(r.centroids, r.active) for r in fits])]
    sinks.write_parquet(spark.createDataFrame(list(enumerate(inertias)), "start int, inertia double"), report)
    best = next(s for s, inertia in enumerate(inertias) if inertia <= min(inertias) * (1 + 1e-9))
    return _centroid_frame(spark, fits[best]).select("*", F.lit(best).alias("start"), F.lit(inertias[best]).alias("inertia"))


def cluster_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: members, squared-distance sum and mean under the final centroids."""
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf)
        (n, sse), = pf.fitter.evaluate([(res.centroids, res.active)])
    rows = [(j, int(n[j]), float(sse[j]), float(sse[j] / n[j]) if n[j] else None)
            for j in range(res.k)]
    return spark.createDataFrame(rows, "cluster int, n bigint, sse double, mean_d2 double")


def label_lag_changes(spark: SparkSession, folder: str, epochs: int = 10) -> DataFrame:
    """Points whose label in the last assignment differs from the final nearest."""
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf, epochs)
        both = pf.fitter.labels([(res.label_centroids, res.label_active),
                                 (res.centroids, res.active)])
    return (both.where(F.col("c0") != F.col("c1"))
                .select("id", F.col("c0").alias("lag"), F.col("c1").alias("final")))


def predict_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every point labelled by the final centroids; unusable points get -1."""
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf)
    points = read_table(spark, folder, "points").select("id", *XYZ)
    labelled = assign(points, XYZ, res.centroids, res.active)
    return labelled.select(
        "id", F.when(all_finite(XYZ), F.col("cluster")).otherwise(F.lit(-1))
                .cast("int").alias("cluster"))


def assignment_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between the nearest and second-nearest final centroid per point."""
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf)
    out = assign(clean_points(spark, folder), XYZ, res.centroids, res.active,
                 distance="d1", second="d2")
    return out.select("id", "cluster", "d1", "d2", (F.col("d2") - F.col("d1")).alias("margin"))


def centroid_pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Squared distance of every ordered pair of distinct final centroids."""
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf)
    C = res.centroids
    rows = [(i, j, float(((C[i] - C[j]) ** 2).sum()))
            for i in range(res.k) for j in range(res.k) if i != j]
    return spark.createDataFrame(rows, "i int, j int, d2 double")


def fit_random_start(spark: SparkSession, folder: str) -> DataFrame:
    """Fit from K rows drawn with replacement by the random configuration's seed."""
    cfg = _random_config(spark, folder)
    with PointFit(spark, folder) as pf:
        pos = random_positions(pf.n, cfg["k"], int(cfg["random_state"]))
        rows = rows_for_positions(pf.points, ["id"], pos, XYZ, n=pf.n)
        init = np.array([[r[c] for c in XYZ] for r in rows])
        res = pf.fit_one(RunSpec(cfg["config"], init, cfg["max_iters"], empty=cfg["empty"],
                                 tol=cfg["tol"] if cfg["tol"] == cfg["tol"] else None))
    return _centroid_frame(spark, res)


# -- resumable fit ----------------------------------------------------------------------

def resume_fit_after_stop(spark: SparkSession, folder: str, stop_at: int = 40,
                          store_path: str | None = None) -> DataFrame:
    """Stop the standard fit after ``stop_at`` epochs, then resume from the save."""
    store = FitStore(spark, store_path or workspace.new_dir(spark, "fit-state"))
    with PointFit(spark, folder) as pf:
        spec = RunSpec("even", pf.even(K), EPOCHS)
        first = pf.fit_one(spec, store=store, stop_after=stop_at)
        if first.epochs != stop_at:
            raise RuntimeError(f"stopped after {first.epochs} epochs, wanted {stop_at}")
        res = pf.fit_one(spec, store=store)
    return _centroid_frame(spark, res)


# -- configurations -------------------------------------------------------------------------

def _start_of(spark: SparkSession, folder: str, config: dict, evens: dict[int, np.ndarray]) -> np.ndarray:
    """The start that an even or given configuration names; ValueError where it names none of k centroids."""
    if (config["k"] or 0) <= 0:
        raise ValueError(f"k = {config['k']}")
    if config["init"] == "even":
        return evens[config["k"]]
    if config["start_set"] is None:
        raise ValueError("init 'given' without a start set")
    start = start_centroids(spark, folder, config["start_set"])
    if len(start) < config["k"]:
        raise ValueError(f"k = {config['k']} but start set {config['start_set']} has {len(start)} centroids")
    return start[:config["k"]]


def _deterministic_runs(spark: SparkSession, folder: str, pf: PointFit) -> dict[str, RunSpec | None]:
    """Per even or given configuration its run, or None (with a warning) where it cannot be fitted."""
    configs = [c for c in fit_configs(spark, folder) if c["init"] in ("even", "given")]
    evens = pf.even_many(sorted({c["k"] for c in configs if c["init"] == "even" and (c["k"] or 0) > 0}))
    runs = {}
    for c in configs:
        try:
            tol = c["tol"] if c["tol"] is not None and c["tol"] == c["tol"] else None
            runs[c["config"]] = RunSpec(c["config"], _start_of(spark, folder, c, evens), c["max_iters"], empty=c["empty"], tol=tol)
        except ValueError as exc:
            warnings.warn(f"configuration {c['config']} not fitted: {exc}", stacklevel=2)
            runs[c["config"]] = None
    return runs


def fit_config_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of every even or given configuration, one pass per epoch for all.

    A configuration that cannot be fitted labels every point -1, as one of no epochs does.
    """
    with PointFit(spark, folder) as pf:
        runs = _deterministic_runs(spark, folder, pf)
        res = pf.fit([run for run in runs.values() if run])
        sets = [(res[name].label_centroids, res[name].label_active) if run else (None, None) for name, run in runs.items()]
        wide = pf.fitter.labels(sets)
    long = F.inline(F.array(*[F.struct(F.lit(name).alias("config"), F.col(f"c{i}").alias("cluster"))
                              for i, name in enumerate(runs)]))
    return wide.select("id", long).select("config", "id", "cluster")


def fit_config_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per configuration: epochs run, inertia under the final centroids, empties.

    A configuration of no epochs has no inertia and k empty clusters; one that cannot
    be fitted keeps its row with nulls.
    """
    with PointFit(spark, folder) as pf:
        runs = _deterministic_runs(spark, folder, pf)
        res = pf.fit([run for run in runs.values() if run])
        fitted = [name for name in res if res[name].epochs > 0]
        evals = dict(zip(fitted, pf.fitter.evaluate([(res[name].centroids, res[name].active) for name in fitted])))
    rows = []
    for name, run in runs.items():
        if run is None:
            rows.append((name, None, None, None))
            continue
        s = res[name]
        inertia = float(evals[name][1].sum()) if name in evals else None
        rows.append((name, s.epochs, inertia, int((s.counts == 0).sum()) if s.epochs > 0 else s.k))
    return spark.createDataFrame(rows, "config string, epochs int, inertia double, empty int")


# -- writers ------------------------------------------------------------------------------------

def _labelled(pf: PointFit, res: FitResult) -> DataFrame:
    return (pf.fitter.labels([(res.label_centroids, res.label_active)], with_features=True)
            .select("id", *XYZ, F.col("c0").alias("cluster")))


def write_labels_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the standard fit's labels as ``id,cluster`` CSV and read them back."""
    out = out or workspace.new_dir(spark, "labels-csv")
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf)
        labels = pf.fitter.labels([(res.label_centroids, res.label_active)]).select(
            "id", F.col("c0").alias("cluster"))
        sinks.write_labels(labels, out)
    return (spark.read.schema("id bigint, cluster int").option("header", True).csv(out))


def write_centroids_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the standard fit's final centroids as ``cluster,x,y,z`` CSV and read them back."""
    out = out or workspace.new_dir(spark, "centroids-csv")
    with PointFit(spark, folder) as pf:
        sinks.write_centroids_csv(standard_fit(pf).centroids, out, spark)
    return centroid_rows(spark, out)


def write_labelled_points_csv(spark: SparkSession, folder: str,
                              out: str | None = None) -> DataFrame:
    """Write ``id,x,y,z,cluster`` with six decimals in id order; read back as text."""
    out = out or workspace.new_dir(spark, "labelled-csv")
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf)
        sinks.write_labelled_points(_labelled(pf, res), out)
    return (spark.read.schema("id bigint, x string, y string, z string, cluster int")
            .option("header", True).csv(out))


def write_labelled_points_no_id(spark: SparkSession, folder: str,
                                out: str | None = None) -> DataFrame:
    """Write ``x,y,z,cluster`` in id order; read back with the data-line number."""
    from vorona.sources.text_lines import read_text_lines

    out = out or workspace.new_dir(spark, "labelled-noid-csv")
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf)
        sinks.write_labelled_points(_labelled(pf, res), out, with_id=False)
    lines = read_text_lines(spark, out, glob="*.csv").where(F.col("line_no") > 1)
    fields = F.split("line", ",", -1)
    parsed = lines.select("file", "line_no", *[fields[i].alias(c) for i, c in enumerate(XYZ)],
                          fields[3].cast("int").alias("cluster"))
    return with_positions(parsed, ["file", "line_no"], pos_col="seq").select(
        "seq", *XYZ, "cluster")


def cluster_points_even_start(spark: SparkSession, folder: str,
                              out: str | None = None) -> DataFrame:
    """Whole 3-D job: K = 9, 100 epochs, empty clusters to the origin.

    Writes ``id,x,y,z,cluster`` CSV (six decimals, id order) and returns the
    labelled points with their coordinates as stored.
    """
    out = out or workspace.new_dir(spark, "points-clustered-csv")
    with PointFit(spark, folder) as pf:
        res = standard_fit(pf, empty="origin")
        labelled = _labelled(pf, res)
        sinks.write_labelled_points(labelled, out)
    return labelled

