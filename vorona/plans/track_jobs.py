"""Jobs over the raw ``tracks`` export: cleaning, preparation, end-to-end fit.

Preparation: the eleven audio features as DOUBLE; rows with a null, NaN or
infinite feature are dropped (every other row counts, repeats included);
population standardisation; the three leading principal axes of the
standardised covariance; scores x, y, z per clean row.  The end-to-end fit
places clean rows in (track_id, loaded_at, features) order and runs K = 9
for 100 epochs from evenly spaced rows, empty clusters keeping their value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vorona import sinks, workspace
from vorona.operators.cleaning import (TRACK_FEATURES, drop_infinite, drop_invalid,
                                       drop_missing, invalid_counts, rejected_rows,
                                       select_features)
from vorona.operators.lloyd import FitResult, Layout, LloydFitter, RunSpec
from vorona.operators.pca import Axes, Moments, fit_axes, fit_moments, fit_moments_by
from vorona.operators.positions import with_positions
from vorona.operators.starts import even_start
from vorona.sources.centroid_csv import read_centroids
from vorona.sources.tables import read_table

XYZ = ["x", "y", "z"]
K = 9
EPOCHS = 100
ORDER = ["track_id", "loaded_at", *TRACK_FEATURES]
PROFILE_FEATURES = ["danceability", "energy", "loudness", "tempo", "duration_ms",
                    "valence", "acousticness"]


def tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export, read with its explicit schema."""
    return read_table(spark, folder, "tracks")


def typed_features(spark: SparkSession, folder: str,
                   keep: Sequence[str] = ("track_id",)) -> DataFrame:
    return select_features(tracks(spark, folder), TRACK_FEATURES, keep)


def clean_tracks(spark: SparkSession, folder: str,
                 keep: Sequence[str] = ("track_id", "loaded_at")) -> DataFrame:
    return drop_invalid(typed_features(spark, folder, keep), TRACK_FEATURES)


# -- reading and cleaning ------------------------------------------------------

def read_tracks_typed(spark: SparkSession, folder: str) -> DataFrame:
    """track_id and the eleven features as DOUBLE, every row kept."""
    return typed_features(spark, folder)


def select_track_features(spark: SparkSession, folder: str) -> DataFrame:
    """track_id and the eleven clustering features as DOUBLE, every row kept."""
    return typed_features(spark, folder)


def drop_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Track rows where no feature is null or NaN."""
    return drop_missing(typed_features(spark, folder), TRACK_FEATURES)


def drop_infinite_features(spark: SparkSession, folder: str) -> DataFrame:
    """Track rows where no feature is positive or negative infinity."""
    return drop_infinite(typed_features(spark, folder), TRACK_FEATURES)


def invalid_feature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: null, NaN and infinite counts; a last row for whole rows and survivors."""
    return invalid_counts(typed_features(spark, folder), TRACK_FEATURES)


def rejected_track_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows dropped by cleaning, written to a quarantine table and read back."""
    out = out or workspace.new_dir(spark, "track-quarantine")
    rejected = rejected_rows(typed_features(spark, folder, ("track_id", "loaded_at")),
                             TRACK_FEATURES)
    sinks.write_parquet(rejected, out)
    return spark.read.parquet(out)


# -- preparation -------------------------------------------------------------------

@dataclass
class Preparation:
    """A fitted standardiser and principal axes."""

    moments: Moments
    axes: Axes

    def scores(self) -> list:
        return self.axes.scores(self.moments.standardised(named=False), XYZ)

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Scores x, y, z of clean rows of ``df`` (features already DOUBLE)."""
        return drop_invalid(df, TRACK_FEATURES).select(*keep, *self.scores())


def save_preparation(spark: SparkSession, prep: Preparation, path: str) -> None:
    """A row per feature: its mean, deviation, covariances, eigenvalue and loadings."""
    m, a = prep.moments, prep.axes
    rows = [(i, f, m.n, float(m.mean[i]), float(m.std[i]), m.cov[i].tolist(), float(a.eigenvalues[i]), a.loadings[:, i].tolist())
            for i, f in enumerate(m.features)]
    schema = ("position int, feature string, n bigint, mean double, std double, cov array<double>, "
              "eigenvalue double, loadings array<double>")
    sinks.write_parquet(spark.createDataFrame(rows, schema).coalesce(1), path)


def load_preparation(spark: SparkSession, path: str) -> Preparation:
    """What :func:`save_preparation` wrote, to the last digit."""
    rows = spark.read.parquet(path).orderBy("position").collect()       # one row per feature
    features, n = [r["feature"] for r in rows], rows[0]["n"]
    column = {c: np.array([r[c] for r in rows]) for c in ("mean", "std", "cov", "eigenvalue", "loadings")}
    return Preparation(Moments(features, n, column["mean"], column["std"], column["cov"]),
                       Axes(features, n, column["eigenvalue"], column["loadings"].T))


def fit_preparation_on(raw: DataFrame) -> Preparation:
    """Standardiser and three principal axes fitted on the clean rows of ``raw``."""
    clean = drop_invalid(select_features(raw, TRACK_FEATURES, ()), TRACK_FEATURES)
    moments = fit_moments(clean, TRACK_FEATURES)
    return Preparation(moments, fit_axes(moments, 3))


def prepare(raw: DataFrame, keep: Sequence[str] = ("track_id",)) -> tuple[DataFrame, Preparation]:
    """Raw export rows from any source to scores x, y, z per clean row.

    ``raw`` needs the eleven feature columns and ``keep``; for example
    ``prepare(read_tracks_csv(spark, path))``.  Returns the scores and the
    fitted preparation, which labels new rows the same way.
    """
    prep = fit_preparation_on(raw)
    return prep.apply(select_features(raw, TRACK_FEATURES, keep), keep), prep


def fit_preparation(spark: SparkSession, folder: str) -> Preparation:
    return fit_preparation_on(tracks(spark, folder))


def feature_scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, population deviation and scale of each feature over the clean rows."""
    m = fit_moments(clean_tracks(spark, folder), TRACK_FEATURES)
    rows = [(f, i, m.n, float(m.mean[i]), float(m.std[i]), float(m.scale[i]))
            for i, f in enumerate(TRACK_FEATURES)]
    return spark.createDataFrame(
        rows, "feature string, position int, n bigint, mean double, std double, scale double")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row's features as (value - mean) / scale, in feature order."""
    clean = clean_tracks(spark, folder, ("track_id",))
    m = fit_moments(clean, TRACK_FEATURES)
    return clean.select("track_id", F.array(*m.standardised(named=False)).alias("features"))


def feature_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Covariance of the standardised features, one row per ordered pair."""
    cov = fit_moments(clean_tracks(spark, folder), TRACK_FEATURES).standardised_cov()
    d = len(TRACK_FEATURES)
    rows = [(i, j, float(cov[i, j])) for i in range(d) for j in range(d)]
    return spark.createDataFrame(rows, "i int, j int, cov double")


def pca_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Loadings of the three leading principal axes, largest loading positive."""
    axes = fit_preparation(spark, folder).axes
    rows = [(c, i, f, float(axes.loadings[c, i]))
            for c in range(axes.k) for i, f in enumerate(TRACK_FEATURES)]
    return spark.createDataFrame(rows, "component int, position int, feature string, loading double")


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample variance of each of the three scores and its share of the total."""
    axes = fit_preparation(spark, folder).axes
    rows = [(c, float(v), float(r)) for c, (v, r) in enumerate(zip(axes.variance(), axes.ratio()))]
    return spark.createDataFrame(rows, "component int, variance double, ratio double")


def _month() -> Column:
    """Months since the year 0 of ``loaded_at``, in UTC whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def preparation_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How well the preparation of the first month still describes each later one.

    ``shift`` is how far the month's mean has moved in standardised features, ``kept``
    the share of its variance that the old three axes hold, ``best`` the share that
    three axes fitted anew would.  One pass over the tracks, one small block per month.
    """
    months = sorted(fit_moments_by(clean_tracks(spark, folder), TRACK_FEATURES, _month()).items())
    rows = []
    if months:
        first = months[0][1]
        old = fit_axes(first, 3).loadings
    for month, m in months:
        C = m.cov / np.outer(first.scale, first.scale)
        shift, total = float(np.linalg.norm((m.mean - first.mean) / first.scale)), float(np.trace(C))
        kept, best = float(np.einsum("ai,ij,aj", old, C, old)), float(np.linalg.eigvalsh(C)[-3:].sum())
        shares = (None, None) if total < 1e-12 else (min(kept, best) / total, best / total)
        rows.append((dt.date(month // 12, month % 12 + 1, 1), m.n, shift if shift >= 1e-9 else 0.0, *shares))
    return spark.createDataFrame(rows, "month date, n bigint, shift double, kept double, best double")


def refresh_model_monthly(spark: SparkSession, folder: str, epochs: int = EPOCHS, out: str | None = None) -> DataFrame:
    """Continue K-means every month over all tracks loaded so far, and report how far each cluster moved.

    Preparation and start come from the first month.  Each refit starts from the model
    that the one before has saved under ``out``, a folder per month: its preparation as
    a table, its centroids as CSV.
    """
    out = out or workspace.new_dir(spark, "monthly-models")
    clean = clean_tracks(spark, folder)
    months = sorted(r["month"] for r in clean.select(_month().alias("month")).distinct().collect())
    rows, saved = [], None
    for month in months:
        loaded = clean.where(_month() <= month)
        if saved is None:
            moments = fit_moments(loaded, TRACK_FEATURES)
            prep = Preparation(moments, fit_axes(moments, 3))
        else:
            prep = load_preparation(spark, f"{saved}/preparation")
        with LloydFitter(prep.apply(loaded, ORDER), Layout.of_columns(XYZ), keep=ORDER) as fitter:
            before = None if saved is None else read_centroids(spark, f"{saved}/centroids")
            start = even_start(fitter.points, ORDER, K, XYZ, n=fitter.n)[0] if before is None else before
            res = fitter.fit([RunSpec("month", start, epochs)])["month"]
        saved = f"{out}/{month // 12:04d}-{month % 12 + 1:02d}"
        save_preparation(spark, prep, f"{saved}/preparation")
        sinks.write_centroids_csv(res.centroids, f"{saved}/centroids", spark)
        moved = [None] * K if before is None else [float(m) if m >= 1e-12 else 0.0 for m in ((res.centroids - before) ** 2).sum(axis=1)]
        rows += [(dt.date(month // 12, month % 12 + 1, 1), j, *values, n, moved[j]) for j, values, n in res.centroid_rows()]
    return spark.createDataFrame(rows, "month date, cluster int, x double, y double, z double, n bigint, moved double")


def track_row_positions(spark: SparkSession, folder: str) -> DataFrame:
    """pos = 0..n-1 over clean rows in (track_id, loaded_at, features) order."""
    clean = clean_tracks(spark, folder)
    return with_positions(clean, ORDER).select("pos", "track_id", "loaded_at")


def prepare_track_points(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole preparation job: scores per clean row, written as a points table."""
    out = out or workspace.new_dir(spark, "track-points")
    prep = fit_preparation(spark, folder)
    scored = prep.apply(typed_features(spark, folder), ["track_id"])
    sinks.write_parquet(scored, out)
    return spark.read.parquet(out)


def write_track_points_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scores written as CSV with header track_id,x,y,z, read back as DOUBLE."""
    out = out or workspace.new_dir(spark, "track-points-csv")
    prep = fit_preparation(spark, folder)
    scored = prep.apply(typed_features(spark, folder), ["track_id"])
    sinks.write_csv(scored, out)
    return (spark.read.schema("track_id string, x double, y double, z double")
            .option("header", True).csv(out))


# -- fits on track rows ----------------------------------------------------------------

def fit_track_features_11d(spark: SparkSession, folder: str, epochs: int = 20) -> DataFrame:
    """K-means directly on the eleven standardised features."""
    clean = clean_tracks(spark, folder)
    m = fit_moments(clean, TRACK_FEATURES)
    z = clean.select(*ORDER[:2], *TRACK_FEATURES, *[
        c.alias(f"z_{f}") for c, f in zip(m.standardised(named=False), TRACK_FEATURES)])
    zcols = [f"z_{f}" for f in TRACK_FEATURES]
    with LloydFitter(z, Layout.of_columns(zcols), keep=ORDER) as fitter:
        init = even_start(fitter.points, ORDER, K, zcols, n=m.n)[0]
        res = fitter.fit([RunSpec("tracks11", init, epochs)])["tracks11"]
    rows = [(j, v, n) for j, v, n in res.centroid_rows()]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, n bigint")


@dataclass
class TrackFit:
    prep: Preparation
    result: FitResult
    fitter: LloydFitter


def fit_tracks(spark: SparkSession, folder: str, keep: Sequence[str] = ("track_id", "loaded_at"),
               epochs: int = EPOCHS) -> TrackFit:
    """Prepare, then fit K = 9 on the scores; the fitter stays open for labels."""
    prep = fit_preparation(spark, folder)
    cols = list(dict.fromkeys([*ORDER, *keep]))
    scored = prep.apply(typed_features(spark, folder, [c for c in cols if c not in TRACK_FEATURES]
                                       ), [*cols])
    fitter = LloydFitter(scored, Layout.of_columns(XYZ), keep=cols)
    init = even_start(fitter.points, ORDER, K, XYZ, n=prep.moments.n)[0]
    res = fitter.fit([RunSpec("tracks", init, epochs)])["tracks"]
    return TrackFit(prep, res, fitter)


def cluster_tracks_end_to_end(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw tracks to labels; writes labels per row and the final centroids."""
    out = out or workspace.new_dir(spark, "tracks-clustered")
    fit = fit_tracks(spark, folder)
    res = fit.result
    labels = (fit.fitter.labels([(res.label_centroids, res.label_active)])
              .select("track_id", "loaded_at", F.col("c0").alias("cluster")))
    sinks.write_parquet(labels, f"{out}/labels")
    sinks.write_centroids(res.centroid_rows(), f"{out}/centroids", spark, XYZ)
    fit.fitter.close()
    return spark.read.parquet(f"{out}/labels")


def _lagged_labels(fit: TrackFit) -> DataFrame:
    res = fit.result
    return fit.fitter.labels([(res.label_centroids, res.label_active)]).withColumnRenamed(
        "c0", "cluster")


def cluster_feature_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: labelled rows, distinct tracks and mean raw features."""
    fit = fit_tracks(spark, folder)
    labels = _lagged_labels(fit)
    fit.fitter.close()
    return (labels.groupBy("cluster")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.countDistinct("track_id").alias("tracks"),
                       *[F.avg(f).alias(f) for f in PROFILE_FEATURES]))


def artist_cluster_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist and cluster: rows and their share of the artist's rows.

    Rows are counted per (artist, cluster) first, with map-side partial
    counts, so the per-artist total is a window over at most K rows per
    artist, however many rows an artist has.
    """
    fit = fit_tracks(spark, folder, keep=("track_id", "loaded_at", "artist_id"))
    counts = _lagged_labels(fit).groupBy("artist_id", "cluster").agg(
        F.count(F.lit(1)).alias("n"))
    fit.fitter.close()
    total = F.sum("n").over(Window.partitionBy("artist_id"))
    return counts.select("artist_id", "cluster", "n", (F.col("n") / total).alias("share"))


def cluster_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster, the member row nearest its final centroid (ties: least track_id)."""
    fit = fit_tracks(spark, folder)
    res = fit.result
    near = fit.fitter.labels([(res.centroids, res.active)], with_distance=True)
    fit.fitter.close()
    best = near.groupBy(F.col("c0").alias("cluster")).agg(
        F.min(F.struct(F.col("d0").alias("d2"), F.col("track_id"))).alias("b"))
    return best.select("cluster", F.col("b.track_id").alias("track_id"), F.col("b.d2").alias("d2"))
