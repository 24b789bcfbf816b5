"""Streaming prediction and daily counts over arriving track rows.

A model (standardiser, principal axes and final centroids) is fitted once on
the batch table; every arriving row is then labelled by column expressions
only, a stateless projection that Structured Streaming runs per micro-batch.

* :func:`run_label_stream` appends ``track_id, loaded_at, cluster`` for each
  clean arriving row to a Parquet table.  The file sink and the checkpoint
  together give exactly-once output across restarts.
* :func:`run_current_labels_stream` keeps one current label per track.
* :func:`run_daily_counts_stream` keeps, per UTC load day and cluster, the
  labelled rows and the distinct tracks.  Rows count in the day of their own
  ``loaded_at`` however late they arrive, so no watermark drops anything;
  distinct tracks come from a streaming ``dropDuplicates`` whose state is
  keyed by (day, cluster, track) and so spreads over all state partitions.
  Both counts are complete-mode aggregates of at most days x K rows; each
  micro-batch records the whole table as a new write (nothing is
  overwritten) and readers take the latest.  On a large stream use
  the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vorona.operators.assign import assign
from vorona.operators.cleaning import TRACK_FEATURES, drop_invalid, select_features
from vorona.plans.track_jobs import Preparation, fit_tracks
from vorona.sinks.commits import CommitLog
from vorona.streaming.ingest import NEVER, batch_limit
from vorona.sources.tables import TRACKS_SCHEMA

XYZ = ["x", "y", "z"]


@dataclass
class TrackModel:
    """Everything needed to label a raw track row."""

    prep: Preparation
    centroids: np.ndarray
    active: np.ndarray

    def label(self, raw: DataFrame, keep=("track_id", "loaded_at")) -> DataFrame:
        """Clean rows of ``raw`` labelled by the nearest final centroid."""
        feats = select_features(raw, TRACK_FEATURES, keep)
        scored = drop_invalid(feats, TRACK_FEATURES).select(*keep, *self.prep.scores())
        return assign(scored, XYZ, self.centroids, self.active).select(*keep, "cluster")


def fit_track_model(spark: SparkSession, folder: str) -> TrackModel:
    """Fit on the batch table: preparation plus K = 9, 100 epochs."""
    fit = fit_tracks(spark, folder)
    fit.fitter.close()
    return TrackModel(fit.prep, fit.result.centroids, fit.result.active)


def track_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    return (spark.readStream.schema(TRACKS_SCHEMA)
            .options(**batch_limit(files_per_trigger))
            .option("maxFileAge", NEVER).parquet(source))


def run_label_stream(spark: SparkSession, model: TrackModel, source: str, output: str,
                     checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Label every file now in ``source`` not yet processed, then stop."""
    labelled = model.label(track_stream(spark, source, files_per_trigger))
    query = (labelled.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .start(output))
    query.awaitTermination()


def _newest() -> Column:
    """Of labelled rows of one track: the latest, and of several then the one of least label."""
    return F.min(F.struct((-F.unix_micros("loaded_at")).alias("age"), F.col("cluster"), F.col("loaded_at")))


def run_current_labels_stream(spark: SparkSession, model: TrackModel, source: str, output: str,
                              checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Update the current label per track from every file now in ``source``, then stop.

    The stream's state holds one row per track, replaced only by a newer fetch, so late
    rows, repeats and the order of arrival make no difference.  Each micro-batch adds
    the tracks it touched to ``output``.  A batch that is replayed after a stop adds the
    same rows again, which changes nothing in :func:`read_current_labels`.
    """
    current = model.label(track_stream(spark, source, files_per_trigger)).groupBy("track_id").agg(_newest().alias("newest"))

    def add(batch: DataFrame, _: int) -> None:
        batch.select("track_id", "newest.loaded_at", "newest.cluster").write.mode("append").parquet(output)

    query = (current.writeStream.outputMode("update").foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_current_labels(spark: SparkSession, output: str) -> DataFrame:
    """One row per track: track_id, loaded_at and cluster of its newest labelled row."""
    written = spark.read.schema("track_id string, loaded_at timestamp, cluster int").parquet(output)
    return written.groupBy("track_id").agg(_newest().alias("newest")).select("track_id", "newest.loaded_at", "newest.cluster")


def utc_day(time: Column) -> Column:
    """Calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def _record_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        CommitLog(batch.sparkSession, path).write(batch, f"batch-{batch_id:09d}")
    return write


def run_daily_counts_stream(spark: SparkSession, model: TrackModel, source: str, output: str,
                            checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Update the per-day counts tables from every file now in ``source``, then stop."""
    labelled = model.label(track_stream(spark, source, files_per_trigger)).withColumn(
        "day", utc_day(F.col("loaded_at")))
    rows = labelled.groupBy("day", "cluster").agg(F.count(F.lit(1)).alias("n_rows"))
    tracks = (labelled.dropDuplicates(["day", "cluster", "track_id"])
                      .groupBy("day", "cluster").agg(F.count(F.lit(1)).alias("n_tracks")))
    queries = []
    for name, agg in (("rows", rows), ("tracks", tracks)):
        queries.append(agg.writeStream.outputMode("complete")
                       .foreachBatch(_record_to(f"{output}/{name}"))
                       .option("checkpointLocation", f"{checkpoint}/{name}")
                       .trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    rows = CommitLog(spark, f"{output}/rows").latest("day date, cluster int, n_rows bigint")
    tracks = CommitLog(spark, f"{output}/tracks").latest("day date, cluster int, n_tracks bigint")
    return (rows.join(tracks, ["day", "cluster"], "left")
                .select("day", "cluster", "n_rows",
                        F.coalesce("n_tracks", F.lit(0)).cast("bigint").alias("n_tracks")))
