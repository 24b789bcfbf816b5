"""Models saved as files, and labelling new point files and arriving tracks with a model."""

import numpy as np
import pytest

from vorona import sinks
from vorona.plans import track_jobs
from vorona.sources.centroid_csv import read_centroids
from vorona.streaming import predict


def test_centroids_read_back_exactly(spark, tmp_path):
    C = np.random.default_rng(1).normal(size=(12, 3)) * 10.0 ** np.arange(-6, 6)[:, None]
    path = sinks.write_centroids_csv(C, str(tmp_path / "model"), spark)
    assert np.array_equal(read_centroids(spark, path), C)


@pytest.mark.parametrize("lines", [["0,1,2,3", "2,1,2,3"], ["0,1,2,3", "0,4,5,6"], ["0,1,2,NaN"], ["0,1,,3"], ["0,1,2,many"], [",1,2,3"], []])
def test_incomplete_models_are_refused(spark, tmp_path, lines):
    (tmp_path / "part-0.csv").write_text("\n".join(["cluster,x,y,z", *lines]) + "\n")
    with pytest.raises(ValueError):
        read_centroids(spark, str(tmp_path))


def test_current_labels_for_any_order(spark, odd, tmp_path):
    """Newest first, repeats, a stop between two files: each track has the label of its latest fetch."""
    tracks = track_jobs.tracks(spark, odd)
    model = predict.TrackModel(track_jobs.fit_preparation(spark, odd), np.random.default_rng(0).normal(size=(5, 3)), np.ones(5, dtype=bool))
    half = tracks.selectExpr("percentile_approx(unix_micros(loaded_at), 0.5)").first()[0]
    late, early = tracks.where(f"unix_micros(loaded_at) > {half}"), tracks.where(f"unix_micros(loaded_at) <= {half}")
    for number, part in enumerate((late, early, late.limit(50))):
        part.write.parquet(str(tmp_path / f"in/chunk-{number}"))
        predict.run_current_labels_stream(spark, model, str(tmp_path / "in/chunk-*"), str(tmp_path / "out"), str(tmp_path / "state"))
    newest = {}
    for r in model.label(tracks).collect():
        newest.setdefault(r["track_id"], []).append((r["loaded_at"], -r["cluster"]))
    got = {r["track_id"]: (r["loaded_at"], -r["cluster"]) for r in predict.read_current_labels(spark, str(tmp_path / "out")).collect()}
    assert got == {track: max(rows) for track, rows in newest.items()}
