"""The raw track export read from CSV equals the table, and prepares the same scores."""

import math
import os

from vorona.plans import track_jobs
from vorona.sources import read_table, read_tracks_csv


def norm(row):
    """NaN made comparable; an empty title reads back as null, as documented."""
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else None if v == "" else v
                 for v in row)


def test_csv_round_trip_and_preparation(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "tracks")
    path = os.path.join(str(tmp_path), "tracks_csv")
    (table.write.option("header", True).option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    back = read_tracks_csv(spark, path)
    assert back.schema == table.schema
    got = sorted((norm(r) for r in back.collect()), key=repr)
    want = sorted((norm(r) for r in table.collect()), key=repr)
    assert got == want

    scores, prep = track_jobs.prepare(back)
    expected = track_jobs.fit_preparation(spark, sf001)
    assert prep.moments.n == expected.moments.n
    assert abs(prep.axes.loadings - expected.axes.loadings).max() < 1e-12
    a = sorted(tuple(r) for r in scores.collect())
    b = sorted(tuple(r) for r in expected.apply(track_jobs.typed_features(spark, sf001),
                                                ["track_id"]).collect())
    assert len(a) == len(b)
    assert all(x[0] == y[0] and all(abs(p - q) < 1e-9 for p, q in zip(x[1:], y[1:]))
               for x, y in zip(a, b))


def test_written_scores_read_back_exactly(spark, sf001):
    written = track_jobs.write_track_points_csv(spark, sf001)
    prepared = track_jobs.prepare_track_points(spark, sf001)
    assert written.exceptAll(prepared).count() == 0
    assert prepared.exceptAll(written).count() == 0
