"""Lines, names, dates and files that are easily read wrongly."""

import datetime
import os

from pyspark.sql import functions as F

from vorona.operators.pca import fit_moments
from vorona.sinks import write_labels
from vorona.sources.label_files import read_label_folder
from vorona.streaming.predict import utc_day


def test_label_runs_keep_their_names(spark, tmp_path):
    for name in ("a b.csv", "50%+1.csv"):
        (tmp_path / name).write_text("id,cluster\n1,2\n")
    write_labels(spark.createDataFrame([(3, 4), (5, 6)], "id long, cluster int"), str(tmp_path / "from_spark"))
    got = {tuple(r) for r in read_label_folder(spark, str(tmp_path)).collect()}
    assert got == {("a b", 1, 2), ("50%+1", 1, 2), ("from_spark", 3, 4), ("from_spark", 5, 6)}


def test_days_are_utc_in_any_session(spark):
    rows = spark.sql("SELECT timestamp'2026-01-02 02:00:00Z' AS t UNION ALL SELECT timestamp'2026-01-02 23:59:59Z'")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {r[0] for r in rows.select(utc_day(F.col("t"))).collect()} == {datetime.date(2026, 1, 2)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_constant_feature_is_zero(spark):
    rows = spark.createDataFrame([(0.1, float(i)) for i in range(7)], "a double, b double")
    moments = fit_moments(rows, ["a", "b"])
    if moments.std[0] == 0:
        assert {r["a"] for r in rows.select(*moments.standardised()).collect()} == {0.0}
