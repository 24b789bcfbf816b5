"""Jobs over stored label runs: reading, comparing, cross-tabulating, plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorona.operators.cleaning import drop_invalid
from vorona.operators.compare import (agreement, contingency, disagreements, identical_groups, identical_groups_of,
                                      run_cluster_sizes as _run_sizes)
from vorona import workspace
from vorona.operators import new_runs
from vorona.operators.label_lines import label_files, labelled_points_by_header, labels_by_header, lines_of
from vorona.operators.views import FILE_VIEWS, view_density
from vorona.sources.label_files import read_label_folder
from vorona.sources.tables import read_table

XYZ = ["x", "y", "z"]


def label_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "label_runs")


def read_label_runs(spark: SparkSession, label_folder: str) -> DataFrame:
    """Every ``*.csv`` of a folder of label files as run, id, cluster."""
    return read_label_folder(spark, label_folder)


def compare_label_folder(spark: SparkSession, label_folder: str) -> DataFrame:
    """Whole checking job: read a folder of label files, group identical runs."""
    return identical_groups(read_label_folder(spark, label_folder))


def read_mixed_label_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of a results folder whose files have different layouts, columns taken by name."""
    return labels_by_header(spark.read.parquet(f"{folder}/label_lines.parquet"))


def check_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Group the runs of a results folder whose labelings are identical, runs without labels too."""
    lines = spark.read.parquet(f"{folder}/label_lines.parquet")
    return identical_groups_of(label_files(lines), labels_by_header(lines))


def check_new_runs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each run of a results folder with the earlier runs of equal labeling; known runs are not read again.

    ``store`` keeps what was found. Call again with the same one when runs were added
    or a check was stopped.
    """
    store = store or workspace.new_dir(spark, "checked-runs")
    lines = spark.read.parquet(f"{folder}/label_lines.parquet")
    names = [r["run"] for r in label_files(lines).select("run").distinct().collect()]
    checked = new_runs.check_new_runs(spark, names, lambda runs: labels_by_header(lines_of(lines, runs)), store)
    return checked.select("run", "same_as", "n_labels")


def labelled_point_file_density(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Points and labels as written in result files, binned per run from four viewing angles."""
    points = labelled_points_by_header(spark.read.parquet(f"{folder}/label_lines.parquet"))
    return view_density(points, FILE_VIEWS, bins, per=["run"], least_span=1e-9)


def compare_label_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group the stored runs whose labelings are identical."""
    return identical_groups(label_runs(spark, folder))


def label_run_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of stored runs: ids labelled by both, labelled differently, by one only."""
    return disagreements(label_runs(spark, folder))


def label_run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of stored runs: whether they found the same groups, however numbered."""
    return agreement(label_runs(spark, folder))


def label_run_contingency(spark: SparkSession, folder: str, run_a: str = "serial_rand42",
                          run_b: str = "gpu_block128") -> DataFrame:
    """Counts of (label in run a, label in run b) over ids both runs label."""
    return contingency(label_runs(spark, folder), run_a, run_b)


def run_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ids per stored run and label value, -1 included."""
    return _run_sizes(label_runs(spark, folder))


def cluster_scatter_density(spark: SparkSession, folder: str, run: str = "serial_rand42",
                            bins: int = 50) -> DataFrame:
    """Clean points with one run's labels, binned from four viewing angles."""
    points = drop_invalid(read_table(spark, folder, "points").select("id", *XYZ), XYZ)
    labels = label_runs(spark, folder).where(F.col("run") == run).select("id", "cluster").distinct()
    return view_density(points.join(labels, "id"), bins=bins)
