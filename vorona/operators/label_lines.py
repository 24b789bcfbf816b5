"""Labels from the lines of a results folder whose files differ in layout.

Input is one row per physical line: ``path`` within the folder, ``line_no``
(1-based, line 1 is the header) and ``line``.  Only paths that end in ``.csv``
count.  A run is named after the first segment of the path, without a trailing
``.csv``, so all part files of a folder are one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.functions.numeric import is_finite, parse_number, trim_blanks
from vorona.workspace import sized

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _fields(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("path").endswith(".csv"))
                 .select("path", "line_no", F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1).alias("fields")))


def _run() -> Column:
    return F.regexp_replace(F.element_at(F.split("path", "/"), 1), r"\.csv\z", "").alias("run")


def lines_of(lines: DataFrame, runs: list[str]) -> DataFrame:
    """Lines of some runs only; the scan can skip the rest by their paths."""
    mine = F.lit(False)
    for run in runs:
        mine = mine | F.col("path").startswith(run)
    return lines.where(mine).where(_run().isin(runs))


def label_files(lines: DataFrame) -> DataFrame:
    """Files whose header names both id and cluster: path, run, and where the two stand."""
    return (_fields(lines).where("line_no = 1")
            .select("path", _run(), F.array_position("fields", "id").cast("int").alias("id_at"),
                    F.array_position("fields", "cluster").cast("int").alias("cluster_at"))
            .where("id_at > 0 and cluster_at > 0"))


def _whole_number(at: str, kind: str) -> Column:
    text = trim_blanks(F.try_element_at("fields", F.col(at)))
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(kind))


def labels_by_header(lines: DataFrame) -> DataFrame:
    """run, id, cluster of every line that holds two whole numbers there; repeats stay."""
    return (_fields(lines).where("line_no > 1").join(sized(label_files(lines), "label-headers"), "path")
            .select("run", _whole_number("id_at", "bigint").alias("id"), _whole_number("cluster_at", "int").alias("cluster"))
            .where("id is not null and cluster is not null"))


def labelled_points_by_header(lines: DataFrame, coords: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """run, id, coordinates and cluster from the files whose header names them all.

    Lines count as in :func:`labels_by_header` if their coordinates are finite numbers
    too; lines of a run with equal values count once.
    """
    places = (_fields(lines).where("line_no = 1")
              .select("path", *(F.array_position("fields", c).cast("int").alias(f"{c}_at") for c in coords))
              .where(" and ".join(f"{c}_at > 0" for c in coords)))
    values = [parse_number(F.try_element_at("fields", F.col(f"{c}_at"))).alias(c) for c in coords]
    rows = (_fields(lines).where("line_no > 1").join(sized(label_files(lines).join(places, "path"), "label-headers"), "path")
            .select("run", _whole_number("id_at", "bigint").alias("id"), *values, _whole_number("cluster_at", "int").alias("cluster")))
    good = F.col("id").isNotNull() & F.col("cluster").isNotNull()
    for c in coords:
        good = good & is_finite(c)
    return rows.where(good).distinct()
