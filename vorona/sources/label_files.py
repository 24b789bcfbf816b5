"""Read a folder of label files into one table.

A run is one file ``<run>.csv`` or one folder ``<run>`` of part files.

Files may differ in layout (``id,cluster`` or ``id,x,y,z,cluster``, any
column order): each file's header is read and ``id`` and ``cluster`` are
taken by name, so one schema is never forced onto all files by position.
A field that is missing (no such header column, a short line) or not a
whole number reads as null; the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorona.functions.numeric import trim_blanks
from vorona.sources.text_lines import decoded, read_text_lines
from vorona.workspace import sized


def read_label_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ``run`` (name of the file or of its folder of part files, without ``.csv``), ``id``, ``cluster``."""
    lines = read_text_lines(spark, folder, glob="*.csv", nested=True).withColumn(
        "line", F.regexp_replace("line", r"\r\z", ""))
    names = F.transform(F.split("line", ",", -1), trim_blanks)
    headers = (lines.where(F.col("line_no") == 1)
                    .select("path", F.array_position(names, "id").alias("_id"),
                            F.array_position(names, "cluster").alias("_cl")))
    data = lines.where((F.col("line_no") > 1) & (trim_blanks(F.col("line")) != ""))
    fields = F.split("line", ",", -1)

    def field(pos: str):
        # null when the header lacks the column or the line is too short
        at = F.col(pos).cast("int")
        return trim_blanks(F.when(at > 0, F.try_element_at(fields, at)))

    # part files belong to the run that their folder is named after
    folder_name = F.element_at(F.split(decoded("path"), "/"), -2)
    name = F.when(F.col("file").startswith("part-"), folder_name).otherwise(F.col("file"))
    return (data.join(sized(headers, "label-headers"), "path")
                .select(F.regexp_replace(name, r"\.csv\z", "").alias("run"),
                        field("_id").try_cast("bigint").alias("id"),
                        field("_cl").try_cast("int").alias("cluster")))
