"""Trusted point files: a typed CSV read, every header column a DOUBLE feature.

For files known to be clean this skips the strict field-by-field checks of
the text loader (see :mod:`vorona.operators.point_files`): Spark's CSV
reader parses the values, and each row gets ``id`` = 0, 1, ... in file-name
order, then line order.  All files must share one header, since the schema
is applied by position; blank lines are skipped.  Files that may hold faulty
lines belong to the strict loader, which refuses and quarantines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vorona.operators.positions import with_positions
from vorona.sources.text_lines import decoded


def read_points_csv(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """``id`` plus one DOUBLE column per header name, ids in file then line order."""
    reader = spark.read.option("header", True).option("pathGlobFilter", glob)
    names = reader.csv(path).columns       # the header line of one file
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    # tagged in the scan itself: file, split start, and the row's order inside its task
    tagged = reader.schema(schema).csv(path).select(
        decoded("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        *[F.col(f"`{n}`") for n in names])
    return (with_positions(tagged, ["_file", "_block", "_seq"], pos_col="id")
            .select("id", *[F.col(f"`{n}`") for n in names]))
