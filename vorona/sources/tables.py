"""Readers for the catalogue tables, always with an explicit schema.

Each table is read with its declared schema, so no job depends on type
inference and a file with other column types fails loudly instead of being
silently reinterpreted.  Only the columns a job selects reach the scan
(Parquet column pruning), and filters on them are pushed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRACKS_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("album", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("track_number", T.IntegerType()),
    T.StructField("disc_number", T.IntegerType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("time_signature", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

POINTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LABEL_RUNS_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
])

START_CENTROIDS_SCHEMA = T.StructType([
    T.StructField("start_set", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

FIT_CONFIGS_SCHEMA = T.StructType([
    T.StructField("config", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("max_iters", T.IntegerType()),
    T.StructField("init", T.StringType()),
    T.StructField("start_set", T.StringType()),
    T.StructField("random_state", T.LongType()),
    T.StructField("empty", T.StringType()),
    T.StructField("tol", T.DoubleType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

LINEITEM_SCHEMA = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_shipdate", T.TimestampType()),
])

SCHEMAS = {
    "tracks": TRACKS_SCHEMA,
    "points": POINTS_SCHEMA,
    "track_lines": LINES_SCHEMA,
    "label_runs": LABEL_RUNS_SCHEMA,
    "start_centroids": START_CENTROIDS_SCHEMA,
    "fit_configs": FIT_CONFIGS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "lineitem": LINEITEM_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_tracks_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A raw track export as comma-separated text with a header, typed by ``TRACKS_SCHEMA``.

    Fields may be quoted with ``"`` (titles and artist lists hold commas),
    quotes inside a field doubled or escaped.  ``NaN``, ``Infinity`` and
    ``-Infinity`` are read as such; an empty field, quoted or not, is null
    (as a pandas reader of the export would have it); white space around
    values is kept.  Lines that do
    not fit the schema keep their good fields and null the rest, so the
    cleaning step decides about them.  ``multi_line`` allows line breaks
    inside quoted fields, at the price of reading each file in one task.
    """
    return (spark.read.schema(TRACKS_SCHEMA)
            .option("header", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .option("multiLine", multi_line)
            .csv(path))
