"""Fits on other numeric tables: order lines as 3-D points, 64-d embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorona.functions.numeric import is_finite
from vorona.operators.cleaning import drop_invalid
from vorona.operators.lloyd import Layout, LloydFitter, RunSpec
from vorona.operators.starts import even_positions, even_start, rows_for_positions
from vorona.sources.tables import read_table

XYZ = ["x", "y", "z"]
LINEITEM_ORDER = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice",
                  "l_shipdate", "l_quantity", "l_discount"]


def lineitem_points(spark: SparkSession, folder: str) -> DataFrame:
    """(quantity, price / 1000, discount * 100) per usable order line."""
    li = drop_invalid(read_table(spark, folder, "lineitem"),
                      ["l_quantity", "l_extendedprice", "l_discount"])
    return li.select(*LINEITEM_ORDER, F.col("l_quantity").alias("x"),
                     (F.col("l_extendedprice") / 1000).alias("y"),
                     (F.col("l_discount") * 100).alias("z"))


def fit_lineitem_points(spark: SparkSession, folder: str, k: int = 9, epochs: int = 10) -> DataFrame:
    """K-means on (quantity, price / 1000, discount * 100) per order line, even start."""
    with LloydFitter(lineitem_points(spark, folder), Layout.of_columns(XYZ),
                     keep=LINEITEM_ORDER) as fitter:
        init = even_start(fitter.points, LINEITEM_ORDER, k, XYZ, n=fitter.n)[0]
        res = fitter.fit([RunSpec("lineitem", init, epochs)])["lineitem"]
    rows = [(j, *(v if v is not None else [None] * 3), n) for j, v, n in res.centroid_rows()]
    return spark.createDataFrame(rows, "cluster int, x double, y double, z double, n bigint")


def embedding_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Usable vectors as ARRAY<DOUBLE> and their common length.

    Rows with a null vector, a null or non-finite element, or a length other
    than the most common one are left out.
    """
    emb = read_table(spark, folder, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vec"))
    emb = emb.where(F.col("vec").isNotNull() & F.forall("vec", is_finite))
    top = (emb.groupBy(F.size("vec").alias("d")).count()
              .orderBy(F.desc("count"), F.asc("d")).first())
    if top is None:
        raise ValueError("no usable vectors")
    dim = int(top["d"])
    return emb.where(F.size("vec") == dim), dim


def fit_embeddings_64d(spark: SparkSession, folder: str, k: int = 9, epochs: int = 5) -> DataFrame:
    """K-means on the embedding vectors of the most common length, even start by vec_id."""
    vectors, dim = embedding_vectors(spark, folder)
    with LloydFitter(vectors, Layout.of_vector("vec", dim), keep=["vec_id"]) as fitter:
        rows = rows_for_positions(fitter.points, ["vec_id"], even_positions(fitter.n, k), ["vec"])
        init = np.array([r["vec"] for r in rows])
        res = fitter.fit([RunSpec("embeddings", init, epochs)])["embeddings"]
    rows = [(j, v, n) for j, v, n in res.centroid_rows()]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, n bigint")
