"""Exact top-k search by inner product over integer vectors.

Vectors lie in vertical layout, one row per dimension.  For each query the
scores build up one block of dimensions at a time.  After each block, the
lengths of what remains of the two vectors bound how far a score can still
move; candidates that cannot reach the k-th best any more are left out, and
the others are moved together before the next block.  Nothing is approximate.

Queries and candidates are dealt into blocks of bounded size.  Each pair of
blocks is one group of work and hands on k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vorona.llm.common import written

QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 16_384
DIMENSIONS = 16
#: Sums up to here are exact in double precision.
EXACT = float(1 << 53)


def best_of_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all candidates that may be among the k best, k or more of them.

    ``columns`` is dimensions x candidates; ``rest[b]`` has the length of each
    candidate from dimension ``b * DIMENSIONS`` on.
    """
    alive, score = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for block, at in enumerate(range(0, len(query), DIMENSIONS)):
        upto = at + DIMENSIONS
        part = columns[at:upto] if len(alive) == columns.shape[1] else columns[at:upto, alive]
        score = score + query[at:upto] @ part
        if upto < len(query) and len(alive) > k:
            # one more than the bound, for the rounding of the lengths
            reach = np.linalg.norm(query[upto:]) * rest[block + 1][alive] * (1 + 1e-9) + 1
            sure = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            stays = score + reach >= sure
            alive, score = alive[stays], score[stays]
    return alive, score


def _search(k: int):
    schema = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return schema.empty_table()
        q, c = matrix(queries["codes"]).astype(float), np.ascontiguousarray(matrix(candidates["c_codes"]).T.astype(float))
        exact = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * len(c) < EXACT
        if exact:
            squares = np.cumsum((c * c)[::-1], axis=0)[::-1]
            rest = [np.sqrt(squares[at]) for at in range(0, len(c), DIMENSIONS)]
        else:  # whole numbers of any size, one by one
            q, c = matrix(queries["codes"]).astype(object), matrix(candidates["c_codes"]).T.astype(object)
        rows, ids = candidates["c_row"].to_numpy(), candidates["c_vec_id"].to_numpy()
        out = []
        for vector, row, vec_id in zip(q, queries["row"].to_pylist(), queries["vec_id"].to_pylist()):
            # one more than k, as the query itself may be among them
            found, score = best_of_block(vector, c, rest, k + 1) if exact else (np.arange(len(ids)), np.clip(vector @ c, -(1 << 63), (1 << 63) - 1))
            score = score.astype(np.int64)
            other = rows[found] != row
            found, score = found[other], score[other]
            top = np.lexsort((ids[found], -score))[:k]
            out.append(pa.table([np.full(len(top), row), np.full(len(top), vec_id), rows[found[top]], ids[found[top]], score[top]], schema=schema))
        return pa.concat_tables(out)

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's k best other rows: query_id, rank (from 1), vec_id, score.

    Components count as floor(``scale`` * x); the score is the inner product.
    Ties go to the smaller id.  ``is_query`` marks the queries among the rows;
    every row but the query's own is a candidate, repeated ids included.  Only
    vectors of the same length are compared.  Null, empty and non-finite
    vectors take no part, nor do rows with a null id; a query with fewer than
    k candidates gets them all; an empty table gives an empty result; other
    columns are ignored.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    coded = written(
        vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite)
        .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("vec_id"), is_query.alias("asks"),
                F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("codes")), "vector-codes")
    n, asking = coded.agg(F.count("*"), F.count_if("asks")).first()
    n_q, n_c = max(1, -(-asking // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (rows.withColumn("size", F.size("codes")).withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))
                .select("size", F.col(own).cast("long").alias(own), other, "row", "vec_id", "codes"))

    queries = dealt(coded.where("asks"), "q", n_q, "c", n_c).groupBy("size", "q", "c")
    # names of their own, as both sides come from one table
    candidates = (dealt(coded, "c", n_c, "q", n_q)
                  .select("size", "q", "c", *(F.col(c).alias(f"c_{c}") for c in ("row", "vec_id", "codes"))).groupBy("size", "q", "c"))
    found = queries.cogroup(candidates).applyInArrow(_search(k), "query long, query_id long, row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
