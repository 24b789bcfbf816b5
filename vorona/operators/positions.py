"""Zero-based row positions in a stable order, without a global window.

A ``row_number()`` window over the whole table runs in one task.  Here the
rows are range-partitioned and sorted on the order key instead, every
partition counts its rows (one small row per partition reaches the driver),
the running totals give each partition its first position, and each row adds
its rank inside the partition.  Work stays spread over all partitions and the
only data on the driver is one count per partition.

Rows that tie on the whole order key may trade positions between runs; pass
enough columns to make the key unique where that matters.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vorona.workspace import ensure_checkpoint_dir

# Values that cut an order column into ranges in each pass of a search for a few
# positions, the rows sampled to choose them, and the rows left to be sorted at its end.
BOUNDS = 127
SAMPLED_ROWS = 2048
LAST_ROWS = 50_000


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    # as many as the input has, so that they hold no more rows than its own
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf), df.rdd.getNumPartitions())


def with_positions(df: DataFrame, order_by: Sequence[str | Column],
                   pos_col: str = "pos", num_partitions: int | None = None
                   ) -> DataFrame:
    """``df`` with ``pos_col`` = 0, 1, ..., n-1 in ``order_by`` order.

    The ranged and sorted rows are written once with a reliable
    ``checkpoint`` so that the counting pass and the numbering pass read the
    same partitions, and a lost executor cannot renumber rows that tie.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = _num_partitions(df, num_partitions)
    ranged = (df.repartitionByRange(parts, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = (ranged.groupBy("_part")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("_seq").alias("lo"))
                    .collect())
    starts, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        starts.append((row["_part"], row["lo"], total))
        total += row["n"]
    if not starts:
        return ranged.drop("_part", "_seq").withColumn(pos_col, F.lit(None).cast("bigint"))
    # one row per partition: a size bounded by the partition count, and a plan without Python workers
    rows = json.dumps([dict(zip(("_part", "_lo", "_start"), row)) for row in starts])
    offsets = spark.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<_part:int,_lo:long,_start:long>>")))
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(pos_col, F.col("_seq") - F.col("_lo") + F.col("_start"))
                  .drop("_part", "_seq", "_lo", "_start"))


def _numbered(rows: DataFrame, order_by: Sequence[str], position_of: dict[int, int], pos_col: str) -> DataFrame:
    """Of few rows, those at the places in ``position_of``, with the position it gives them."""
    moved = F.create_map(*(F.lit(p) for pair in position_of.items() for p in pair)).cast("map<bigint,bigint>")
    place = F.row_number().over(Window.orderBy(*order_by)) - 1
    return (rows.withColumn(pos_col, place).where(F.col(pos_col).isin(list(position_of)))
                .withColumn(pos_col, F.element_at(moved, F.col(pos_col).cast("bigint"))))


def _range_of(key: Column, bounds: list, first: int = 0) -> Column:
    """2 i - 1 for values equal to the i-th bound (from 1), 2 i for those between it and the next; a search tree."""
    if not bounds:
        return F.lit(2 * first)
    half = len(bounds) // 2
    bound = F.lit(bounds[half])
    return (F.when(key < bound, _range_of(key, bounds[:half], first)).when(key == bound, 2 * (first + half) + 1)
             .otherwise(_range_of(key, bounds[half + 1:], first + half + 1)))


def _bounds(rows: DataFrame, key: Column, n: int, seed: int) -> list:
    """Up to ``BOUNDS`` different values of an order column, about equally many rows apart."""
    sample = rows.select(key.alias("key")).sample(min(1.0, SAMPLED_ROWS / n), seed).where("key IS NOT NULL").collect()
    # in Spark's order: text by its bytes, NaN last
    values = sorted((r["key"] for r in sample), key=lambda v: (v != v, v.encode() if isinstance(v, str) else v if v == v else 0))
    picked = values[::max(1, -(-len(values) // BOUNDS))]
    return [v for i, v in enumerate(picked) if i == 0 or (v != picked[i - 1] and v == v)]


def _kept(rows: DataFrame, size: int, n: int, wanted: dict[int, int], held: list[DataFrame] | None) -> DataFrame:
    """``rows``, kept on disk if the search goes on among them and they are at most half of the ``n`` rows they come from."""
    if held is None or size <= LAST_ROWS + len(wanted) or size > n // 2:
        return rows
    held.append(rows.persist(StorageLevel.DISK_ONLY))
    return held[-1]


def _search(rows: DataFrame, n: int, order_by: Sequence[str], depth: int, wanted: dict[int, int], pos_col: str,
            held: list[DataFrame] | None) -> list[DataFrame]:
    """The rows at the places in ``wanted``, all ``n`` rows being equal in the first ``depth`` order columns."""
    found, seed = [], 0
    while wanted and n > LAST_ROWS + len(wanted):
        if depth == len(order_by):      # rows that tie throughout: any will do
            return [*found, _numbered(rows.limit(len(wanted)), order_by, dict(enumerate(wanted.values())), pos_col)]
        name, seed = order_by[depth], seed + 1
        key = F.unix_micros(name) if isinstance(rows.schema[name].dataType, T.TimestampType) else F.col(name)
        at = F.coalesce(F.when(key.isNull(), -1), _range_of(key, _bounds(rows, key, n, seed)))
        sizes = rows.groupBy(at.alias("range")).agg(F.count(F.lit(1)).alias("n")).collect()
        before, left, chosen, remaining = 0, 0, [], {}
        for r, size in sorted((r["range"], r["n"]) for r in sizes):
            inside = {p - before: to for p, to in wanted.items() if before <= p < before + size}
            if inside and r % 2 and size > LAST_ROWS // len(wanted):      # one hot value: the next column decides
                found += _search(_kept(rows.where(at == r), size, n, inside, held), size, order_by, depth + 1, inside, pos_col, held)
            elif inside:
                chosen.append(r)
                remaining |= {p + left: to for p, to in inside.items()}
                left += size
            before += size
        rows, wanted, n = _kept(rows.where(at.isin(chosen)), left, n, remaining, held), remaining, left
    return [*found, _numbered(rows, order_by, wanted, pos_col)] if wanted else found


def rows_at_positions(df: DataFrame, order_by: Sequence[str], positions: Sequence[int],
                      pos_col: str = "pos", n: int | None = None, held: list[DataFrame] | None = None) -> DataFrame:
    """Only the rows whose position is in ``positions`` (a small list).

    Sampled values cut the first order column into ranges.  One pass counts them,
    which shows the few ranges that hold the wanted positions, and the search goes on
    among their rows until at most ``LAST_ROWS`` are left to sort.  A value that very
    many rows share is a range of its own, in which the next column is searched, and
    of rows that tie on all columns any will do.  No large part is ever sorted; the
    sample decides only how fast the search narrows.  ``n`` is the number of rows,
    counted if not given.

    With a list ``held``, a search of several rounds reads ``df`` three times however
    large it is, unless many rows share a value: the rows left after a round are kept on
    disk and added to the list, for the caller to unpersist once the result is read.
    """
    n = df.count() if n is None else n
    found = _search(df, n, order_by, 0, {int(p): int(p) for p in positions if 0 <= p < n}, pos_col, held)
    if not found:
        return df.where(F.lit(False)).withColumn(pos_col, F.lit(None).cast("bigint"))
    return reduce(DataFrame.unionByName, found)
