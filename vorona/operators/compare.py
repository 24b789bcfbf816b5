"""Comparing labelings of the same points by several runs.

A run's labeling is its set of distinct (id, cluster) pairs; row order and
repeated rows do not matter, and cluster numbers are compared as they are.

* :func:`identical_groups` groups runs with equal labelings.  Each run gets a
  digest (pair count, a sum and an xor of 64-bit pair hashes, a second
  hash sum), computed with map-side partial aggregation; runs with equal
  digests form candidate groups, and every group is then proved exactly: the
  number of distinct pairs over all its members must equal the pair count of
  one member.  No labeling is ever collected.
* :func:`disagreements` counts, for every pair of runs, common ids, ids
  labelled differently and ids labelled by only one.  It never pairs runs
  per id: ids are grouped by the set of runs labelling them and by the runs
  sharing a label set, and only those (few) patterns are expanded to pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_pairs(runs: DataFrame) -> DataFrame:
    return runs.select("run", "id", "cluster").distinct()


DIGEST = ("n", "s1", "x1", "s2")


def digests(pairs: DataFrame) -> DataFrame:
    """Per run a digest of its distinct pairs that does not depend on their order."""
    h1 = F.xxhash64("id", "cluster")
    h2 = F.hash("cluster", "id").cast("bigint")
    return pairs.groupBy("run").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.bit_xor(h1).alias("x1"),
        F.sum(h2.cast("decimal(38,0)")).alias("s2"))


def equal_groups(pairs: DataFrame, members: list[str], n: int) -> list[list[str]]:
    """Runs of ``n`` distinct pairs each and equal digests, grouped by exact equality."""
    return [group for group, _ in _prove(pairs, [(members, n)])]


def identical_groups(runs: DataFrame) -> DataFrame:
    """One row per group of identical labelings: runs, n_runs, n_labels."""
    spark = runs.sparkSession
    pairs = distinct_pairs(runs)
    candidates = (digests(pairs).groupBy(*DIGEST)
                  .agg(F.sort_array(F.collect_list("run")).alias("runs"))
                  .select("runs", "n").collect())          # at most one row per run
    groups = [(list(r["runs"]), int(r["n"])) for r in candidates]
    groups = _prove(pairs, groups)
    rows = [(sorted(members), len(members), n) for members, n in groups]
    return spark.createDataFrame(rows, "runs array<string>, n_runs bigint, n_labels bigint")


def _prove(pairs: DataFrame, groups: list[tuple[list[str], int]]) -> list[tuple[list[str], int]]:
    """Check each candidate group exactly; split any that a hash merged wrongly."""
    spark = pairs.sparkSession
    multi = [(i, m) for i, (m, _) in enumerate(groups) if len(m) > 1]
    if not multi:
        return groups
    member_of = spark.createDataFrame([(run, i) for i, m in multi for run in m],
                                      "run string, gid int")
    union = (pairs.join(F.broadcast(member_of), "run")        # one row per run: bounded
                  .select("gid", "id", "cluster").distinct()
                  .groupBy("gid").count().collect())
    union_size = {r["gid"]: r["count"] for r in union}
    out = []
    for i, (members, n) in enumerate(groups):
        if len(members) == 1 or union_size.get(i) == n:
            out.append((members, n))
        else:
            out.extend(_split_exactly(pairs, members, n))
    return out


def _split_exactly(pairs: DataFrame, members: list[str], n: int) -> list[tuple[list[str], int]]:
    """Partition runs by exact equality against successive representatives."""
    rest = list(members)
    out = []
    while rest:
        rep, others = rest[0], rest[1:]
        same = [rep]
        base = pairs.where(F.col("run") == rep).select("id", "cluster")
        for run in others:
            other = pairs.where(F.col("run") == run).select("id", "cluster")
            if base.exceptAll(other).isEmpty() and other.exceptAll(base).isEmpty():
                same.append(run)
        out.append((same, n))
        rest = [r for r in rest if r not in same]
    return out


def identical_groups_of(names: DataFrame, runs: DataFrame) -> DataFrame:
    """:func:`identical_groups` for all runs in ``names``; those without labels form one more group."""
    silent = (names.select("run").distinct().join(runs, "run", "left_anti")
                   .agg(F.sort_array(F.collect_list("run")).alias("runs"))
                   .where(F.size("runs") > 0)
                   .select("runs", F.size("runs").cast("bigint").alias("n_runs"), F.lit(0).cast("bigint").alias("n_labels")))
    return identical_groups(runs).unionByName(silent)


def disagreements(runs: DataFrame) -> DataFrame:
    """run_a < run_b: n_common, n_differ, n_only (see module notes)."""
    spark = runs.sparkSession
    pairs = distinct_pairs(runs)
    names = sorted(r["run"] for r in pairs.select("run").distinct().collect())
    per_run = pairs.groupBy("run", "id").agg(F.sort_array(F.collect_set("cluster")).alias("labels"))
    present = (per_run.groupBy("id").agg(F.sort_array(F.collect_list("run")).alias("runs"))
                      .groupBy("runs").count())
    agreeing = (per_run.groupBy("id", "labels")
                       .agg(F.sort_array(F.collect_list("run")).alias("runs"))
                       .groupBy("runs").count())

    def inside(patterns: DataFrame, name: str) -> DataFrame:
        return (patterns.select(F.explode("runs").alias("run_a"), "runs", "count")
                        .select("run_a", F.explode("runs").alias("run_b"), "count")
                        .where(F.col("run_a") < F.col("run_b"))
                        .groupBy("run_a", "run_b").agg(F.sum("count").alias(name)))

    everyone = F.array(*[F.lit(r) for r in names]) if names else F.array().cast("array<string>")
    only = (present.select(F.explode("runs").alias("a"),
                           F.array_except(everyone, F.col("runs")).alias("absent"), "count")
                   .select("a", F.explode("absent").alias("b"), "count")
                   .select(F.least("a", "b").alias("run_a"), F.greatest("a", "b").alias("run_b"),
                           "count")
                   .groupBy("run_a", "run_b").agg(F.sum("count").alias("n_only")))
    all_pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(names) for b in names[i + 1:]], "run_a string, run_b string")
    out = (all_pairs.join(inside(present, "n_common"), ["run_a", "run_b"], "left")
                    .join(inside(agreeing, "n_same"), ["run_a", "run_b"], "left")
                    .join(only, ["run_a", "run_b"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_a", "run_b",
        F.coalesce("n_common", zero).cast("bigint").alias("n_common"),
        (F.coalesce("n_common", zero) - F.coalesce("n_same", zero)).cast("bigint").alias("n_differ"),
        F.coalesce("n_only", zero).cast("bigint").alias("n_only"))


def contingency(runs: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Counts of (cluster_a, cluster_b) over ids labelled by both runs."""
    pairs = distinct_pairs(runs)
    a = pairs.where(F.col("run") == run_a).select("id", F.col("cluster").alias("cluster_a"))
    b = pairs.where(F.col("run") == run_b).select("id", F.col("cluster").alias("cluster_b"))
    return a.join(b, "id").groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n"))


def run_cluster_sizes(runs: DataFrame) -> DataFrame:
    """Distinct ids per run and label value (-1 included)."""
    return distinct_pairs(runs).groupBy("run", "cluster").agg(F.count(F.lit(1)).alias("n"))


def agreement(runs: DataFrame) -> DataFrame:
    """run_a < run_b: n_common, same_groups, ari (adjusted Rand index, six decimals).

    Cluster numbers do not matter, only which ids are together.  An id with
    several labels in a run is left out of that run.  Ids that all runs label
    alike are counted once as a pattern before runs are paired, so the pairing
    works on patterns, not on ids.
    """
    labels = (runs.groupBy("id", "run").agg(F.min("cluster").alias("cluster"), F.max("cluster").alias("high"))
                  .where("cluster = high"))
    patterns = (labels.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("run", "cluster"))).alias("seen"))
                      .groupBy("seen").agg(F.count(F.lit(1)).alias("m")))
    cells = (patterns.select(F.explode("seen").alias("a"), "seen", "m").select("a", F.explode("seen").alias("b"), "m")
                     .where("a.run < b.run")
                     .groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"),
                              F.col("a.cluster").alias("in_a"), F.col("b.cluster").alias("in_b"))
                     .agg(F.sum("m").alias("m")))

    def pairs_in(m: str) -> Column:
        return F.sum(F.col(m).cast("double") * (F.col(m) - 1) / 2)

    def per_side(label: str, name: str) -> DataFrame:
        return (cells.groupBy("run_a", "run_b", label).agg(F.sum("m").alias("m")).groupBy("run_a", "run_b")
                     .agg(pairs_in("m").alias(name), F.count(F.lit(1)).alias(f"groups_{name}")))

    both = cells.groupBy("run_a", "run_b").agg(F.sum("m").alias("n"), pairs_in("m").alias("together"), F.count(F.lit(1)).alias("groups"))
    sizes = runs.select("run").distinct().join(labels.groupBy("run").agg(F.count(F.lit(1)).alias("ids")), "run", "left")
    a, b = (sizes.select(F.col("run").alias(f"run_{s}"), F.coalesce("ids", F.lit(0)).alias(f"ids_{s}")) for s in "ab")
    keys = ["run_a", "run_b"]
    every = (a.join(b, F.col("run_a") < F.col("run_b")).join(both, keys, "left")
              .join(per_side("in_a", "in_a"), keys, "left").join(per_side("in_b", "in_b"), keys, "left")
              .withColumn("n", F.coalesce("n", F.lit(0))))
    possible = F.col("n").cast("double") * (F.col("n") - 1) / 2
    expected = F.col("in_a") / possible * F.col("in_b")
    # both runs put all ids together, or none with another
    trivial = (F.col("in_a") == F.col("in_b")) & ((F.col("in_a") == 0) | (F.col("in_a") == possible))
    index = (F.when(F.col("n") < 2, None).when(trivial, 1.0)
              .otherwise((F.col("together") - expected) / ((F.col("in_a") + F.col("in_b")) / 2 - expected)))
    same = ((F.col("ids_a") == F.col("n")) & (F.col("ids_b") == F.col("n"))
            & ((F.col("n") == 0) | ((F.col("groups") == F.col("groups_in_a")) & (F.col("groups") == F.col("groups_in_b")))))
    return every.select("run_a", "run_b", F.col("n").alias("n_common"), same.alias("same_groups"), F.round(index, 6).alias("ari"))
