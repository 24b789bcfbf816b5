"""Checking a growing results folder run by run.

Of every run that was checked, the store keeps a digest of its labeling, the group of
equal runs that it belongs to, and what was reported.  A new run is read once for its
digest.  Only if earlier runs have the same one is it compared with them exactly, and
then with one run per group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vorona.operators.compare import DIGEST, digests, distinct_pairs, equal_groups

STORE_SCHEMA = ("run string, same_as array<string>, n_labels bigint, first string, "
                "s1 decimal(38,0), x1 bigint, s2 decimal(38,0)")


def checked_runs(spark: SparkSession, store: str) -> DataFrame:
    """What was reported of each run so far: run, same_as, n_labels, and what later checks need."""
    spark.createDataFrame([], STORE_SCHEMA).write.mode("ignore").parquet(store)     # before the first check
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def check_new_runs(spark: SparkSession, names: list[str], labels_of: Callable[[list[str]], DataFrame], store: str) -> DataFrame:
    """Compare the runs in ``names`` that the store lacks with all earlier ones, and add them to it.

    ``labels_of`` reads run, id and cluster of some runs.  New runs count as arriving
    in ascending byte order.  A run's row is written once, in one file per call, so a
    check that is stopped leaves out whole runs only, which the next call adds.
    """
    known = {r["run"]: r for r in checked_runs(spark, store).collect()}       # one row per run
    new = sorted(set(names) - set(known), key=str.encode)
    if not new:
        return checked_runs(spark, store)
    found = {r["run"]: tuple(r[c] for c in DIGEST) for r in digests(distinct_pairs(labels_of(new))).collect()}
    digest_of = {run: (r["n_labels"], r["s1"], r["x1"], r["s2"]) for run, r in known.items()}
    digest_of |= {run: found.get(run, (0, None, None, None)) for run in new}
    first = {run: r["first"] for run, r in known.items()}
    for digest in {digest_of[run] for run in new}:
        arriving = [run for run in new if digest_of[run] == digest]
        earlier = sorted({first[run] for run in known if digest_of[run] == digest}, key=str.encode)
        members = earlier + arriving
        alike = equal_groups(distinct_pairs(labels_of(members)), members, digest[0]) if digest[0] and len(members) > 1 else [members]
        for group in alike:
            first |= {run: group[0] for run in group if run not in known}
    order = [*known, *new]
    rows = [(run, sorted((r for r in order[:order.index(run)] if first[r] == first[run]), key=str.encode),
             digest_of[run][0], first[run], *digest_of[run][1:]) for run in new]
    spark.createDataFrame(rows, STORE_SCHEMA).coalesce(1).write.mode("append").parquet(store)
    return checked_runs(spark, store)
