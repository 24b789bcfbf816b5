"""Rows picked by position against a plain sort."""

import datetime as dt

import pytest

from vorona.operators import positions
from vorona.operators.positions import rows_at_positions
from vorona.operators.starts import rows_for_positions


@pytest.fixture(autouse=True)
def narrow_early(monkeypatch):
    monkeypatch.setattr(positions, "BOUNDS", 5)
    monkeypatch.setattr(positions, "SAMPLED_ROWS", 40)
    monkeypatch.setattr(positions, "LAST_ROWS", 20)


@pytest.mark.parametrize("held", [None, []])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_rows_at_positions(spark, kind, held):
    # a third of all rows share one key, others are null or repeated
    keys = [None if i % 11 == 0 else 50 if i % 3 == 0 else 10 + i * 7919 % 89 for i in range(5000)]
    rows = [(k if k is None or kind == "bigint" else str(k), i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, f"k {kind}, v int").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    wanted = [0, 3, 454, 455, 1700, 2500, 2501, 4999, 2500]
    got = {r.pos: (r.k, r.v) for r in rows_at_positions(df, ["k", "v"], wanted, held=held).collect()}
    assert got == {p: ordered[p] for p in wanted}


def test_positions_beyond_the_rows(spark):
    df = spark.createDataFrame([(1,), (None,)], "k int")
    assert [tuple(r) for r in rows_at_positions(df, ["k"], [1, 2]).collect()] == [(1, 1)]
    assert rows_at_positions(df.limit(0), ["k"], [0]).count() == 0


@pytest.mark.parametrize("held", [None, []])
def test_keys_of_all_types(spark, held):
    """Nulls come first and NaN last, as in a sort; most rows tie on the whole key."""
    odd = [None, float("nan"), float("-inf"), -0.1, 1e300]
    rows = [(i % 7 and dt.datetime(2026, 1, 1 + i % 3, microsecond=i % 3) or None, odd[i % 5], 'é"\\' if i % 2 else None) for i in range(900)]
    df = spark.createDataFrame(rows + rows[:1] * 2000, "t timestamp, x double, s string")
    order = ["t", "x", "s"]
    want = [tuple(r) for r in df.sort(*order).collect()]
    picks = [0, 1, 140, 500, 899, 1500, 2400, 2899]
    got = {r["pos"]: tuple(r)[:3] for r in rows_at_positions(df, order, picks, held=held).collect()}
    assert repr(got) == repr({p: want[p] for p in sorted(got, key=list(got).index)}) and set(got) == set(picks)


def test_a_search_of_several_rounds_reads_the_rows_three_times(spark):
    """A sample, the sizes of the ranges, and the rows of those that are left, which are dropped at the end."""
    read = spark.sparkContext.accumulator(0)

    def counted(i):
        read.add(1)
        return i * 7919 % 5000, i

    df = spark.createDataFrame(spark.sparkContext.parallelize(range(5000), 5).map(counted), "k int, v int")
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert [r["k"] for r in rows_for_positions(df, ["k"], [2500, 2500], ["k", "v"], n=5000)] == [2500, 2500]
    assert read.value == 3 * 5000
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
