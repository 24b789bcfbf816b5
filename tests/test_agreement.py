"""Agreement of label runs against counting all pairs of ids."""

import itertools
import random

import pytest

from vorona.operators.compare import agreement


def test_agreement_matches_all_pairs(spark):
    rng = random.Random(3)
    base = {i: rng.randrange(3) for i in range(40)}
    runs = {
        "base": base,
        "renumbered": {i: 7 - c for i, c in base.items()},
        "some moved": {i: c if i % 5 else 0 for i, c in base.items()},
        "fewer ids": {i: c for i, c in base.items() if i < 30},
        "all one": dict.fromkeys(base, -1),
        "single id": {3: 1},
        "elsewhere": {100: 1, 101: 1},
    }
    rows = [(r, i, c) for r, labels in runs.items() for i, c in labels.items()]
    # an id with two labels counts for nothing, a repeated row counts once
    rows += rows[:5] + [("base", 500, 1), ("base", 500, 2), ("renumbered", 500, 1), ("renumbered", 500, 3)]
    got = {(r.run_a, r.run_b): tuple(r)[2:] for r in agreement(spark.createDataFrame(rows, "run string, id long, cluster int")).collect()}
    assert set(got) == set(itertools.combinations(sorted(runs), 2))
    for (a, b), (n, same, ari) in got.items():
        x, y = runs[a], runs[b]
        common = sorted(x.keys() & y.keys())
        pairs = [(x[i] == x[j], y[i] == y[j]) for i, j in itertools.combinations(common, 2)]
        assert n == len(common)
        assert same == (x.keys() == y.keys() and all(p == q for p, q in pairs))
        if len(common) < 2:
            assert ari is None
            continue
        both, in_a, in_b = sum(p and q for p, q in pairs), sum(p for p, _ in pairs), sum(q for _, q in pairs)
        chance = in_a * in_b / len(pairs)
        spread = (in_a + in_b) / 2 - chance
        assert ari == pytest.approx((both - chance) / spread if spread else 1.0, abs=1e-6)
