"""Periodic runs against all periods tried in turn.  The texts are made up for these tests."""

import random
import re

import numpy as np

from vorona.llm.periodic_runs import collapse_runs, find_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words, min_words=6, min_times=4):
    """Every period from the smallest on; a stretch counts under the first that it has."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(min_words, min_times * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted(((*run, q) for run, q in found.items()), key=lambda run: (run[0], run[2]))


def looping(rng, n, letters):
    words = [rng.choice(letters) for _ in range(n)]
    start, period = rng.randrange(n), rng.randint(1, max(1, n // 4))
    return [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]


def test_runs_match_all_periods():
    rng = random.Random(3)
    for _ in range(600):
        symbols = looping(rng, rng.randint(1, 50), range(rng.randint(1, 4)))
        for limits in ((6, 4), (2, 2)):
            assert [tuple(run) for run in np.transpose(find_runs(np.array([*symbols, 9]), *limits)).tolist()] == all_runs(symbols, *limits)


def test_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "é é é\té é\x0bé", "a b a b a b a b c", "x" * 3_000_000 + " y" * 9, "no end no end no end no end "]
    texts += ["  ".join(looping(rng, rng.randint(1, 400), ["la", "la la", "lé", "\u2003", "lo", "x\n"])) for _ in range(80)]
    texts += [" ".join(looping(rng, 60_000, "abcdefgh"))]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "z " * 7, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    got = collapse_runs(docs).collect()
    assert sum(r["doc_id"] is None for r in got) == 2 and len(got) == len(rows)
    for r in got:
        words = WORD.findall("z " * 7 if r["doc_id"] is None else texts[r["doc_id"]] or "")
        runs = [tuple(run) for run in r["runs"]]
        assert r["n_words"] == len(words)
        if len(words) < 10_000:
            assert runs == all_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert collapse_runs(docs.where("false")).collect() == []
