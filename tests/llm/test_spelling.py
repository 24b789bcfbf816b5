"""Spelling variants against all pairs of words.  The texts are made up for these tests."""

import collections
import random
import re

from vorona.llm.spelling import spelling_variants


def near(a, b):
    """Exactly one character inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(6)
    words = ["colour", "color", "colours", "aaaaaa", "aaaaaaa", "aaabaaa", "éÉñoño", "Straße", "letter", "lettter", "leter", "lettet"]
    for _ in range(150):  # chains of slips
        word = list(rng.choice(words))
        at = rng.randrange(len(word))
        word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "e", "é"])
        words.append("".join(word))
    texts = [None, "", "42 $ ... 日本語"]
    texts += [" ".join([word] * rng.choice((1, 4, 5, 24, 25, 26, 700))) + "." for word in words]
    texts += [texts[-1].upper()] * 3
    counts = collections.Counter(re.sub("[A-Z]", lambda c: c[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in others.items() if o}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    got = spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((w, n, len(others[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()), key=str)
    assert any(root(w) != x for w, x in form.items())     # some forms have a form themselves
    assert spelling_variants(docs.where("false")).collect() == []
