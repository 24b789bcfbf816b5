"""Text rules and a perplexity band per language.

A modified Kneser-Ney model over runs of ``ORDER`` bytes is counted on all
texts.  Tasks count their own runs with NumPy and hand on one row per distinct
run; Spark adds them up and works out the probabilities, from single bytes to
whole runs, with joins on the runs' shorter ends.

Every run keeps its own probability.  Most bytes of a corpus end one of its
most common runs, so tasks look these up in two sorted arrays of bounded size.
All other runs stay in a table as long as the corpus asks for: tasks hand on
how often a text has each of them, and Spark joins these counts to the table.
No run in that join is common, so none is a hot key.

Repetitive text is too easy to predict and gibberish too hard.  A document
passes if its bits per byte lie within its language's band, taken from the
quartiles of all documents in that language, give or take what chance does to
the mean of so few bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.llm.common import written
from vorona.llm.word_hashes import hash_words, is_space, text_groups, windows

ORDER = 5
#: Runs that every task gets at most; the others are joined.  The results do not depend on it.
COMMON_RUNS = 4_000_000
#: Distinct runs that a counting task holds before it adds equal ones up.
HELD_RUNS = 4_000_000
SYMBOLS = b"#*$%&|<>"
#: Quartile distances that the band reaches beyond the quartiles.
BAND = 3.0
#: Standard errors of a text's own mean that are allowed for on top; short texts vary more.
ERRORS = 4.0


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ORDER`` bytes within one text each, as integers, and for each text those before it."""
    n = max(len(data) - ORDER + 1, 0)
    codes = np.zeros(n, np.int64)
    for k in range(ORDER):
        codes <<= 8
        codes |= data[k:k + n]
    inside = np.ones(n, bool)
    for k in range(1, ORDER):  # runs that would reach into the next text
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    return codes[inside], before[np.minimum(offsets, n)]


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    runs, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(runs)
    runs, counts = runs[order], counts[order]
    first = np.flatnonzero(np.diff(runs, prepend=-1))
    return runs[first], np.add.reduceat(counts, first)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(runs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(runs), pa.array(counts)], ["run", "n"])

    parts, held = [], 0
    for rows in batches:
        for _, data, offsets in text_groups(rows.column(0)):
            codes, _ = _runs(data, offsets)
            if not len(codes):
                continue
            parts.append(np.unique(codes, return_counts=True))
            held += len(parts[-1][0])
            if held > HELD_RUNS:
                parts = [_added_up(parts)]
                held = len(parts[0][0])
                if held > HELD_RUNS // 2:
                    yield batch(*parts[0])
                    parts, held = [], 0
    if parts:
        yield batch(*_added_up(parts))


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes off runs seen once, twice, and three times or more."""
    seen = {row["n"]: row["runs"] for row in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("runs")).collect()}
    n = [float(seen.get(k, 0)) for k in range(1, 5)]
    if not all(n):
        return [0.5, 0.5, 0.5]  # too few runs to tell
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.01), k - 0.01) for k in (1, 2, 3)]


def _kneser_ney(counts: DataFrame) -> DataFrame:
    """(run, p) for every run of ``ORDER`` bytes: the probability of its last byte after the others."""
    by_order = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):  # in how many ways a run is preceded
        tail = F.col("run").bitwiseAND(F.lit((1 << 8 * order) - 1))
        by_order[order] = written(by_order[order + 1].groupBy(tail.alias("run")).agg(F.count("*").alias("n")), "byte-runs")
    shorter = None
    for order in range(1, ORDER + 1):
        rows, (d1, d2, d3) = by_order[order], _discounts(by_order[order])
        off = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        rows = rows.withColumn("context", F.shiftright("run", 8)).withColumn("off", off)
        totals = rows.groupBy(F.col("context").alias("after")).agg(F.sum("n").alias("all"), F.sum("off").alias("spared"))
        joined = rows.join(totals, F.col("context") == F.col("after"))
        if shorter is None:
            lower = F.lit(1 / 256)
        else:
            joined = joined.withColumn("end", F.col("run").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))).join(
                shorter.select(F.col("run").alias("end"), F.col("p").alias("lower")), "end")
            lower = F.col("lower")
        shorter = written(joined.select("run", "n", ((F.col("n") - F.col("off") + F.col("spared") * lower) / F.col("all")).alias("p")), "byte-model")
    return shorter


class RunModel(NamedTuple):
    """Bits that the last byte of each run takes."""

    #: The common runs in order, then one number above all runs, so that every search ends at an entry.
    runs: np.ndarray
    bits: np.ndarray
    #: (run, bits) of all other runs; None if there are none.
    others: DataFrame | None


def fit_model(docs: DataFrame, text_col: str = "text") -> RunModel:
    """The model of all texts, with an entry for every distinct run."""
    texts = docs.select(F.col(text_col).cast("string"))
    counts = texts.mapInArrow(_count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    model = _kneser_ney(written(counts, "byte-runs"))
    # an eighth of a doubling per level: a few hundred levels, however large the corpus
    level = F.floor(8 * F.log2("n"))
    least, held = 0, 0
    for row in sorted(model.groupBy(level.alias("level")).agg(F.count("*").alias("runs")).collect(), reverse=True):
        held += row["runs"]
        if held > COMMON_RUNS:
            least = row["level"] + 1
            break
    entries = model.select("run", (-F.log2("p")).cast("float").alias("bits"), level.alias("level"))
    common = entries.where(F.col("level") >= least).select("run", "bits").toArrow()
    runs, bits = common["run"].to_numpy(), common["bits"].to_numpy()
    order = np.argsort(runs)
    return RunModel(np.append(runs[order], 1 << 8 * ORDER), np.append(bits[order], np.float32(0)),
                    entries.where(F.col("level") < least).select("run", "bits") if least else None)


def _repeated_words(hashes: np.ndarray, size: int) -> int:
    """Words that lie in a run of ``size`` words found twice or more in the text."""
    found, which, times = np.unique(windows(hashes, size), return_inverse=True, return_counts=True)
    if len(found) == len(which):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


class _Search:
    """Places of runs in a sorted array: a guess by hash first, a binary search where that is wrong."""

    def __init__(self, runs: np.ndarray) -> None:
        self.runs, self.shift = runs, np.uint64(62 - len(runs).bit_length())
        self.guess = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.guess[self._slot(runs)] = np.arange(len(runs), dtype=np.int32)

    def _slot(self, runs: np.ndarray) -> np.ndarray:
        return ((runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        at = self.guess[self._slot(runs)]
        wrong = np.flatnonzero(self.runs[at] != runs)
        at[wrong] = np.searchsorted(self.runs, runs[wrong])
        return at


def _counts_per_text(codes: np.ndarray, text: np.ndarray, n_texts: int) -> pa.Array:
    """For each text its distinct runs and how often it has them; ``text`` is the text that each run is in."""
    found, times = np.unique((text << 8 * ORDER) | codes, return_counts=True)
    ends = np.searchsorted(found, np.arange(n_texts + 1) << 8 * ORDER)
    runs = pa.StructArray.from_arrays([pa.array(found & ((1 << 8 * ORDER) - 1)), pa.array(times)], ["run", "times"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)


def text_statistics(docs: DataFrame, model: RunModel, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row: doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, bits_per_byte, bits_error.

    ``model`` is that of the same texts, so it knows every run.
    ``bits_per_byte`` is the base-2 logarithm of the perplexity and
    ``bits_error`` its standard error, both null for texts shorter than a run.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.runs, model.bits))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, bits = shared.value
        search = _Search(runs)
        symbol = np.isin(np.arange(256), list(SYMBOLS))
        for rows in batches:
            for first, data, offsets in text_groups(rows.column(2)):
                def per_text(flags: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

                hashes, firsts = hash_words(data, offsets)
                codes, before = _runs(data, offsets)
                at = search(codes)
                other = runs[at] != codes
                each = bits[at].astype(float)
                each[other] = 0
                n_runs = np.diff(before)
                sums = [np.diff(np.concatenate([[0.0], np.cumsum(x)])[before]) for x in (each, each * each)]
                text = np.repeat(np.arange(len(n_runs)), n_runs)
                numbers = np.stack([
                    np.diff(firsts), per_text(~is_space(data) & ((data & 0xC0) != 0x80)), per_text(symbol[data]),
                    [_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])],
                    [_repeated_words(hashes[a:b], 5) for a, b in zip(firsts[:-1], firsts[1:])], n_runs]).astype(np.int64)
                of = rows.slice(first, len(n_runs))
                yield pa.RecordBatch.from_arrays(
                    [of.column(0), of.column(1), *map(pa.array, numbers), *map(pa.array, sums), _counts_per_text(codes[other], text[other], len(n_runs))],
                    ["doc_id", "lang", *names, "n_runs", "bits", "squares", "others"])

    kind = docs.schema[id_col].dataType.simpleString()
    measured = (docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
                .mapInArrow(measure, f"doc_id {kind}, lang string, {', '.join(f'{n} long' for n in names)}, n_runs long, bits double, squares double, others array<struct<run:long,times:long>>"))
    bits, squares = F.col("bits"), F.col("squares")
    if model.others is not None:
        measured = written(measured.withColumn("row", F.monotonically_increasing_id()), "text-runs")
        joined = measured.select("row", F.inline("others")).join(model.others.select("run", F.col("bits").cast("double").alias("each")), "run")
        rest = joined.groupBy("row").agg(F.sum(F.col("times") * F.col("each")).alias("more_bits"),
                                         F.sum(F.col("times") * F.col("each") * F.col("each")).alias("more_squares"))
        measured = measured.drop("others").join(rest, "row", "left")
        bits, squares = bits + F.coalesce("more_bits", F.lit(0.0)), squares + F.coalesce("more_squares", F.lit(0.0))
    n = F.nullif(F.col("n_runs"), F.lit(0))
    mean = bits / n
    return measured.select("doc_id", "lang", *names, mean.alias("bits_per_byte"),
                           F.sqrt(F.greatest(squares / n - mean * mean, F.lit(0.0)) / n).alias("bits_error"))


def apply_text_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``text_statistics`` with base_failed and kept.

    A text fails the base rules if it has fewer than 10 words or more than a
    fifth of its words lie in repeated five-word runs.  The others are kept if
    their bits per byte lie in their language's band.

    Null, empty and blank texts have no words and fail.  A null language is a
    language of its own.  Null and repeated ids are judged like any other row.
    An empty table gives an empty result; other columns are ignored.
    """
    measured = written(text_statistics(docs, fit_model(docs, text_col), id_col, text_col, lang_col), "text-statistics")
    failed: Column = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    quartiles = F.percentile_approx("bits_per_byte", [0.25, 0.75], 10_000)
    bands = (judged.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(quartiles.alias("q"))
             .select("of", (F.col("q")[0] - BAND * (F.col("q")[1] - F.col("q")[0])).alias("least_bits"),
                     (F.col("q")[1] + BAND * (F.col("q")[1] - F.col("q")[0])).alias("most_bits")))
    bands = written(bands, "language-bands")  # one row per language
    spare = ERRORS * F.col("bits_error")
    inside = F.col("bits_per_byte").between(F.col("least_bits") - spare, F.col("most_bits") + spare)
    return (judged.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))))
