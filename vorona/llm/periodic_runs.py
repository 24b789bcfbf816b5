"""Stretches of a text that repeat the same few words over and over.

A run is a longest stretch of words with period q: words q apart are equal, and no
neighbour continues it.  Runs come from the sorted suffixes of a text.  Suffixes i and
i + q that agree in exactly their first q words hold a square (the same q words twice)
that ends with its run, and they stand in different parts of the interval of suffixes
that agree in q words.  So for every such interval, split in two, the suffixes of the
smaller part look up where i + q and i - q rank.  Rotating a square to the left while
words agree gives the start of the run.

All words of a group of texts are worked on at once with NumPy.  Words of different
texts count as different, so no suffix ever agrees with one of another text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorona.llm.common import text_or_empty
from vorona.llm.word_hashes import hash_words, is_space, text_groups

#: A run is reported from this many words on, and from this many times its period.
MIN_WORDS, MIN_TIMES = 6, 4
#: Suffixes looked up at once.
LOOKUPS = 1 << 20


def _ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Level k: ranks of the suffixes by their first 2**k words; the last level tells all apart.

    Only suffixes that still share a rank are sorted again.  The last symbol of every
    text occurs once, so a suffix that reaches it is unique.
    """
    _, word, sizes = np.unique(symbols, return_inverse=True, return_counts=True)
    # the rank of a group is the position of its first suffix in sorted order
    rank = (np.cumsum(sizes) - sizes)[word].astype(np.int32)
    levels, shared, step = [rank], np.flatnonzero(sizes[word] > 1), 1
    while len(shared):
        key = rank[shared].astype(np.int64) << 32 | rank[shared + step]
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        # groups of one rank stand together: their places count on from that rank
        head = np.ones(len(key), bool)
        head[1:] = key[1:] >> 32 != key[:-1] >> 32
        base = np.maximum.accumulate(np.where(head, np.arange(len(key)), 0))
        rank = rank.copy()
        rank[shared] = (key >> 32) + first[group] - base
        levels.append(rank)
        alone = np.diff(np.append(first, len(key)))[group] == 1
        shared, step = shared[~alone], step * 2
    return levels


def _agreeing(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from a and from b on agree, or (``back``) how many before them."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        step = 1 << k
        if back:
            inside = np.flatnonzero(np.minimum(a, b) >= step)
            same = inside[levels[k][a[inside] - step] == levels[k][b[inside] - step]]
        else:
            same = np.flatnonzero(levels[k][a] == levels[k][b])
        move = -step if back else step
        a[same] += move
        b[same] += move
        length[same] += step
    return length


def _reach(depth: np.ndarray, at: np.ndarray, strict: bool, left: bool) -> np.ndarray:
    """From each border ``at``, the last one on that side before one of less depth (or of equal depth, if ``strict``)."""
    mins = [depth]
    while len(mins[-1]) > 1 << (len(mins) - 1) and (mins[-1] > 0).any():
        half = 1 << (len(mins) - 1)
        mins.append(np.minimum(mins[-1][:-half], mins[-1][half:]))
    here, end = depth[at], at.copy()
    for k in reversed(range(len(mins))):
        step = 1 << k
        start = end - step if left else end + 1
        inside = np.flatnonzero((start >= 0) & (start < len(mins[k])))
        low = mins[k][start[inside]]
        passed = inside[low > here[inside] if strict else low >= here[inside]]
        end[passed] += -step if left else step
    return end


def _squares(order: np.ndarray, rank: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square that ends with its run.

    ``depth[r]`` is the number of words that the suffixes of rank r - 1 and r share.
    """
    borders = np.flatnonzero(depth > 0)
    low = _reach(depth, borders, strict=False, left=True) - 1   # ranks low .. border - 1 and border .. high
    high = _reach(depth, borders, strict=True, left=False)
    smaller_left = borders - low <= high - borders + 1
    first = np.where(smaller_left, low, borders)
    size = np.where(smaller_left, borders - low, high - borders + 1)
    other_low = np.where(smaller_left, borders, low)
    other_high = np.where(smaller_left, high, borders - 1)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    ends, done = np.cumsum(size), 0
    while done < len(borders):
        before = ends[done - 1] if done else 0
        upto = max(done + 1, int(np.searchsorted(ends, before + LOOKUPS, "right")))
        part = slice(done, upto)
        which = np.repeat(np.arange(done, upto), size[part])
        suffix = order[first[which] + np.arange(len(which)) - (ends[which] - size[which] - before)]
        period = depth[borders[which]]
        for move in (period, -period):
            partner = suffix + move
            inside = np.flatnonzero((partner >= 0) & (partner < len(rank)))
            found = rank[partner[inside]]
            found = inside[(found >= other_low[which[inside]]) & (found <= other_high[which[inside]])]
            starts.append(np.minimum(suffix[found], partner[found]))
            periods.append(period[found])
        done = upto
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, smallest period) of the runs in integer symbols, by start, then period.

    The last symbol must occur nowhere else.
    """
    levels = _ranks(symbols)
    rank = levels[-1]
    order = np.empty(len(rank), np.int64)
    order[rank] = np.arange(len(rank))
    depth = np.zeros(len(rank), np.int64)
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    depth[near + 1] = _agreeing(levels, order[near], order[near + 1])
    square, period = _squares(order, rank, depth)
    start = square - _agreeing(levels, square, square + period, back=True)
    end = square + 2 * period
    # a run of period q also has squares of 2q, 3q and so on: the smallest period counts
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    kept = np.ones(len(by), bool)
    kept[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    kept &= end - start >= np.maximum(min_words, min_times * period)
    start, end, period = start[kept], end[kept], period[kept]
    by = np.lexsort((period, start))
    return start[by], (end - start)[by], period[by]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, first_word: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space.  Each word is followed by a space in ``data``."""
    of_text = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))[kept]
    joined = np.ones(len(of_text), np.int64)        # a space follows all but a text's last word
    joined[np.flatnonzero(np.diff(of_text, append=-1))] = 0
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[kept]] += 1
    np.subtract.at(change, ends[kept] + joined, 1)
    out = data.copy()
    out[ends[kept]] = 32
    sizes = np.bincount(of_text, weights=ends[kept] + joined - starts[kept], minlength=len(first_word) - 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    text = out[np.cumsum(change[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(first_word) - 1, pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _group_runs(data: np.ndarray, offsets: np.ndarray, min_words: int, min_times: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text of a group."""
    hashes, first_word = hash_words(data, offsets)
    word = np.zeros(len(data) + 1, np.int8)
    word[1:] = ~is_space(data)
    step = np.diff(word)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    n_texts, n_words = len(offsets) - 1, len(hashes)
    text = np.repeat(np.arange(n_texts), np.diff(first_word))
    # a number per distinct word of each text, and one of its own for the end of each text
    order = np.lexsort((hashes, text))
    new = np.ones(n_words, bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    symbols = np.empty(n_words + n_texts, np.int64)
    places = np.arange(n_words) + text
    symbols[places[order]] = np.cumsum(new)
    symbols[first_word[1:] + np.arange(n_texts)] = n_words + 1 + np.arange(n_texts)
    start, length, period = find_runs(symbols, min_words, min_times)

    of_text = np.searchsorted(first_word[1:] + np.arange(n_texts), start, "right")
    start = start - of_text                        # without the ends of earlier texts
    dropped = np.zeros(n_words + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.subtract.at(dropped, start + length, 1)
    collapsed = _collapsed(data, starts, ends, np.cumsum(dropped[:-1]) == 0, first_word)
    runs = pa.StructArray.from_arrays([start - first_word[of_text], length, period], ["start", "length", "period"])
    bounds = np.searchsorted(of_text, np.arange(n_texts + 1)).astype(np.int32)
    return pa.array(np.diff(first_word)), pa.ListArray.from_arrays(pa.array(bounds), runs), collapsed


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> DataFrame:
    """Per row: doc_id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds start (word number from 0), length and smallest period of every run
    of at least ``min_words`` words and ``min_times`` periods, by start, then period.
    ``collapsed`` is the text with each run cut to its first period, words joined by
    one space.  Null and empty texts have no words, no runs and an empty text.  Null
    and repeated ids keep their rows, an empty table gives an empty result and other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                columns = _group_runs(data, offsets, min_words, min_times)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(offsets) - 1), *columns],
                                                 ["doc_id", "n_words", "runs", "collapsed"])

    # the line end keeps the last word of a text apart from the next text
    rows = docs.select(docs[id_col].alias("doc_id"), F.concat(text_or_empty(text_col), F.lit("\n")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, "
                                "runs array<struct<start:long,length:long,period:long>>, collapsed string")
