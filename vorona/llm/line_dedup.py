"""Lines that many documents share, removed everywhere but in their first document.

Line keys are hashed, the hashes are dealt out by range and sorted by document
and position, and one pass over each range streams the first occurrences.  The
result is a compressed keep bitmap per document, not text: the kept lines as
runs of (first line, number of lines).

A line that a third of all documents hold would put a third of all rows into
one range.  So the first pass works on slices of a key (``SLICES`` of them by
document): each slice finds its own first document and settles every other
one.  Only the slices' first documents go on to the second pass, which works
on whole keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vorona.llm.common import SPACES, lower_ascii, text_or_empty, written

SLICES = 256


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per document: line count and the hashes of its lines long enough."""
    keys = F.transform(_lines(F.col("text")), lambda line: lower_ascii(F.trim(line, F.lit(SPACES))))
    # two hashes from different starting states: 128 bits, so no two keys of a corpus meet
    hashes = F.transform(keys, lambda key: F.when(
        F.length(key) >= min_chars,
        F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(7), key).alias("h2"))))
    return (docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
            .select("doc_id", hashes.alias("hashes"))
            .select("doc_id", F.size("hashes").alias("n_lines"), "hashes"))


def _first_document(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` with the smallest document of each key, read off in sorted order."""
    order = (Window.partitionBy(*key).orderBy("doc_id", "pos")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.repartitionByRange(*key).withColumn("first_doc", F.first("doc_id").over(order))


def _dropped_lines(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose key a smaller document holds too."""
    sliced = _first_document(
        lines.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))), "h1", "h2", "slice")
    leaders = sliced.where(F.col("doc_id") == F.col("first_doc")).drop("slice", "first_doc")
    repeats = F.col("doc_id") != F.col("first_doc")
    found = ["doc_id", "n_lines", "pos"]
    return (sliced.where(repeats).select(found)
            .unionAll(_first_document(leaders, "h1", "h2").where(repeats).select(found)))


def _keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Runs of kept lines between the sorted positions ``dropped``."""
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(n_lines))
    runs = F.transform(
        F.slice(edges, 1, F.size(edges) - 1),
        lambda edge, i: F.struct((edge + 1).alias("first"), (F.get(edges, i + 1) - edge - 1).alias("lines")))
    return F.filter(runs, lambda run: run["lines"] > 0)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 10) -> DataFrame:
    """Which lines are kept, for each document that loses any: doc_id, n_dropped, keep_runs.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased.  A key of at least ``min_chars`` characters that two or more
    documents hold keeps its lines in the smallest id only.  ``keep_runs`` is
    an array of (first, lines), both counted in lines from 0.  Documents that
    keep every line have no row.

    A null or empty text is one empty line.  Rows with a null id keep all
    their lines and take none from others.  Rows that repeat an id are copies
    of one document and share its row.  An empty table gives an empty result;
    other columns are ignored.
    """
    hashed = written(_hashed_lines(docs, id_col, text_col, min_chars), "line-hashes")
    lines = (hashed.where(F.col("doc_id").isNotNull())
             .select("doc_id", "n_lines", F.posexplode("hashes").alias("pos", "hash"))
             .where(F.col("hash").isNotNull())
             .select("doc_id", "n_lines", "pos", "hash.h1", "hash.h2"))
    return (_dropped_lines(lines).groupBy("doc_id")
            .agg(F.max("n_lines").alias("n_lines"), F.array_sort(F.collect_set("pos")).alias("dropped"))
            .select("doc_id", F.size("dropped").alias("n_dropped"),
                    _keep_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs")))


def kept_text(text: Column, keep_runs: Column) -> Column:
    """The kept lines of a text joined by line feeds; the text itself where all are kept."""
    lines = _lines(text)
    kept = F.flatten(F.transform(keep_runs, lambda run: F.slice(lines, run["first"] + 1, run["lines"])))
    return F.array_join(kept, "\n")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """Each row's id with its line count and kept text: doc_id, n_lines, n_dropped, kept_text.

    One row per row of ``docs``; rows without an id keep their whole text.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    return (texts.join(keep_bitmaps(docs, id_col, text_col, min_chars), "doc_id", "left")
            .select("doc_id", F.size(_lines(F.col("text"))).alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
                    F.when(F.col("keep_runs").isNull(), F.col("text")).otherwise(
                        kept_text(F.col("text"), F.col("keep_runs"))).alias("kept_text")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_chars: int = 10) -> DataFrame:
    """The rows of ``docs`` with only the kept lines in their text, all other columns as they are."""
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars).select(F.col("doc_id").alias("bitmap_id"), F.col("keep_runs").alias("bitmap_runs"))
    text = F.when(F.col("bitmap_runs").isNull(), docs[text_col]).otherwise(kept_text(docs[text_col], F.col("bitmap_runs")))
    return (docs.join(bitmaps, docs[id_col] == F.col("bitmap_id"), "left")
            .select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns)))
