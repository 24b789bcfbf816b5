"""Words that differ by one character, grouped under their most common spelling.

Each word ends in a mark and is written in all its rotations.  A rotation without
its last letter is what the word shares with every word that has another letter
there, or none: ``colour`` and ``color`` share ``r$colo``, as do ``colo?r`` of any
other letter.  Sorted by that part, near words stand together.  A part has at most one
member per letter of the alphabet and one without a letter, so groups stay small
however common the words are, and each member needs only the first two of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vorona.llm.common import lower_ascii, text_or_empty, written

#: A word is a longest run of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words shorter or rarer than this take no part.
MIN_LETTERS, MIN_COUNT = 6, 5
#: A word is a variant of a near word that is at least this many times as common.
TIMES_AS_COMMON = 5
#: Ends a word in its rotations; no letter.
MARK = "$"


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words of whole texts, A-Z lower-cased; null texts have none."""
    words = F.regexp_extract_all(lower_ascii(text_or_empty(text_col)), F.lit(LETTERS), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _rotations(words: DataFrame) -> DataFrame:
    """A row per word and place: ``shared``, the rotation without the letter there.

    ``whole`` marks rotations that lack no letter (the place lies between two letters).
    ``once`` is true at one place of a run of equal letters, as leaving out any of them
    gives the same shorter word.
    """
    marked = F.concat("word", F.lit(MARK))

    def skipping(at: Column, letters: int) -> Column:
        return F.concat(marked.substr(at + letters + 1, F.length("word") + 1), F.col("word").substr(F.lit(1), at))

    def letter(at: Column) -> Column:
        return F.col("word").substr(at, F.lit(1))

    lacking = F.transform(F.sequence(F.lit(0), F.length("word") - 1), lambda at: F.struct(
        skipping(at, 1).alias("shared"), F.lit(False).alias("whole"), ((at == 0) | (letter(at) != letter(at + 1))).alias("once")))
    whole = F.transform(F.sequence(F.lit(0), F.length("word")), lambda at: F.struct(
        skipping(at, 0).alias("shared"), F.lit(True).alias("whole"), F.lit(False).alias("once")))
    return words.select("word", "n", F.inline(F.concat(lacking, whole)))


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: ``n_near`` of them, and the most common, ``near`` with ``near_n``.

    ``words`` holds distinct words and their counts n.  Near words differ by exactly
    one inserted, deleted or replaced character; of equally common ones the first in
    code-point order counts.  No pairs are made: each group is sorted once and every
    member sees its first and second word.
    """
    group = Window.partitionBy("shared")
    ranked = group.orderBy(F.desc("n"), "word")
    other = F.struct((-F.col("n")).alias("order"), F.col("word").alias("near"))
    members = (_rotations(words)
               .withColumn("first", F.first(other).over(ranked))
               .withColumn("next", F.lead(other).over(ranked))
               .withColumn("lacking", F.count_if(~F.col("whole")).over(group))
               .withColumn("inserted", F.count_if("once").over(group))
               .withColumn("shorter", F.count_if("whole").over(group)))
    best = F.when(F.col("first.near") == F.col("word"), F.col("next")).otherwise(F.col("first"))
    # a shorter word is near all words with a letter more, each of those near all others and the shorter one
    near = F.when(F.col("whole"), F.col("inserted")).otherwise(F.col("lacking") - 1 + F.when(F.col("once"), F.col("shorter")).otherwise(0))
    return (members.select("word", best.alias("best"), near.alias("near")).where("best IS NOT NULL")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): each word's last form.  Chains are short, as every form is several times as common."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(onward, "root", "left")
        after = written(moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = after.drop("moved")
        if after.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, times: int = TIMES_AS_COMMON) -> DataFrame:
    """Per word of the texts: word, n, n_near, form, form_n and root.

    ``form`` is the word's most common near word if it is at least ``times`` as common
    as the word, ``root`` the last word that forms lead to (the word itself without a
    form).  Null and empty texts have no words, repeated rows count each, an empty
    table gives an empty result, and other columns are ignored.
    """
    words = written(word_counts(docs, text_col, min_letters, min_count), "word-counts")
    known = F.col("near_n") >= times * F.col("n")
    near = written(words.join(near_words(words), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(known, F.col("near")).alias("form"), F.when(known, F.col("near_n")).alias("form_n")), "near-words")
    roots = _last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
