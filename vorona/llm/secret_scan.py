"""Credentials in text: known patterns, and strings that look random.

Patterns find assigned passwords and tokens, access key ids and long hex
strings.  Beyond these, every long run of key characters is a candidate, and
so is every long part of it between the marks that also separate words, as a
key may stand in a path.  The encoding is inferred from the characters, and
tests ask whether it could be a uniform random string in that encoding:

* chi-squared: are all symbols of the alphabet equally common?
* runs: do high and low symbols alternate as often as chance has it?
* serial correlation: is a symbol independent of the one before?
* common letters, for strings of letters only: are there as few as chance has it?

A string that passes them may still be a long word, a name or a slug.  How likely
ordinary text is to write it comes from the letter pairs of the short strings of all
texts.  How much likelier a random draw is gives a p-value: ordinary text looks n times
likelier to be random at most once in n times.  The Benjamini-Hochberg procedure then
picks the findings within each class of encoding and length, because long strings have
stronger evidence than short ones: at most a share of ``FALSE_FINDINGS`` of them is
expected to be ordinary text.

Everything is a column expression.  Matches become rows, and their offsets running sums
of the lengths between them, so a text with very many of them takes no longer per match.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vorona.llm.common import text_or_empty, written

#: name -> (pattern, group that is the secret, 0 for all of it; its least length).  Two letters
#: rule out most places before all names are tried there.
PATTERNS = {
    "assign": (r"""(?=[PSTApsta][AEOPaeop])((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
#: Marks that may belong to a key; the others end it.  A key is a longest run for one of these sets.
KEY_MARKS = ("+/", "_-", "+", "/", "_", "-", "")
#: Alphabets in order of their values, from narrow to wide.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
#: Alphabets of strings without digits and marks.
LETTERS = {
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}
#: Letters that make up well over half of most texts, but 8 of 26 of a random string.
COMMON_LETTERS = "aeinorst"
#: The start of a long run of key characters, behind any other character.  Java looks up
#: characters listed one by one in a table, and compares them with each range otherwise.
LONG_RUN = "[^{0}][{0}]{{20}}".format(ALPHABETS["base64"] + "_-")
#: A string whose p-value of being random is below this is not taken for one.
LEAST_RANDOM = 0.001
FALSE_FINDINGS = 0.05
#: Characters of keys, without regard to case, as ordinary text pairs them.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Pairs that the general idea of text counts for, next to those seen: characters of a
#: kind stand together, and common letters make up two thirds of the letters.
SUPPOSED_PAIRS = 50
KINDS = (*PATTERNS, "random")


def _matches(text: Column, kind: int, pattern: str, group: int, possible: Column | None = None) -> Column:
    """Array of one pattern's matches: kind, number, characters since the last one's end and in the match, and the secret, which ends it.

    ``possible`` is a cheaper test that holds for every text with a match.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret")] if group else []
    # each use of a list searches the text again; the last part is what follows the last match
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), *secret), lambda part: part["whole"].isNotNull())
    found = F.transform(parts, lambda part, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), (F.length(part["gap"]) + F.length(part["whole"])).alias("step"),
        F.length(part["whole"]).alias("length"), part["secret" if group else "whole"].alias("string")))
    # most texts have none, and looking for the first is cheaper than listing all
    some = F.rlike(text, F.lit(pattern))
    return F.when(some if possible is None else possible & some, found).otherwise(F.array().cast("array<struct<kind:int,number:int,step:int,length:int,string:string>>"))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution (logistic form, error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def _encoding(string: Column) -> Column:
    """The narrowest alphabet that a string with letters fits, else null."""
    def narrowest(alphabets: dict[str, str]) -> Column:
        return reduce(lambda rest, item: F.when(F.length(F.translate(string, item[1], "")) == 0, F.lit(item[0])).otherwise(rest),
                      reversed(alphabets.items()), F.lit(None).cast("string"))

    return F.when(string.rlike("^[A-Za-z]+$"), narrowest(LETTERS)).when(string.rlike("[A-Za-z]"), narrowest(ALPHABETS))


def randomness(strings: DataFrame, col: str = "string") -> DataFrame:
    """``strings`` with its encoding and the p-value of being uniformly random in it.

    Adds encoding and p (null for strings in no known encoding).  A small p
    means that a random string would rarely look like this one.  The
    tests are combined by Bonferroni's rule, which holds although they depend
    on each other.
    """
    of = F.create_map(*(F.lit(x) for item in (ALPHABETS | LETTERS).items() for x in item))
    n, size = F.col("test_n"), F.col("test_size")
    coded = (strings.withColumn("encoding", _encoding(F.col(col)))
             .withColumn("test_alphabet", F.element_at(of, F.col("encoding")))
             .withColumn("test_size", F.length("test_alphabet").cast("double"))
             .withColumn("test_codes", F.transform(F.filter(F.split(F.col(col), ""), lambda c: c != ""), lambda c: F.instr(F.col("test_alphabet"), c) - 1))
             .withColumn("test_n", F.size("test_codes").cast("double")))
    codes = F.col("test_codes")
    seen = F.transform(F.array_distinct(codes), lambda v: F.size(F.filter(codes, lambda c: c == v)))
    chi2 = F.aggregate(seen, F.lit(0.0), lambda s, k: s + k * k) * size / n - n
    free = size - 1
    chi_z = (F.cbrt(chi2 / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    high = F.size(F.filter(codes, lambda c: c >= size / 2))
    low = n - high
    runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= size / 2) != (p["b"] >= size / 2)))
    expected = 2 * high * low / n + 1
    runs_z = F.when((high > 0) & (low > 0), F.abs(runs - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))).otherwise(F.sqrt(n))
    middle = (size - 1) / 2
    product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
    serial_z = F.abs(product) / (F.sqrt(n - 1) * (size * size - 1) / 12)
    least = F.least(_upper_tail(chi_z), 2 * _upper_tail(runs_z), 2 * _upper_tail(serial_z))
    share = len(COMMON_LETTERS) / 26
    common = n - F.length(F.translate(F.lower(F.col(col)), COMMON_LETTERS, ""))
    common_z = (common - 0.5 - n * share) / F.sqrt(n * share * (1 - share))
    p = F.least(F.lit(1.0), F.when(F.col("encoding").isin(*LETTERS), 4 * F.least(least, _upper_tail(common_z))).otherwise(3 * least))
    return coded.withColumn("p", F.when(F.col("encoding").isNotNull(), p)).drop("test_alphabet", "test_size", "test_codes", "test_n")


def _supposed(a: str, b: str) -> float:
    """Chance that ``b`` follows ``a`` by the general idea of text."""
    kinds = [str.isalpha, str.isdigit, lambda c: not c.isalnum()]
    kind = next(k for k in kinds if k(b))
    others = sum(map(kind, SYMBOLS))
    within = (2 / 3 / len(COMMON_LETTERS) if b in COMMON_LETTERS else 1 / 3 / (26 - len(COMMON_LETTERS))) if b.isalpha() else 1 / others
    return within * (0.9 if kind(a) else 0.05)


def ordinary_pairs(texts: DataFrame) -> list[float]:
    """Log chance of each symbol after each other in the short strings of ``text``, by their places in ``SYMBOLS``."""
    runs = F.regexp_extract_all(F.lower("text"), F.lit(f"[{SYMBOLS}]++"), F.lit(0))
    words = texts.select(F.explode(runs).alias("word")).where(F.length("word").between(2, 19)).groupBy("word").count()
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2)))
    counts = dict(words.select(F.explode(pairs).alias("pair"), "count").groupBy("pair").agg(F.sum("count")).collect())
    after = {a: sum(counts.get(a + b, 0) for b in SYMBOLS) for a in SYMBOLS}
    return [math.log((counts.get(a + b, 0) + SUPPOSED_PAIRS * _supposed(a, b)) / (after[a] + SUPPOSED_PAIRS)) for a in SYMBOLS for b in SYMBOLS]


def ordinary(strings: DataFrame, pairs: list[float], col: str = "string") -> DataFrame:
    """``strings`` (with their encoding) and ``text_p``, the p-value of being ordinary text."""
    codes = F.transform(F.sequence(F.lit(1), F.length(col)), lambda i: F.instr(F.lit(SYMBOLS), F.lower(F.col(col)).substr(i, F.lit(1))) - 1)
    chances = F.from_json(F.lit(str(pairs)), "array<double>")
    size = F.element_at(F.create_map(*(F.lit(x) for name, letters in (ALPHABETS | LETTERS).items() for x in (name, math.log(len(letters))))), F.col("encoding"))
    # without regard to case, a letter is twice as likely where an alphabet has both
    letters = F.length(F.regexp_replace(F.substring(col, 2, 1 << 30), "[^A-Za-z]", ""))
    both = F.when(F.col("encoding").isin("base62", "base64", "base64url", "letters"), math.log(2)).otherwise(0.0)
    steps = F.zip_with(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes") - 1), lambda a, b: F.get(chances, a * len(SYMBOLS) + b))
    written_so = F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)
    drawn_so = letters * both - (F.length(col) - 1) * size
    return strings.withColumn("codes", codes).withColumn("text_p", F.exp(F.least(written_so - drawn_so, F.lit(0.0)))).drop("codes")


def _cutoffs(tested: DataFrame) -> DataFrame:
    """Per class the largest p-value of ordinary text that is still a finding (Benjamini-Hochberg).

    p-values are counted in tenths of a decade, read at their upper ends: that
    can only find less, and keeps the list as short as classes times 400.
    """
    counts = tested.groupBy("encoding", "length_class", "step").count()
    rising = Window.partitionBy("encoding", "length_class").orderBy(F.desc("step"))
    whole = Window.partitionBy("encoding", "length_class")
    upper = F.pow(F.lit(10.0), -F.col("step") / 10)
    return (counts.withColumn("so_far", F.sum("count").over(rising)).withColumn("all", F.sum("count").over(whole))
            .where(upper <= FALSE_FINDINGS * F.col("so_far") / F.col("all"))
            .groupBy(F.col("encoding").alias("of"), F.col("length_class").alias("long")).agg(F.min("step").alias("cutoff")))


def _apart(spans: DataFrame) -> DataFrame:
    """Candidates (``kind`` from that of ``random`` on) that overlap no secret which a pattern has found in the same text."""
    spans = spans.withColumn("start", F.col("end") - F.length("string"))
    known = F.col("kind") < len(PATTERNS)
    text = Window.partitionBy("row")
    before = F.max(F.when(known, F.col("end"))).over(text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(known, F.col("start"))).over(text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
    free = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end"))
    return spans.withColumn("before", before).withColumn("after", after).where(~known & free).select("row", "start", "end", "string").distinct()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: doc_id, spans as an array of (start, kind, end).

    Positions count characters, end exclusive; ``kind`` is a position in
    ``KINDS``; spans go by start, then kind.  A pattern's span is its whole
    match, an assignment with the name it is for.  ``random`` findings do not
    repeat a string that a pattern has found.  One row per row of ``docs``:
    null and empty texts have no spans, rows with a null or repeated id are
    scanned like any other, an empty table gives an empty result, other
    columns are ignored.

    Of ``random`` findings within one another only the longest is kept.
    """
    text, long_run = F.col("text"), F.col("long_run")
    scanned = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    possible = {"access": F.contains(text, F.lit("AKIA")), "hex": long_run}
    known = [_matches(text, kind, pattern, group, possible.get(name)) for kind, (name, (pattern, group, _)) in enumerate(PATTERNS.items())]
    runs = [_matches(text, len(PATTERNS) + i, "(?<![{0}])[{0}]{{20,}}+".format(ALPHABETS["base62"] + marks), 0) for i, marks in enumerate(KEY_MARKS)]
    found = written(scanned.withColumn("long_run", F.rlike(F.concat(F.lit(" "), text), F.lit(LONG_RUN)))
                    .select("doc_id", F.concat(*known).alias("known"), F.when(long_run, F.concat(*runs)).alias("others"))
                    .withColumn("row", F.monotonically_increasing_id()), "secret-matches")
    matches = found.select("row", F.explode("known").alias("match")).unionAll(found.select("row", F.explode("others")))
    end = F.sum("step").over(Window.partitionBy("row", "kind").orderBy("number"))
    least = F.get(F.array(*(F.lit(length) for *_, length in PATTERNS.values())), "kind")
    spans = written(matches.select("row", "match.*").withColumn("end", end.cast("int"))
                    .where(F.length("string") >= F.coalesce(least, F.lit(0)))
                    .select("row", (F.col("end") - F.col("length")).alias("start"), "kind", "end", "string"), "secret-spans")
    step = F.least(F.floor(-10 * F.log10(F.greatest("text_p", F.lit(1e-40)))), F.lit(400))
    # written, as Spark would work out p anew for every use of it in a filter
    random = written(randomness(_apart(spans)), "secret-strings").where(F.col("p") >= LEAST_RANDOM)
    tested = written(ordinary(random, ordinary_pairs(scanned))
                     .select("row", "start", "end", "encoding", F.floor(F.log2(F.length("string"))).alias("length_class"), step.alias("step")), "secret-tests")
    same = (F.col("encoding") == F.col("of")) & (F.col("length_class") == F.col("long")) & (F.col("step") >= F.col("cutoff"))
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    random = (tested.join(_cutoffs(tested), same).withColumn("reached", F.max("end").over(earlier))
              .where("reached IS NULL OR reached < end").select("row", "start", F.lit(KINDS.index("random")).alias("kind"), "end"))
    everything = (spans.where(F.col("kind") < len(PATTERNS)).select("row", "start", "kind", "end").unionAll(random)
                  .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    return (found.select("row", "doc_id").join(everything, "row", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
