"""Quality scores from a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root to a node is a rule, a conjunction of limits such as "more than 4 % of
the characters are symbols, and fewer than half of the words are distinct".
Lasso logistic regression picks the few rules that matter and weighs them.
The result is one column expression, so scoring is a plain scan of the texts.
"""

from __future__ import annotations

from functools import reduce
from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vorona.llm.common import text_or_empty, written

#: Labelled rows that a model is fitted on at most, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
TREES, DEPTH = 24, 3
LASSO = 0.001


class Limit(NamedTuple):
    """One side of a split: a statistic above a value, or not above it."""

    statistic: str
    above: bool
    value: float


class RuleScore(NamedTuple):
    """An intercept and weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: list[tuple[tuple[Limit, ...], float]]


def with_statistics(texts: DataFrame) -> tuple[DataFrame, list[str]]:
    """``texts`` (with a column text, not null) and its statistics, and their names.

    All shares are 0 for an empty text.
    """
    text, words, chars = F.col("text"), F.col("text_words"), F.greatest(F.length("text"), F.lit(1))
    n_words = F.greatest(F.size("text_words"), F.lit(1))
    neighbours = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: a == b)
    statistics = {
        "n_words": F.log1p(F.size("text_words")),
        "word_chars": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]")) / n_words,
        # logarithms, as the plain share of distinct words falls with a text's length
        "distinct_words": F.log1p(F.size(F.array_distinct("text_words"))) / F.log1p(n_words),
        "doubled_words": F.size(F.filter(neighbours, lambda same: same)) / n_words,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / chars,
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&<>=_~^{}\\]")) / chars,
        "bars": F.regexp_count(text, F.lit(r"\|")) / n_words,
        "shouts": F.regexp_count(text, F.lit("!")) / n_words,
        "stops": F.regexp_count(text, F.lit("[.,;:?]")) / n_words,
        "lines": F.regexp_count(text, F.lit("\n")) / n_words,
    }
    # hashes compare faster than words and take less room
    split = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return texts.withColumn("text_words", split).withColumns(statistics).drop("text_words"), list(statistics)


def _paths(node, names: list[str], path: tuple[Limit, ...] = ()) -> list[tuple[Limit, ...]]:
    """Every path from the root of a tree of Spark's forest down to a node."""
    found = [path] if path else []
    if node.subtreeDepth() > 0:
        split = node.split()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            limit = Limit(names[split.featureIndex()], above, split.threshold())
            # of two limits on the same side of a statistic only the tighter one counts
            rest = tuple(x for x in path if (x.statistic, x.above) != (limit.statistic, above))
            found += _paths(child, names, (*rest, limit))
    return found


def _holds(rule: tuple[Limit, ...]) -> Column:
    sides = [F.col(x.statistic) > x.value if x.above else F.col(x.statistic) <= x.value for x in rule]
    return reduce(lambda a, b: a & b, sides)


def _logit(share: float) -> float:
    return log(share / (1 - share))


def fit_rules(rows: DataFrame, names: list[str], label_col: str = "label", seed: int = 42) -> RuleScore:
    """Fit the ensemble on statistics ``names`` and a 0/1 label.

    With labels of one kind only, or none, there are no rules and the score is
    that share of ones, held between 1 % and 99 % (one half without labels).
    """
    n, ones = rows.agg(F.count("*"), F.sum(label_col)).first()
    if not n or ones in (0, n):
        return RuleScore(_logit(min(max(ones / n, 0.01), 0.99) if n else 0.5), [])
    label = F.col(label_col).cast("double").alias("label")
    vectors = rows.select(label, array_to_vector(F.array(*(F.col(c).cast("double") for c in names))).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=seed).fit(vectors)
    rules = list(dict.fromkeys(path for tree in forest.trees for path in _paths(tree._call_java("rootNode"), names)))
    if not rules:
        return RuleScore(_logit(ones / n), [])
    fired = written(rows.select(label, F.array(*(_holds(rule).cast("double") for rule in rules)).alias("fired")), "fired-rules")
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=200)
    model = lasso.fit(fired.select("label", array_to_vector("fired").alias("features")))
    return RuleScore(model.intercept, [(rule, weight) for rule, weight in zip(rules, model.coefficients.toArray().tolist()) if weight])


def rule_score(model: RuleScore) -> Column:
    """The score between 0 and 1 as an expression over the statistics."""
    total = reduce(lambda a, b: a + b, (F.when(_holds(rule), weight).otherwise(0.0) for rule, weight in model.rules), F.lit(model.intercept))
    return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> RuleScore:
    """Fit the ensemble on the texts of labelled documents.

    ``labels`` holds the ids and 0/1 labels to learn from; of more than
    ``max_rows`` a hash of the ids draws that many.  Null labels and ids are
    left out.
    """
    drawn = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64("label_id"), "label_id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("label_id"), text_or_empty(text_col).alias("text"))
    measured, names = with_statistics(texts.join(F.broadcast(drawn), "label_id"))  # max_rows short rows
    return fit_rules(written(measured.select("label", *names), "labelled-statistics"), names)


def score_quality(docs: DataFrame, model: RuleScore, id_col: str = "doc_id", text_col: str = "text",
                  least: float = 0.7) -> DataFrame:
    """Per row: doc_id, score (0 to 1, higher is better) and predicted (1 from ``least`` on).

    Null and empty texts are scored as texts without words.  Null and repeated
    ids are scored like any other row, an empty table gives an empty result,
    other columns are ignored.
    """
    measured, _ = with_statistics(docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")))
    return (measured.select("doc_id", rule_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def good_documents(docs: DataFrame, model: RuleScore, text_col: str = "text", least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    measured, _ = with_statistics(docs.select(F.struct("*").alias("row"), text_or_empty(text_col).alias("text")))
    scored = measured.select("row", rule_score(model).alias("score"))
    # Spark moves a filter on a plain column below the statistics, which it then computes
    # once per rule; a filter on a generated column stays above them
    return scored.select("row", F.explode(F.array("score")).alias("final_score")).where(F.col("final_score") >= least).select("row.*")
