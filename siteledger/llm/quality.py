"""Classify texts by quality with a sparse ensemble of rules.

Decision trees are grown on simple statistics of the labelled texts. Each path
from a root to a node is a rule: a conjunction of comparisons. A logistic
regression with a lasso penalty weighs the rules and drops most of them. What
remains is compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm import arrays
from siteledger.llm.repeats import stored

#: Shares of a text's bytes, then of its words.
STATISTICS = ["letters", "capitals", "digits", "stops", "symbols", "spaces", "lines", "word_length", "distinct_words",
              "repeated_words", "symbol_words", "word_count"]

_LETTERS, _CAPITALS, _DIGITS, _STOPS, _SYMBOLS, _SPACES, _LINES = range(7)
_CLASSES = np.full(256, _SYMBOLS, np.uint8)
_CLASSES[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTERS
_CLASSES[0x41:0x5B] = _CAPITALS
_CLASSES[0x30:0x3A] = _DIGITS
_CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = _STOPS
_CLASSES[[0x20, *range(0x09, 0x0E)]] = _SPACES
_CLASSES[0x0A] = _LINES


class Comparison(NamedTuple):
    statistic: str
    above: bool
    limit: float


class RuleModel(NamedTuple):
    """Weighted rules; a text's score is the logistic function of the weights of those that hold."""

    intercept: float
    rules: list[tuple[tuple[Comparison, ...], float]]

    def score(self) -> Column:
        """The probability of a good text, as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of each whole text; all are 0 for null and empty texts."""
    return arrays.map_texts(docs, text, ", ".join(f"{s} double" for s in STATISTICS), lambda texts, _: _statistics(texts))


def _statistics(texts: pa.Array) -> Sequence[pa.Array]:
    data, ends = arrays.buffers(texts)
    starts, stops, owned = arrays.words(data, ends, arrays.NOT_SPACE)
    symbols = arrays.word_symbols(data, starts, stops)
    classes = _CLASSES[data]
    closing = classes[stops - 1] == _SYMBOLS
    rows = np.zeros((len(texts), len(STATISTICS)))
    for i, (a, b, first, last) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), owned[:-1].tolist(), owned[1:].tolist())):
        if a < b:
            rows[i, :7] = np.bincount(classes[a:b], minlength=7) / (b - a)
        if first < last:
            own, n = symbols[first:last], last - first
            rows[i, 7:] = ((stops[first:last] - starts[first:last]).mean(), len(np.unique(own)) / n,
                           (own[1:] == own[:-1]).sum() / n, closing[first:last].mean(), n)
    return [pa.array(column) for column in rows.T]


def condition(rule: tuple[Comparison, ...]) -> Column:
    holds = F.lit(True)
    for statistic, above, limit in rule:
        holds = holds & (F.col(statistic) > limit if above else F.col(statistic) <= limit)
    return holds


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
        most: int = 20_000, trees: int = 20, depth: int = 4, penalty: float = 0.001) -> RuleModel:
    """Fit rules on labelled documents (1: good, 0: bad).

    At most ``most`` labels are used, those whose ids hash lowest, so fitting
    costs the same for any number of labels. Null labels are left out. Without
    documents of both labels there are no rules: every text scores 1 or 0 if
    only that label occurs, and 0.5 if none does.
    """
    known = labels.filter(F.col(label).isNotNull()).select(F.col(doc_id).alias("__id"), F.col(label).cast("double").alias("label"))
    # The parameter bounds what is broadcast.
    chosen = F.broadcast(known.orderBy(F.xxhash64("__id"), "__id").limit(most))
    texts = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text")).join(chosen, "__id")
    sample = stored(with_statistics(texts).select("label", *STATISTICS), "quality").coalesce(4)
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0, 1):
        return RuleModel(0.0 if share is None else 60.0 * share - 30.0, [])
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=1).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in paths(tree.toDebugString)})
    held = sample.select("label", array_to_vector(F.array(*(condition(r).cast("double") for r in rules))).alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    held.unpersist()
    return RuleModel(lasso.intercept, [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6])


def paths(tree: str) -> list[tuple[Comparison, ...]]:
    """The rules that lead to each node of a tree, from the description that Spark gives of it."""
    found, path = [], []
    for line in tree.splitlines():
        if split := re.search(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line):
            level = len(split[1])
            path = [p for p in path if p[0] < level] + [(level, Comparison(STATISTICS[int(split[2])], split[3] == ">", float(split[4])))]
            found.append(tuple(c for _, c in path))
    return found


def classify(docs: DataFrame, model: RuleModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Existing columns of these names are replaced; the statistics are not kept.
    """
    kept = [c for c in docs.columns if c.casefold() not in ("score", "predicted")]
    inner = docs.select(*(F.col(f"`{c}`").alias(f"__{i}") for i, c in enumerate(kept)), F.col(f"`{text}`").alias("__text"))
    scored = with_statistics(inner, "__text").withColumn("score", model.score())
    return scored.select(*(F.col(f"__{i}").alias(c) for i, c in enumerate(kept)), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
