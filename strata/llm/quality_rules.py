"""Text quality by a sparse ensemble of rules.

Short trees are grown over text statistics; every path from a root down is one rule, a conjunction of
comparisons. Logistic regression with a lasso penalty keeps the few rules that matter and weighs them,
and the result is one column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Trees and their depth, and the lasso penalty.
TREES, DEPTH, PENALTY = 20, 3, 0.002
#: Labelled texts that the rules are fitted on, at most about so many.
TRAINING_TEXTS = 20_000


def text_statistics(text: str) -> dict[str, Column]:
    """What the rules compare; null counts as empty."""
    body = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(body), F.lit(1))
    without = lambda pattern: (F.length(body) - F.length(F.regexp_replace(body, pattern, ""))) / chars
    spaces = F.length(body) - F.length(F.replace(body, F.lit(" ")))
    return {
        "length": F.log1p(F.length(body)),
        "word_length": F.length(body) / (spaces + 1),
        "distinct_words": F.size(F.array_distinct(F.split(body, " "))) / (spaces + 1),
        "capitals": without(r"\p{Lu}+"),
        "digits": without(r"[0-9]+"),
        "signs": without(r"""[^\p{L}\p{N}\s.,;:'"()-]+"""),
        "lines": (F.length(body) - F.length(F.replace(body, F.lit("\n")))) / chars,
    }


class Comparison(NamedTuple):
    statistic: str
    above: bool
    limit: float


Rule = tuple[Comparison, ...]


class RuleModel(NamedTuple):
    """Rules with their weights; the score is the logistic function of what holds, plus a constant."""

    rules: dict[Rule, float]
    constant: float

    def score(self, statistic: Callable[[str], Column] = F.col) -> Column:
        """The chance of a good text, from the statistics' columns."""
        total = F.lit(self.constant)
        for rule, weight in self.rules.items():
            total = total + F.when(holds(rule, statistic), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, statistic: Callable[[str], Column] = F.col) -> Column:
    """The rule as a condition."""
    out = F.lit(True)
    for c in rule:
        out = out & (statistic(c.statistic) > c.limit if c.above else statistic(c.statistic) <= c.limit)
    return out


def _paths(node, names: list[str], path: Rule = ()) -> set[Rule]:
    """All rules of a tree below a node; a statistic's tighter limit replaces the looser one."""
    found = {path} if path else set()
    if node.getClass().getSimpleName() != "InternalNode":
        return found
    name, limit = names[node.split().featureIndex()], float(node.split().threshold())
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        rest = tuple(c for c in path if (c.statistic, c.above) != (name, above))
        found |= _paths(child, names, tuple(sorted((*rest, Comparison(name, above, limit)))))
    return found


def fit_rules(samples: DataFrame, label: str = "label", seed: int = 1) -> RuleModel:
    """Fit on rows of the statistics and a label of 0 or 1; others and null labels are left out.

    Without samples of both labels there are no rules and the score is constant."""
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import array_to_vector

    # Every iteration reads the samples.
    samples = stored(samples.where(F.col(label).isin(0, 1)).withColumn(label, F.col(label).cast("double")))
    counts = {row[0]: row[1] for row in samples.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleModel({}, math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)))
    names = [c for c in samples.columns if c != label]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(samples)
    forest = RandomForestClassifier(labelCol=label, numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(set().union(*(_paths(tree._java_obj.rootNode(), names) for tree in forest.trees)))
    marked = samples.select(label, F.array(*(holds(r).cast("double") for r in rules)).alias("held"))
    lasso = LogisticRegression(labelCol=label, regParam=PENALTY, elasticNetParam=1.0, maxIter=50)
    fitted = lasso.fit(marked.select(label, array_to_vector("held").alias("features")))
    weights = fitted.coefficients.toArray().tolist()
    return RuleModel({r: w for r, w in zip(rules, weights) if w}, float(fitted.intercept))


def training_rows(df: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text", texts: int = TRAINING_TEXTS) -> DataFrame:
    """Statistics and label of about ``texts`` labelled documents, chosen by a hash of their id."""
    known = labels.where(F.col(label).isNotNull()).select(doc_id, F.col(label).alias("label"))
    share = min(1.0, texts / max(1, known.count()))
    # The share bounds the size of this side.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < share * 1_000_000))
    return df.select(doc_id, text).join(chosen, doc_id).select("label", *(c.alias(n) for n, c in text_statistics(text).items()))


def score_quality(df: DataFrame, model: RuleModel, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the chance that the whole text is good, from 0 to 1; null and empty texts too.
    A column of the same name is replaced. Store the result before filtering by the score: the
    planner would otherwise work out the statistics anew for every rule."""
    kept = [c for c in df.columns if c != score]
    statistics = F.struct(*(c.alias(n) for n, c in text_statistics(text).items()))
    rated = df.select(F.struct(*kept).alias("row"), statistics.alias("statistics")).select("row", "statistics.*")
    return rated.select("row.*", model.score().alias(score))


def is_good(model: RuleModel, least: float, text: str = "text") -> Column:
    """Whether the whole text scores at least so much, as a condition for a filter. The statistics are
    one value that the rules look into, so they are worked out once."""
    statistics = F.struct(*(c.alias(n) for n, c in text_statistics(text).items()))
    return F.exists(F.array(statistics), lambda s: model.score(lambda name: s[name]) >= least)
