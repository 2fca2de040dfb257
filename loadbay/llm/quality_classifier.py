"""Score text quality with a small, interpretable ensemble of weighted rules.

Every path from the root of a shallow tree is a candidate rule on the text's statistics. A lasso
logistic regression selects a sparse subset (Friedman and Popescu, "Predictive Learning via Rule
Ensembles", 2008). The model compiles to one column expression, so scoring needs no Python UDF.
"""

import json
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.binding import evaluate_once
from loadbay.llm.rows import bounded_sample, materialize_with_metrics
from loadbay.llm.text import or_empty
from loadbay.llm.text_statistics import STATISTICS, text_statistics
from loadbay.operators.scratch import scratch_folder

MAX_LABELLED = 1_000_000


class Condition(NamedTuple):
    """A threshold comparison on one statistic: `>` if `above`, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _rule_predicate(rule: Rule, statistics: Column) -> Column:
    predicates = [
        (statistics[name] > threshold) == above for name, above, threshold in rule
    ]
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as `intercept` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of good quality for a `text_statistics` column."""
        terms = [
            F.when(_rule_predicate(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def to_json(self) -> str:
        """Serialize the ensemble to JSON for scoring other corpora later."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize an ensemble from the output of `to_json`."""
        payload = json.loads(text)
        weights = {
            tuple(Condition(*condition) for condition in rule): weight
            for rule, weight in payload["rules"]
        }
        return cls(payload["intercept"], weights)


def _with_features(examples: DataFrame, feature_cols: list[Column]) -> DataFrame:
    return examples.select(
        "label", array_to_vector(F.array(*feature_cols)).alias("features")
    )


def _candidate_rules(examples: DataFrame, trees: int, depth: int) -> list[Rule]:
    """Fit a random forest and extract each root-to-node path from the saved model as a rule."""
    spark = examples.sparkSession
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=128, seed=0)
    feature_cols = [F.col("statistics")[name] for name in STATISTICS]
    model_dir = scratch_folder(spark, "forest")
    forest.fit(_with_features(examples, feature_cols)).save(model_dir)
    node_rows = (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def extract_rules(tree: int, node_id: int, path: Rule) -> Iterator[Rule]:
        node = nodes[tree, node_id]
        if node.leftChild < 0:
            return
        name = STATISTICS[node.split.featureIndex]
        threshold = node.split.leftCategoriesOrThreshold[0]
        for child, above in ((node.leftChild, False), (node.rightChild, True)):
            # A deeper split on the same feature and direction is stricter, so drop the earlier one.
            other_conditions = [
                condition for condition in path if condition[:2] != (name, above)
            ]
            rule = tuple(sorted([*other_conditions, Condition(name, above, threshold)]))
            yield rule
            yield from extract_rules(tree, child, rule)

    return sorted(
        {rule for tree in range(trees) for rule in extract_rules(tree, 0, ())}
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    trees: int = 16,
    depth: int = 3,
    penalty: float = 0.003,
) -> RuleEnsemble:
    """Train on the texts that `labels` (doc_id, quality) marks as good (1) or bad (0).

    At most `max_labelled` labels are used, sampled by a hash of their id. Null and invalid labels
    are ignored, and duplicates count once. A larger `penalty` selects fewer rules. If either class
    is missing or no feature separates them, the model has only an intercept: the smoothed log odds.
    """
    if max_labelled > MAX_LABELLED:
        raise ValueError(f"more than {MAX_LABELLED} labels are too many to broadcast")
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, max_labelled, F.lit(valid_labels.count()))
    )
    examples, class_counts = materialize_with_metrics(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(
            "doc_id", "label", text_statistics(or_empty("text")).alias("statistics")
        )
        .distinct()
        .orderBy("doc_id", "label", "statistics")
        .limit(max_labelled),
        good=F.count_if(F.col("label") == 1),
        bad=F.count_if(F.col("label") == 0),
    )
    rules = (
        _candidate_rules(examples, trees, depth) if all(class_counts.values()) else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((class_counts["good"] + 1) / (class_counts["bad"] + 1)), {}
        )

    indicators = [
        _rule_predicate(rule, F.col("statistics")).cast("double") for rule in rules
    ]
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, maxIter=60, tol=1e-5
    )
    model = lasso.fit(_with_features(examples, indicators))
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Return doc_id, score (0 to 1) and predicted (1 if score >= 0.5) for every row.

    Null text is scored as an empty string. Requires no shuffle.
    """
    return (
        docs.select(
            "doc_id",
            evaluate_once(text_statistics(or_empty("text"))).alias("statistics"),
        )
        .select("doc_id", ensemble.probability(F.col("statistics")).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
