"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit).

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Each path from the
root of a shallow tree defines a rule: a conjunction of threshold conditions on text statistics.
Lasso logistic regression selects a few rules, which are compiled into a single column expression.

Null text is treated as empty. Rows are scored independently, so duplicate rows get the same score
and empty input produces empty output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import unused_column_name
from ordermill.llm.text_statistics import text_statistics
from ordermill.llm.training import sample_labelled_texts, logistic
from ordermill.scratch import materialize

# Ratio name -> (numerator, denominator). A ratio is zero when its denominator is zero.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
STATISTICS = ("n_words", *_RATIOS)

# Matches a branch in an MLlib tree's debug string, which is indented by one space per level.
_BRANCH = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


def _with_text_statistics(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a struct column ``output_col`` containing all ``STATISTICS``."""
    counts = F.col(output_col)
    ratios = (
        F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        ).alias(ratio)
        for ratio, (numerator, denominator) in _RATIOS.items()
    )
    statistics = F.struct(counts["n_words"].cast("double").alias("n_words"), *ratios)
    return docs.withColumn(output_col, text_statistics("text")).withColumn(
        output_col, statistics
    )


class ThresholdCondition(NamedTuple):
    statistic: str
    above: bool
    value: float

    def holds(self, statistics: Column) -> Column:
        feature = statistics[self.statistic]
        return feature > self.value if self.above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[ThresholdCondition, ...]


def _evaluate_rule(rule: Rule, statistics: Column) -> Column:
    return reduce(and_, (cond.holds(statistics) for cond in rule)).cast("double")


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield a rule per non-root node, keeping the tightest bound per statistic and direction."""
    path: list[ThresholdCondition] = []
    for indent, feature, op, threshold in _BRANCH.findall(debug_string):
        path[len(indent) :] = [
            ThresholdCondition(STATISTICS[int(feature)], op == ">", float(threshold))
        ]
        yield tuple(
            sorted({(cond.statistic, cond.above): cond for cond in path}.values())
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 20_000,
        num_trees: int = 16,
        max_depth: int = 3,
        l1_penalty: float = 0.003,
    ) -> RuleEnsemble:
        """Fit the ensemble on a sample of at most ``max_rows`` labelled documents.

        A higher ``l1_penalty`` selects fewer rules. If either class is missing, the model has no
        rules and always predicts the smoothed proportion of label 1 (0.5 if there are no labels).
        """
        sample = _with_text_statistics(
            sample_labelled_texts(docs, labels, label_col, max_rows), "statistics"
        )
        # The forest draws random numbers per row, so sort the bounded sample for reproducibility.
        ordered = sample.drop("text").repartition(1).sortWithinPartitions("doc_id")
        sample, statistics = materialize(ordered, "statistics"), F.col("statistics")
        n_pos, n_neg = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not n_pos or not n_neg:
            return cls(math.log((n_pos + 1) / (n_neg + 1)), {})

        def build_training_set(features: list[Column]) -> DataFrame:
            return sample.select(
                "label", array_to_vector(F.array(features)).alias("features")
            )

        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=128,
            featureSubsetStrategy="0.5",
            seed=1,
        ).fit(build_training_set([statistics[name] for name in STATISTICS]))
        rules = sorted(
            {
                rule
                for tree in forest.trees
                for rule in extract_tree_rules(tree.toDebugString)
            }
        )
        if not rules:
            return cls(math.log(n_pos / n_neg), {})

        lasso = LogisticRegression(regParam=l1_penalty, elasticNetParam=1.0, maxIter=40)
        model = lasso.fit(
            build_training_set([_evaluate_rule(rule, statistics) for rule in rules])
        )
        weights = zip(rules, model.coefficients.toArray().tolist())
        return cls(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )

    def expression(self, statistics: Column) -> Column:
        """Build an expression for the probability of label 1 from a struct of ``STATISTICS``."""
        terms = [
            weight * _evaluate_rule(rule, statistics)
            for rule, weight in self.weights.items()
        ]
        terms.append(F.lit(self.intercept))
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return logistic(terms[0])

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability of label 1."""
        stats_col = unused_column_name(docs, f"{output_col}_statistics")
        with_stats = _with_text_statistics(docs, stats_col)
        return with_stats.withColumn(
            output_col, self.expression(F.col(stats_col))
        ).drop(stats_col)

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f} always", *lines])
