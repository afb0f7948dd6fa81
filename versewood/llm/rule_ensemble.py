"""An interpretable quality classifier based on RuleFit (Friedman and Popescu, 2008).

Each path from the root of a shallow tree is a conjunction of predicates on text statistics.
L1-regularised logistic regression (lasso) selects and weights a few of these rules. The result is a
single Spark expression, so scoring the statistics needs neither a model file nor a Python UDF.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, exp, expr, lit

from versewood.llm.labels import sample_training_rows, get_valid_labels
from versewood.llm.linear_models import fit_lasso
from versewood.llm.staging import ScratchTables
from versewood.llm.text_statistics import RATIOS, ratio, compute_text_statistics
from versewood.model.forest import ForestEstimator

FEATURES = ("n_words", *RATIOS)


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for the rule-generating forest, the L1 penalty and the training sample."""

    trees: int = 30
    depth: int = 3
    penalty: float = 0.002
    max_rows: int = 50_000
    seed: int = 42


class Interval(NamedTuple):
    """The predicate ``above < feature <= up_to``."""

    feature: str
    above: float = -math.inf
    up_to: float = math.inf


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction with at most one interval per feature."""

    intervals: tuple[Interval, ...] = ()

    def narrowed(self, feature: str, **bound: float) -> Rule:
        """Return the rule for a child node, whose split tightens one bound of ``feature``."""
        by_feature = {interval.feature: interval for interval in self.intervals}
        by_feature[feature] = by_feature.get(feature, Interval(feature))._replace(
            **bound
        )
        return Rule(tuple(sorted(by_feature.values())))

    def sql(self) -> str:
        """Render the rule as a SQL predicate on the columns of :func:`extract_quality_features`."""
        return " AND ".join(
            f"{feature} {comparison} {bound!r}D"
            for feature, lower, upper in self.intervals
            for comparison, bound in ((">", lower), ("<=", upper))
            if math.isfinite(bound)
        )

    def indicator(self) -> Column:
        """Return a column that is 1.0 where the rule matches and 0.0 otherwise."""
        return expr(self.sql()).cast("double")

    def holds(self, table: pa.Table) -> np.ndarray:
        """Return a boolean mask of the rows in a collected sample that match the rule."""
        checks = (
            (table[feature].to_numpy(), *bounds) for feature, *bounds in self.intervals
        )
        return np.all(
            [(lower < values) & (values <= upper) for values, lower, upper in checks], 0
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: EnsembleSettings = EnsembleSettings(),
    ) -> RuleEnsemble:
        """Fit on the texts of at most ``settings.max_rows`` labelled rows.

        Invalid labels are ignored (see :func:`get_valid_labels`). If either class is missing, the
        model has no rules and every score is the Laplace-smoothed positive rate.
        """
        sampled_labels = sample_training_rows(
            get_valid_labels(labels), settings.max_rows, settings.seed
        )
        with ScratchTables(docs.sparkSession) as scratch:
            sampled_labels = broadcast(scratch.store("chosen-labels", sampled_labels))
            features = extract_quality_features(
                docs.join(sampled_labels, "doc_id", "left_semi")
            )
            train_df = sample_training_rows(
                features.join(sampled_labels, "doc_id"),
                settings.max_rows,
                settings.seed,
            )
            sample = scratch.store("rule-sample", train_df.drop("doc_id"))
            examples = sample.toArrow()
            n_positive = int(examples["label"].to_numpy().sum())
            rules = (
                _generate_candidate_rules(sample, settings)
                if 0 < n_positive < len(examples)
                else []
            )
        if not rules:
            return cls(
                math.log((n_positive + 1) / (len(examples) - n_positive + 1)), {}
            )
        return cls(*_fit_rule_weights(rules, examples, settings.penalty))

    def probability(self) -> Column:
        """Build the probability expression over the columns of :func:`extract_quality_features`."""
        terms = [rule.indicator() * weight for rule, weight in self.weights.items()]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score`` (probability of label 1) without a shuffle.

        Each row is scored independently on its full text, even if its id is null or duplicated.
        Null text is treated as an empty string, and empty input returns no rows.
        """
        return extract_quality_features(docs).select(
            "doc_id", self.probability().alias("score")
        )

    def describe(self) -> list[str]:
        """Format the rules and their weights, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [f"{weight:+.3f} if {rule.sql()}" for rule, weight in ranked]


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` computed from each row's text."""
    ratios = (ratio(name).alias(name) for name in RATIOS)
    return compute_text_statistics(docs).select("doc_id", "n_words", *ratios)


def _fit_rule_weights(
    rules: list[Rule], examples: pa.Table, penalty: float
) -> tuple[float, dict[Rule, float]]:
    """Fit the lasso and return its intercept and nonzero rule weights.

    Rules that match the same rows are collapsed into one feature. The shortest of them split its
    weight equally, so they vote when they disagree on unseen rows. Rows with the same label and
    matching rules are deduplicated and weighted by their count.
    """
    rule_groups = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: len(rule.intervals)):
        group = rule_groups[np.packbits(rule.holds(examples)).tobytes()]
        if not group or len(rule.intervals) == len(group[0].intervals):
            group.append(rule)
    is_positive = examples["label"].to_numpy() == 1
    flags = np.column_stack(
        [is_positive, *(group[0].holds(examples) for group in rule_groups.values())]
    )
    patterns = np.packbits(flags, axis=1)
    _, unique_indices, counts = np.unique(
        patterns, axis=0, return_index=True, return_counts=True
    )
    weights, intercept = fit_lasso(
        flags[unique_indices, 1:], is_positive[unique_indices], counts, penalty
    )
    selected = (
        (group, weight)
        for group, weight in zip(rule_groups.values(), weights.tolist())
        if weight
    )
    return intercept, {
        rule: weight / len(group) for group, weight in selected for rule in group
    }


def _generate_candidate_rules(
    sample: DataFrame, settings: EnsembleSettings
) -> list[Rule]:
    """Fit a random forest and return the distinct rules for paths to internal and leaf nodes."""
    estimator = ForestEstimator(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=128,
        seed=settings.seed,
    )
    forest = estimator.fit(
        sample.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    roots = (tree.rootNode() for tree in forest._java_obj.trees())
    return sorted(
        {rule for root in roots for rule in _iter_descendant_rules(root, Rule())}
    )


def _iter_descendant_rules(node, rule: Rule) -> Iterator[Rule]:
    """Yield a rule for each descendant of the MLlib tree node reached by ``rule``."""
    if node.numDescendants():
        split = node.split()
        feature = FEATURES[split.featureIndex()]
        threshold = split.threshold()
        for child, child_rule in (
            (node.leftChild(), rule.narrowed(feature, up_to=threshold)),
            (node.rightChild(), rule.narrowed(feature, above=threshold)),
        ):
            yield child_rule
            yield from _iter_descendant_rules(child, child_rule)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise so the expression tree has logarithmic depth."""
    if len(terms) <= 2:
        return reduce(operator.add, terms)
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
