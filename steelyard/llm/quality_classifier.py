"""An interpretable quality classifier built from a small rule ensemble over text statistics.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Shallow boosted
trees are trained on a labelled sample. The path to each node is a candidate rule, and lasso
logistic regression selects a sparse subset. The selected rules are compiled into one column
expression, so scoring a corpus needs no Python UDFs or shuffles.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, when

from steelyard.llm.learning import fit_logistic, sample_labelled_docs
from steelyard.llm.text_statistics import share, text_statistics

# Fraction of rows and of features sampled for each tree, to diversify the rules.
SUBSAMPLE_FRACTION = 0.6
LEARNING_RATE = 0.2


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = frozenset[Condition]


def holds(rule: Rule, features: Mapping):
    """Evaluate whether all conditions of `rule` are met, on either arrays or Spark columns."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in sorted(rule)
    )
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules."""

    weights: Mapping[Rule, float]
    intercept: float

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{w:+.2f} if {' and '.join(map(str, sorted(rule)))}" for rule, w in rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its full `text` is good.

        Null text is treated as empty. `doc_id` is passed through, so it may be null or
        duplicated. Other columns are ignored.
        """
        features = _compute_features(docs, "doc_id")
        terms = (
            when(holds(rule, features), w).otherwise(0)
            for rule, w in self.weights.items()
        )
        log_odds = sum(terms, lit(self.intercept))
        return features.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
    lasso: float = 0.5,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`; 1 is good).

    Features for at most `sample_rows` labelled documents are collected to the driver. See
    `sample_labelled_docs` for null and duplicate handling. With no training examples, the model has
    no rules and scores every text 0.5.
    """
    sample = _compute_features(
        sample_labelled_docs(docs, labels, sample_rows), "doc_id", "label"
    )
    examples = sample.toArrow().sort_by("doc_id").drop_columns("doc_id")
    features = {name: examples[name].to_numpy() for name in examples.column_names}
    targets = features.pop("label")

    # Deduplicate rules that match the same examples, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(features, targets, num_trees, max_depth, seed), key=len
    ):
        rules_by_mask.setdefault(holds(rule, features).tobytes(), rule)
    rules = list(rules_by_mask.values())
    matrix = (
        np.frombuffer(b"".join(rules_by_mask), bool).reshape(len(rules), len(targets)).T
    )
    # Merge examples with the same rule matches and label into one weighted row to shrink the matrix.
    examples = np.column_stack([matrix, targets == 1])
    _, unique_indices, counts = np.unique(
        np.packbits(examples, axis=1), True, False, True, axis=0
    )
    weights, intercept = fit_logistic(
        matrix[unique_indices].astype(float),
        targets[unique_indices],
        counts,
        lasso=lasso,
        steps=2000,
    )
    return RuleEnsemble(
        {rule: w for rule, w in zip(rules, weights.tolist()) if w}, intercept
    )


def _compute_features(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    return text_statistics(docs, *passthrough_cols).select(
        *passthrough_cols,
        col("n_words").cast("double").alias("words"),
        share("word_chars", "n_words").alias("word_length"),
        share("n_words", "n_lines").alias("line_length"),
        share("n_distinct_words", "n_words").alias("distinct_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_digits", "word_chars").alias("digit_share"),
        share("n_exclamations", "word_chars").alias("exclamation_share"),
    )


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    targets: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit regression trees to successive residuals and yield the path to each node as a rule."""
    rng = np.random.default_rng(seed)
    residuals = targets.astype(float)
    for _ in range(num_trees):
        names = rng.permutation(list(features))[
            : round(SUBSAMPLE_FRACTION * len(features))
        ]
        sampled_features = {name: features[name] for name in names.tolist()}
        nodes = [
            (Rule(), np.flatnonzero(rng.random(len(targets)) < SUBSAMPLE_FRACTION))
        ]
        for path, rows in nodes:
            split = (
                _find_best_split(sampled_features, residuals, rows)
                if len(path) < max_depth
                else None
            )
            if split:
                for condition in (split, split._replace(above=False)):
                    rule = path | {condition}
                    nodes.append((rule, rows[holds(rule, features)[rows]]))
                    yield rule
            elif path:
                residuals[holds(path, features)] -= (
                    LEARNING_RATE * residuals[rows].mean()
                )


def _find_best_split(
    features: Mapping[str, np.ndarray], residuals: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the midpoint split of `rows` that most reduces squared error, or None if none does."""
    if len(rows) < 2:
        return None
    best_split, best_gain = None, 1e-9
    centred = residuals[rows] - residuals[rows].mean()
    left_counts = np.arange(1, len(rows))
    for name, values in features.items():
        order = np.argsort(values[rows])
        sorted_values = values[rows][order]
        gains = np.cumsum(centred[order])[:-1] ** 2 * (
            1 / left_counts + 1 / left_counts[::-1]
        )
        gains[np.isclose(sorted_values[1:], sorted_values[:-1])] = 0
        idx = gains.argmax()
        if gains[idx] > best_gain:
            best_split = Condition(
                name, True, float(sorted_values[idx : idx + 2].mean())
            )
            best_gain = gains[idx]
    return best_split
