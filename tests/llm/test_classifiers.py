"""Test the toxicity and quality classifiers on held-out documents and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from steelyard.llm import queries
from steelyard.llm.learning import fit_logistic, sample_labelled_docs, sigmoid
from steelyard.llm.quality_classifier import (
    Condition,
    Rule,
    RuleEnsemble,
    fit_quality_classifier,
)
from steelyard.llm.toxicity import fit_toxicity_model
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    by_id,
    doc,
    documents,
    labels,
    make_numbered_documents,
    prose,
)


def rude(seed: int, count: int = 120) -> str:
    """Generate toxic text by ending each line with a made-up insult."""
    return prose(seed, count).replace(".", " grubwump.")


def junk(seed: int, count: int = 120) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return prose(seed, count).replace(" ", "$$$ ")


def toxicity(docs_df, labels_df):
    return docs_df.select(
        "doc_id", fit_toxicity_model(docs_df, labels_df).score("text").alias("score")
    )


def quality(docs_df, labels_df):
    return fit_quality_classifier(docs_df, labels_df).scores(docs_df)


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_classifies_held_out_documents(spark, data_dir, query, label, least_recall):
    folder = str(data_dir / "sf0.1")
    predictions_df = query(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_rows(
            predictions_df.filter("held_out").groupBy(label).agg(avg("predicted"))
        )
    )
    assert positive_rates[1] >= least_recall and positive_rates[0] <= 0.02


@pytest.mark.parametrize(
    ("scores", "one", "zero"), [(toxicity, rude, prose), (quality, prose, junk)]
)
def test_scores_all_edge_case_rows(spark, scores, one, zero):
    label_rows = [(n, n % 2) for n in range(60)] + [
        (None, 1),
        (60, None),
        (1, 1),
        (999, 0),
    ]
    rows = [doc(n, (zero, one)[n % 2](n), None, None) for n in range(60)]
    rows += [
        doc(60, None),
        doc(61, ""),
        doc(62, one(62, 200_000)),
        doc(63, zero(63, 200_000)),
    ]
    rows += [
        doc(None, one(64)),
        doc(65, one(64)),
        doc(65, one(64)),
        doc(66, "\x00\U0001f416"),
    ]
    result = (
        scores(documents(spark, rows), labels(spark, label_rows)).toArrow().to_pylist()
    )
    score_by_id = {row["doc_id"]: row["score"] for row in result}
    assert len(result) == len(rows) and all(
        0 <= value <= 1 for value in score_by_id.values()
    )
    assert score_by_id[60] == score_by_id[61]
    assert score_by_id[None] == score_by_id[65] > 0.7
    assert score_by_id[62] > 0.7 > score_by_id[63]


@pytest.mark.parametrize("scores", [toxicity, quality])
def test_handles_insufficient_training_data(spark, scores):
    docs_df = make_numbered_documents(spark, [prose(1), None])
    assert collect_sorted_rows(scores(docs_df, labels(spark, []))) == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert by_id(scores(docs_df, labels(spark, [(0, 1), (1, 1)])))[0]["score"] > 0.9
    assert (
        collect_sorted_rows(
            scores(make_numbered_documents(spark, []), labels(spark, [(0, 1)]))
        )
        == []
    )


def test_detects_toxicity_at_end_of_text(spark):
    train_df = make_numbered_documents(
        spark, [(prose, rude)[n % 2](n) for n in range(60)]
    )
    model = fit_toxicity_model(train_df, labels(spark, [(n, n % 2) for n in range(60)]))
    test_df = make_numbered_documents(
        spark, [prose(70, 3000), prose(70, 3000) + rude(71, 3000)]
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        test_df.select("doc_id", model.score("text"))
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_sample_size_is_bounded(spark):
    docs_df = make_numbered_documents(spark, ["a"] * 50)
    labels_df = labels(spark, [(n, 1) for n in range(50)] * 2)
    assert sample_labelled_docs(docs_df.union(docs_df), labels_df, 7).count() == 7


def test_rules_compile_to_built_in_expressions(spark):
    is_long = Condition("words", True, 2.5)
    has_few_symbols = Condition("symbol_share", False, 0.1)
    model = RuleEnsemble(
        {Rule({is_long, has_few_symbols}): 3.0, Rule({is_long}): 0.5}, -1.0
    )
    scores_df = model.scores(
        make_numbered_documents(spark, ["a b c", "a b $", "a b", None])
    )
    log_odds = np.array([2.5, -0.5, -1, -1])
    assert [row[1] for row in collect_sorted_rows(scores_df)] == pytest.approx(
        sigmoid(log_odds)
    )
    assert "Python" not in get_physical_plan(
        scores_df
    ) and "Exchange" not in get_physical_plan(scores_df)
    assert "+3.00 if symbol_share <= 0.1 and words > 2.5" in str(model)


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 10))
    targets = rng.random(400) < sigmoid(2 * features[:, 0] - features[:, 1] + 0.5)
    weights, intercept = fit_logistic(features, targets, lasso=25)
    residuals = sigmoid(features @ weights + intercept) - targets
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [*(features.T @ residuals)[:2], residuals.sum()] == pytest.approx(
        [-25, 25, 0], abs=0.01
    )
