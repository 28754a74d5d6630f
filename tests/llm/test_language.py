"""Test language models against a reference Kneser-Ney model, held-out documents and edge cases."""

import math
import random
import re
import string
from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import avg, expr, pmod, xxhash64

import corpus_pipeline
from steelyard.llm import queries
from steelyard.llm.language import NUM_FOLDS, fit_language_models
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    by_id,
    doc,
    documents,
    make_numbered_documents,
    prose,
)


def predict_languages(models, docs_df, out_of_fold=False):
    return models.identify(docs_df, out_of_fold).select("doc.doc_id", "best.*")


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    def extract_ngrams(text: str) -> list[str]:
        chars = "   " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [chars[n : n + 4] for n in range(len(chars) - 3)]

    counts = {
        4: Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-17
        ngram_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - 0.75, 0)
            + 0.75 * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def test_cross_entropy_matches_reference_kneser_ney(spark):
    train_texts = [prose(n, 30, "de") for n in range(20)]
    texts = [prose(50, 20, "de"), "ü", prose(51, 20, "es"), "12, Schung -- 3x"]
    actual = by_id(
        predict_languages(
            fit_language_models(make_numbered_documents(spark, train_texts)),
            make_numbered_documents(spark, texts),
        )
    )
    expected = [reference_cross_entropy(train_texts, text) for text in texts]
    assert [actual[n]["cross_entropy"] for n in range(len(texts))] == pytest.approx(
        expected
    )


def test_identifies_and_accepts_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs_df = queries.read_table(spark, folder, "documents")
    predictions_df = (
        queries.language_predictions(spark, folder)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    rates = [
        avg(expr(condition).cast("int"))
        for condition in ("lang = lang_pred", "NOT rejected")
    ]
    assert min(predictions_df.agg(*rates).first()) >= 0.98


@pytest.mark.parametrize("max_grams", [1_000_000, 1_500])
def test_rejects_unknown_languages_and_handles_edge_cases(spark, max_grams):
    train_rows = [
        doc(n, prose(n, 80, lang), lang) for lang in ("en", "de") for n in range(80)
    ]
    train_rows += [
        doc(None, None),
        doc(1, "", "fr"),
        doc(2, prose(2, 80, "es"), None),
        train_rows[0],
    ]
    models = fit_language_models(documents(spark, train_rows), max_grams=max_grams)
    assert sum(len(ngrams[0]) for ngrams, _ in models.tables.values()) <= max_grams

    texts = [prose(99, 60, lang) for lang in SYLLABLES] + ["нет такого языка"]
    texts += [prose(1, 2000) + prose(2, 300_000, "de"), None, "", "12 + ² = ?"]
    predictions = [
        row[1:]
        for row in collect_sorted_rows(
            predict_languages(models, make_numbered_documents(spark, texts))
        )
    ]
    assert [row[-1] for row in predictions[:5]] == [False, False, True, True, False]
    assert [predictions[n][0] for n in (0, 1, 4)] == ["en", "de", "de"]
    for lang, _, score, rejected in predictions[:5]:
        assert lang in ("de", "en") and rejected == (score < 0.5)
    assert predictions[5:] == [("und", None, 0.0, True)] * 3


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(spark, [doc(1, "same", "nl"), doc(2, "same", "af")])
    assert [
        row[1]
        for row in collect_sorted_rows(
            predict_languages(fit_language_models(docs_df), docs_df)
        )
    ] == ["af", "af"]


def test_handles_empty_training_set(spark):
    predictions_df = predict_languages(
        fit_language_models(documents(spark, [])),
        make_numbered_documents(spark, ["text", None]),
    )
    assert collect_sorted_rows(predictions_df) == [
        (n, "und", None, 0.0, True) for n in (0, 1)
    ]


def test_large_alphabet_does_not_evict_low_resource_languages(spark):
    # Random ideographs simulate a high-resource language with many rare character bigrams.
    ideographs = [chr(0x4E00 + n) for n in range(300)]
    rng = random.Random(0)
    train_rows = [
        doc(n, "".join(rng.choices(ideographs, k=2000)), "zh") for n in range(40)
    ]
    train_rows += [
        doc(n, prose(n, 80, lang), lang) for lang in ("en", "de") for n in range(20)
    ]
    test_df = make_numbered_documents(
        spark, [prose(99, 80, "en"), prose(99, 80, "de"), "".join(ideographs)]
    )
    broadcast_rows, join_rows = (
        collect_sorted_rows(
            predict_languages(
                fit_language_models(documents(spark, train_rows), max_grams=limit),
                test_df,
            )
        )
        for limit in (1_000_000, 15_000)
    )
    assert [row[1] for row in join_rows] == ["en", "de", "zh"]
    assert [row[2] for row in join_rows] == pytest.approx(
        [row[2] for row in broadcast_rows]
    )


def make_clean_and_mislabelled_docs() -> tuple[list[tuple], list[tuple]]:
    # The foreign-language sentences and the gibberish are synthetic test data.
    outliers = [
        "Сегодня мы гуляли по старому парку. " * 20,
        "Kävelimme pitkään puistossa. " * 20,
    ]
    rng = random.Random(0)
    outliers += [
        "".join(rng.choices(string.ascii_lowercase + " ", k=60)) * 10 for _ in range(20)
    ]
    clean = [
        doc(n, prose(n, 80, lang), lang) for n, lang in enumerate(["en", "de"] * 150)
    ]
    return clean, [
        doc(n, text, "en") for n, text in enumerate(outliers + outliers[:3], 1000)
    ]


def test_drops_only_mislabelled_docs_and_their_duplicates(spark):
    clean, mislabelled = make_clean_and_mislabelled_docs()
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, mislabelled + clean), ""
    )
    assert by_id(filtered_df).keys() == {row[0] for row in clean}


def test_rejects_mislabelled_docs_in_training_and_held_out_sets(spark, tmp_path):
    clean, mislabelled = make_clean_and_mislabelled_docs()
    documents(spark, mislabelled + clean).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rejected_df = queries.language_predictions(spark, str(tmp_path)).filter("rejected")
    assert by_id(rejected_df).keys() == {row[0] for row in mislabelled}


def test_calibrates_thresholds_on_all_folds(spark):
    texts = [prose(n, 10 + n % 40) for n in range(201)]
    models = fit_language_models(make_numbered_documents(spark, texts))
    entropies, reversed_text_entropies = (
        sorted(
            round(row[2], 2)
            for row in collect_sorted_rows(
                predict_languages(models, make_numbered_documents(spark, samples), True)
            )
        )
        for samples in (texts, [text[::-1] for text in texts])
    )
    p99_entropy = entropies[198]
    assert models.calibration["en"] == pytest.approx(
        (median(entropies), (p99_entropy + median(reversed_text_entropies)) / 2)
    )


def test_drops_mislabelled_docs_when_language_has_empty_fold(spark):
    clean, mislabelled = make_clean_and_mislabelled_docs()
    docs_df = documents(spark, mislabelled + clean).filter(
        pmod(xxhash64("text"), NUM_FOLDS) > 0
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert by_id(filtered_df).keys() == by_id(docs_df).keys() & {
        row[0] for row in clean
    }


def test_join_fallback_matches_broadcast_results(spark):
    rows = [doc(n, prose(n, 20, "de"), "de") for n in range(30)]
    rows += [doc(30, "нет такого языка", "ru"), doc(31, None), doc(32, "12")]
    rows += [doc(100 + n, rows[n][1], "nl") for n in range(30)]
    docs_df = documents(spark, rows)
    broadcast_models = fit_language_models(docs_df)
    join_models = fit_language_models(docs_df, max_grams=10)
    assert broadcast_models.tables and not join_models.tables
    assert join_models.shares.count() == sum(
        len(keys) for (keys, _), _ in broadcast_models.tables.values()
    )

    expected, actual = (
        by_id(predict_languages(models, docs_df, True))
        for models in (broadcast_models, join_models)
    )
    assert actual == {n: pytest.approx(row, abs=1e-9) for n, row in expected.items()}
    fold_by_id = dict(
        docs_df.select("doc_id", pmod(xxhash64("text"), NUM_FOLDS)).collect()
    )
    for n in range(3):
        train_texts = [
            rows[doc_id][1]
            for doc_id in range(30)
            if fold_by_id[doc_id] != fold_by_id[n]
        ]
        assert actual[n]["cross_entropy"] == pytest.approx(
            reference_cross_entropy(train_texts, rows[n][1])
        )
