"""Linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). N-grams are hashed into buckets, and each
bucket's document frequency is counted for the toxic and clean classes. Buckets whose frequencies
differ significantly are selected as features. A feature value is the n-gram's log density in the
text times its log-count ratio, and logistic regression learns the weights. The lasso penalty
removes n-grams that a few long toxic texts share by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steelyard.llm.learning import (
    SparseMatrix,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from steelyard.llm.texts import (
    GOLDEN_RATIO_64,
    STRETCH_CHARACTERS,
    to_list_array,
    stretches,
    to_string_list,
    to_struct_array,
    make_text_udf,
    iter_text_slices,
)
from steelyard.workspace import materialize, work_scope

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22

# Densities are per thousand characters. This is added to each text's length so that a single n-gram
# in a very short text does not produce an extreme density.
SMOOTHING_CHARACTERS = 300

# Minimum G-test statistic for feature selection (a p-value of about 1/70).
MIN_FEATURE_SCORE = 6.0

SAMPLE_ROWS_PER_TASK = 2_500


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier with an n-gram bucket, log-count ratio and weight for each feature."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, assuming equal class priors.

        Null is treated as an empty string.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = _build_density_matrix(texts, self.buckets) @ (
                self.ratios * self.weights
            )
            return pa.array(sigmoid(margins + self.intercept))

        return make_text_udf(predict_proba, "double")(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    max_features: int = 4_096,
    lasso: float = 0.5,
    ridge: float = 0.3,
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`; 1 is toxic).

    At most `sample_rows` labelled documents are used, so the matrix collected to the driver is at
    most `sample_rows` by `max_features`. See `sample_labelled_docs` for null and duplicate
    handling; other columns are ignored. Class weights are balanced, however rare either class is.
    With no training examples, every text scores 0.5.
    """
    num_tasks = math.ceil(sample_rows / SAMPLE_ROWS_PER_TASK)
    with work_scope(docs.sparkSession):
        sample = materialize(
            sample_labelled_docs(docs, labels, sample_rows).coalesce(num_tasks),
            "sample",
        )
        doc_freqs = (
            sample.mapInArrow(
                _count_document_frequencies, "bucket int, clean int, toxic int"
            )
            .groupBy("bucket")
            .agg(*[F.sum(name).cast("int").alias(name) for name in ("clean", "toxic")])
        )
        buckets, ratios = _select_top_buckets(doc_freqs.toArrow(), max_features)
        features_udf = make_text_udf(
            partial(_build_sparse_features, buckets=buckets),
            "feature array<int>, density array<float>",
        )
        examples = sample.select(
            "doc_id", "label", features_udf("text").alias("cells")
        ).toArrow()

    examples = examples.sort_by("doc_id").flatten()
    feature_ids = pc.list_flatten(examples["cells.feature"]).to_numpy()
    matrix = SparseMatrix(
        pc.list_parent_indices(examples["cells.feature"]).to_numpy(),
        feature_ids,
        pc.list_flatten(examples["cells.density"]).to_numpy() * ratios[feature_ids],
        (len(examples), len(buckets)),
    )
    targets = examples["label"].to_numpy()
    class_counts = np.bincount(targets, minlength=2)
    sample_weights = class_counts.max() / class_counts[targets]
    weights, intercept = fit_logistic(
        matrix, targets, sample_weights, lasso, ridge, steps=150
    )
    return ToxicityModel(buckets, ratios, weights, intercept)


def _hash_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (length, row indices, buckets, validity mask) for each chunk and n-gram length.

    An n-gram is valid if it starts within the chunk and does not cross a text boundary.
    """
    padded = [f" {text.lower()} " for text in to_string_list(texts)]
    for chars, rows in stretches(padded, STRETCH_CHARACTERS, max(NGRAM_LENGTHS) - 1):
        hashes = np.zeros(len(chars) + 1, np.uint64)
        for length in range(1, NGRAM_LENGTHS.stop):
            hashes = hashes[:-1]
            hashes += chars[length - 1 :]
            hashes *= GOLDEN_RATIO_64
            if length in NGRAM_LENGTHS:
                buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
                valid = rows[: len(hashes)] == rows[length - 1 :]
                valid[STRETCH_CHARACTERS:] = False
                yield length, rows[length - 1 :], buckets, valid


def _distinct_buckets_per_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield buckets deduplicated per text and n-gram length, including across chunks."""
    seen = dict.fromkeys(NGRAM_LENGTHS, np.empty(0, np.int64))
    for length, rows, buckets, valid in _hash_ngrams(texts):
        keys = np.sort((rows.astype(np.int64) << BUCKET_BITS | buckets)[valid])
        unique_keys = keys[np.diff(keys, prepend=-1) != 0]
        new_keys = np.setdiff1d(unique_keys, seen[length], assume_unique=True)
        seen[length] = np.concatenate([seen[length], new_keys])
        yield new_keys & ((1 << BUCKET_BITS) - 1)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in this partition that contain each bucket."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for label, counts in enumerate(doc_freqs):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                for buckets in _distinct_buckets_per_text(texts):
                    np.add.at(counts, buckets, np.int32(1))
    seen = np.flatnonzero(doc_freqs.any(axis=0))
    yield pa.record_batch(
        [seen.astype(np.int32), *doc_freqs[:, seen]], ["bucket", "clean", "toxic"]
    )


def _select_top_buckets(
    doc_freqs: pa.Table, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `most` significant buckets ranked by G statistic, and their log-count ratios."""
    buckets = doc_freqs["bucket"].to_numpy()
    counts = np.stack([doc_freqs["clean"].to_numpy(), doc_freqs["toxic"].to_numpy()])
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    class_fractions = totals / totals.sum()
    expected = counts.sum(axis=0) * class_fractions
    g_scores = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    selected = np.lexsort((buckets, -g_scores))[:most]
    selected = selected[g_scores[selected] >= MIN_FEATURE_SCORE]
    log_clean, log_toxic = np.log((counts[:, selected] + 2 * class_fractions) / totals)
    return buckets[selected], log_toxic - log_clean


def _build_density_matrix(texts: pa.Array, buckets: np.ndarray) -> SparseMatrix:
    """Build a text-by-feature matrix of log(1 + n-gram count per thousand characters)."""
    bucket_to_feature = np.zeros(1 << BUCKET_BITS, np.min_scalar_type(len(buckets)))
    bucket_to_feature[buckets] = np.arange(1, len(buckets) + 1)
    counts = np.zeros((len(texts), len(buckets)), np.uint32)
    for _, rows, ngram_buckets, valid in _hash_ngrams(texts):
        feature_ids = bucket_to_feature[ngram_buckets]
        hits = np.flatnonzero((feature_ids > 0) & valid)
        flat_indices = (
            rows[hits].astype(np.int64) * len(buckets) + feature_ids[hits] - 1
        )
        np.add.at(counts.ravel(), flat_indices, np.uint32(1))
    rows, feature_ids = np.divmod(np.flatnonzero(counts > 0), max(len(buckets), 1))
    length_norms = (pc.utf8_length(texts).to_numpy() + SMOOTHING_CHARACTERS) / 1000
    densities = np.log1p(counts[rows, feature_ids] / length_norms[rows])
    return SparseMatrix(rows, feature_ids, densities, (len(texts), len(buckets)))


def _build_sparse_features(texts: pa.Array, buckets: np.ndarray) -> pa.StructArray:
    matrix = _build_density_matrix(texts, buckets)
    offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    return to_struct_array(
        feature=to_list_array(matrix.columns.astype(np.int32), offsets),
        density=to_list_array(matrix.values.astype(np.float32), offsets),
    )
