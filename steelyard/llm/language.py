"""Language identification with one interpolated Kneser-Ney character model per language.

Text is normalised to lowercase letters, with each run of other characters replaced by one space.
The predicted language is the one with the lowest cross-entropy in bits per character. If that
exceeds the language's calibrated threshold, the text is rejected as an unknown language.

A model scores its own training texts well regardless of their language. Texts are therefore split
into folds, and each language has a full model plus one model per held-out fold. Thresholds are
calibrated on the out-of-fold scores of all training texts.

No n-grams are pruned. Small models are broadcast. Larger ones remain a DataFrame that is joined
with each text's n-gram counts, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    expr,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    reverse,
    right,
    struct,
    substring,
    when,
    xxhash64,
)

from steelyard.llm.texts import (
    GOLDEN_RATIO_64,
    STRETCH_CHARACTERS,
    code_points,
    configure_arrow_batch_size,
    stretches,
    to_string_list,
    to_struct_array,
    iter_text_slices,
)
from steelyard.operators.joins import size_aware_join, lookup_join
from steelyard.workspace import materialize, materialize_with_cleanup, work_scope

UNDETERMINED = "und"
SPACE = ord(" ")

# Unicode has about 2**17 letters. The base distribution is uniform over them.
UNIFORM_BITS = 17.0

# Folds are numbered from 1, and model n holds out fold n. Model 0 is trained on all folds.
NUM_FOLDS = 10
MODEL_IDS = range(NUM_FOLDS + 1)
FULL_MODEL_ID = 0
SHARE_COLUMNS = [f"share_{model_id}" for model_id in MODEL_IDS]

# Log odds of the score at a language's median cross-entropy. They are zero at its threshold.
USUAL_LOG_ODDS = 5.0

# Sorted 64-bit string hashes, and a value matrix of shape (models, hashes).
HashArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModels:
    """Fitted n-gram models and calibration for each language.

    `shares` has one row per language and n-gram, with its discounted conditional probability in
    each model. `tables` holds the same data as two hash arrays per language: the discounted
    probabilities and the backoff weight of each context. It is empty if there are too many n-grams
    to broadcast. `calibration` holds the median cross-entropy and the rejection threshold, in bits
    per character. An uncalibrated language accepts any text it predicts better than chance.
    """

    shares: DataFrame
    tables: Mapping[str, tuple[HashArray, HashArray]]
    order: int
    calibration: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def identify(self, docs: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Return each row as the struct `doc`, with the prediction for its full `text` as `best`.

        `best` has `lang`, `cross_entropy`, `score` and `rejected`. Scores range from 0 to 1, and
        texts below 0.5 are rejected. Ties between languages are broken alphabetically. If a text
        is null or has no letters, or the models are empty, the text is labelled `und` and
        rejected, with score 0 and a null cross-entropy.

        Set `out_of_fold` if any of the texts were used in training. Each is then scored by models
        trained on the other folds, which exclude both the text and its exact duplicates. Those
        models cannot predict a language whose training texts are all in the held-out fold.
        """
        model_id = _assign_fold("text") if out_of_fold else lit(FULL_MODEL_ID)
        rows = docs.select(struct("*").alias("doc"), model_id.alias("model"))
        if self.tables:
            predictions = _predict_by_broadcast(rows, self.tables, self.order)
        else:
            predictions = _predict_by_join(rows, self.shares, self.order)
        return predictions.select("doc", self._verdict().alias("best"))

    def _verdict(self) -> Column:
        lang = col("likeliest.lang")
        cross_entropy = col("likeliest.bits")
        calibration = lit([0.0, UNIFORM_BITS])
        if self.calibration:
            entries = [
                (lit(name), lit(list(pair))) for name, pair in self.calibration.items()
            ]
            calibration = coalesce(
                create_map(*chain.from_iterable(entries))[lang], calibration
            )
        median, threshold = calibration[0], calibration[1]
        margin = (threshold - cross_entropy) / (threshold - median)
        return struct(
            coalesce(lang, lit(UNDETERMINED)).alias("lang"),
            cross_entropy.alias("cross_entropy"),
            coalesce(1 / (1 + exp(-USUAL_LOG_ODDS * margin)), lit(0.0)).alias("score"),
            coalesce(margin < 0, lit(True)).alias("rejected"),
        )


def fit_language_models(
    docs: DataFrame, order: int = 4, discount: float = 0.75, max_grams: int = 1_000_000
) -> LanguageModels:
    """Fit models on the `text` of all `docs` with a non-null `lang`. Other columns are ignored.

    Null texts and texts without letters contribute nothing, and rows are not deduplicated. The
    models are collected and broadcast only if they have at most `max_grams` n-grams, which does not
    affect results. They read from a work directory, so use them within the `work_scope` they were
    fitted in.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", "text", _assign_fold("text").alias("fold")
    )
    ngram_probs = materialize_with_cleanup(
        spark, partial(_estimate_kneser_ney, labelled, order, discount), "gram-shares"
    )
    tables = (
        _collect_model_tables(ngram_probs, order)
        if ngram_probs.count() <= max_grams
        else {}
    )
    models = LanguageModels(ngram_probs, tables, order)
    with work_scope(spark):
        return replace(models, calibration=_calibrate(models, labelled))


def _assign_fold(text: Column | str) -> Column:
    return pmod(xxhash64(text), NUM_FOLDS) + 1


def _per_model_exprs(template: str) -> list[Column]:
    """Expand the SQL `template` once per model, substituting the model ID for `{n}`."""
    return [expr(template.format(n=model_id)) for model_id in MODEL_IDS]


def _ngram_context() -> Column:
    return left("gram", F.length("gram") - 1)


def _estimate_kneser_ney(labelled: DataFrame, order: int, discount: float) -> DataFrame:
    """Estimate discounted probabilities, using continuation counts for lower-order n-grams."""
    schema = "lang string, fold bigint, gram string, count bigint"
    highest_order_counts = materialize(
        labelled.mapInArrow(partial(_count_ngrams, order=order), schema)
        .groupBy("lang", "gram")
        .agg(*_per_model_exprs("sum(if(fold = {n}, 0, count)) AS count_{n}")),
        "gram-counts",
    )
    suffixes = array(*[right("gram", lit(length)) for length in range(2, order + 1)])
    continuation_counts = (
        highest_order_counts.withColumn("gram", explode(suffixes))
        .groupBy("lang", "gram")
        .agg(*_per_model_exprs("max(count_{n}) AS count_{n}"))
        .groupBy("lang", substring("gram", 2, order).alias("gram"))
        .agg(*_per_model_exprs("count_if(count_{n} > 0) AS count_{n}"))
    )
    context_window = Window.partitionBy("lang", _ngram_context())
    probs = [
        when(
            count > 0, (count - discount) / F.sum(count).over(context_window)
        ).otherwise(0.0)
        for count in _per_model_exprs("count_{n}")
    ]
    ngrams = highest_order_counts.unionByName(continuation_counts)
    return ngrams.withColumns(dict(zip(SHARE_COLUMNS, probs))).select(
        "lang", "gram", *SHARE_COLUMNS
    )


def _collect_model_tables(
    ngram_probs: DataFrame, order: int
) -> dict[str, tuple[HashArray, HashArray]]:
    # Sort to make floating-point sums deterministic, so ties between languages stay exact.
    table = ngram_probs.toArrow().sort_by("gram")
    return {
        lang: _build_hash_arrays(table.filter(pc.equal(table["lang"], lang)), order)
        for lang in table["lang"].unique().to_pylist()
    }


def _build_hash_arrays(
    ngram_probs: pa.Table, order: int
) -> tuple[HashArray, HashArray]:
    # Leading zeros do not change a hash, so n-grams of all lengths fit in one matrix.
    chars, _ = code_points(
        [ngram.rjust(order, "\0") for ngram in to_string_list(ngram_probs["gram"])]
    )
    ngrams = chars.reshape(-1, order)
    prob_columns = [
        name for name in ngram_probs.column_names if name.startswith("share")
    ]
    probs = np.stack([ngram_probs[name].to_numpy() for name in prob_columns])
    ngram_keys, first_indices = np.unique(_hash_ngrams(ngrams), return_index=True)
    context_keys, context_ids = np.unique(
        _hash_ngrams(ngrams[:, :-1]), return_inverse=True
    )
    backoff_weights = np.stack(
        [1 - np.bincount(context_ids, model_probs) for model_probs in probs]
    )
    return (ngram_keys, probs.take(first_indices, axis=1)), (
        context_keys,
        backoff_weights,
    )


def _calibrate(
    models: LanguageModels, labelled: DataFrame
) -> dict[str, tuple[float, float]]:
    """Compute each language's median cross-entropy and rejection threshold.

    The threshold is midway between the 99th percentile of positives and the median of negatives.
    Negatives are reversed texts, which have the same letters but are in no language. Positives
    closer to the negative median than to the positive median are excluded, so that a few wrong
    labels cannot inflate the threshold. A language is calibrated only if nearly all of one class
    lie on the expected side of the other's median. Cross-entropies are rounded to bound the number
    of distinct values that the exact percentiles must hold.
    """
    text_variants = posexplode(array("text", reverse("text"))).alias("is_decoy", "text")
    texts = labelled.select("lang", text_variants)
    predictions = models.identify(texts, out_of_fold=True).select("doc.*", "best")
    entropy = F.round("best.cross_entropy", 2)
    positive_entropy = when(
        (col("is_decoy") == 0) & (col("best.lang") == col("lang")), entropy
    )
    negative_entropy = when(col("is_decoy") == 1, entropy)
    percentiles = (
        predictions.select(
            "lang", positive_entropy.alias("own"), negative_entropy.alias("decoy")
        )
        .groupBy("lang", "own", "decoy")
        .count()
        .withColumn(
            "decoys", expr("percentile(decoy, 0.5, count) OVER (PARTITION BY lang)")
        )
        .withColumn(
            "usual", expr("percentile(own, 0.5, count) OVER (PARTITION BY lang)")
        )
        .groupBy("lang", "usual", "decoys")
        .agg(
            expr(
                "percentile(if(2 * own < usual + decoys, own, NULL), 0.99, count) AS hardest"
            ),
            expr("percentile(own, 0.99, count) AS hardest_labelled"),
            expr("percentile(decoy, 0.01, count) AS easiest_decoys"),
        )
    )
    separable_langs = percentiles.filter(
        "hardest_labelled < decoys OR usual < easiest_decoys"
    ).collect()
    return {
        row.lang: (row.usual, (row.hardest + row.decoys) / 2) for row in separable_langs
    }


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for chars in ngrams.T:
        hashes += chars
        hashes *= GOLDEN_RATIO_64
    return hashes


def _normalise_code_points(chars: np.ndarray) -> np.ndarray:
    translation_table = np.full(chars.max() + 1, SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(chars)).tolist():
        if chr(code_point).isalpha():
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    return translation_table[chars]


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct n-grams, and the n-gram and text index per predicted character."""
    context_len = order - 1
    padded = [f"{' ' * context_len}{text} " for text in to_string_list(texts)]
    normalised = np.full(context_len, SPACE, np.uint32)
    for chars, rows in stretches(padded, STRETCH_CHARACTERS, context_len):
        chars = _normalise_code_points(chars)
        is_letter = chars != SPACE
        is_target = (is_letter | np.roll(is_letter, 1))[context_len:]
        keep_mask = is_target | (rows[context_len:] != rows[:-context_len])
        normalised = np.concatenate(
            [normalised[-context_len:], chars[context_len:][keep_mask]]
        )
        if is_target.any():
            windows = sliding_window_view(normalised, order)
            yield *_deduplicate_windows(
                windows, np.flatnonzero(is_target[keep_mask])
            ), rows[context_len:][is_target]


def _deduplicate_windows(
    windows: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of `windows[indices]` and their inverse indices."""
    encoded = pa.array(_hash_ngrams(windows)[indices]).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[codes] = indices
    return windows[representatives], codes


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = (
            pa.table(batch).group_by(["lang", "fold"], use_threads=False).aggregate([])
        )
        for group_key in group_keys.to_pylist():
            in_group = pc.and_(
                *[pc.equal(batch[name], value) for name, value in group_key.items()]
            )
            slices = iter_text_slices(batch["text"].filter(in_group))
            for ngrams, codes, _ in chain.from_iterable(
                _extract_ngrams(texts, order) for texts in slices
            ):
                columns = {
                    name: pa.repeat(value, len(ngrams))
                    for name, value in group_key.items()
                }
                columns["gram"] = pa.array(
                    ngrams.ravel().view(f"<U{order}"), pa.string()
                )
                yield pa.record_batch(columns | {"count": np.bincount(codes)})


def _look_up(
    table: HashArray, model_id: int, query_keys: np.ndarray, default: float
) -> np.ndarray:
    keys, values = table
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[model_id][indices], default)


def _compute_surprisal(
    ngrams: np.ndarray, tables: list[tuple[HashArray, HashArray]], model_id: int
) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last character, shaped (languages, n-grams)."""
    probs = np.full((len(tables), len(ngrams)), 2**-UNIFORM_BITS)
    for start in reversed(range(ngrams.shape[1])):
        ngram_keys, ngram_ids = np.unique(
            _hash_ngrams(ngrams[:, start:]), return_inverse=True
        )
        context_keys, context_ids = np.unique(
            _hash_ngrams(ngrams[:, start:-1]), return_inverse=True
        )
        for lang_probs, (ngram_probs, backoff_weights) in zip(probs, tables):
            lang_probs *= _look_up(backoff_weights, model_id, context_keys, 1.0)[
                context_ids
            ]
            lang_probs += _look_up(ngram_probs, model_id, ngram_keys, 0.0)[ngram_ids]
    return -np.log2(probs)


def _compute_cross_entropies(
    texts: pa.Array,
    tables: list[tuple[HashArray, HashArray]],
    order: int,
    model_id: int = FULL_MODEL_ID,
) -> np.ndarray:
    """Return cross-entropies in bits per character, shaped (languages, texts).

    The value is infinite if the text has no letters or the model is empty.
    """
    totals = np.zeros((len(tables), len(texts)))
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, codes, rows in _extract_ngrams(texts, order):
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1, dtype=rows.dtype))
        lengths += np.diff(offsets)
        non_empty = np.flatnonzero(np.diff(offsets))
        for total, surprisal in zip(
            totals, _compute_surprisal(ngrams, tables, model_id)
        ):
            total[non_empty] += np.add.reduceat(surprisal[codes], offsets[non_empty])
    totals[[not probs[model_id].any() for (_, probs), _ in tables]] = np.inf
    return np.divide(
        totals, lengths, out=np.full_like(totals, np.inf), where=lengths > 0
    )


def _predict_by_broadcast(
    rows: DataFrame, tables: Mapping[str, tuple[HashArray, HashArray]], order: int
) -> DataFrame:
    """Predict the language of each `doc` under its `model`, using broadcast lookup tables.

    The `likeliest` struct holds `lang` and `bits`, both null if the text cannot be scored.
    """
    languages = sorted(tables)
    broadcast_tables = rows.sparkSession.sparkContext.broadcast(
        [tables[lang] for lang in languages]
    )

    def predict_slice(texts: pa.Array, model_id: int) -> pa.StructArray:
        entropies = _compute_cross_entropies(
            texts, broadcast_tables.value, order, model_id
        )
        best_entropy = entropies.min(axis=0)
        best_index = pa.array(entropies.argmin(axis=0), mask=np.isinf(best_entropy))
        return to_struct_array(
            bits=pa.array(best_entropy, mask=np.isinf(best_entropy)),
            lang=pc.take(languages, best_index),
        )

    def predict_batch(texts: pa.Array, models: pa.Array) -> pa.Array:
        model_ids = models.to_numpy()
        predictions = [
            predict_slice(text_slice, model_id)
            for model_id in np.unique(model_ids)
            for text_slice in iter_text_slices(texts.filter(model_ids == model_id))
        ]
        return pa.concat_arrays(predictions).take(
            model_ids.argsort(kind="stable").argsort()
        )

    # Mark as nondeterministic so Spark does not run the UDF for a filter and again for the result.
    predict_udf = arrow_udf(
        predict_batch, "bits double, lang string"
    ).asNondeterministic()
    return rows.select("doc", predict_udf("doc.text", "model").alias("likeliest"))


def _predict_by_join(rows: DataFrame, ngram_probs: DataFrame, order: int) -> DataFrame:
    """Predict languages for models of any size, using hash-partitioned joins on n-grams."""
    # Materialize the generated IDs so that they stay stable across task retries.
    rows = materialize(
        rows.withColumn("number", monotonically_increasing_id()), "numbered-texts"
    )

    def build_predictions() -> DataFrame:
        texts = rows.select("number", col("model").cast("int"), "doc.text")
        schema = "number bigint, model int, gram string, count int"
        counts = materialize(
            texts.mapInArrow(partial(_count_ngrams_per_text, order=order), schema),
            "text-grams",
        )
        costs = _compute_ngram_costs(
            materialize(counts.select("gram").distinct(), "wanted-grams"),
            ngram_probs,
            order,
        )
        # Decimal sums are order-independent, so ties between languages stay exact.
        total_bits = F.sum(col("count") * col("bits").cast("decimal(18, 14)")).cast(
            "double"
        )
        return (
            lookup_join(counts, materialize(costs, "gram-costs"), ["gram", "model"])
            .select("number", "count", inline("costs"))
            .groupBy("number", "lang")
            .agg((total_bits / F.sum("count")).alias("bits"))
            .groupBy("number")
            .agg(F.min(struct("bits", "lang")).alias("likeliest"))
        )

    predictions = materialize_with_cleanup(
        rows.sparkSession, build_predictions, "likeliest-languages"
    )
    return size_aware_join(rows, predictions, ["number"], "left")


def _count_ngrams_per_text(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"]):
            for ngrams, codes, rows in _extract_ngrams(texts, order):
                pair_keys = (row_offset + rows.astype(np.int64)) * len(ngrams) + codes
                distinct_keys, counts = np.unique(pair_keys, return_counts=True)
                row_ids, ngram_ids = np.divmod(distinct_keys, len(ngrams))
                columns = {
                    name: batch[name].take(row_ids) for name in ("number", "model")
                }
                columns["gram"] = pa.array(
                    ngrams.ravel().view(f"<U{order}"), pa.string()
                ).take(ngram_ids)
                yield pa.record_batch(columns | {"count": counts.astype(np.int32)})
            row_offset += len(texts)


def _compute_ngram_costs(
    ngrams: DataFrame, ngram_probs: DataFrame, order: int
) -> DataFrame:
    """Return `costs`, the surprisal in each language the model covers, per `gram` and `model`.

    This is the DataFrame equivalent of `_compute_surprisal`. Each order is joined to the next lower
    one on distinct suffixes, which limits skew: no join key has more rows than there are letters.
    """
    backoff_weights = ngram_probs.groupBy(
        "lang", _ngram_context().alias("context")
    ).agg(
        *_per_model_exprs(
            "double(1 - sum(CAST(share_{n} AS decimal(26, 24)))) AS rest_{n}"
        )
    )
    backoff_weights = materialize(backoff_weights, "context-rests")
    uniform = _per_model_exprs(
        f"if(rest_{{n}} < 1, pow(2, -{UNIFORM_BITS}), NULL) AS p_{{n}}"
    )
    probs = backoff_weights.filter("context = ''").select(
        "lang", lit("").alias("gram"), *uniform
    )
    interpolated = _per_model_exprs(
        "ifnull(share_{n}, 0) + ifnull(rest_{n}, 1) * p_{n} AS p_{n}"
    )
    languages = materialize(probs.select("lang"), "languages")
    for length in range(1, order + 1):
        suffixes = ngrams.select(right("gram", lit(length)).alias("gram")).distinct()
        probs = (
            suffixes.crossJoin(languages)
            .withColumns(
                {"shorter": substring("gram", 2, order), "context": _ngram_context()}
            )
            .join(probs.withColumnRenamed("gram", "shorter"), ["lang", "shorter"])
            .join(backoff_weights, ["lang", "context"], "left")
            .join(ngram_probs, ["lang", "gram"], "left")
            .select("lang", "gram", *interpolated)
        )
    surprisal = posexplode(array(*_per_model_exprs("-log2(p_{n})"))).alias(
        "model", "bits"
    )
    return (
        probs.select("lang", "gram", surprisal)
        .filter("bits IS NOT NULL")
        .groupBy("gram", "model")
        .agg(collect_list(struct("lang", "bits")).alias("costs"))
    )
