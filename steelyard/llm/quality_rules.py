"""Quality filtering with two fixed thresholds and robust multivariate outlier detection.

Text statistics vary by language and source, so each (language, source) pair is a cohort with its
own centre and covariance. These estimates are robust as long as outliers make up less than half of
the cohort. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, log, sqrt, struct, when

from steelyard.llm.robust_scatter import RobustScatter, chi_square_quantile
from steelyard.llm.text_statistics import share, text_statistics
from steelyard.workspace import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Repeating one line or short sentence is normal, but can be a large fraction of a short text. Only
# repetition beyond this allowance is counted, so these features can use a small minimum scale.
ALLOWED_DUP_LINES = 1
ALLOWED_REPEAT_WORDS = 20


def _excess_ratio(count_col: str, allowance: int, total_col: str) -> Column:
    return greatest(col(count_col) - allowance, lit(0)) / greatest(total_col, lit(1))


def _outlier_features() -> list[tuple[Column, float]]:
    """Return features transformed to reduce skew, each with a minimum scale typical of prose."""
    return [
        (log(share("word_chars", "n_words")), 0.08),
        (sqrt(share("n_symbols", "word_chars")), 0.04),
        (sqrt(share("n_capitals", "word_chars")), 0.06),
        (sqrt(_excess_ratio("n_dup_lines", ALLOWED_DUP_LINES, "n_lines")), 0.1),
        (sqrt(_excess_ratio("n_repeat_words", ALLOWED_REPEAT_WORDS, "n_words")), 0.1),
    ]


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-4,
) -> DataFrame:
    """Return counts and quality flags for each row of `docs` (`doc_id`, `text`, `lang`, `source`).

    `base_failed` marks texts that are too short or too repetitive. `distance` is the Mahalanobis
    distance from the cohort centre. A row is `kept` unless it failed or exceeds the chi-square
    cutoff for `false_positive_rate`, which assumes normally distributed features. Rows exactly on a
    threshold are kept.

    A null language or source is treated as a regular value. A null text or one with no words has a
    null distance and is not kept. `doc_id` is passed through, and rows are not deduplicated.
    Other columns are ignored. Empty input returns an empty result.
    """
    features, min_scales = zip(*_outlier_features())
    stats = text_statistics(docs, "doc_id", struct("lang", "source").alias("cohort"))
    materialized = materialize(
        stats.select("doc_id", "cohort", *COUNT_COLUMNS, "n_capitals", "n_lines"),
        "text-statistics",
    )
    has_words = col("n_words") > 0
    points = materialized.withColumn("point", when(has_words, array(*features)))
    scatter = RobustScatter(min_scales)
    with_distances = scatter.distances(points, scatter.fit(points.filter(has_words)))

    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    is_inlier = col("distance") <= chi_square_quantile(
        1 - false_positive_rate, len(features)
    )
    return with_distances.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & has_words & is_inlier).alias("kept"),
        sqrt("distance").alias("distance"),
    )
