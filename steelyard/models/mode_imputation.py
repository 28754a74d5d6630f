"""Impute a weighing's missing mode from its readings."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, isnotnull, lit, log2, when

from steelyard.functions.clock import MINUTE, timestamp_literal, interval
from steelyard.functions.readings import is_finite
from steelyard.operators.ordering import Ordering, least
from steelyard.plant import NO_TAG
from steelyard.workspace import materialize

TREE_DEPTH = 8
TREE_BINS = 128

# Sentinel for a feature that cannot be computed. It is lower than every log bucket index.
UNKNOWN = -1


def impute_modes(weighings: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the mode of weighings that lack one or were created at or after `train_before`.

    A decision tree is trained on the remaining rows. The features have low cardinality, so the
    tree is fitted on a small table of counts per feature combination.
    """
    features = _features()
    is_training = isnotnull("mode_code") & (
        col("dt_created") < timestamp_literal(train_before)
    )
    examples = materialize(
        _with_next_weighing(weighings).select(
            "weighing_id",
            "mode_code",
            is_training.alias("is_training"),
            *[
                coalesce(expr.cast("int"), lit(UNKNOWN)).alias(name)
                for name, expr in features.items()
            ],
        ),
        "mode-examples",
    )
    to_score = examples.filter(~col("is_training"))
    training = materialize(
        examples.filter("is_training").groupBy("mode_code", *features).count(),
        "mode-counts",
    )
    if training.isEmpty():
        null_mode = lit(None).cast("int")
        return to_score.select(
            "weighing_id", "mode_code", null_mode.alias("predicted_mode")
        )

    stages = [
        StringIndexer(inputCol="mode_code", outputCol="label"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        DecisionTreeClassifier(
            weightCol="count", maxDepth=TREE_DEPTH, maxBins=TREE_BINS, seed=0
        ),
    ]
    indexer, assembler, tree = Pipeline(stages=stages).fit(training).stages
    mode_codes = lit([int(label) for label in indexer.labels])
    return tree.transform(assembler.transform(to_score)).select(
        "weighing_id",
        "mode_code",
        mode_codes[col("prediction").cast("int")].alias("predicted_mode"),
    )


def _features() -> dict[str, Column]:
    weight = col("netto_weight")
    tare = col("tarra")
    return {
        "scale": col("scale_no"),
        "untagged": col("element_id") == NO_TAG,
        "weight_class": _log_bucket(weight),
        "whole_weight": weight == floor(weight),
        "tare_class": _log_bucket(when(is_finite(tare), tare)),
        "weighed_again": col("next_weighing") - col("dt_created") <= interval(MINUTE),
    }


def _log_bucket(value: Column) -> Column:
    """Bucket the absolute value on a log scale, with two buckets per doubling."""
    return ceil(2 * log2(1 + F.abs(value)))


def _with_next_weighing(weighings: DataFrame) -> DataFrame:
    """Deduplicate weighings and add the timestamp of the element's next one on the same scale."""
    tagged = weighings.withColumn("tag", coalesce("element_id", lit(NO_TAG)))
    ordering = Ordering.fit(
        tagged, keys=["tag", "scale_no"], by=["dt_created", "weighing_id"]
    )
    return ordering.running(tagged, after={"next_weighing": least(col("dt_created"))})
