"""Predict from an item's weighings the probability that its first export lacks a matrix code."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    floor,
    hour,
    lit,
    log2,
    when,
)

from steelyard.functions.clock import MINUTE, timestamp_literal, intervals_between
from steelyard.functions.codes import lacks_code
from steelyard.functions.readings import is_regular, on_scale, on_scales
from steelyard.operators.codes import filter_identified
from steelyard.operators.joins import lookup_join
from steelyard.plant import DETOUR_SCALE, IRREGULAR_MODES, REPORTED_SCALES
from steelyard.workspace import materialize

NUM_HASH_FEATURES = 1024
REGULARISATION = 0.01

# First and last daytime hour, inclusive. Missing codes are more frequent outside this range.
DAYTIME_HOURS = (6, 18)


def predict_code_risk(
    weighings: DataFrame, carcasses: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on elements first exported before `train_before` and score the rest.

    The logistic regression uses only features available at export time: the number of scales with
    irregular weighings, the route, the weight class, the time on the line and the time of day.
    """
    examples = materialize(_build_examples(weighings, carcasses), "risk-examples")
    non_feature_cols = ("element_id", "exported_at", "code_missing")
    feature_cols = [name for name in examples.columns if name not in non_feature_cols]
    is_training = col("exported_at") < timestamp_literal(train_before)
    to_score = examples.filter(~is_training)
    # The features have low cardinality, so train on counts per combination instead of raw rows.
    label = col("code_missing").cast("int").alias("label")
    training = materialize(
        examples.filter(is_training).groupBy(label, *feature_cols).count(),
        "risk-counts",
    )

    label_counts = dict(training.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        base_rate = lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
        return to_score.select("element_id", "code_missing", base_rate.alias("risk"))

    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=feature_cols, outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=1e-4
    )
    model = Pipeline(stages=[hasher, regression]).fit(training)
    return model.transform(to_score).select(
        "element_id", "code_missing", vector_to_array("probability")[1].alias("risk")
    )


def _build_examples(weighings: DataFrame, carcasses: DataFrame) -> DataFrame:
    """Build one row per exported element. String features are categorical, numeric continuous."""
    exported_at = F.min("dt_created")
    first_missing_at = F.min(when(lacks_code(), col("dt_created")))
    first_exports = materialize(
        filter_identified(carcasses)
        .groupBy("element_id")
        .agg(
            exported_at.alias("exported_at"),
            first_missing_at.eqNullSafe(exported_at).alias("code_missing"),
        ),
        "first-exports",
    )
    scale_features = (
        lookup_join(weighings.drop("tarra"), first_exports, ["element_id"])
        .filter(col("dt_created") <= col("exported_at"))
        .groupBy("element_id", "scale_no")
        .agg(
            F.min("dt_created").alias("arrived"),
            F.max(when(is_regular(), col("netto_weight"))).alias("weight"),
            *[
                bool_or(col("mode_code") == mode).alias(f"mode_{mode}")
                for mode in IRREGULAR_MODES
            ],
        )
    )
    element_features = scale_features.groupBy("element_id").agg(
        F.min("arrived").alias("arrived"),
        avg(when(on_scales(REPORTED_SCALES), col("weight"))).alias("weight"),
        bool_or(on_scale(DETOUR_SCALE)).alias("detour"),
        *[
            count_if(f"mode_{mode}").alias(f"scales_in_mode_{mode}")
            for mode in IRREGULAR_MODES
        ],
    )
    minutes_on_line = intervals_between(col("arrived"), col("exported_at"), MINUTE)
    categorical_features = {
        "weight_class": floor(col("weight") / 10),
        "stay_class": floor(log2(minutes_on_line + 1)),
        "by_day": hour("exported_at").between(*DAYTIME_HOURS),
    }
    return (
        first_exports.join(element_features, "element_id", "left")
        .withColumns(
            {name: value.cast("string") for name, value in categorical_features.items()}
        )
        .drop("arrived", "weight")
        .fillna("unknown")
    )
