"""Tests that evaluate the models on the holdout week and check for target leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, when

from steelyard.functions.clock import timestamp_literal
from steelyard.models.code_risk import predict_code_risk
from steelyard.models.final_weight import predict_final_weight
from steelyard.models.mode_imputation import impute_modes
from steelyard.models.volume import forecast_hourly_volume
from steelyard.plans import read_carcasses, get_named_queries, read_weighings
from steelyard.plans.predictions import queries
from tests.comparing import assert_matches_sql, run_duckdb_query, collect_sorted_rows
from tests.tables import at, make_dataframe, make_weighing

SPLIT_TIME = at("04-12 00:00")
MODEL_QUERIES = {
    name: query for name, query in get_named_queries().items() if hasattr(queries, name)
}

SCORED_WEIGHTS_SQL = """
    SELECT element_id,
        max(netto_weight) FILTER (mode_code = 3 AND scale_no = 48) AS actual_weight,
        coalesce(
            max(netto_weight) FILTER (mode_code = 3 AND scale_no = 27),
            max(netto_weight) FILTER (mode_code = 3 AND scale_no = 26),
            max(netto_weight) FILTER (mode_code = 3 AND scale_no = 22)
        ) AS copied
    FROM weighings WHERE element_id IS NOT NULL GROUP BY element_id
    HAVING actual_weight + copied IS NOT NULL
        AND min(dt_created) FILTER (scale_no = 48) >= '2021-04-12'
"""


@pytest.fixture(params=["plant", "odd"])
def folder(request, data_dir, odd_dir) -> str:
    return {"plant": str(data_dir / "sf0.01"), "odd": odd_dir}[request.param]


@pytest.fixture
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


def is_held_out():
    return col("dt_created") >= timestamp_literal(SPLIT_TIME)


def column(df, name) -> np.ndarray:
    return df.toArrow()[name].to_numpy().astype(float)


def assert_same_predictions(left, right, *columns):
    left, right = (collect_sorted_rows(df.select(*columns)) for df in (left, right))
    assert [row[:-1] for row in left] == [row[:-1] for row in right] != []
    assert [row[-1] for row in left] == pytest.approx([row[-1] for row in right])


@pytest.mark.parametrize("query", MODEL_QUERIES.values(), ids=MODEL_QUERIES)
def test_empty_tables_produce_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "model", [predict_final_weight, impute_modes, forecast_hourly_volume]
)
def test_predictions_are_independent_of_row_order(spark, data_dir, model):
    weighings = read_weighings(spark, str(data_dir / "sf0.01"))
    reordered_df = weighings.repartition(5).sortWithinPartitions("tarra")
    assert collect_sorted_rows(model(reordered_df, SPLIT_TIME)) == collect_sorted_rows(
        model(weighings, SPLIT_TIME)
    )


def test_final_weight_scores_every_holdout_element(spark, folder):
    result = queries.final_weight_model(spark, folder)
    expected_sql = f"SELECT element_id, actual_weight FROM ({SCORED_WEIGHTS_SQL})"
    assert_matches_sql(result.drop("predicted_weight"), folder, expected_sql)
    assert np.isfinite(column(result, "predicted_weight")).all()


def test_final_weight_outperforms_last_scale_baseline(spark, large):
    abs_error = F.abs(col("actual_weight") - col("predicted_weight"))
    model_error = (
        queries.final_weight_model(spark, large).agg(median(abs_error)).first()[0]
    )
    baseline_error_sql = f"SELECT median(abs(actual_weight - copied)::DOUBLE) FROM ({SCORED_WEIGHTS_SQL})"
    assert (
        model_error
        <= 0.6 * collect_sorted_rows(run_duckdb_query(large, baseline_error_sql))[0][0]
    )


def test_final_weight_has_no_leakage_from_holdout_twin_scale_weights(spark, data_dir):
    weighings = read_weighings(spark, str(data_dir / "sf0.001"))
    expected_df = predict_final_weight(weighings, SPLIT_TIME)
    is_scored = col("element_id").isin(
        [row[0] for row in collect_sorted_rows(expected_df)]
    )
    masked_weight = when(is_scored & (col("scale_no") > 30), 7).otherwise(
        col("netto_weight")
    )
    actual_df = predict_final_weight(
        weighings.withColumn("netto_weight", masked_weight), SPLIT_TIME
    )
    assert_same_predictions(expected_df, actual_df, "element_id", "predicted_weight")


def test_code_risk_scores_every_holdout_element(spark, folder):
    result = queries.missing_code_risk_model(spark, folder)
    expected_sql = """
        SELECT element_id, bool_or(matrix_karkas IS NULL) AS code_missing
        FROM (FROM carcasses QUALIFY dt_created = min(dt_created) OVER (PARTITION BY element_id))
        WHERE element_id IS NOT NULL AND dt_created >= '2021-04-12' GROUP BY element_id
    """
    assert_matches_sql(result.drop("risk"), folder, expected_sql)
    risks = column(result, "risk")
    assert ((risks >= 0) & (risks <= 1)).all()


def test_code_risk_meets_auc_threshold(spark, large):
    predictions = queries.missing_code_risk_model(spark, large).toArrow().to_pandas()
    positive_ranks = predictions.risk.rank()[predictions.code_missing]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )
    assert roc_auc >= 0.65


def test_code_risk_has_no_leakage_from_holdout_codes_or_future_weighings(
    spark, data_dir
):
    folder = str(data_dir / "sf0.001")
    weighings = read_weighings(spark, folder)
    carcasses = read_carcasses(spark, folder)
    masked_carcasses = carcasses.withColumn(
        "matrix_karkas", when(~is_held_out(), col("matrix_karkas"))
    )
    future_weighings = weighings.withColumns(
        {
            "weighing_id": -col("weighing_id"),
            "dt_created": timestamp_literal(at("05-01 00:00")),
        }
    )
    expected_df = predict_code_risk(weighings, carcasses, SPLIT_TIME)
    actual_df = predict_code_risk(
        weighings.union(future_weighings), masked_carcasses, SPLIT_TIME
    )
    assert_same_predictions(expected_df, actual_df, "element_id", "risk")


def test_code_risk_falls_back_to_smoothed_rate_with_single_training_class(
    spark, source_of
):
    source = source_of(
        carcasses=[(1, "M1", at("04-01 08:00")), (2, None, at("04-13 08:00"))]
    )
    assert collect_sorted_rows(
        queries.missing_code_risk_model(spark, source.folder)
    ) == [(2, True, 1 / 3)]


def test_mode_imputation_scores_holdout_and_null_mode_weighings(spark, folder):
    result = queries.mode_imputation_model(spark, folder)
    expected_sql = """
        SELECT DISTINCT weighing_id, mode_code FROM weighings
        WHERE mode_code IS NULL OR dt_created >= '2021-04-12'
    """
    assert_matches_sql(result.drop("predicted_mode"), folder, expected_sql)
    training_modes_sql = "SELECT mode_code FROM weighings WHERE mode_code NOT NULL AND dt_created < '2021-04-12'"
    assert set(collect_sorted_rows(result.select("predicted_mode"))) <= set(
        collect_sorted_rows(run_duckdb_query(folder, training_modes_sql))
    )


def test_mode_imputation_meets_overall_and_balanced_accuracy_thresholds(spark, large):
    predictions = (
        queries.mode_imputation_model(spark, large).dropna().toArrow().to_pandas()
    )
    is_correct = predictions.mode_code == predictions.predicted_mode
    assert is_correct.mean() >= 0.9
    assert is_correct.groupby(predictions.mode_code).mean().mean() >= 0.7


def test_mode_imputation_has_no_leakage_from_holdout_modes(spark, data_dir):
    weighings = read_weighings(spark, str(data_dir / "sf0.001"))
    masked_mode = when(is_held_out(), 9).otherwise(col("mode_code"))
    expected_df = impute_modes(weighings, SPLIT_TIME)
    actual_df = impute_modes(weighings.withColumn("mode_code", masked_mode), SPLIT_TIME)
    assert_same_predictions(expected_df, actual_df, "weighing_id", "predicted_mode")


def test_mode_imputation_handles_single_class_or_empty_training_set(spark):
    training_row = make_weighing(1, 1, 48, "04-01 08:00", mode=-4)
    holdout_row = make_weighing(2, None, 11, SPLIT_TIME, None)
    assert collect_sorted_rows(
        impute_modes(make_dataframe(spark, [training_row, holdout_row]), SPLIT_TIME)
    ) == [(2, 3, -4)]
    assert collect_sorted_rows(
        impute_modes(make_dataframe(spark, [holdout_row]), SPLIT_TIME)
    ) == [(2, 3, None)]


def test_forecast_covers_full_holdout_week(spark, folder):
    result = queries.hourly_volume_forecast(spark, folder)
    expected_sql = """
        WITH hours AS (
            SELECT scale_no, TIMESTAMP '2021-04-12' + to_hours(unnest(range(168))) AS hour_start
            FROM (SELECT DISTINCT scale_no FROM weighings WHERE dt_created < '2021-04-12')
            WHERE scale_no IN (22, 26, 27, 48, 49)
        )
        SELECT scale_no, hour_start, count(DISTINCT weighing_id) AS actual_count
        FROM hours LEFT JOIN (SELECT *, date_trunc('hour', dt_created) AS hour_start FROM weighings)
            USING (scale_no, hour_start)
        GROUP BY ALL
    """
    assert_matches_sql(result.drop("forecast_count"), folder, expected_sql)
    forecasts = column(result, "forecast_count")
    assert (np.isfinite(forecasts) & (forecasts >= 0)).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_error_is_within_thirty_percent(spark, data_dir, size):
    forecasts = (
        queries.hourly_volume_forecast(spark, str(data_dir / size))
        .toArrow()
        .to_pandas()
    )
    assert (
        forecasts.actual_count - forecasts.forecast_count
    ).abs().sum() <= 0.3 * forecasts.actual_count.sum()


def test_forecast_has_no_leakage_from_holdout_week(spark, data_dir):
    weighings = read_weighings(spark, str(data_dir / "sf0.001"))
    expected_df = forecast_hourly_volume(weighings, SPLIT_TIME)
    actual_df = forecast_hourly_volume(weighings.where(~is_held_out()), SPLIT_TIME)
    assert_same_predictions(
        expected_df, actual_df, "scale_no", "hour_start", "forecast_count"
    )
