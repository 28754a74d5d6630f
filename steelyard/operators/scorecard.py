"""Daily plant scorecard, with one row of metrics per date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, when

from steelyard.functions.clock import report_date
from steelyard.functions.ratios import percent
from steelyard.functions.readings import is_finite, is_regular, on_scales
from steelyard.operators.agreement import item_agreement
from steelyard.operators.codes import code_missing_by
from steelyard.plant import REPORTED_SCALES


def daily_scorecard(weighings: DataFrame, carcasses: DataFrame) -> DataFrame:
    """Compute mode, tare, twin agreement and missing-code metrics for each date in either table.

    Each set of metrics is aggregated to one row per date before joining.
    """
    is_reported = on_scales(REPORTED_SCALES)
    is_reported_regular = is_reported & is_regular()
    weighing_metrics = weighings.groupBy(report_date()).agg(
        count_if(is_reported).alias("total_weighings"),
        percent(count_if(is_reported_regular), count_if(is_reported)).alias(
            "percent_mode_3"
        ),
        avg(when(is_reported_regular & is_finite(col("tarra")), col("tarra"))).alias(
            "mean_tarra"
        ),
    )
    agreement_metrics = item_agreement(weighings).select(
        "report_date", "all_rec", col("percent_good").alias("percent_matched")
    )
    code_metrics = code_missing_by(carcasses, report_date()).drop("missing_hist")
    return (
        weighing_metrics.join(agreement_metrics, "report_date", "left")
        .join(code_metrics, "report_date", "full")
        .fillna(0, ["total_weighings", "all_rec", "total_hist"])
    )
