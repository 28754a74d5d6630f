"""Trace elements across scales to their matrix codes, and detect non-unique codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    lit,
    sort_array,
    struct,
    trim,
    when,
)

from steelyard.functions.codes import clean_code, lacks_code, latest_code_agg
from steelyard.functions.readings import (
    has_regular_weight,
    is_regular,
    on_scale,
    on_twin_scales,
)
from steelyard.operators.codes import filter_identified
from steelyard.operators.components import connected_components
from steelyard.operators.joins import as_of_join, lookup_join
from steelyard.plant import REPORTED_SCALES, TWIN_SCALES, TwinScales
from steelyard.workspace import materialize


def element_trace(
    weighings: DataFrame, carcasses: DataFrame, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Return one row per weighed element with its route, weight per scale and latest code."""
    scale_visits = (
        weighings.filter(col("element_id").isNotNull())
        .groupBy("element_id", "scale_no")
        .agg(
            count_distinct("weighing_id").alias("weighings"),
            F.min("dt_created").alias("arrived"),
            F.max("dt_created").alias("left"),
            F.max(when(is_regular(), col("netto_weight"))).alias("weight"),
        )
    )
    sorted_visits = sort_array(collect_list(struct("arrived", "scale_no")))
    traces = scale_visits.groupBy("element_id").agg(
        F.sum("weighings").alias("weighing_count"),
        F.min("arrived").alias("first_seen"),
        F.max("left").alias("last_seen"),
        array_join(sorted_visits["scale_no"].cast("array<string>"), ">").alias("route"),
        *[
            F.max(when(on_scale(scale), col("weight"))).alias(f"weight_{scale}")
            for scale in scales
        ],
    )
    latest_codes = (
        carcasses.filter(~lacks_code())
        .groupBy("element_id")
        .agg(latest_code_agg()["matrix_karkas"].alias("matrix_karkas"))
    )
    return traces.join(latest_codes, "element_id", "left")


def weight_at_export(
    carcasses: DataFrame, weighings: DataFrame, twins: TwinScales = TWIN_SCALES
) -> DataFrame:
    """Join each carcass record to its element's latest regular twin-scale weighing as of export."""
    value_cols = ("weighing_id", "scale_no", "netto_weight")
    join_keys = ["element_id", "dt_created"]
    weights = weighings.filter(on_twin_scales(twins) & has_regular_weight())
    exports = filter_identified(carcasses).select(*join_keys)
    combined = weights.select(*join_keys, *value_cols).unionByName(
        exports, allowMissingColumns=True
    )
    as_of_weights = as_of_join(
        combined, ["element_id"], is_event=isnotnull("weighing_id"), earlier=value_cols
    )
    return lookup_join(
        carcasses, as_of_weights.drop(*value_cols), join_keys, "left"
    ).select(
        "element_id",
        "matrix_karkas",
        col("dt_created").alias("exported_at"),
        *[col("earlier")[name].alias(name) for name in value_cols],
        col("earlier.dt_created").alias("weighed_at"),
    )


def shared_codes(carcasses: DataFrame) -> DataFrame:
    """Return the cleaned codes that were recorded for more than one element."""
    return (
        _aggregate_code_usage(carcasses)
        .groupBy("clean_code")
        .agg(
            count("*").alias("element_count"),
            F.sum("record_count").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min(struct("first_seen", "element_id"))["element_id"].alias(
                "first_element_id"
            ),
        )
        .filter(col("element_count") > 1)
    )


def find_identity_groups(carcasses: DataFrame) -> DataFrame:
    """Group exported elements into connected components linked by shared codes.

    The group id is the component's minimum element id. Elements sharing a code are connected to
    their minimum id rather than pairwise, so a placeholder code adds only one edge per element.
    """
    code_usage = _clean_codes(carcasses).select("clean_code", "element_id")
    anchors = (
        code_usage.groupBy("clean_code")
        .agg(F.min("element_id").alias("anchor"), F.max("element_id").alias("highest"))
        .filter(col("anchor") < col("highest"))
    )
    edges = (
        lookup_join(code_usage, materialize(anchors, "shared-codes"), ["clean_code"])
        .select(col("element_id").alias("a"), col("anchor").alias("b"))
        .filter(col("a") != col("b"))
        .distinct()
    )
    members = connected_components(edges).withColumnRenamed("vertex", "element_id")
    groups = members.groupBy("component").agg(
        F.min("element_id").alias("group_id"), count("*").alias("group_size")
    )
    element_groups = lookup_join(members, groups, ["component"])
    return (
        filter_identified(carcasses)
        .select("element_id")
        .distinct()
        .join(element_groups, "element_id", "left")
        .select(
            "element_id",
            coalesce("group_id", "element_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def build_register_entries(records: DataFrame) -> DataFrame:
    """Aggregate already deduplicated `records` into one row per element with its latest code."""
    return records.groupBy("element_id").agg(
        F.min("dt_created").alias("first_export"),
        F.max("dt_created").alias("last_export"),
        count("*").alias("export_count"),
        latest_code_agg()["matrix_karkas"].alias("matrix_karkas"),
        latest_code_agg()["dt_created"].alias("coded_at"),
    )


def _clean_codes(carcasses: DataFrame) -> DataFrame:
    code = col("matrix_karkas")
    with_code = filter_identified(carcasses).filter(trim(code) != "")
    return with_code.withColumn("clean_code", clean_code(code))


def _aggregate_code_usage(carcasses: DataFrame) -> DataFrame:
    return (
        _clean_codes(carcasses)
        .groupBy("clean_code", "element_id")
        .agg(
            count("*").alias("record_count"),
            F.min("dt_created").alias("first_seen"),
            F.max("dt_created").alias("last_seen"),
        )
    )
