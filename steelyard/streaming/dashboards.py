"""Streaming versions of the dashboard tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    pmod,
    shiftright,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from steelyard.functions.clock import HALF_HOUR, report_date, slot_start
from steelyard.functions.ratios import percent, quotient
from steelyard.functions.readings import (
    on_twin_scales,
    max_weight_on_scale,
    within_tolerance,
)
from steelyard.operators.codes import code_missing_by, filter_identified
from steelyard.operators.modes import mode_counts, with_percentages
from steelyard.operators.sampling import (
    balanced_sample,
    first_n_per_scale,
    tare_candidates,
)
from steelyard.plant import TWIN_SCALES
from steelyard.sinks.folder import FolderTarget
from steelyard.sinks.tables import MODE_SHARE
from steelyard.sources.schemas import TARE_BOARD, Table
from steelyard.streaming.batches import start_foreach_batch

LIVE_MODE_SHARE = replace(MODE_SHARE, name="live_mode_share")
LIVE_TARE_SAMPLE = Table(
    "live_tare_sample",
    {"slot_start": "timestamp_ntz", "sample_position": "int", **TARE_BOARD.columns},
    split_by="slot_start",
)
LIVE_AGREEMENT = Table(
    "live_agreement",
    {
        "report_date": "date",
        "all_rec": "bigint",
        "matched": "bigint",
        "percent_good": "decimal(10,2)",
        "diff": "decimal(10,2)",
    },
)

# Each date's elements are bucketed by ranges of 2**22 consecutive ids. Ids increase over time,
# so a batch touches only a few buckets.
RANGE_BITS = 22
BUCKETS_PER_DATE = 256
TWIN_WEIGHTS = Table(
    "live_twin_weights",
    {
        "lane": "string",
        "report_date": "date",
        "element_id": "bigint",
        "first_weight": "decimal(10,2)",
        "second_weight": "decimal(10,2)",
    },
    split_by="lane",
)
BUCKET_TOTALS = Table(
    "live_lane_totals",
    {
        "lane": "string",
        "report_date": "date",
        "all_rec": "bigint",
        "matched": "bigint",
        "summed_diff": "decimal(21,2)",
    },
)
LIVE_CODE_MISSING = Table(
    "live_code_missing",
    {
        "period_start": "timestamp_ntz",
        "total_count": "bigint",
        "missing_count": "bigint",
        "percent_missing": "int",
    },
    split_by="period_start",
)


def keep_mode_share(
    weighings: DataFrame, target: FolderTarget, every: str | None = None
) -> StreamingQuery:
    """Maintain daily mode shares. A new row changes the share of every mode on its scale."""
    table = target.table(LIVE_MODE_SHARE)

    def write_batch(updates_df: DataFrame) -> None:
        def merge_counts(existing_df: DataFrame) -> DataFrame:
            # Counts only increase, so the maximum is the latest value.
            return with_percentages(
                existing_df.drop("percentage")
                .unionByName(updates_df)
                .groupBy("report_date", "scale_no", "mode_code")
                .agg(F.max("total_day").alias("total_day"))
            )

        table.revise(LIVE_MODE_SHARE.partitions_of(updates_df), merge_counts)

    return start_foreach_batch(
        table, mode_counts(weighings), write_batch, every, "update"
    )


def keep_tare_sample(
    weighings: DataFrame, target: FolderTarget, every: str | None = None
) -> StreamingQuery:
    """Maintain a balanced sample of tare readings per 30-minute tumbling window.

    A reading excluded from a sample can never qualify later, so the stored sample is the only
    state needed: it is unioned with each batch and resampled.
    """
    table = target.table(LIVE_TARE_SAMPLE)

    def write_batch(batch_df: DataFrame) -> None:
        def resample(existing_df: DataFrame) -> DataFrame:
            candidates_df = existing_df.drop("sample_position").unionByName(batch_df)
            return balanced_sample(
                first_n_per_scale(candidates_df, ["slot_start"]), ["slot_start"]
            )

        table.revise(LIVE_TARE_SAMPLE.partitions_of(batch_df), resample)

    slot = slot_start(col("dt_created"), HALF_HOUR)
    return start_foreach_batch(
        table,
        tare_candidates(weighings).withColumn("slot_start", slot),
        write_batch,
        every,
    )


def keep_agreement(
    weighings: DataFrame, target: FolderTarget, every: str | None = None
) -> StreamingQuery:
    """Maintain daily agreement between the twin scales, counting each element once per date.

    Each batch merges its maximum weights into the affected buckets and recomputes their totals.
    A later, heavier reading can therefore invalidate a match, and batch replays are idempotent.
    """
    table, weights_table, totals_table = map(
        target.table, (LIVE_AGREEMENT, TWIN_WEIGHTS, BUCKET_TOTALS)
    )
    keys = ["lane", "report_date", "element_id"]
    scale_by_column = {
        "first_weight": TWIN_SCALES.first,
        "second_weight": TWIN_SCALES.second,
    }
    weight_diff = col("first_weight") - col("second_weight")
    matched_diff = when(within_tolerance(weight_diff, TWIN_SCALES), weight_diff)

    def write_batch(batch_df: DataFrame) -> None:
        def merge_weights(existing_df: DataFrame) -> DataFrame:
            new_df = batch_df.groupBy(*keys).agg(
                *[
                    max_weight_on_scale(scale_no).alias(c)
                    for c, scale_no in scale_by_column.items()
                ]
            )
            return (
                existing_df.unionByName(new_df)
                .groupBy(*keys)
                .agg(*[F.max(c).alias(c) for c in scale_by_column])
            )

        date_by_bucket = dict(
            batch_df.select("lane", "report_date").distinct().collect()
        )
        weights_table.revise(list(date_by_bucket), merge_weights)
        per_bucket = weights_table.read(list(date_by_bucket)).groupBy(
            "lane", "report_date"
        )
        counts = count("*").alias("all_rec"), count(matched_diff).alias("matched")
        totals_table.upsert(
            per_bucket.agg(*counts, F.sum(matched_diff).alias("summed_diff")), ["lane"]
        )
        per_date = totals_table.read(set(date_by_bucket.values())).groupBy(
            "report_date"
        )
        table.replace(
            per_date.agg(
                F.sum("all_rec").alias("all_rec"),
                F.sum("matched").alias("matched"),
                percent(F.sum("matched"), F.sum("all_rec")).alias("percent_good"),
                quotient(F.sum("summed_diff"), F.sum("matched")).alias("diff"),
            )
        )

    bucket_id = pmod(shiftright("element_id", RANGE_BITS), BUCKETS_PER_DATE)
    twin_df = weighings.filter(
        on_twin_scales(TWIN_SCALES) & isnotnull("element_id")
    ).select("*", report_date())
    bucketed_df = twin_df.withColumn("lane", concat_ws("_", "report_date", bucket_id))
    return start_foreach_batch(table, bucketed_df, write_batch, every)


def keep_code_missing_rate(
    carcasses: DataFrame, target: FolderTarget, every: str | None = None
) -> StreamingQuery:
    """Maintain the missing-code rate over 30-minute windows that slide every 10 minutes."""
    table = target.table(LIVE_CODE_MISSING)
    sliding_window = window("dt_created", "30 minutes", "10 minutes")
    rates_df = code_missing_by(filter_identified(carcasses), sliding_window).select(
        col("window.start").alias("period_start"),
        col("total_hist").alias("total_count"),
        col("missing_hist").alias("missing_count"),
        "percent_missing",
    )
    return start_foreach_batch(
        table, rates_df, lambda df: table.upsert(df, ["period_start"]), every, "update"
    )
