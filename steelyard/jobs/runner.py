"""Scheduler entry point that runs jobs for a given run time and records each load's outcome."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from steelyard.functions.clock import timestamp_literal
from steelyard.jobs import LoadResult
from steelyard.jobs.daily import load_agreement, load_code_report, load_mode_share
from steelyard.jobs.tare_board import poll_tare
from steelyard.sinks import Target
from steelyard.sources import Source
from steelyard.sources.schemas import Table

log = logging.getLogger(__name__)

Load = Callable[[Source, Target, datetime], LoadResult]

# Maps each job name to its load functions, keyed by target name.
JOBS: dict[str, dict[str, Load]] = {
    "daily_scale": {"agreement": load_agreement, "mode_share": load_mode_share},
    "tare_sample": {"tare_sample": poll_tare},
    "code_report": {"code_report": load_code_report},
}

# One row per attempt. The status is 'loaded', 'empty' or 'failed'; the error is empty on success.
RUN_RECORD = Table(
    "run_record",
    {
        "run_time": "timestamp_ntz",
        "target_name": "string",
        "attempt": "int",
        "rows_produced": "bigint",
        "run_status": "string",
        "error": "string",
    },
    split_by="run_time",
)
FAILED = "failed"


def run_jobs(
    source: Source,
    target: Target,
    run_time: datetime,
    jobs: Sequence[str] = tuple(JOBS),
) -> DataFrame:
    """Run the loads in `jobs` that are not yet recorded as finished for `run_time`.

    A failed or empty load does not stop the others. Return the result of `get_run_outcomes`.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {list(JOBS)}")
    run_log = target.table(RUN_RECORD)
    prior_outcomes = {
        row.target_name: row
        for row in get_run_outcomes(target, run_time, jobs).collect()
    }
    for name, load in _get_loads(jobs).items():
        last_outcome = prior_outcomes.get(name)
        if last_outcome and last_outcome.run_status != FAILED:
            log.info("%s is already finished for %s", name, run_time)
            continue
        outcome = _attempt_load(load, source, target, run_time)
        log.info("%s for %s: %s", name, run_time, outcome["run_status"])
        attempt = last_outcome.attempt + 1 if last_outcome else 1
        run_log.append(
            RUN_RECORD.one_row(
                target.spark,
                run_time=run_time,
                target_name=name,
                attempt=attempt,
                **outcome,
            )
        )
    return get_run_outcomes(target, run_time, jobs)


def get_run_outcomes(
    target: Target, run_time: datetime, jobs: Sequence[str] = tuple(JOBS)
) -> DataFrame:
    """Return the latest attempt of each load in `jobs` for `run_time`."""
    run_log = target.table(RUN_RECORD).read([run_time.date()])
    in_jobs = col("target_name").isin(*_get_loads(jobs))
    return get_latest_attempts(
        run_log.filter((col("run_time") == timestamp_literal(run_time)) & in_jobs)
    )


def get_latest_attempts(run_log: DataFrame) -> DataFrame:
    """Return the latest attempt for each run time and target."""
    return (
        run_log.groupBy("run_time", "target_name")
        .agg(max_by(struct(*RUN_RECORD.columns), "attempt").alias("latest"))
        .select("latest.*")
    )


def _get_loads(jobs: Sequence[str]) -> dict[str, Load]:
    return {name: load for job in jobs for name, load in JOBS[job].items()}


def _attempt_load(
    load: Load, source: Source, target: Target, run_time: datetime
) -> dict:
    try:
        result = load(source, target, run_time)
        row_count = result.rows.count()
    except Exception as error:
        log.exception("a load for %s failed", run_time)
        return {"run_status": FAILED, "error": f"{type(error).__name__}: {error}"}
    status = "loaded" if row_count else "empty"
    return {"rows_produced": row_count, "run_status": status, "error": result.shortfall}
