"""Tests for the three scheduled jobs and their runner, using the worked example data."""

import logging

import pytest

from steelyard.functions.clock import DAY
from steelyard.jobs.runner import JOBS, RUN_RECORD, run_jobs
from steelyard.sinks.tables import AGREEMENT, CODE_REPORT, MODE_SHARE
from steelyard.sources import RoutingSource
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import TARE_BOARD, WEIGHINGS, SourceError
from tests.comparing import collect_sorted_rows
from tests.interruptions import list_table_files, interrupted_at
from tests.tables import at
from tests.worked_example import RUN_TIME, TABLES


@pytest.fixture
def source(source_of):
    return source_of(**TABLES)


def collect_job_statuses(outcomes) -> dict:
    return {
        row.target_name: (row.run_status, row.rows_produced)
        for row in outcomes.collect()
    }


def test_idle_day_is_recorded_as_empty(source, target):
    assert collect_job_statuses(run_jobs(source, target, RUN_TIME - 3 * DAY)) == {
        "agreement": ("empty", 0),
        "mode_share": ("empty", 0),
        "tare_sample": ("empty", 0),
        "code_report": ("loaded", 1),
    }


def test_failures_are_isolated_and_rerun_retries_only_failed_targets(
    spark, source, target
):
    source_without_live_export = RoutingSource(
        source, {"live_export": FolderSource(spark, target.folder)}
    )
    with interrupted_at(AGREEMENT):
        first_run = run_jobs(source_without_live_export, target, RUN_TIME)
    assert collect_job_statuses(first_run) == {
        "agreement": ("failed", None),
        "mode_share": ("loaded", 6),
        "tare_sample": ("loaded", 5),
        "code_report": ("failed", None),
    }
    errors = dict(collect_sorted_rows(first_run.select("target_name", "error")))
    assert errors["code_report"].startswith(
        "SourceError: table live_export cannot be read"
    )
    assert not target.table(CODE_REPORT).path.exists()

    files_before = list_table_files(target, MODE_SHARE)
    second_run = run_jobs(source, target, RUN_TIME)
    assert collect_sorted_rows(
        second_run.select("target_name", "attempt", "run_status", "error")
    ) == [
        ("agreement", 2, "loaded", ""),
        ("code_report", 2, "loaded", ""),
        ("mode_share", 1, "loaded", ""),
        ("tare_sample", 1, "loaded", ""),
    ]
    assert list_table_files(target, MODE_SHARE) == files_before
    assert target.table(RUN_RECORD).read().count() == 6


def test_long_error_message_is_not_truncated(source, target, monkeypatch):
    def raise_long_error(*_):
        raise OSError("x" * 50_000)

    monkeypatch.setitem(JOBS, "failing", {"nothing": raise_long_error})
    outcome = run_jobs(source, target, RUN_TIME, ["failing"]).first()
    assert outcome.error == "OSError: " + "x" * 50_000


def test_jobs_are_selected_by_name(source, target):
    assert list(
        collect_job_statuses(run_jobs(source, target, RUN_TIME, ["tare_sample"]))
    ) == ["tare_sample"]
    with pytest.raises(ValueError, match="unknown jobs"):
        run_jobs(source, target, RUN_TIME, ["tare"])
