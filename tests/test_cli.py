"""Tests for the command-line interface."""

import pytest

from steelyard import cli
from steelyard.jobs.register import REGISTER
from steelyard.operators.traceability import build_register_entries
from steelyard.sinks.folder import FolderTarget
from steelyard.sinks.tables import AGREEMENT, MODE_SHARE
from steelyard.sources.schemas import CARCASSES, WEIGHINGS
from tests.comparing import collect_sorted_rows
from tests.interruptions import list_table_files, corrupt_files
from tests.tables import at, make_dataframe, make_weighing
from tests.worked_example import TABLES, WEIGHING_ROWS, YESTERDAY

NOON_RUN_TIME_ARGS = ["--run-time", "2021-04-15 12:00"]


@pytest.fixture
def places(source_of, target) -> list[str]:
    return ["--source", source_of(**TABLES).folder, "--target", target.folder]


def test_run_loads_all_jobs(places, target, capsys):
    assert cli.main(["run", *places, *NOON_RUN_TIME_ARGS]) == 0
    assert "7 | 4 | 2 | 50 | 2021-04-14" in capsys.readouterr().out
    assert target.table(MODE_SHARE).read().count() == 6


def test_register_loads_historical_and_late_arriving_records(spark, tmp_path, target):
    plant = FolderTarget(spark, tmp_path / "plant")
    initial_rows = [
        (1, "A", at("01-05 08:00")),
        (2, None, at("04-14 08:00")),
        (4, "D", at("03-03 08:00")),
    ]
    late_rows = [(2, "B", at("01-05 09:00")), (3, None, at("01-01 08:00"))]
    for batch in (initial_rows, late_rows, []):
        plant.table(CARCASSES).append(make_dataframe(spark, batch, CARCASSES))
        assert (
            cli.main(["register", "--source", plant.folder, "--target", target.folder])
            == 0
        )
        corrupt_files(list_table_files(plant, CARCASSES, "2021-03-03"))
    expected_df = build_register_entries(
        make_dataframe(spark, initial_rows + late_rows, CARCASSES)
    )
    assert collect_sorted_rows(target.table(REGISTER).read()) == collect_sorted_rows(
        expected_df
    )


def test_restatement_after_daily_load_reports_only_actual_changes(source_of, target):
    duplicate = make_weighing(1, 1, 48, "04-14 08:00")
    other = make_weighing(2, 2, 48, "04-14 09:00", mode=1)
    tare_update = (1, False, *make_weighing(1, 1, 48, "04-14 08:00", tare=11.0))
    source = source_of(
        weighings=[duplicate, duplicate, other], weighing_changes=[tare_update]
    )
    location_args = ["--source", source.folder, "--target", target.folder]
    assert (
        cli.main(["run", *location_args, *NOON_RUN_TIME_ARGS, "--jobs", "daily_scale"])
        == 0
    )
    assert cli.main(["restate-mode-share", *location_args]) == 0
    assert [
        row[2:4] for row in collect_sorted_rows(target.table(MODE_SHARE).read())
    ] == [(1, 1), (3, 2)]


@pytest.mark.parametrize("filling", [["land"], ["stream", "history"]])
def test_extract_does_not_overwrite_full_history(places, target, caplog, filling):
    assert cli.main([*filling, *places]) == 0
    files_before = list_table_files(target, WEIGHINGS)
    assert cli.main(["extract", *places, *NOON_RUN_TIME_ARGS]) == 1
    assert (
        "holds more than extracts" in caplog.text
        and list_table_files(target, WEIGHINGS) == files_before
    )


def test_incomplete_report_exits_with_error(places):
    assert (
        cli.main(["run", *places, "--jobs", "code_report", "--run-time", "2021-01-01"])
        == 1
    )


@pytest.mark.parametrize("command", cli.MAINTENANCE_COMMANDS)
def test_maintenance_command_succeeds(places, command):
    run_time_args = NOON_RUN_TIME_ARGS if command in ("catch-up", "extract") else []
    assert cli.main([command, *places, *run_time_args]) == 0


@pytest.mark.parametrize("table", [AGREEMENT, MODE_SHARE])
def test_backfill_matches_daily_load(places, target, table):
    command = f"backfill-{table.name.replace('_', '-')}"
    assert cli.main([command, *places, "--period", "2021-04-01..2021-04-14"]) == 0
    backfilled_rows = collect_sorted_rows(target.table(table).read())
    assert cli.main(["run", *places, *NOON_RUN_TIME_ARGS, "--jobs", "daily_scale"]) == 0
    assert (
        collect_sorted_rows(target.table(table).read([YESTERDAY]))
        == backfilled_rows
        != []
    )


def test_job_outcomes_are_written_to_log_file(places, tmp_path):
    cli.main(
        [
            "run",
            *places,
            *NOON_RUN_TIME_ARGS,
            "--jobs",
            "code_report",
            "--log-dir",
            f"{tmp_path}/logs",
        ]
    )
    [log_file] = (tmp_path / "logs").glob("????-??-??_run.log")
    assert "the code report for 2021-04-14 is complete" in log_file.read_text()


def test_stream_stops_after_processing_available_data(places, target):
    assert cli.main(["stream", "history", *places]) == 0
    assert collect_sorted_rows(target.table(WEIGHINGS).read()) == WEIGHING_ROWS


@pytest.mark.parametrize("source", ["db:unknown", "no-such-folder"])
def test_invalid_source_is_reported(spark, target, caplog, source):
    assert cli.main(["land", "--source", source, "--target", target.folder]) == 1
    assert source.removeprefix("db:") in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        ["land", "--source", "in", "--target", "db:board"],
        [
            "land",
            "--source",
            "in",
            "--target",
            "out",
            "--period",
            "2021-04-02..2021-04-01",
        ],
        [
            "run",
            "--source",
            "in",
            "--target",
            "out",
            "--run-time",
            "2021-04-15 12:00+02:00",
        ],
        ["run", "--source", "in", "--target", "out", "--jobs", "tare"],
    ],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
