"""Streaming results match the batch results regardless of micro-batch boundaries or restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from steelyard.plans import load_reference_sql
from steelyard.plans.live import queries
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import WEIGHINGS
from steelyard.streaming.catalog import STREAMS
from steelyard.streaming.dashboards import TWIN_WEIGHTS
from steelyard.streaming.monitors import ACTIVITY_CELLS, MATCHED_SPANS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.interruptions import list_table_files, interrupted_at, corrupt_files
from tests.odd_tables import generate_edge_case_tables
from tests.tables import at, append_table_file, make_weighing

BATCH_REFERENCE_SQL = {
    "history": "SELECT DISTINCT * FROM weighings",
    "mode_share": load_reference_sql(queries.stream_mode_share),
    "tare_sample": load_reference_sql(queries.stream_tare_sample),
    "agreement": load_reference_sql(queries.stream_scale_agreement),
    "code_missing": load_reference_sql(queries.stream_code_missing_rate),
    "unpartnered": load_reference_sql(queries.stream_unpartnered_weighings),
    "activity": load_reference_sql(queries.stream_scale_activity_sessions),
    "status": load_reference_sql(queries.stream_scale_status),
}


@pytest.fixture
def arrive(spark, tmp_path, target):
    """Return a helper that appends weighings, restarts a stream and collects its output table."""
    source = FolderSource(spark, tmp_path / "inbox")

    def append_and_drain(name, *rows):
        append_table_file(source.folder, WEIGHINGS, rows)
        return collect_sorted_rows(STREAMS[name].drain(source, target))

    return append_and_drain


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_failures_and_replays(source_of, target, name):
    stream, source = STREAMS[name], source_of()
    rows = generate_edge_case_tables(seed=2)[stream.reads.name]
    append_table_file(source.folder, stream.reads, rows[0::3])
    stream.drain(source, target)

    append_table_file(source.folder, stream.reads, rows[1::3])
    for failure_mode in ({"written": True}, {"losing_partitions": True}):
        with interrupted_at(stream.keeps, **failure_mode):
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                stream.drain(source, target)

    append_table_file(source.folder, stream.reads, rows[2::3])
    result_df = stream.drain(source, target, files_per_batch=1)
    assert_matches_sql(result_df, source.folder, BATCH_REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(set(STREAMS) - {"code_missing", "status"}))
def test_micro_batch_does_not_rewrite_other_date_partitions(arrive, target, name):
    arrive(name, make_weighing(1, 1, 48, "04-01 08:00"))
    initial_files = list_table_files(target, STREAMS[name].keeps)
    assert len(arrive(name, make_weighing(2, 2, 48, "04-09 08:00"))) == 2
    assert (
        list_table_files(target, STREAMS[name].keeps, "2021-04-01")
        == initial_files
        != set()
    )


@pytest.mark.parametrize(
    ("name", "side_table", "far"),
    [
        ("agreement", TWIN_WEIGHTS, make_weighing(1, 10_000_000, 49, "04-14 08:00")),
        ("unpartnered", MATCHED_SPANS, make_weighing(1, 7, 49, "04-14 06:30")),
        ("activity", ACTIVITY_CELLS, make_weighing(1, 7, 49, "04-01 08:00")),
    ],
)
def test_small_batches_prune_and_compact_state_partitions(
    arrive, target, name, side_table, far
):
    arrive(name, far)
    unrelated_files = list_table_files(target, side_table)
    arrive(name, make_weighing(2, 7, 49, "04-14 08:10"))
    corrupt_files(unrelated_files)
    for weighing_id in range(3, 6):
        arrive(name, make_weighing(weighing_id, 7, 49, f"04-14 08:3{weighing_id}"))
    assert len(list_table_files(target, side_table) - unrelated_files) == 1


def test_late_row_shortens_gap_before_session_weeks_later(arrive):
    arrive(
        "activity",
        *[make_weighing(day, 1, 22, f"03-{day} 08:00") for day in (10, 30, 31)],
    )
    sessions = arrive("activity", make_weighing(1, 1, 22, "03-18 08:00"))
    assert [row[-1] and row[-1] / 86_400_000 for row in sessions] == [None, 8, 12, 1]


def test_late_partner_retracts_alert_across_midnight(arrive):
    expected_alerts = [(1, 7, at("04-13 23:59:30"))]
    assert (
        arrive("unpartnered", make_weighing(1, 7, 48, "04-13 23:59:30"))
        == expected_alerts
    )
    assert (
        arrive("unpartnered", make_weighing(2, 7, 49, "04-14 00:00:30.000001"))
        == expected_alerts
    )
    assert arrive("unpartnered", make_weighing(3, 7, 49, "04-14 00:00:30")) == []


def test_late_heavier_reading_invalidates_match(arrive):
    pair = make_weighing(1, 7, 48, "04-14 08:00", 101), make_weighing(
        2, 7, 49, "04-14 08:00", 100
    )
    assert arrive("agreement", *pair)[0][1:] == (1, 1, 100, 1)
    assert arrive("agreement", make_weighing(3, 7, 48, "04-14 07:00", 106))[0][1:] == (
        1,
        0,
        0,
        None,
    )


def test_late_row_merges_sessions_across_dates(arrive):
    initial_rows = make_weighing(1, 1, 22, "04-13 23:50"), make_weighing(
        2, 1, 22, "04-14 00:10", mode=1
    )
    assert [row[-1] for row in arrive("activity", *initial_rows)] == [
        None,
        20 * 60 * 1000,
    ]
    assert arrive("activity", make_weighing(3, 1, 22, "04-14 00:00")) == [
        (22, at("04-13 23:50"), at("04-14 00:10"), 3, 2, None)
    ]


def test_ingests_file_with_old_modification_time(source_of, target):
    source = source_of(weighings=[make_weighing(1, 1, 48, "04-14 08:00")])
    stream = STREAMS["history"]
    stream.drain(source, target)
    late_file = append_table_file(
        source.folder, WEIGHINGS, [make_weighing(2, 1, 48, "03-01 08:00")]
    )
    os.utime(late_file, (at("03-01").timestamp(),) * 2)
    assert stream.drain(source, target).count() == 2


def test_stream_starts_on_empty_source_and_processes_new_files(spark, tmp_path, target):
    (tmp_path / "weighings.parquet").mkdir()
    source = FolderSource(spark, tmp_path)
    stream = STREAMS["status"]
    query = stream.start(source, target, every="100 milliseconds")
    try:
        for row in make_weighing(1, 1, 48, "04-14 08:00"), make_weighing(
            2, 1, 48, "04-14 09:00", mode=None
        ):
            append_table_file(source.folder, WEIGHINGS, [row])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(target.table(stream.keeps).read()) == [
        (48, 2, at("04-14 09:00"), None, 10.0, at("04-14 08:00"))
    ]
