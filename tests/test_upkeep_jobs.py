"""Test output, idempotency and recovery of the backfill, landing, correction and register jobs."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from steelyard import workspace
from steelyard.functions.clock import DAY, Period
from steelyard.jobs import audit_trail, backfill, corrections, register
from steelyard.jobs.service import list_exposed_items
from steelyard.operators.modes import daily_mode_share
from steelyard.plans import load_reference_sql
from steelyard.plans.loads import queries
from steelyard.sinks.folder import FolderTable, FolderTarget
from steelyard.sinks.tables import AGREEMENT, CODE_MISSING, MODE_SHARE
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import CARCASSES, TARE_BOARD, WEIGHING_CHANGES, WEIGHINGS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.interruptions import Interrupted, list_table_files, interrupted_at
from tests.tables import at, make_dataframe, make_weighing
from tests.worked_example import (
    CARCASS_ROWS,
    RUN_TIME,
    TABLES,
    WEIGHING_ROWS,
    YESTERDAY,
)

STORED_WEIGHINGS = [
    make_weighing(1, 1, 48, "04-01 08:00"),
    make_weighing(2, 2, 48, "04-02 08:00"),
    make_weighing(3, 3, 48, "04-03 08:00"),
    make_weighing(4, 4, 48, "04-03 09:00", mode=1),
]
MOVED = make_weighing(2, None, 49, "04-03 07:00")
INSERTED = make_weighing(5, 5, 22, "04-05 08:00")
CHANGES = [
    (12, False, *MOVED),
    (11, True, *STORED_WEIGHINGS[1]),
    (13, True, *STORED_WEIGHINGS[3]),
    (14, False, *INSERTED),
    (15, False, *STORED_WEIGHINGS[0]),
    (16, True, *make_weighing(9, 9, 48, "04-01 09:00")),
]
EXPECTED_MERGED_WEIGHINGS = [STORED_WEIGHINGS[0], MOVED, STORED_WEIGHINGS[2], INSERTED]


@pytest.fixture
def odd_source(spark, odd_dir):
    return FolderSource(spark, odd_dir)


@pytest.mark.parametrize(
    ("job", "side_tables"),
    [
        (backfill.backfill_agreement, []),
        (backfill.backfill_mode_share, []),
        (backfill.backfill_code_missing, []),
    ],
)
def test_backfill_is_idempotent(odd_source, target, job, side_tables):
    def run_and_collect():
        result = collect_sorted_rows(job(odd_source, target))
        return [
            result,
            *(collect_sorted_rows(target.table(table).read()) for table in side_tables),
        ]

    first_result = run_and_collect()
    assert all(first_result)
    assert run_and_collect() == first_result


def test_backfill_clears_covered_dates_without_results_and_preserves_others(
    source_of, target
):
    backfill.backfill_agreement(source_of(weighings=WEIGHING_ROWS), target)
    assert target.table(AGREEMENT).read().count() == 2
    unmatched_source = source_of(weighings=WEIGHING_ROWS[2:4])
    result_df = backfill.backfill_agreement(unmatched_source, target)
    assert [row[0] for row in collect_sorted_rows(result_df)] == [YESTERDAY + DAY]


@pytest.mark.parametrize(
    "job",
    [
        backfill.backfill_agreement,
        backfill.backfill_mode_share,
        backfill.backfill_code_missing,
    ],
)
def test_incremental_backfill_matches_full_backfill(
    spark, odd_source, target, tmp_path, job
):
    # The first period ends, and the second starts, on dates without rows.
    for start, end in (("03-01", "04-04"), ("04-05", "04-13"), ("04-14", "04-30")):
        result_df = job(
            odd_source, target, Period.of_days(at(start).date(), at(end).date())
        )
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(job(odd_source, FolderTarget(spark, tmp_path / "once")))
        != []
    )


@pytest.mark.parametrize("period", [None, Period.of_days(YESTERDAY - DAY, YESTERDAY)])
def test_backfill_removes_stale_results_for_dates_without_source_rows(
    source_of, target, period
):
    daily_rows = [
        make_weighing(n, 1, 48, at("04-13 08:00") + n * DAY) for n in range(3)
    ]
    backfill.backfill_mode_share(source_of(weighings=daily_rows), target)
    result_df = backfill.backfill_mode_share(
        source_of(weighings=daily_rows[::2]), target, period
    )
    assert [row[0] for row in collect_sorted_rows(result_df)] == [
        YESTERDAY - DAY,
        YESTERDAY + DAY,
    ]


@pytest.mark.parametrize("stop", [MODE_SHARE, CODE_MISSING, backfill.COMPLETED_DATES])
def test_catch_up_loads_each_date_once_despite_interruption(source_of, target, stop):
    source = source_of(**TABLES)
    next_run_time = RUN_TIME + 2 * DAY
    backfill.catch_up(source, target, RUN_TIME)
    initial_files = list_table_files(target, MODE_SHARE) | list_table_files(
        target, CODE_MISSING
    )

    with interrupted_at(stop), pytest.raises(Interrupted):
        backfill.catch_up(source, target, next_run_time)
    assert target.table(backfill.COMPLETED_DATES).read().count() == 2

    assert collect_sorted_rows(backfill.catch_up(source, target, next_run_time)) == [
        (YESTERDAY - DAY, RUN_TIME, 0, 0, 1, 0),
        (YESTERDAY, RUN_TIME, 6, 13, 4, 2),
        (YESTERDAY + DAY, next_run_time, 6, 12, 1, 1),
        (YESTERDAY + 2 * DAY, next_run_time, 0, 0, 0, 0),
    ]
    assert initial_files <= list_table_files(target, MODE_SHARE) | list_table_files(
        target, CODE_MISSING
    )


def test_catch_up_backfills_rows_before_earliest_completed_date(source_of, target):
    backfill.catch_up(
        source_of(weighings=STORED_WEIGHINGS[2:]), target, at("04-04 12:00")
    )
    completed_df = backfill.catch_up(
        source_of(weighings=STORED_WEIGHINGS), target, at("04-04 13:00")
    )
    assert [(row[0].day, row[1].hour) for row in collect_sorted_rows(completed_df)] == [
        (1, 13),
        (2, 13),
        (3, 12),
    ]


def test_merge_rewrites_only_changed_partitions(spark, source_of, target):
    table = target.table(WEIGHINGS)
    source = source_of(weighing_changes=CHANGES)
    table.append(make_dataframe(spark, STORED_WEIGHINGS))
    unaffected_files = list_table_files(target, WEIGHINGS, "2021-04-01")

    actions_df = corrections.merge_changes(source, target).select(
        "weighing_id", "action"
    )
    assert collect_sorted_rows(actions_df) == [
        (2, "updated"),
        (4, "deleted"),
        (5, "inserted"),
    ]
    assert collect_sorted_rows(table.read()) == EXPECTED_MERGED_WEIGHINGS
    assert list_table_files(target, WEIGHINGS, "2021-04-01") == unaffected_files

    merged_files = list_table_files(target, WEIGHINGS)
    assert corrections.merge_changes(source, target).isEmpty()
    assert list_table_files(target, WEIGHINGS) == merged_files


@pytest.mark.parametrize(
    "moment", [{}, {"losing_partitions": True}, {"written": True}], ids=str
)
def test_interrupted_merge_recovers_without_data_loss(spark, source_of, target, moment):
    table = target.table(WEIGHINGS)
    source = source_of(weighing_changes=CHANGES)
    table.append(make_dataframe(spark, STORED_WEIGHINGS))
    with interrupted_at(WEIGHINGS, **moment), pytest.raises(Interrupted):
        corrections.merge_changes(source, target)
    corrections.merge_changes(source, target)
    assert collect_sorted_rows(table.read()) == EXPECTED_MERGED_WEIGHINGS


def test_merge_appends_to_insert_only_partitions(spark, source_of, target):
    late_row = make_weighing(5, None, 22, "04-01 09:00", None, None, None)
    source = source_of(weighing_changes=[(1, False, *MOVED), (2, False, *late_row)] * 2)
    table = target.table(WEIGHINGS)
    table.append(make_dataframe(spark, STORED_WEIGHINGS))
    initial_files = list_table_files(target, WEIGHINGS, "2021-04-01", "2021-04-03")

    corrections.merge_changes(source, target)
    assert collect_sorted_rows(table.read()) == [
        STORED_WEIGHINGS[0],
        MOVED,
        *STORED_WEIGHINGS[2:],
        late_row,
    ]
    assert initial_files < list_table_files(target, WEIGHINGS)


def test_merge_moves_duplicate_weighings_to_new_partition(spark, source_of, target):
    table = target.table(WEIGHINGS)
    table.append(make_dataframe(spark, STORED_WEIGHINGS + STORED_WEIGHINGS[1:2]))
    corrections.merge_changes(source_of(weighing_changes=CHANGES[:1]), target)
    assert collect_sorted_rows(table.read()) == [
        STORED_WEIGHINGS[0],
        MOVED,
        MOVED,
        *STORED_WEIGHINGS[2:],
    ]


def test_merge_interrupted_before_append_recovers_without_data_loss(
    spark, source_of, target, monkeypatch
):
    table = target.table(WEIGHINGS)
    source = source_of(weighing_changes=CHANGES[:1])
    table.append(make_dataframe(spark, STORED_WEIGHINGS))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(FolderTable, "append", Mock(side_effect=Interrupted))
        corrections.merge_changes(source, target)
    corrections.merge_changes(source, target)
    assert collect_sorted_rows(table.read()) == [
        STORED_WEIGHINGS[0],
        MOVED,
        *STORED_WEIGHINGS[2:],
    ]


def test_restatement_preserves_unaffected_dates_and_drops_empty_groups(
    spark, source_of, target
):
    table = target.table(MODE_SHARE)
    source = source_of(weighings=STORED_WEIGHINGS, weighing_changes=CHANGES)
    table.replace(daily_mode_share(make_dataframe(spark, STORED_WEIGHINGS)))
    unaffected_files = list_table_files(target, MODE_SHARE, "2021-04-01")

    assert corrections.restate_mode_share(source, target).count() == 5
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        daily_mode_share(make_dataframe(spark, EXPECTED_MERGED_WEIGHINGS))
    )
    assert list_table_files(target, MODE_SHARE, "2021-04-01") == unaffected_files
    assert corrections.restate_mode_share(source, target).isEmpty()


def test_partner_correction_restates_agreement_on_another_date(source_of, target):
    cross_date_pair = [
        make_weighing(1, 7, 48, "04-01 08:00"),
        make_weighing(2, 7, 49, "04-09 08:00", 98),
    ]
    unaffected_pair = [
        make_weighing(3, 8, 48, "04-05 08:00"),
        make_weighing(4, 8, 49, "04-05 08:00"),
    ]
    correction = (1, False, *make_weighing(2, 7, 49, "04-09 08:00", 97))
    source = source_of(
        weighings=cross_date_pair + unaffected_pair, weighing_changes=[correction]
    )
    backfill.backfill_agreement(source, target)
    unaffected_files = list_table_files(target, AGREEMENT, "2021-04-05")

    restated_df = corrections.restate_agreement(source, target)
    assert collect_sorted_rows(restated_df) == [
        (at("04-01").date(), 1, 1, 1, 1, 100, 100, 2, 3)
    ]
    assert list_table_files(target, AGREEMENT, "2021-04-05") == unaffected_files


def test_restatement_matches_full_rebuild(spark, odd_source, target):
    table = target.table(MODE_SHARE)
    backfill.backfill_mode_share(odd_source, target)
    corrections.restate_mode_share(odd_source, target)
    original_rows = collect_sorted_rows(odd_source.read(WEIGHINGS).drop("tarra"))
    changes = collect_sorted_rows(odd_source.read(WEIGHING_CHANGES).drop("tarra"))
    latest_by_id = {
        row[0]: None if is_deleted else row for _, is_deleted, *row in changes
    }
    merged_rows = [latest_by_id.get(row[0], row) for row in original_rows]
    merged_rows += [
        latest_by_id[new_id]
        for new_id in latest_by_id.keys() - {row[0] for row in original_rows}
    ]
    corrected_df = make_dataframe(
        spark, [(*row[:-1], None, row[-1]) for row in merged_rows if row]
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        daily_mode_share(corrected_df)
    )


def test_register_upsert_handles_overlapping_repeated_and_interrupted_loads(
    odd_source, target
):
    carcasses_df = odd_source.read(CARCASSES)
    normalized_hash = F.hash(*carcasses_df.columns) / 2**31
    register.update_register(carcasses_df.filter(normalized_hash < 0.3), target)
    with interrupted_at(register.REGISTER, losing_partitions=True), pytest.raises(
        Interrupted
    ):
        register.update_register(carcasses_df.filter(normalized_hash > -0.3), target)
    register_df = register.update_register(
        carcasses_df.filter(normalized_hash > -0.3), target
    )

    assert_matches_sql(
        register_df,
        odd_source.folder,
        load_reference_sql(queries.carcass_register_upsert),
    )
    quarantined_df = target.table(register.QUARANTINED_RECORDS).read()
    assert (
        collect_sorted_rows(quarantined_df)
        == collect_sorted_rows(carcasses_df.filter("element_id IS NULL").distinct())
        != []
    )


def test_later_null_code_does_not_overwrite_existing_code(source_of, target):
    register.register_carcasses(source_of(carcasses=CARCASS_ROWS), target)
    source = source_of(carcasses=[*CARCASS_ROWS, (5, None, at("04-14 08:00"))])
    register_df = register.register_carcasses(source, target)
    coded_at = at("04-13 23:59:59")
    uncoded_at = at("04-14 08:00")
    assert collect_sorted_rows(register_df.filter("element_id = 5")) == [
        (5, coded_at, uncoded_at, 2, "M5", coded_at)
    ]


def test_audit_trail_inserts_late_change_in_sequence_order(spark, target):
    def load_versions(weighings, changes):
        input_dfs = make_dataframe(spark, weighings), make_dataframe(
            spark, changes, WEIGHING_CHANGES
        )
        return [
            row[1:6]
            for row in collect_sorted_rows(
                audit_trail.update_versions(*input_dfs, target)
            )
        ]

    upsert_change = (20, False, *STORED_WEIGHINGS[0])
    delete_change = (10, True, *STORED_WEIGHINGS[0])
    assert load_versions(STORED_WEIGHINGS[:1] * 2, [upsert_change]) == [
        (1, "original", None, None, 1)
    ]
    for late_batch in (
        ([], [delete_change]),
        (STORED_WEIGHINGS[:1], [delete_change, upsert_change]),
    ):
        assert load_versions(*late_batch) == [
            (1, "original", None, 10, 1),
            (2, "deleted", 10, 20, None),
            (3, "inserted", 20, None, 1),
        ]


def load_audit_trail(target, weighings, changes) -> list[tuple]:
    input_dfs = make_dataframe(target.spark, weighings), make_dataframe(
        target.spark, changes, WEIGHING_CHANGES
    )
    return [
        row[:5]
        for row in collect_sorted_rows(audit_trail.update_versions(*input_dfs, target))
    ]


def test_audit_trail_looks_up_and_materializes_only_changed_rows(target, monkeypatch):
    row_counts = []
    materialize = workspace._stored
    lookup_spy = Mock(wraps=audit_trail.near_ids)

    def materialize_and_count(df, folder):
        materialized_df = materialize(df, folder)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(workspace, "_stored", materialize_and_count)
    monkeypatch.setattr(audit_trail, "near_ids", lookup_spy)
    assert (
        len(
            load_audit_trail(
                target, STORED_WEIGHINGS, [(10, True, *STORED_WEIGHINGS[0])]
            )
        )
        == 5
    )
    assert (max(row_counts), lookup_spy.call_count) == (2, 0)
    assert len(load_audit_trail(target, [], [(11, False, *MOVED)])) == 6
    assert (max(row_counts), lookup_spy.call_count) == (2, 1)


def test_initial_and_repeated_loads_handle_invalid_rows_consistently(target):
    # Synthetic bad data: rows with a null weighing id, and two conflicting rows with the same id.
    null_id_row = make_weighing(None, None, 48, "04-01 08:00", None, None, None)
    weighings = [
        null_id_row,
        *STORED_WEIGHINGS[:2],
        make_weighing(1, 7, 49, "04-01 08:00"),
    ] * 2
    changes = [
        (10, False, *null_id_row),
        (11, False, *MOVED),
        (12, True, *INSERTED),
    ] * 2
    assert load_audit_trail(target, [], []) == []
    initial_versions = load_audit_trail(target, weighings, changes)
    assert initial_versions == [
        (None, 1, "original", None, None),
        (1, 1, "original", None, None),
        (1, 1, "original", None, None),
        (2, 1, "original", None, 11),
        (2, 2, "updated", 11, None),
    ]
    assert load_audit_trail(target, weighings[1:4], changes) == initial_versions


def test_interrupted_initial_load_defers_changes_until_weighings_arrive(target):
    with interrupted_at(audit_trail.VERSIONS), pytest.raises(Interrupted):
        load_audit_trail(target, STORED_WEIGHINGS[1:2], [(11, False, *MOVED)])
    assert load_audit_trail(target, STORED_WEIGHINGS[:1], []) == [
        (1, 1, "original", None, None)
    ]
    assert load_audit_trail(target, STORED_WEIGHINGS[1:2], [])[1:] == [
        (2, 1, "original", None, 11),
        (2, 2, "updated", 11, None),
    ]


def test_corrected_service_log_overwrites_exposed_items(source_of, target):
    for event_kind, expected_count in (("stuck", 1), (None, 0)):
        source = source_of(
            weighings=STORED_WEIGHINGS,
            service_events=[(1, 48, STORED_WEIGHINGS[0][-1], None, event_kind)],
        )
        assert list_exposed_items(source, target).count() == expected_count
