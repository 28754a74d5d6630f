"""Boundary-value tests for the named queries, using small inputs and hand-computed results."""

import math
from decimal import Decimal as D

import pytest

from steelyard.functions.clock import DAY
from steelyard.plans import get_named_queries
from tests.comparing import collect_sorted_rows
from tests.tables import at, make_weighing

T = at("04-14 08:00")
TODAY = T.date()


@pytest.fixture
def result(spark, source_of):
    return lambda name, **tables: collect_sorted_rows(
        get_named_queries()[name](spark, source_of(**tables).folder)
    )


def make_numbered_weighings(*rows) -> list[tuple]:
    """Build weighings with sequential ids from 1 and append a duplicate of the first."""
    weighings = [
        make_weighing(weighing_id, *row) for weighing_id, row in enumerate(rows, 1)
    ]
    return weighings + weighings[:1]


# Element 1's weights differ by exactly the tolerance, with the paired weighing on the next date.
# Elements 2 and 3 just exceed it, one in each direction. Elements 4 to 7 have no valid pair.
TWIN_WEIGHINGS = make_numbered_weighings(
    *[(1, 48, T, 90), (1, 48, T, 105), (1, 49, T + DAY, 100)],
    *[(2, 48, T, "105.01"), (2, 49, T, 100), (3, 48, T, "94.99"), (3, 49, T, 100)],
    *[
        (4, 49, T),
        (5, 48, T),
        (6, 48, T, 100, 1),
        (6, 49, T),
        (7, 48, T),
        (7, 49, T, None),
    ],
    (None, 48, T - DAY),
)


def test_daily_scorecard_metrics(result):
    exported = [(1, None, T), (1, None, T), (2, "", T), (None, None, T + 2 * DAY)]
    assert result(
        "plant_daily_scorecard", weighings=TWIN_WEIGHINGS, carcasses=exported
    ) == [
        (TODAY - DAY, 1, 100, 10.0, 0, None, 0, None),
        (TODAY, 13, D("92.31"), 10.0, 7, D("14.29"), 3, 66),
        (TODAY + DAY, 1, 100, 10.0, 1, 0, 0, None),
        (TODAY + 2 * DAY, 0, None, None, 0, None, 0, None),
    ]


def test_weight_bands_round_down(result):
    pairs = [(0, -1), ("102.5", "97.5"), (105, "110.01")]
    rows = make_numbered_weighings(
        *[(n, s, T, w) for n, pair in enumerate(pairs) for s, w in zip((48, 49), pair)]
    )
    assert result("agreement_limits_by_weight", weighings=rows) == [
        (-10, 1, 1, 1, 1, 1, 1),
        (100, 2, 1, D("-0.01"), D("-5.01"), D("-5.01"), 5),
    ]


def test_scales_are_compared_within_a_date(result):
    rows = make_numbered_weighings(
        (1, 11, T, 105), (1, 90, T), (2, 11, T, "105.01"), (2, 90, T), (1, 22, T + DAY)
    )
    assert result("all_scale_pair_agreement", weighings=rows) == [
        (TODAY, 11, 90, 2, 1, 50, D("5.01"))
    ]


def test_rollup_distinguishes_null_mode_from_subtotal(result):
    sunday = at("04-11 23:59:59.999999")
    monday = at("04-12 00:00")
    rows = make_numbered_weighings(
        (1, 22, sunday, 1, None), (1, 22, monday), (1, 11, monday)
    )
    week1, week2 = at("04-05").date(), monday.date()
    assert result("mode_share_rollup", weighings=rows) == [
        *[
            ("all", None, None, None, 2, D("66.67")),
            ("all", None, None, 3, 1, D("33.33")),
        ],
        *[
            ("scale", None, 22, None, 2, D("66.67")),
            ("scale", None, 22, 3, 1, D("33.33")),
        ],
        *[("week", week1, None, None, 2, 100), ("week", week2, None, 3, 1, 100)],
        *[
            ("week_scale", week1, 22, None, 2, 100),
            ("week_scale", week2, 22, 3, 1, 100),
        ],
    ]


def test_baseline_covers_previous_seven_days(result):
    history = [(1, 22, T - 8 * DAY, 1, 1), (1, 22, T - 7 * DAY)]
    rows = make_numbered_weighings(*history, (1, 22, T), (1, 22, T, 1, None))
    shifts = [row[2:] for row in result("mode_mix_shift", weighings=rows)]
    assert shifts == [(2, 0, None), (1, 2, 100), (2, 1, 50)]


def test_transitions_are_ordered_by_time_then_id(result):
    rows = make_numbered_weighings(
        (1, 22, T), (1, 22, T, 1, None), (1, 22, T - DAY), (1, 26, T)
    )
    assert result("mode_transitions", weighings=rows) == [
        (22, 3, None, 1, 50),
        (22, 3, 3, 1, 50),
    ]


def test_episode_requires_three_distinct_weighings(result):
    short_run = [(1, 26, T, 1, 1), (2, 26, T, 1, 1)]
    long_run = [(1, 22, T - DAY, 1, 1), (1, 22, T, 1, None), (None, 22, T, 1, 0)]
    rows = make_numbered_weighings(*short_run, *long_run, (1, 22, T))
    assert result("off_mode_episodes", weighings=rows) == [(22, 3, T - DAY, T, 3, 1, T)]


def test_transit_uses_first_weighings_and_excludes_negative_durations(result):
    rows = make_numbered_weighings(
        *[(1, 22, T), (1, 26, T, 99), (1, 26, T + DAY, 50)],
        *[
            (2, 22, T),
            (2, 26, "04-14 08:00:01.999999", "98.99"),
            (3, 22, T),
            (3, 26, T - DAY),
        ],
    )
    assert result("scale_transit_and_loss", weighings=rows) == [
        (TODAY, 22, 26, 2, 0, 1999, 200, D("197.99"), D("1.01"))
    ]


def test_weight_is_implausible_above_25_percent_deviation(result):
    weights = {
        1: (75, 100, 125),
        2: ("74.99", 100, "125.01"),
        3: (100, 200),
        0: (1, 100, 200),
    }
    rows = make_numbered_weighings(
        *[(n, s, T, w) for n in weights for s, w in zip((22, 26, 27), weights[n])]
    )
    assert result("implausible_weights", weighings=rows) == [
        (TODAY, 2, 22, D("74.99"), 100, "too_light"),
        (TODAY, 2, 27, D("125.01"), 100, "too_heavy"),
    ]


def test_frozen_run_requires_four_distinct_elements(result):
    frozen_run = [
        (1, 22, T),
        (9, 22, T, 7, 1),
        (None, 22, T),
        (2, 22, T),
        (3, 22, T),
        (0, 22, T + DAY),
    ]
    rows = make_numbered_weighings(
        *frozen_run, *[(element, 26, T) for element in (1, 2, 3, 3, None)]
    )
    assert result("frozen_weight_runs", weighings=rows) == [
        (22, 1, T, T + DAY, 100, 5, 4)
    ]


def test_visit_ends_when_gap_exceeds_one_minute(result):
    successful_reweigh = [(1, 22, "04-14 23:59:30", 1, None), (1, 22, "04-15 00:00:30")]
    rows = make_numbered_weighings(
        (2, 22, T, 1, 1), (2, 22, "04-14 08:01:00.000001"), *successful_reweigh
    )
    assert result("reweigh_rates", weighings=rows) == [
        (TODAY, 22, 3, 1, 1, 1, D("33.33"))
    ]


def test_panel_forward_fills_last_tare(result):
    rows = make_numbered_weighings(
        *[(1, 22, T, 1, 3, tare) for tare in (12.0, 11.0, math.nan)]
    )
    assert [row[2:] for row in result("tare_panel_series", weighings=rows)] == [
        *[(0, None, None, None, None)] * 16,
        (2, 11, 12, 11.5, 11),
        *[(0, None, None, None, 11)] * 31,
    ]


def test_tare_is_outlier_when_modified_z_score_exceeds_threshold(result):
    tares = {22: (4.75, 9.0, 9.5, 10.0, 10.5, 11.0, 15.125), 26: (10.0, 10.0, 99.0)}
    rows = make_numbered_weighings(
        *[
            (1, scale, T, 1, 3, tare)
            for scale, values in tares.items()
            for tare in values
        ]
    )
    assert result("tare_outliers", weighings=rows) == [
        (1, 22, TODAY, 4.75, 10, 1, pytest.approx(-3.541125))
    ]


def test_classifies_codes_by_read_quality(result):
    # The codes are synthetic, and most are deliberately corrupted.
    exported = [
        (1, code, T) for code in (None, "", "  ", "a\n", "\U0001f416", "A ", "a", "A ~")
    ]
    exported.append((None, "", T))
    assert [row[1:] for row in result("code_read_quality", carcasses=exported)] == [
        *[("blank", 2, 25, 2), ("garbled", 2, 25, 2), ("missing", 1, D("12.5"), None)],
        *[("plain", 1, D("12.5"), 3), ("untidy", 2, 25, 2)],
    ]


def test_code_recovery_requires_strictly_later_timestamp(result):
    later = at("04-14 08:00:00.001999")
    exported = [(1, None, T), (1, "A", T), (1, "B", later), (1, "", later)]
    exported += [(2, None, T), (2, "A", T)]
    assert result("code_recovery_times", carcasses=exported) == [
        (1, T, later, "", 1),
        (2, T, None, None, None),
    ]


def test_normalizes_only_ascii_case_and_spaces(result):
    matching = [
        (2, " ab", T),
        (2, " ab", T),
        (1, "AB ", T),
        (0, "aB", T + DAY),
        (None, "AB", T - DAY),
    ]
    non_matching = [(3, "\tAB", T), (1, "ä", T), (2, "Ä", T), (1, "", T), (2, " ", T)]
    assert result("shared_codes", carcasses=matching + non_matching) == [
        ("AB", 3, 4, T, T + DAY, 1)
    ]


def test_element_trace(result):
    rows = make_numbered_weighings(
        (1, 48, T), (1, 22, T, 5, 1), (1, 90, T - DAY), (1, 48, T + DAY, 99)
    )
    exported = [(1, "Z", T), (1, "a", T), (1, None, T + DAY), (2, "B", T)]
    assert result("element_trace", weighings=rows, carcasses=exported) == [
        (1, 4, T - DAY, T + DAY, "90>22>48", None, None, None, 100, None, "a")
    ]


def test_export_weight_uses_latest_weighing_as_of_export_time(result):
    rows = make_numbered_weighings(
        (1, 49, T), (1, 48, T, 99), (1, 49, T, 98, 1), (1, 49, "04-14 08:00:00.000001")
    )
    exported = [(1, "A", T), (1, "A", T), (1, None, T - DAY), (None, "B", T)]
    assert result("carcass_weight_at_export", weighings=rows, carcasses=exported) == [
        (None, "B", T, None, None, None, None),
        (1, None, T - DAY, None, None, None, None),
        *[(1, "A", T, 2, 48, 99, T)] * 2,
    ]


def test_record_falls_in_three_sliding_windows(result):
    exported = [
        (1, None, T),
        (1, None, T),
        (2, "", at("04-14 07:59:59.999999")),
        (None, None, T),
    ]
    assert result("stream_code_missing_rate", carcasses=exported) == [
        (at("04-14 07:30"), 1, 0, 0),
        (at("04-14 07:40"), 3, 2, 66),
        (at("04-14 07:50"), 3, 2, 66),
        (at("04-14 08:00"), 2, 2, 100),
    ]


def test_zero_and_empty_string_are_not_counted_as_null(result):
    exported = [(0, "", T), (0, " ", T), (None, "", T)]
    assert result("source_completeness_profile", carcasses=exported) == [
        ("carcasses", TODAY, "element_id", 3, 1, 1, D("33.33")),
        ("carcasses", TODAY, "matrix_karkas", 3, 0, 2, 0),
    ]


def test_poll_misses_rows_more_than_30_minutes_late(result):
    late_rows = [(1, 22, "04-14 23:30"), (1, 22, "04-14 23:29:59.999999")]
    rows = make_numbered_weighings((1, 11, "04-15 00:00"), *late_rows)
    assert result("late_arrival_audit", weighings=rows) == [
        (TODAY, 22, 2, 1, 2, 1_800_000),
        (TODAY + DAY, 11, 1, 0, 0, 0),
    ]


def test_tare_board_reconciliation_tolerates_only_subsecond_truncation(result):
    rows = make_numbered_weighings(*[(1, 22, "04-14 08:00:00.999999", 1, 3, None)] * 3)
    board = [(1, 22, None, T), (2, 22, None, T), (2, 22, 0.0, T), (2, 26, None, T)]
    board += [(3, 22, None, at("04-14 08:00:01")), (9, 22, None, T)]
    assert result("tare_board_reconciliation", weighings=rows, tare_board=board) == [
        (2, "scale_differs", 3, 2),
        (3, "time_differs", 1, 1),
        (9, "no_source", 1, 1),
    ]


def test_export_reconciliation_counts_only_twin_scale_weighings(result):
    rows = make_numbered_weighings(
        (0, 48, T), (1, 22, T - DAY), (2, 49, T, None, None), (3, 48, T)
    )
    exported = [(1, None, T), (2, None, T - DAY), (3, "", T), (None, None, T)]
    assert result(
        "weighed_exported_reconciliation", weighings=rows, carcasses=exported
    ) == [
        (0, "not_exported", 2, 0, T),
        (1, "not_weighed", 0, 1, T),
        (2, "never_coded", 1, 1, T - DAY),
    ]


def test_fault_interval_includes_both_endpoints(result):
    rows = make_numbered_weighings(
        (1, 22, T, 105), (1, 22, "04-14 08:00:00.000001"), (2, 22, T - DAY), (1, 26, T)
    )
    events = [
        (7, 22, T - DAY, T, "drift"),
        (5, 22, T, T - DAY, ""),
        (1, 26, T, None, None),
    ]
    assert result("fault_exposed_items", weighings=rows, service_events=events * 2) == [
        (1, 22, 1, 5, 105, 100),
        (2, 22, 1, 7, 100, None),
    ]


def test_service_event_reports_before_during_and_after_phases(result):
    during_event = [
        (1, 22, T, 1, 3, 12.0),
        (1, 22, T, 1, 3, 11.0),
        (1, 22, T, 1, None, 1.0),
    ]
    rows = make_numbered_weighings(
        *during_event,
        (1, 22, T + DAY, 1, 3, math.inf),
        (1, 22, "04-13 07:59:59.999999"),
    )
    events = [(1, 22, T, None, None)] * 2
    assert result("service_event_review", weighings=rows, service_events=events) == [
        (1, "after", 22, None, 1, 100, None),
        (1, "before", 22, None, 0, None, None),
        (1, "during", 22, None, 3, D("66.67"), 11),
    ]
