"""Boundary tests for the business rules, with hand-calculated expected results."""

from datetime import timedelta

from steelyard.functions.clock import HOUR, MINUTE
from steelyard.operators import codes, comparison, line, sampling, tare
from steelyard.sources.schemas import CARCASSES, WEIGHING_DUMPS
from steelyard.sources.text import parse_weighing_lines
from tests.comparing import collect_sorted_rows
from tests.tables import at, make_dataframe, make_weighing


def test_parser_assigns_first_matching_status(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected_statuses = {
        " 007 ; NULL ;48;;-0.5; 1.25 ;2021-04-14 08:00:00.120": "ok",
        "   ": "blank",
        "weighing_id;element_id": "header",
        "1;2;48;3;95;10;2021-04-14 08:00:00;": "field_count",
        "1;2;48;3;95.125;10;2021-04-14 08:00:00": "bad_value",
        "1;2;2147483648;3;95;10;2021-04-14 08:00:00": "bad_value",
        "1;2;48;3;95;10;2021-04-14 08:00:00\n": "bad_value",
        ";2;48;3;95;10;2021-02-30 08:00:00": "bad_value",
        ";2;48;3;95;10;2021-04-14 08:00:00": "missing_value",
    }
    lines_df = make_dataframe(
        spark,
        [(n, "a.txt", text) for n, text in enumerate(expected_statuses)],
        WEIGHING_DUMPS,
    )
    parsed_rows = collect_sorted_rows(parse_weighing_lines(lines_df))
    assert [row[3] for row in parsed_rows] == list(expected_statuses.values())
    assert parsed_rows[0][4:] == make_weighing(
        7, None, 48, "04-14 08:00:00.120", "-0.5", None, 1.25
    )
    assert {row[4:] for row in parsed_rows[1:]} == {(None,) * 7}


def test_nearest_match_breaks_ties_by_id_and_respects_time_tolerance(spark):
    rows = [
        make_weighing(1, 7, 48, "04-14 00:00:10", 100),
        make_weighing(4, 7, 49, "04-14 00:01:10", 99),
        make_weighing(5, 7, 49, "04-13 23:59:10", 98),
        make_weighing(3, 7, 49, "04-13 23:59:10", 90),
        make_weighing(2, 7, 48, "04-14 00:02:10.000001", 100),
    ]
    assert collect_sorted_rows(
        comparison.match_nearest_twin_weighings(make_dataframe(spark, rows * 2))
    ) == [
        (1, 7, 3, -60_000, 10, False),
        (2, 7, None, None, None, None),
    ]


def test_drift_cusum_resets_after_alarm(spark):
    rows = [
        make_weighing(0, hour, scale, at("04-14 00:00") + 3 * hour * HOUR, weight)
        for hour, difference in enumerate([3, 3, 1, 1, -7])
        for scale, weight in ((48, 100 + difference), (49, 100))
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(
            comparison.detect_twin_drift(make_dataframe(spark, rows))
        )
    ] == [
        (2.5, 0, False),
        (5, 0, False),
        (5.5, 0, True),
        (0.5, 0, False),
        (0, 6.5, True),
    ]


def test_trailing_window_includes_start_and_excludes_current_timestamp(spark):
    tares = {"07:49:59": 1.0, "07:50": 2.0, "07:55": 4.0, "08:00": 3.0, "08:00:00": 9.0}
    rows = [
        make_weighing(n, 1, 22, f"04-14 {time}", tare=tares[time])
        for n, time in enumerate(tares)
    ]
    window_stats = collect_sorted_rows(
        tare.tare_trailing_deviation(make_dataframe(spark, rows * 2), 10 * MINUTE)
    )
    assert window_stats[0][3:] == (0, None, None, None, None)
    assert [row[3:] for row in window_stats[3:]] == [
        (2, 3.0, 2.0, 4.0, False),
        (2, 3.0, 2.0, 4.0, True),
    ]


def test_replayed_polls_respect_interval_and_lookback(spark):
    weighings = make_dataframe(
        spark,
        [
            make_weighing(1, 1, 22, "04-14 08:00"),
            make_weighing(2, 1, 22, "04-14 08:05"),
        ],
    )
    polls = sampling.replay_polls(
        weighings, every=10 * MINUTE, lookback=timedelta(minutes=15), size=1
    )
    assert collect_sorted_rows(
        polls.select("poll_time", "weighing_id", "appended")
    ) == [
        (at("04-14 08:00"), 1, True),
        (at("04-14 08:10"), 1, False),
        (at("04-14 08:20"), 2, True),
    ]


def test_timestamp_with_any_non_null_code_ends_outage(spark):
    null_code_rows = [(n % 2, None, at("04-13 23:58") + n * MINUTE) for n in range(4)]
    carcasses = make_dataframe(
        spark,
        [*null_code_rows, null_code_rows[0], (5, "", at("04-14 00:00"))],
        CARCASSES,
    )
    assert collect_sorted_rows(codes.find_code_outages(carcasses, min_records=1)) == [
        (at("04-13 23:58"), at("04-13 23:59"), 3, 2, at("04-14 00:00")),
        (at("04-14 00:01"), at("04-14 00:01"), 1, 1, None),
    ]


def test_dropouts_include_inactive_scales_and_exclude_line_stops(spark):
    rows = [
        make_weighing(0, slot + 1, scale, at("04-14 08:00") + 10 * slot * MINUTE)
        for slot in (0, 1, 2, 3, 9)
        for scale in (22, 26, 27, 48, 49)
        if scale != 26 or slot in (0, 9)
    ]
    weighings = make_dataframe(spark, rows)
    dropout_until_line_stop = (26, at("04-14 08:00"), at("04-14 08:30"), 1_800_000)
    assert collect_sorted_rows(line.find_dropouts(weighings)) == [
        dropout_until_line_stop
    ]
    bypasses = [row[1:] for row in collect_sorted_rows(line.bypass_rates(weighings))]
    assert bypasses == [(26, 5, 3, 60), (27, 5, 0, 0), (48, 5, 0, 0)]


def test_dropouts_are_measured_between_weighings_not_in_fixed_windows(spark):
    gaps_by_scale = {26: (1, 39), 27: (47, 77), 48: (83, 112)}
    rows = [
        make_weighing(0, 1, scale, at("04-14 08:00") + minute * MINUTE)
        for minute in (*range(120), *range(200, 210))
        for scale in (22, 26, 27, 48, 49)
        if minute not in range(*gaps_by_scale.get(scale, (0, 0)))[1:]
    ]
    assert collect_sorted_rows(line.find_dropouts(make_dataframe(spark, rows))) == [
        (26, at("04-14 08:01"), at("04-14 08:39"), 38 * 60_000),
        (27, at("04-14 08:47"), at("04-14 09:17"), 30 * 60_000),
    ]
