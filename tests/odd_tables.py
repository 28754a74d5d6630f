"""Small random tables with many ties, boundary values, nulls, duplicates and extreme values.

All values are synthetic test data, including the deliberately corrupted codes and lines.
"""

import math
import random
from datetime import timedelta

from tests.tables import at, make_weighing

ANCHOR_TIMES = [
    at(timestamp)
    for timestamp in (
        "03-28 02:30",
        "04-02 00:00",
        "04-07 00:00",
        "04-11 10:00",
        "04-12 12:00",
        "04-14 00:00",
        "04-14 09:00",
        "04-15 00:00",
        "04-15 11:30",
        "04-15 12:00",
    )
]
OFFSET_SECONDS = [0, 0, 1, -1, 30, -30, 60, -60, 120, 600, -600, 1200, 1800, -1800]
ELEMENTS = [None, 0, 0, 0, 0, -7, 2**62, *range(1, 25)]
SCALES = [48] * 4 + [49] * 4 + [22, 26, 27, 11, 30]
WEIGHTS = [None, 0, "-0.5", "-12", "94.99", 95, 100, 100, 100, "100.01", 102, 105]
TARES = [None, math.nan, math.inf, -math.inf, 0.0, -3.0, 25.0] + [
    10 + n / 16 for n in range(20)
]
CODES = [
    *(
        "",
        "  ",
        "0",
        "NOREAD",
        " noread ",
        "ab1",
        "AB1",
        "ÄB1",
        "äb1",
        "AB1\n",
        "\tAB1",
    ),
    *(" ", "ß", "SS", "\U0001f416", "￮", "X" * 3000),
]
VALID_LINE_FIELDS = ["1", "2", "48", "3", "95.5", "10.125", "2021-03-28 02:30:00.250"]
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "NULL",
        " nUlL ",
        "-0",
        "007",
        "+1",
        "1.",
        ".5",
        "1.5",
        "1.234",
        "1,5",
        "1e3",
    ),
    *(
        "\t1",
        "1\n",
        "٣",
        '"1',
        "NaN",
        "Infinity",
        "2147483648",
        "-2147483648",
        "99999999.99",
    ),
    *(
        "100000000",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 400,
        "weighing_id",
    ),
    *(
        "2021-02-29 10:00:00",
        "2020-02-29 10:00:00",
        "2021-04-14 24:00:00",
        "2021-04-14 10:00:60",
    ),
    *(
        "2021-04-14T10:00:00",
        "2021-04-14 10:00:00.5",
        "0000-01-01 00:00:00",
        "2021-04-14",
    ),
]


def generate_edge_case_tables(seed: int, size: int = 1200) -> dict[str, list]:
    """Generate rows for each source table. Equal ids mean duplicates; little else is guaranteed."""
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 10 * size), size)
    weighings = [
        _random_weighing(rng, weighing_id) for weighing_id in ids
    ] + _make_streaks(10 * size)
    changes = [
        (
            change_id,
            rng.random() < 0.3,
            *_random_change(rng, rng.choice(weighings[:60])),
        )
        for change_id in rng.sample(range(1000), 120)
    ]
    board = [_random_tare_board_row(rng, rng.choice(weighings[:50])) for _ in range(99)]
    return {
        "weighings": _add_duplicates(rng, weighings),
        "carcasses": _add_duplicates(
            rng, [_random_carcass(rng) for _ in range(size // 3)]
        ),
        "live_export": [(1, 120), (0, 7), (0, 9), (0, 9), (2, 500)],
        "tare_board": _add_duplicates(rng, board),
        "weighing_changes": _add_duplicates(rng, changes),
        "weighing_dumps": [
            (n, f"file{n // 100}.txt", line) for n, line in enumerate(_make_raw_lines())
        ],
        "service_events": _add_duplicates(
            rng, [_random_service_event(rng, n) for n in rng.sample(range(99), 40)]
        ),
    }


def _random_timestamp(rng):
    micros = rng.choice([0, 0, 0, 1, -1, 999, 1500])
    return rng.choice(ANCHOR_TIMES) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS), microseconds=micros
    )


def _random_weighing(rng, weighing_id):
    element, scale, mode = map(
        rng.choice, (ELEMENTS, SCALES, [3, 3, 3, 3, 3, 1, 0, None])
    )
    timestamp = _random_timestamp(rng)
    weight = rng.choice(WEIGHTS)
    tare = rng.choice(TARES)
    return make_weighing(weighing_id, element, scale, timestamp, weight, mode, tare)


def _make_streaks(first_id):
    """Build a constant-weight run across midnight and a null-mode run ending a scale's history."""
    times = [at("04-08 23:59:50") + timedelta(seconds=n // 2) for n in range(90)]
    frozen_run = [
        make_weighing(first_id + n, n % 7 or None, 26, t, 77)
        for n, t in enumerate(times)
    ]
    trailing_run = [
        make_weighing(first_id + 100 + n, 1, 22, "04-17 09:00", mode=None)
        for n in range(70)
    ]
    return frozen_run + trailing_run


def _random_change(rng, row):
    return rng.choice(
        [row, _random_weighing(rng, row[0]), _random_weighing(rng, row[0] + 10**12)]
    )


def _random_carcass(rng):
    element = rng.choice([*ELEMENTS, *range(20, 150)])
    code = (
        rng.choice([*CODES, *(f"M{n}" for n in range(60))])
        if rng.random() < 0.4
        else None
    )
    return (element, code, _random_timestamp(rng))


def _random_service_event(rng, event_id):
    start = _random_timestamp(rng)
    end = rng.choice(
        [
            None,
            _random_timestamp(rng),
            start + timedelta(seconds=rng.choice(OFFSET_SECONDS)),
        ]
    )
    return (
        event_id,
        rng.choice([*SCALES, 99]),
        start,
        end,
        rng.choice([None, "", "drift"]),
    )


def _random_tare_board_row(rng, row):
    source_values = [row[0], row[2], row[5], row[6].replace(microsecond=0)]
    replacements = [
        row[0] + 10**12,
        rng.choice(SCALES),
        rng.choice(TARES),
        _random_timestamp(rng),
    ]
    return tuple(
        replacement if rng.random() < 0.15 else value
        for value, replacement in zip(source_values, replacements)
    )


def _make_raw_lines():
    valid = ";".join(VALID_LINE_FIELDS)
    line_cases = [
        None,
        "",
        "   ",
        "\t",
        ";;;;;;",
        valid,
        valid,
        valid + ";",
        valid * 50,
        " weighing_id ",
    ]
    return line_cases + [
        ";".join([*VALID_LINE_FIELDS[:index], field, *VALID_LINE_FIELDS[index + 1 :]])
        for index in range(len(VALID_LINE_FIELDS))
        for field in EDGE_CASE_FIELDS
    ]


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 30
    rng.shuffle(rows)
    return rows
