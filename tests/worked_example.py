"""Synthetic data for one day on the production line, small enough to verify by hand."""

from tests.tables import at, make_weighing

RUN_TIME = at("04-15 12:00")
YESTERDAY = at("04-14").date()

WEIGHING_ROWS = [
    # Element 1 matches, 2 exceeds the weight tolerance, and 3 is exactly at the tolerance.
    make_weighing(1, 1, 48, "04-14 08:00:00", 100),
    make_weighing(2, 1, 49, "04-14 08:00:05", 98),
    make_weighing(3, 2, 48, "04-14 08:01:00", 100),
    make_weighing(4, 2, 49, "04-14 08:01:05", 90),
    make_weighing(5, 3, 48, "04-14 08:02:00", 100),
    make_weighing(6, 3, 49, "04-14 08:02:05", 105),
    # An irregular weighing is excluded from the match check but still forms a pair.
    make_weighing(7, 3, 49, "04-14 08:02:09", 50, mode=1),
    # Element 4 has no partner, 5 has one after midnight, and 6 falls on the run date.
    make_weighing(8, 4, 48, "04-14 08:03:00"),
    make_weighing(9, 5, 48, "04-14 23:59:59"),
    make_weighing(10, 5, 49, "04-15 00:00:03"),
    make_weighing(11, 6, 48, "04-15 00:00:00"),
    make_weighing(12, 6, 49, "04-15 00:00:04"),
    make_weighing(13, None, 48, "04-14 09:00:00"),
    # Tare poll edge cases: 18 is irregular, 19 is exactly 30 minutes old, and 20 is a second older.
    make_weighing(14, 7, 22, "04-15 11:31:00", tare=11.0),
    make_weighing(15, 8, 22, "04-15 11:40:00", tare=None),
    make_weighing(16, 9, 22, "04-15 11:50:00", tare=11.2),
    make_weighing(17, 7, 26, "04-15 11:45:00.250", tare=12.0),
    make_weighing(18, 8, 26, "04-15 11:46:00", mode=1),
    make_weighing(19, 7, 27, "04-15 11:30:00", tare=13.0),
    make_weighing(20, 8, 27, "04-15 11:29:59"),
    make_weighing(21, 7, 48, "04-15 11:59:00", tare=14.0),
    # Scale 30 is excluded from reports, and a null mode forms its own group.
    make_weighing(22, 9, 30, "04-14 10:00:00"),
    make_weighing(23, 9, 22, "04-14 10:00:00", mode=None),
    make_weighing(24, 9, 22, "04-14 10:01:00"),
    make_weighing(25, 8, 22, "04-14 10:02:00", mode=1),
    # After the run time.
    make_weighing(26, 7, 49, "04-15 12:00:00.000001"),
]

CARCASS_ROWS = [
    (1, "M1", at("04-14 00:00:00")),
    (2, None, at("04-14 12:00:00")),
    (2, "", at("04-14 12:00:01")),
    (3, None, at("04-14 23:59:59")),
    (None, None, at("04-14 13:00:00")),
    (4, None, at("04-15 00:00:00")),
    (5, "M5", at("04-13 23:59:59")),
]

LIVE_EXPORT_ROWS = [(1, 120), (0, 3), (0, 7)]

TABLES = {
    "weighings": WEIGHING_ROWS,
    "carcasses": CARCASS_ROWS,
    "live_export": LIVE_EXPORT_ROWS,
}
