"""Tests for the JDBC source and target, using an embedded in-process database."""

import math
from dataclasses import replace
from datetime import date

import pytest

from steelyard.functions.clock import Period
from steelyard.jobs.runner import RUN_RECORD, run_jobs
from steelyard.sources.database import Database, DatabaseNotConfiguredError
from steelyard.sources.schemas import CARCASSES, LIVE_EXPORT, TARE_BOARD, WEIGHINGS
from tests.tables import at


@pytest.fixture
def far_zone(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/Los_Angeles"))
    yield
    timezone_class.setDefault(original_timezone)


def test_connection_settings_are_read_from_session_config(spark):
    session = spark.newSession()
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:mysql://dashboard.invalid/line",
        "user": "loader",
        "password": "made-up",
        "connections": "2",
        "name.tare_board.scale_no": "scales",
    }
    for key, value in settings.items():
        session.conf.set(f"spark.steelyard.database.dashboard.{key}", value)
    database = Database.from_settings(session, "dashboard")
    assert (database.url, database.connections) == (settings["url"], 2)
    assert database.options == {"user": "loader", "password": "made-up"}
    assert database.column_name(TARE_BOARD, "scale_no") == "scales"
    assert "made-up" not in repr(database)
    with pytest.raises(
        DatabaseNotConfiguredError, match="spark.steelyard.database.plant.url"
    ):
        Database.from_settings(session, "plant")


@pytest.mark.parametrize(
    ("url", "name", "moment"),
    [
        ("jdbc:mysql://", "`tarra`", "CAST('2021-04-14 08:00:00' AS DATETIME(6))"),
        ("jdbc:sqlserver://", "[tarra]", "CAST('2021-04-14 08:00:00' AS DATETIME2)"),
        ("jdbc:postgresql://", '"tarra"', "CAST('2021-04-14 08:00:00' AS TIMESTAMP)"),
    ],
)
def test_dialect_is_inferred_from_url(url, name, moment):
    dialect = Database(url).dialect
    assert (dialect.quote("tarra"), dialect.literal(at("04-14 08:00"))) == (
        name,
        moment,
    )
    assert dialect.literal(date(2021, 4, 14)) == "CAST('2021-04-14' AS DATE)"
