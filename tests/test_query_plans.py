"""Tests for physical plan properties that determine query scalability."""

import pytest

from steelyard.operators import skew
from steelyard.operators.audits import profile_completeness
from steelyard.operators.sampling import replay_polls
from steelyard.plans import get_named_queries, read_weighings
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.tables import make_weighing, write_tables


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    queries = get_named_queries()

    def get_final_plan(query_name: str) -> str:
        result = queries[query_name](session, str(data_dir / "sf0.001"))
        result.collect()
        return get_physical_plan(result).partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "start", "unread"),
    [
        ("mode_share", "2021-04-14T00:00", "element_id"),
        ("tare_sample", "2021-04-15T11:30", "netto_weight"),
    ],
)
def test_daily_metrics_scan_once_with_filter_pushdown_and_column_pruning(
    plan_of, name, start, unread
):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert (
        f"GreaterThanOrEqual(dt_created,{start})" in plan.partition("PushedFilters")[2]
    )
    assert unread not in plan.partition("ReadSchema")[2]


def test_tare_sample_applies_group_limit_before_shuffle_by_scale(plan_of):
    pre_shuffle_plan = plan_of("tare_sample").partition(
        "Exchange hashpartitioning(scale_no"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "name",
    [
        "mode_transitions",
        "off_mode_episodes",
        "late_arrival_audit",
        "tare_trailing_deviation",
    ],
)
def test_ordered_queries_shuffle_by_block_not_by_weighing_id(plan_of, name):
    shuffles = [
        line for line in plan_of(name).splitlines() if "+- Exchange hash" in line
    ]
    assert any("_block" in shuffle for shuffle in shuffles)
    assert not any("weighing_id" in shuffle for shuffle in shuffles)


def test_poll_replay_applies_group_limit_before_first_shuffle(spark, data_dir):
    plan = get_physical_plan(
        replay_polls(read_weighings(spark, str(data_dir / "sf0.001")))
    )
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name", ["mode_transitions", "twin_nearest_pairs", "late_arrival_audit"]
)
def test_ordered_queries_scan_only_for_sampling_and_result(
    spark, plan_of, monkeypatch, name
):
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("rows were counted")
    )
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize("size", [300, 1500])
def test_profile_partition_count_scales_with_row_count(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(skew, "GROUPED_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    tares = [0.0, -0.0, float("nan"), -float("nan"), None]
    rows = [
        make_weighing(n, n // 3, 48, "04-14 08:00", None, tare=tares[n % 5])
        for n in range(size)
    ]
    weighings = read_weighings(session, write_tables(tmp_path, weighings=rows))
    profile = profile_completeness(weighings, "weighings")

    first_shuffle = get_physical_plan(profile).rpartition("Exchange")[2]
    assert f", {size // 100}), REPARTITION_BY_NUM" in first_shuffle
    assert "Aggregate" not in first_shuffle
    assert [row[2:] for row in collect_sorted_rows(profile)] == [
        ("element_id", size, 0, size // 3, 0),
        ("mode_code", size, 0, 1, 0),
        ("netto_weight", size, size, 0, 100),
        ("scale_no", size, 0, 1, 0),
        ("tarra", size, size // 5, 2, 20),
        ("weighing_id", size, 0, size, 0),
    ]
