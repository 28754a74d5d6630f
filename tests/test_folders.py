"""Tests for Parquet table reads and writes, and for the shared work folder."""

import pytest
from pyspark.sql.functions import col, lit

from steelyard import workspace
from steelyard.functions.clock import Period
from steelyard.sinks import TargetError
from steelyard.sinks.folder import FolderTarget
from steelyard.sources.folder import FolderSource
from steelyard.sources.schemas import CARCASSES, WEIGHINGS, SourceError
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.interruptions import Interrupted, interrupted_at
from tests.tables import at, make_dataframe, make_weighing
from tests.worked_example import WEIGHING_ROWS, YESTERDAY


def make_weighings_source(weighings, folder) -> FolderSource:
    weighings.write.parquet(f"{folder}/weighings.parquet")
    return FolderSource(weighings.sparkSession, folder)


@pytest.mark.parametrize("open_table", [FolderSource.read, FolderSource.stream])
def test_read_fails_on_missing_table_or_schema_mismatch(spark, tmp_path, open_table):
    with pytest.raises(SourceError, match="table weighings cannot be read"):
        open_table(FolderSource(spark, tmp_path), WEIGHINGS)
    invalid_df = (
        make_dataframe(spark, WEIGHING_ROWS)
        .drop("mode_code")
        .withColumn("netto_weight", lit(0.5))
    )
    with pytest.raises(
        SourceError, match="mode_code is missing; column netto_weight is double"
    ):
        open_table(make_weighings_source(invalid_df, tmp_path), WEIGHINGS)


def test_read_accepts_different_case_narrower_types_and_extra_columns(spark, tmp_path):
    source_df = make_dataframe(spark, WEIGHING_ROWS).withColumns(
        {"ELEMENT_ID": col("element_id").cast("smallint"), "remark": lit("")}
    )
    result = make_weighings_source(source_df, tmp_path).read(WEIGHINGS)
    assert dict(result.dtypes) == WEIGHINGS.columns
    assert collect_sorted_rows(result) == WEIGHING_ROWS


def test_reading_history_as_source_prunes_date_partitions(spark, target):
    target.table(WEIGHINGS).append(make_dataframe(spark, WEIGHING_ROWS))
    result = FolderSource(spark, target.folder).read(
        WEIGHINGS, Period.of_days(YESTERDAY)
    )
    assert collect_sorted_rows(result) == [
        row for row in WEIGHING_ROWS if row[-1].date() == YESTERDAY
    ]
    assert all("report_date=2021-04-14" in path for path in result.inputFiles())
    idle_period = Period.of_days(YESTERDAY.replace(month=1))
    assert FolderSource(spark, target.folder).read(WEIGHINGS, idle_period).isEmpty()


def test_append_rejects_incompatible_partition_layout(spark, target):
    source = make_weighings_source(make_dataframe(spark, WEIGHING_ROWS), target.folder)
    with pytest.raises(TargetError, match="not split by report_date"):
        target.table(WEIGHINGS).append(make_dataframe(spark, WEIGHING_ROWS))
    assert collect_sorted_rows(source.read(WEIGHINGS)) == WEIGHING_ROWS


def test_interrupted_upsert_is_recovered_before_next_write(spark, target):
    table = target.table(WEIGHINGS)
    unchanged_row, original_row, appended_row = (
        make_weighing(n, 1, 48, "04-14 08:00") for n in (1, 2, 3)
    )
    updated_row = make_weighing(2, 1, 48, "04-14 08:00", weight=90)
    table.append(make_dataframe(spark, [unchanged_row, original_row]))
    with interrupted_at(WEIGHINGS, losing_partitions=True), pytest.raises(Interrupted):
        table.upsert(make_dataframe(spark, [updated_row]), ["weighing_id"])
    assert table.read().isEmpty()

    table.append(make_dataframe(spark, [appended_row]))
    table.recover()
    assert collect_sorted_rows(table.read()) == [
        unchanged_row,
        updated_row,
        appended_row,
    ]


def test_append_does_not_commit_temporary_files_from_killed_write(spark, target):
    table = target.table(WEIGHINGS)
    df = make_dataframe(spark, WEIGHING_ROWS[:3])
    committed_task_dir = f"{table.path}/_temporary/0/task_202104150000_0001_m_000000"
    df.write.parquet(f"{committed_task_dir}/report_date={YESTERDAY}")
    table.append_new(df, ["weighing_id"])
    assert collect_sorted_rows(table.read()) == WEIGHING_ROWS[:3]


def test_append_new_shuffles_input_once_to_drop_duplicates_and_existing_keys(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = FolderTarget(session, tmp_path).table(WEIGHINGS)
    appended_dfs = []
    table.append(make_dataframe(session, WEIGHING_ROWS[:3]))
    monkeypatch.setattr(table, "append", appended_dfs.append)
    table.append_new(make_dataframe(session, WEIGHING_ROWS * 2), ["weighing_id"])

    plan = get_physical_plan(appended_dfs[0])
    assert (plan.count("Exchange"), plan.count("Aggregate")) == (2, 0)
    # Rows are partially deduplicated before the shuffle so that a hot key cannot overload a task.
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
    assert collect_sorted_rows(appended_dfs[0]) == WEIGHING_ROWS[3:]


def test_append_new_uses_null_safe_key_equality(spark, target):
    table = target.table(CARCASSES)
    key_columns = ["dt_created", "element_id", "matrix_karkas"]
    rows = [
        (element, code, at("04-14 08:00"))
        for element in (None, 0)
        for code in (None, "", "0")
    ]
    for batch in (rows[:1], [], rows[-1:], rows * 2, rows):
        table.append_new(make_dataframe(spark, batch, CARCASSES), key_columns)
    assert collect_sorted_rows(table.read()) == rows


def test_row_with_null_leading_key_is_appended_once_per_batch(spark, target):
    table = target.table(WEIGHINGS)
    null_id_row, zero_id_row = (
        make_weighing(weighing_id, None, 48, "04-14 08:00", None)
        for weighing_id in (None, 0)
    )
    for _ in range(2):
        table.append_new(
            make_dataframe(spark, [null_id_row, zero_id_row] * 2), ["weighing_id"]
        )
    assert collect_sorted_rows(table.read()) == [null_id_row, null_id_row, zero_id_row]


def test_work_scope_cleans_up_only_its_own_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "of-another-run").mkdir()
    with workspace.work_scope(spark):
        materialized_df = workspace.materialize(spark.range(3), "numbers")
        assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
        assert materialized_df.count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["of-another-run"]


class StubSession(dict):
    """SparkSession stub for code that only reads configuration."""

    @property
    def conf(self):
        return self


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    configured_session = StubSession(
        {"spark.master": master, "spark.checkpoint.dir": "hdfs:///work"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(StubSession({"spark.master": master}))
