"""Tests for failure recovery and cleanup of staged tables, versioned folders and upserts."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from skyclass.jobs.corrections import merge_corrected_readings
from skyclass.jobs.corrections_sql import CURRENT_STATION_DAYS
from skyclass.jobs.locations import prepare_per_location
from skyclass.operators import upsert
from skyclass.parallel import run_concurrently
from skyclass.settings import default_settings
from skyclass.sources import files
from skyclass.sources.tables import read_table, table_path
from skyclass.sources.workspace import (
    Output,
    new_scratch_path,
    get_shared_folder,
    materialize,
    temporary_stages,
)
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows_match, run_sql, table


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_computes_once_and_writes_to_shared_folder(spark):
    staged_df = materialize(spark.range(10).selectExpr("uuid() AS drawn"))
    assert sorted(staged_df.collect()) == sorted(staged_df.repartition(3).collect())
    assert all(
        path.is_relative_to(urlparse(get_shared_folder(spark)).path)
        for path in get_input_files(staged_df)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_stages_deletes_only_tables_staged_by_block_and_its_threads(
    spark, tmp_path
):
    outer_df = materialize(spark.range(1))
    with temporary_stages(spark):
        inner_df = materialize(spark.range(2))
        thread_df = run_concurrently(
            spark, {"rows": lambda: materialize(spark.range(3))}
        )["rows"]
        result_df = Output.open(spark, tmp_path, "job").table(
            "rows", inner_df.union(thread_df)
        )
    assert not any(
        path.exists() for path in get_input_files(inner_df) + get_input_files(thread_df)
    )
    assert (
        outer_df.count(),
        result_df.count(),
        materialize(spark.range(4)).count(),
    ) == (1, 5, 4)


def test_existing_output_is_never_overwritten(spark, tmp_path):
    output = Output.open(spark, tmp_path, "job")
    original_df = output.table("rows", spark.range(2))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        output.table("rows", spark.range(3))
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path))
    assert original_df.count() == 2


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    with default_settings(spark, {configured_key: "3", unset_key: "8000"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "8000",
        )
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.usefixtures("table_size")
def test_merging_overlapping_batches_matches_full_merge(spark, odd_dir, tmp_path):
    tables = odd_tables.build()
    feed = random.Random(1).sample(
        tables["incoming_readings"], len(tables["incoming_readings"])
    )
    for batch_id, batch in enumerate([feed[200:], feed[:250], feed[:3]]):
        batch_tables = {
            "observations": tables["observations"],
            "incoming_readings": batch,
        }
        data_dir = odd_tables.write(tmp_path / f"piece{batch_id}", batch_tables)
        current_df = merge_corrected_readings(spark, data_dir, tmp_path / "out")
    assert_matches_sql(current_df, odd_dir, CURRENT_STATION_DAYS)

    null_date_sql = "SELECT obs_id FROM observations WHERE obs_date IS NULL UNION ALL "
    null_date_sql += (
        "SELECT DISTINCT reading_id FROM incoming_readings WHERE obs_date IS NULL"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/station_days/*/set_aside"))
    assert_rows_match(
        quarantined_df.select("source_id"), run_sql(odd_dir, null_date_sql)[1]
    )


@pytest.mark.parametrize("finished", [0, 1])
def test_merge_can_be_retried_after_failure_before_commit(
    spark, odd_dir, tmp_path, stop_after, finished
):
    with stop_after(commits=finished):
        merge_corrected_readings(spark, odd_dir, tmp_path)
    assert_matches_sql(
        merge_corrected_readings(spark, odd_dir, tmp_path),
        odd_dir,
        CURRENT_STATION_DAYS,
    )


def test_small_feed_spanning_all_years_writes_only_upserted_rows(
    spark, sample_dir, tmp_path
):
    history_df = read_table(spark, sample_dir, "observations")
    output_dir = tmp_path / "out"
    sampled_df = (
        history_df.dropna(subset="obs_date")
        .dropDuplicates(["station_id", "obs_date"])
        .filter("obs_id % 500 = 0")
    )
    history_df.write.parquet(table_path(tmp_path, "observations"))
    feed_df = sampled_df.selectExpr(
        "obs_id AS reading_id", "timestamp'2024-01-01' AS received_at", "*"
    )
    feed_df.write.parquet(table_path(tmp_path, "incoming_readings"))
    for _ in range(2):
        assert_matches_sql(
            merge_corrected_readings(spark, tmp_path, output_dir),
            tmp_path,
            CURRENT_STATION_DAYS,
        )
    changes_df = spark.read.parquet(str(output_dir / "station_days/*/changes"))
    assert changes_df.selectExpr("year(obs_date)").distinct().count() == 8
    assert (
        changes_df.count() == read_table(spark, tmp_path, "incoming_readings").count()
    )
    assert len(list(output_dir.glob("station_days/*/base"))) == 1


def test_job_returning_stored_output_cleans_up_staged_tables(spark, odd_dir, tmp_path):
    scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
    paths_before = set(scratch_dir.iterdir())
    assert prepare_per_location(spark, odd_dir, tmp_path).count() > 0
    assert set(scratch_dir.iterdir()) == paths_before
