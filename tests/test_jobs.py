"""Test the invariants shared by all jobs and the CLI that runs them."""

import json

import pytest
from pyspark.errors import AnalysisException

from shopclock import cli, runtime
from shopclock.catalog import discover_jobs
from shopclock.plans.export_checks import report_input_funnel
from shopclock.plans.leaderboards import coolest_per_city
from shopclock.plans.ratings import reviewer_adjusted_coolness
from shopclock.plans.reports import all_reports_job
from shopclock.sources.tables import read_table
from tests.compare import assert_rows
from tests.tables import business, review, write_tables


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if job is not report_input_funnel]
)
def test_empty_input_returns_no_rows_and_leaks_no_caches_or_streams(
    spark, empty_dir, job
):
    assert job(spark, empty_dir).collect() == []
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert spark.streams.active == []


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in ["reports", *discover_jobs()])


def test_job_command_accepts_options_and_shows_or_saves_result(spark, tmp_path, capsys):
    reviews = [review("1", "second", 1), review("2", "first", 5)]
    data_dir = write_tables(
        tmp_path, businesses=[business("first"), business("second")], reviews=reviews
    )

    cli.main(["coolest_per_city", data_dir])
    assert "second" in capsys.readouterr().out
    cli.main(
        ["coolest_per_city", data_dir, "--count", "1", "--save", f"{tmp_path}/top"]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/top"), [("S", "C", 1, "first", 5)])


def test_reports_command_prints_output_paths(spark, tmp_path, capsys):
    (tmp_path / "business.json").write_text(
        '{"business_id":"a","is_open":1,"hours":{}}\n'
    )
    (tmp_path / "review.json").write_text("")
    cli.main(
        ["reports", str(tmp_path), f"{tmp_path}/out", "--percentiles", "0.25", "0.75"]
    )

    assert sorted(capsys.readouterr().out.split()) == sorted(
        map(str, (tmp_path / "out").iterdir())
    )
    assert (tmp_path / "out" / "closing-0.75.csv").is_dir()
    assert cli.build_parser().parse_args(["reports", "export"]).output_dir == "/tmp"


def test_import_command_writes_tables_for_downstream_jobs(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    listing = {
        "business_id": "a",
        "is_open": 1,
        "city": "C",
        "hours": {},
        "attributes": {"WiFi": "free"},
    }
    (tmp_path / "business.json").write_text(json.dumps(listing))
    review_versions = (
        {"review_id": "1", "business_id": "a", "cool": cool}
        for cool in range(500, 6, -1)
    )
    (tmp_path / "review.json").write_text("\n".join(map(json.dumps, review_versions)))
    data_dir = f"{tmp_path}/tables"
    cli.main(["import", str(tmp_path), data_dir])

    assert_rows(coolest_per_city(spark, data_dir), [(None, "C", 1, "a", 7)])
    assert_rows(
        read_table(spark, data_dir, "businesses").select("attributes.wifi"), [("free",)]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["import", str(tmp_path), data_dir])


def test_checkpoints_use_shared_folder(spark):
    shared_dir = spark.conf.get(runtime.SHARED_FOLDER_SETTING)
    assert runtime.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert runtime.generate_run_dir(spark, "job").startswith(shared_dir)


@pytest.mark.parametrize(
    "job, needed",
    [(reviewer_adjusted_coolness, "step"), (all_reports_job, "all_reports")],
)
def test_job_keeps_only_run_dir_backing_its_result(
    spark, odd_dir, tmp_path, monkeypatch, job, needed
):
    runtime.checkpoint(spark.range(1))
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    result_df = job(spark, odd_dir)
    assert [
        run_dir.name.split("-")[0] for run_dir in (tmp_path / "shopclock").iterdir()
    ] == [needed]
    assert result_df.collect()


def test_shared_folder_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SHARED_FOLDER_SETTING", "spark.shopclock.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        runtime.shared_folder(spark)
