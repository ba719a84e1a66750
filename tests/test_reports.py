"""Tests for the report job and its output files."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, input_file_name, lit
from shopclock.domain import AREA_KEYS, WEEKDAYS
from shopclock.plans import reports
from shopclock.sinks.csv_reports import write_csv
from tests.compare import assert_rows
from tests.odd_tables import CITIES
from tests.tables import business, review, write_tables

# Synthetic export with one deliberately malformed line in each file.
BUSINESS_JSON = """\
{"business_id":"a","is_open":1,"state":"S","city":"Port, Low","postal_code":"01","hours":{"Monday":"9:0-0:0"}}
{"business_id":"b","is_open":1,"state":"S","city":"Port, Low","postal_code":"01","hours":{"Monday":"7:5-21:0"}}
{"business_id":"c","is_open":0,"state":"S","city":"Port, Low","postal_code":"01","hours":{"Monday":"1:0-23:0"}}
{"business_id":"d","is_open":1,"state":"S","city":"Elsewhere","postal_code":"02","hours":null}
{"business_id":"e","is_open":1,"sta
"""
REVIEW_JSON = """\
{"review_id":"1","business_id":"a","cool":2}
{"review_id":"2","business_id":"b","cool":1}
{"review_id":"3","business_id":"b","cool":2}
{"review_id":"4","business_id":"c","cool":9}
{"review_id":"5","business_id":"a","cool":9,
"""


@pytest.fixture
def export_dir(tmp_path) -> str:
    (tmp_path / "business.json").write_text(BUSINESS_JSON)
    (tmp_path / "review.json").write_text(REVIEW_JSON)
    return str(tmp_path)


def read_csv_rows(report_dir: Path) -> list[list[str]]:
    """Read a report's header and sorted rows without Spark, as a downstream consumer would."""
    parts = [
        list(csv.reader(part.read_text().splitlines(True)))
        for part in sorted(report_dir.glob("part-*"))
    ]
    return [parts[0][0], *sorted(row for part in parts for row in part[1:])]


def test_run_reports_writes_six_reports(spark, export_dir, tmp_path):
    output_dir = tmp_path / "out"
    reports.run_reports(spark, export_dir, str(output_dir))

    def make_expected_rows(monday_time: str) -> list[list[str]]:
        return [
            [*AREA_KEYS, *WEEKDAYS],
            ["S", "Port, Low", "01", monday_time, *[""] * 6],
        ]

    assert {
        report_dir.name: read_csv_rows(report_dir)
        for report_dir in output_dir.iterdir()
    } == {
        "opening-0.5.csv": make_expected_rows("07:05"),
        "opening-0.95.csv": make_expected_rows("09:00"),
        "closing-0.5.csv": make_expected_rows("00:00"),
        "closing-0.95.csv": make_expected_rows("21:00"),
        "openpast-2100.csv": [
            ["state", "city", *WEEKDAYS],
            ["S", "Port, Low", "1", *["0"] * 6],
        ],
        "coolestBusinessNotOpenOnSunday.csv": [
            [*AREA_KEYS, "business_id", "cool_count"],
            ["S", "Port, Low", "01", "b", "3"],
        ],
    }


def test_rerun_overwrites_partial_reports_and_preserves_other_files(
    spark, export_dir, tmp_path
):
    partial_report_dir = tmp_path / "openpast-2030.csv"
    (partial_report_dir / "_temporary").mkdir(parents=True)
    (partial_report_dir / "part-stale.csv").write_text("state,city\nX,Y\n")

    outputs = reports.run_reports(
        spark, export_dir, export_dir, [1], time="20:30", closed_day="friday"
    )

    assert list(outputs) == [
        "opening-1.0",
        "closing-1.0",
        "openpast-2030",
        "coolestBusinessNotOpenOnFriday",
    ]
    assert read_csv_rows(partial_report_dir)[1:] == [
        ["S", "Port, Low", "2", *["0"] * 6]
    ]
    assert (tmp_path / "business.json").read_text() == BUSINESS_JSON


def test_small_report_is_single_file_regardless_of_shuffle_partitions(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 200})
    reports.opening_time_report(spark, sample_dir, str(tmp_path))
    assert len(list((tmp_path / "opening-0.5.csv").glob("part-*"))) == 1


def test_businesses_are_read_once_for_all_reports(spark, export_dir, monkeypatch):
    write_reports = reports._write_reports

    def corrupt_source_then_write(*args):
        Path(export_dir, "business.json").write_text(" " * len(BUSINESS_JSON))
        return write_reports(*args)

    monkeypatch.setattr(reports, "_write_reports", corrupt_source_then_write)
    outputs = reports.run_reports(spark, export_dir, export_dir)
    assert [report.read(spark).count() for report in outputs.values()] == [1] * 6


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        *CITIES,
        "  both  ",
        ",",
        '","',
        "\\",
        '\\"',
        "\\N",
        "\0",
        "\n",
        "\r",
        "\r\n",
        "\ufeff",
        "x" * 50_000,
    ]
    rows = [(city, name) for city in texts for name in texts]
    report = write_csv(
        spark.createDataFrame(rows, "city string, name string"), f"{tmp_path}/texts.csv"
    )
    assert_rows(report.read(spark), rows)


def test_open_past_report_accepts_custom_time_and_grouping_keys(spark, tmp_path):
    businesses = [
        business("a", "9:0-17:0"),
        business("b", "12:0-1:0", city="D"),
        business("c", "13:0-14:0"),
    ]
    data_dir = write_tables(tmp_path, businesses=businesses)
    assert_rows(
        reports.open_past_report(spark, data_dir, data_dir, "12:0", ["state"]),
        [("S", 2, *[0] * 6)],
    )
    assert read_csv_rows(tmp_path / "openpast-1200.csv")[0] == ["state", *WEEKDAYS]


@pytest.mark.parametrize("percentiles", [[0], [1.01], [0.5, -0.1], [float("nan")], []])
def test_rejects_invalid_percentiles(spark, empty_dir, percentiles):
    with pytest.raises(ValueError, match=r"\(0, 1\]"):
        reports.opening_time_report(spark, empty_dir, percentiles=percentiles)


def test_rejects_default_local_output_dir_on_cluster(spark, export_dir, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="shared output folder"):
        reports.run_reports(spark, export_dir)


def test_unified_reports_partition_by_report_and_drop_stale_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    with_reviews_dir = write_tables(
        tmp_path / "first", businesses=[business("a")], reviews=[review("1", "a")]
    )
    reports_df = reports.unified_reports(spark, with_reviews_dir, str(tmp_path))
    assert reports_df.filter(
        ~input_file_name().contains(concat(lit("report="), "report"))
    ).isEmpty()
    assert reports_df.filter("report = 'coolest'").count() == 1

    without_reviews_dir = write_tables(tmp_path / "second", businesses=[business("a")])
    reports_df = reports.unified_reports(spark, without_reviews_dir, str(tmp_path))
    assert_rows(
        reports_df.groupBy("report").count(),
        [("opening", 14), ("closing", 14), ("open_past_2100", 7)],
    )
