"""The four standard reports on opening hours and cool votes, and the job that writes them all."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopclock.domain import AREA_KEYS, CITY_KEYS, LATE_TIME, MEDIAN_AND_P95, WEEKDAYS
from shopclock.functions import schedule
from shopclock.operators.listings import (
    filter_closed_on,
    filter_open_listings,
    unpivot_weekdays,
)
from shopclock.operators.open_counts import count_open_at
from shopclock.operators.percentiles import (
    CLOSING,
    OPENING,
    OPENING_AND_CLOSING,
    TimeKinds,
    validate_percentiles,
    time_percentiles,
)
from shopclock.operators.votes import get_most_voted
from shopclock.plans.inputs import read_open_listings
from shopclock.runtime import (
    cached,
    checkpoint,
    generate_run_dir,
    run_concurrently,
    is_local_mode,
    scratch_folder,
)
from shopclock.sinks.csv_reports import CsvReport, write_csv
from shopclock.sinks.folders import is_local_path
from shopclock.sinks.parquet_tables import overwrite_table
from shopclock.sources.exports import (
    SOURCES,
    read_businesses,
    read_cool_reviews,
    unpack_export,
)
from shopclock.sources.tables import read_table

DEFAULT_OUTPUT_DIR = "/tmp"

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def run_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str = DEFAULT_OUTPUT_DIR,
    percentiles: Sequence[float] = MEDIAN_AND_P95,
    time: str = LATE_TIME,
    closed_day: str = "sunday",
) -> dict[str, CsvReport]:
    """Read ``business.json`` and ``review.json`` in ``input_dir`` and write all reports as CSV.

    With the defaults these are opening-0.5, opening-0.95, closing-0.5, closing-0.95, openpast-2100
    and coolestBusinessNotOpenOnSunday. Each replaces its own earlier output and nothing else in
    ``output_dir``. Bad lines and unreadable schedules never stop the job. Returns the reports by name.
    """
    if (
        output_dir == DEFAULT_OUTPUT_DIR
        and not is_local_mode(spark)
        and is_local_path(spark, output_dir)
    ):
        raise ValueError(
            f"{output_dir} is local to each machine; name a shared output folder"
        )
    percentiles = validate_percentiles(percentiles)

    listings = filter_open_listings(
        read_businesses(spark, f"{input_dir}/business.json")
    )
    reviews = read_cool_reviews(spark, f"{input_dir}/review.json")
    # Deduplicate before ranking, since an export may repeat a line any number of times.
    candidates = (
        filter_closed_on(listings, closed_day)
        .select("business_id", *AREA_KEYS)
        .distinct()
    )
    other_reports = {
        get_open_past_report_name(time): count_open_at(listings, CITY_KEYS, time).drop(
            "business_count"
        ),
        _get_coolest_report_name(closed_day): get_most_voted(
            candidates, reviews, AREA_KEYS
        ),
    }
    with cached(listings):
        time_reports = _build_percentile_reports(
            listings, OPENING_AND_CLOSING, percentiles
        )
        return _write_reports(spark, time_reports | other_reports, output_dir)


def all_reports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all reports on the archived export and return the union of the rows written.

    ``report`` identifies each row's file. Weekday counts are cast to strings, as they share columns with the times.
    """
    with scratch_folder(spark, "export") as export_dir:
        run_concurrently(
            spark,
            [
                partial(unpack_export, spark, data_dir, source, export_dir)
                for source in SOURCES
            ],
        )
        reports = run_reports(
            spark, export_dir, output_dir or generate_run_dir(spark, "all_reports")
        )

    def read_with_report_name(name: str, report: CsvReport) -> DataFrame:
        columns = (
            col(c).cast("string") if c in WEEKDAYS else c for c in report.schema.names
        )
        return report.read(spark).select(lit(name).alias("report"), *columns)

    return reduce(
        _union,
        (read_with_report_name(name, report) for name, report in reports.items()),
    )


def opening_time_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percentiles: Sequence[float] = MEDIAN_AND_P95,
) -> DataFrame:
    """Write opening time percentiles per postal area and weekday to ``opening-<p>.csv``."""
    return _build_time_report(spark, data_dir, output_dir, OPENING, percentiles)


def closing_time_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percentiles: Sequence[float] = MEDIAN_AND_P95,
) -> DataFrame:
    """Write closing time percentiles per postal area and weekday to ``closing-<p>.csv``.

    Values are ordered by time of day, so a closing time of 01:00 sorts before 22:00.
    """
    return _build_time_report(spark, data_dir, output_dir, CLOSING, percentiles)


def open_past_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time: str = LATE_TIME,
    keys: Sequence[str] = CITY_KEYS,
) -> DataFrame:
    """How many businesses of each city are still open at 21:00, written as ``openpast-2100.csv``."""
    counts = count_open_at(read_open_listings(spark, data_dir), keys, time).drop(
        "business_count"
    )
    target_dir = output_dir or generate_run_dir(spark, "open_past")
    return write_csv(
        counts, f"{target_dir}/{get_open_past_report_name(time)}.csv"
    ).read(spark)


def coolest_closed_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closed_day: str = "sunday",
) -> DataFrame:
    """Find each postal area's top business by cool votes, among those with no hours on ``closed_day``.

    Writes the result to ``coolestBusinessNotOpenOn<Day>.csv``.
    """
    candidates = filter_closed_on(read_open_listings(spark, data_dir), closed_day)
    top_businesses = get_most_voted(
        candidates, read_table(spark, data_dir, "reviews"), AREA_KEYS
    )
    target_dir = output_dir or generate_run_dir(spark, "coolest_closed")
    return write_csv(
        top_businesses, f"{target_dir}/{_get_coolest_report_name(closed_day)}.csv"
    ).read(spark)


def unified_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all four reports to one typed Parquet table, ``reports.parquet``, with one row per value.

    ``value`` is a minute of the day, a business count or a vote count. The table is
    partitioned by ``report``, so reading one report scans only that report's files.
    """
    listings = read_open_listings(spark, data_dir)
    times = time_percentiles(listings, AREA_KEYS, show=schedule.minutes)
    counts = count_open_at(listings, CITY_KEYS)
    top_businesses = get_most_voted(
        filter_closed_on(listings, "sunday"),
        read_table(spark, data_dir, "reviews"),
        AREA_KEYS,
    )
    reports = [
        unpivot_weekdays(times, "value").withColumnRenamed("kind", "report"),
        unpivot_weekdays(counts, "value").withColumn("report", lit("open_past_2100")),
        top_businesses.withColumn("report", lit("coolest")).withColumnRenamed(
            "cool_count", "value"
        ),
    ]
    combined = reduce(_union, reports).select(
        "report", *AREA_KEYS, "p", "weekday", "business_id", "value"
    )
    target_dir = output_dir or generate_run_dir(spark, "unified_reports")
    return overwrite_table(
        combined, f"{target_dir}/reports.parquet", partition_by=["report"]
    )


def _build_time_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kind: TimeKinds,
    percentiles: Sequence[float],
) -> DataFrame:
    percentiles = validate_percentiles(percentiles)
    reports = _build_percentile_reports(
        read_open_listings(spark, data_dir), kind, percentiles
    )
    written = _write_reports(
        spark, reports, output_dir or generate_run_dir(spark, "time_report")
    )
    report_dfs = (
        report.read(spark).select(*AREA_KEYS, lit(p).alias("p"), *WEEKDAYS)
        for p, report in zip(percentiles, written.values(), strict=True)
    )
    return reduce(DataFrame.union, report_dfs)


def _build_percentile_reports(
    listings: DataFrame, kinds: TimeKinds, percentiles: Sequence[float]
) -> dict[str, DataFrame]:
    """Build one report per time kind and percentile, keyed by name, in a single pass over the listings."""
    times = checkpoint(time_percentiles(listings, AREA_KEYS, kinds, percentiles))
    return {
        f"{kind}-{p}": times.filter((times["kind"] == kind) & (times["p"] == p)).drop(
            "kind", "p"
        )
        for kind in kinds
        for p in percentiles
    }


def _write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, CsvReport]:
    write_tasks = [
        partial(write_csv, df, f"{output_dir}/{name}.csv")
        for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, write_tasks), strict=True))


def get_open_past_report_name(time: str) -> str:
    """Return the report name for a cut-off time, such as ``openpast-2100``."""
    cutoff = schedule.parse_clock(time)
    if cutoff is None:
        raise ValueError(f"the cut-off time must be H:M, not {time!r}")
    return f"openpast-{cutoff:04d}"


def _get_coolest_report_name(closed_day: str) -> str:
    return f"coolestBusinessNotOpenOn{closed_day.capitalize()}"
