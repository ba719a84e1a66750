"""Tests that every job with a reference SQL query matches it on both sample and edge-case data."""

import pytest

from shopclock.catalog import discover_jobs, get_reference_sql
from shopclock.operators.joins import ROWS_PER_SALT_CONF
from shopclock.sources.tables import BYTES_PER_BATCH_SETTING
from tests.compare import assert_equals_sql

parametrize_sql_jobs = pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_reference_sql(job)]
)


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_equals_sql(job(spark, sample_dir), job, sample_dir)


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_large_scale_query_plans(
    spark, odd_dir, configure, job
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            ROWS_PER_SALT_CONF: 3,
            BYTES_PER_BATCH_SETTING: 1,
        }
    )
    assert_equals_sql(job(spark, odd_dir), job, odd_dir)
