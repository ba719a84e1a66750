"""Tests for behavior shared by all corpus jobs."""

import pytest
from pyspark.sql.types import StructType

from shopclock.catalog import discover_jobs
from shopclock.llm import jobs
from shopclock.llm.__main__ import main

EXPECTED_SCHEMAS = {
    jobs.suffix_array_dedup: "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    jobs.line_dedup: "doc_id long, n_lines long, n_dropped long, kept_sha256 string",
    jobs.quality_classifier: "doc_id long, held_out boolean, score double, predicted int",
    jobs.source_mixture: "doc_id long, epoch int, domain string, lang string, source string, n_tokens long",
    jobs.quality_rules: """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean, quality_probability double""",
    jobs.exact_top_k: "query_id long, rank int, vec_id long, score long",
    jobs.bpe_round_trip: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    jobs.kd_tree_shards: "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    jobs.simhash_near_dedup: "doc_id long, fingerprint string, component_id long",
    jobs.lm_scoring: """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double""",
}


@pytest.mark.parametrize("job", discover_jobs([jobs]).values())
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus_dir, job):
    result = job(spark, empty_corpus_dir)
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[job]).simpleString()
    )
    assert result.collect() == []


def test_cli_passes_options_and_saves_result(spark, odd_corpus_dir, tmp_path):
    main(["exact_top_k", odd_corpus_dir, "--k", "2", "--save", f"{tmp_path}/top"])
    assert {row.rank for row in spark.read.parquet(f"{tmp_path}/top").collect()} == {
        1,
        2,
    }
