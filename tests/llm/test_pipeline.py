import pytest
from pyspark.sql.functions import expr, lit, raise_error

import corpus_pipeline
from shopclock.llm.simhash import near_duplicate_groups
from shopclock.llm.tables import read_documents, read_labels
from shopclock.runtime import checkpoint_as_table
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, split_words


def get_distinct_lines(rows: dict) -> set[str]:
    return {line for row in rows.values() for line in (row.text or "").split("\n")}


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus_dir):
    results = [read_documents(spark, odd_corpus_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_as_table(stage(spark, results[-1], odd_corpus_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, cleaned, deduplicated, mixed, encoded = (
        {row.doc_id: row for row in df.collect()} for df in results
    )

    labels = read_labels(spark, odd_corpus_dir).dropna().collect()
    assert all(
        (doc_id in filtered) == (quality == 1)
        for doc_id, quality in labels
        if doc_id in raw
    )
    assert cleaned.keys() == filtered.keys() and all(
        row.n_chars == len(row.text) for row in cleaned.values() if row.text
    )
    assert get_distinct_lines(filtered) - get_distinct_lines(cleaned) == {
        "All rights reserved."
    }
    assert (
        {row.component_id for row in near_duplicate_groups(results[2]).collect()}
        == deduplicated.keys()
        < cleaned.keys()
    )
    before, after = (
        sum(len(split_words(row.text)) for row in rows.values())
        for rows in (deduplicated, mixed)
    )
    assert corpus_pipeline.MIXTURE_SHARE * before <= after < before
    assert encoded.keys() == mixed.keys() and all(
        row.n_tokens == len(row.ids) > 0 for row in encoded.values()
    )
    assert_rows(
        corpus_pipeline.run(spark, odd_corpus_dir), collect_sorted_rows(results[-1])
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_duplicates_null_ids_and_extra_columns(
    spark, odd_corpus_dir, name, stage
):
    docs = read_documents(spark, odd_corpus_dir)
    docs = docs.union(docs.filter("doc_id % 5 = 0")).withColumn(
        "doc_id", expr("if(doc_id % 7 = 0, NULL, doc_id)")
    )
    docs = docs.withColumns(
        {
            column: lit("extra")
            for column in [*CONFLICTING_COLUMNS, "n_dropped", "epoch", "ids"]
        }
    )
    result = stage(spark, docs, odd_corpus_dir)
    if stage is corpus_pipeline.tokenize:
        assert len(result.collect()) == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert {value for row in result.collect() for value in row[5:]} == {"extra"}


def test_failed_run_resumes_after_last_completed_stage(
    spark, odd_corpus_dir, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.select(raise_error("stopped").cast("long").alias("doc_id"))

    def run_stages(first, second):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", first), ("second", second)]
        )
        return corpus_pipeline.run_with_resume(spark, odd_corpus_dir, str(tmp_path))

    with pytest.raises(Exception, match="stopped"):
        run_stages(
            lambda spark, docs, sf_dir: docs.filter("doc_id BETWEEN 0 AND 6"),
            failing_stage,
        )
    (tmp_path / "second" / "0-half-written").mkdir(parents=True)
    assert_rows(
        run_stages(failing_stage, lambda spark, docs, sf_dir: docs.select("doc_id")),
        [(0,), (3,), (6,)],
    )
    assert_rows(run_stages(failing_stage, failing_stage), [(0,), (3,), (6,)])


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
