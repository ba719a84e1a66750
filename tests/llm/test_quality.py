import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from shopclock.llm.jobs import quality_classifier, quality_rules
from shopclock.llm.profiles import materialize_profiles, with_profile
from shopclock.llm.quality_ranker import fit_preferences, fit_quality_ranker
from shopclock.llm.quality_rules import estimate_accuracies, fit_label_model, vote
from shopclock.llm.tables import read_documents, read_labels
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    read_texts,
    split_words,
    write_corpus,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_quality_counts_match_brute_force(spark, corpus_dir):
    result = quality_rules(spark, corpus_dir)
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text in read_texts(corpus_dir)
    ]
    assert_rows(result.drop("kept", "quality_probability"), expected)
    assert result.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_quality_rules_agree_with_unseen_labels(spark, corpus_dir):
    labeled_df = (
        quality_rules(spark, corpus_dir)
        .filter("NOT base_failed")
        .join(read_labels(spark, corpus_dir), "doc_id")
    )
    pass_rate = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate[1] > 0.98 and pass_rate[0] < 0.1


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((100_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((100_000, 5)) < 0.6)
    estimated = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True), good_share=0.7
    )
    assert estimated == pytest.approx(accuracies, abs=0.015)


def test_label_model_tolerates_one_negative_vote_and_treats_null_as_abstention(spark):
    votes = (
        [(1, 1, 1)] * 50
        + [(-1, -1, -1)] * 20
        + [(1, 1, -1), (-1, None, -1), (0, None, 0)]
    )
    votes_df = spark.createDataFrame(votes, "a int, b int, c int")
    rules = {
        "a": col("a"),
        "b": col("b"),
        "c": vote(bad=col("c") < 0, good=col("c") > 0),
    }
    accepted = {
        tuple(row[:3])
        for row in fit_label_model(votes_df, rules)
        .judge(votes_df)
        .filter("kept")
        .collect()
    }
    assert accepted == {(1, 1, 1), (1, 1, -1), (0, None, 0)}


def test_classifier_is_accurate_on_held_out_documents(spark, corpus_dir):
    scored_df = quality_classifier(spark, corpus_dir)
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, _ in read_texts(corpus_dir)
    ]
    consistent_df = scored_df.filter(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.3)"
    )
    assert_rows(consistent_df.select("doc_id", "held_out"), expected_split)
    held_out_df = scored_df.filter("held_out").join(
        read_labels(spark, corpus_dir), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.96


def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, odd_corpus_dir, tmp_path
):
    labels = collect_sorted_rows(read_labels(spark, odd_corpus_dir).dropna())
    flipped = [
        (i, 1 - quality if zlib.crc32(str(i).encode()) % 5 == 0 else quality)
        for i, quality in labels
    ]
    modified_dir = write_corpus(
        tmp_path, documents=read_texts(odd_corpus_dir)[::-1], labels=flipped
    )
    assert_rows(
        quality_classifier(spark, modified_dir),
        collect_sorted_rows(quality_classifier(spark, odd_corpus_dir)),
    )


def test_fit_preferences_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (1 + np.exp(-differences @ weights))
    assert fit_preferences(
        np.where(first_wins[:, None], differences, -differences)
    ) == pytest.approx(weights, abs=0.06)


def test_threshold_is_quantile_of_full_corpus(spark, sample_dir):
    profiled_df = materialize_profiles(read_documents(spark, sample_dir))
    ranker = fit_quality_ranker(
        profiled_df,
        read_labels(spark, sample_dir),
        reject_share=0.4,
        max_training_rows=100,
    )
    rejection_rate = 1 - ranker.score(profiled_df).agg(avg("predicted")).first()[0]
    assert (
        rejection_rate == pytest.approx(ranker.rejected_share)
        and 0.38 < ranker.rejected_share <= 0.4
    )


@pytest.mark.parametrize("bad_label, junk_passes", [(0, 0), (None, 1)])
def test_edge_case_rows_are_scored_and_classified_by_text(
    spark, bad_label, junk_passes
):
    rng = random.Random(0)
    good_text = generate_prose(rng, 200)
    bad_text = generate_low_quality_text(rng, 200)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, bad_text),
        (None, bad_text),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    edge_case_labels = [(1, 1), (1, 1), (2, 1), (2, bad_label), (None, 0), (99, 0)]
    labels_df = spark.createDataFrame(edge_case_labels, "doc_id long, quality int")
    profiled_df = with_profile(make_documents_df(spark, rows))
    result = (
        fit_label_model(profiled_df)
        .judge(fit_quality_ranker(profiled_df, labels_df).score(profiled_df))
        .collect()
    )

    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    predictions = {
        (row.text, row.predicted, row.kept)
        for row in result
        if row.text in (good_text, bad_text)
    }
    assert predictions == {(good_text, 1, True), (bad_text, junk_passes, False)}
    assert not any(row.kept for row in result if not row.text)
