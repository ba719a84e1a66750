import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shopclock.llm.bloom import (
    build_filter,
    count_to_level,
    probe_levels,
    level_to_count,
)
from shopclock.llm.jobs import lm_scoring
from shopclock.llm.ngram_model import (
    HALF_WEIGHT_COUNT,
    MAX_ORDER_WEIGHT,
    fit_ngram_model,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_prose,
    read_texts,
    split_words,
)

END_TOKEN = " "


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def ngrams_by_token(text: str, order: int) -> list[list[tuple]]:
    padded = [END_TOKEN, *tokenize(text)]
    return [
        [tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(padded) + 1)
    ]


def test_counts_and_base_scores_match_brute_force(spark, corpus_dir):
    docs = [
        (i, zlib.crc32(str(i).encode()) % 7 == 2, tokenize(text))
        for i, text in read_texts(corpus_dir)
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    assert_rows(
        lm_scoring(spark, corpus_dir).filter("score BETWEEN -1e9 AND 0").drop("score"),
        expected,
        tolerance=1e-9,
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_approximate_model_without_bloom_filter(spark, order):
    rng = random.Random(0)
    sentences = [generate_prose(rng, 10) for _ in range(60)]
    texts = [
        " ".join(rng.choices(sentences, k=30)) + " " + generate_prose(rng, 50)
        for _ in range(40)
    ]
    counts = Counter(
        ngram
        for text in texts[:30]
        for ngrams in ngrams_by_token(text, order)
        for ngram in ngrams
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def log_probability(ngrams: list[tuple]) -> float:
        lookup_keys = {*ngrams, *(ngram[:-1] for ngram in ngrams)}
        quantized_counts = {
            ngram: float(level_to_count(count_to_level(counts[ngram])))
            for ngram in lookup_keys
        }
        probability = (quantized_counts[ngrams[0]] + 1) / total
        for ngram in ngrams[1:]:
            if context_count := quantized_counts[ngram[:-1]]:
                weight = (
                    MAX_ORDER_WEIGHT
                    * context_count
                    / (context_count + HALF_WEIGHT_COUNT)
                )
                probability = (
                    weight * quantized_counts[ngram] / context_count
                    + (1 - weight) * probability
                )
        return math.log10(probability)

    docs = make_documents_df(spark, list(enumerate(texts)))
    scores = (
        fit_ngram_model(docs.filter("doc_id < 30"), order)
        .score(docs)
        .select("doc_id", "score")
    )
    expected = [
        sum(map(log_probability, ngrams_by_token(text, order))) for text in texts
    ]
    assert_rows(scores, enumerate(expected), tolerance=0.03)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out = lm_scoring(spark, sample_dir).filter("held_out")
    assert held_out.selectExpr("avg(int(score > base_score))").first()[0] > 0.9


def test_word_order_seen_in_training_scores_higher(spark):
    model = fit_ngram_model(
        make_documents_df(
            spark, [(i, f"the cat sat on mat number {i}") for i in range(50)]
        )
    )
    docs = make_documents_df(
        spark, [(1, "the cat sat on mat"), (2, "mat on sat cat the")]
    )
    original, reordered = model.score(docs).sort("doc_id").collect()
    assert (
        original.base_score == pytest.approx(reordered.base_score)
        and original.score > reordered.score + 2
    )


@pytest.mark.parametrize("training_rows", [0, 5, 99])
def test_non_broadcast_scores_match_broadcast_scores(spark, training_rows):
    rng = random.Random(0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        (1, generate_prose(rng, 40_000)),
    ]
    model = fit_ngram_model(make_documents_df(spark, rows[:training_rows]), order=3)
    docs = make_documents_df(spark, rows)
    broadcast_scores = collect_sorted_rows(model.score(docs))
    assert len(broadcast_scores) == len(rows) and all(
        (row[-1] < 0) == (training_rows > 0) for row in broadcast_scores
    )
    assert_rows(
        model.score(docs, max_broadcast_bytes=-1, block_bytes=20_000), broadcast_scores
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, unseen = rng.choice(2**32, (2, 50_000), replace=False).astype(np.uint32)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**40)
    bloom_filter = build_filter(keys, counts)
    errors = probe_levels(bloom_filter, keys) - count_to_level(counts)
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.02
        and (probe_levels(bloom_filter, unseen) > 0).mean() < 0.02
    )
    assert bloom_filter.nbytes < 3 * len(keys)
