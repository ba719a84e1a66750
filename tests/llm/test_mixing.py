import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from shopclock.llm import mixing
from shopclock.llm.jobs import source_mixture
from shopclock.llm.mixing import (
    MixtureLevel,
    Mixture,
    allocate_leaf_budgets,
    sample_mixture,
)
from shopclock.llm.recipe import DOMAIN_WEIGHTS
from shopclock.operators.joins import ROWS_PER_SALT_CONF
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_texts, split_words

LEVELS = [
    MixtureLevel("domain", {"a": 3, "none": 0}),
    MixtureLevel("lang"),
    MixtureLevel("source"),
]
PATHS = [["a", "en", "s1"], ["a", "en", "s2"], ["a", None, "s1"], ["b", "en", None]]


@pytest.mark.parametrize(
    "supplies, budgets",
    [
        pytest.param(
            [999, 999, 999, 999],
            [150, 150, 300, 200],
            id="weights multiply along the path",
        ),
        pytest.param(
            [25, 999, 999, 999],
            [50, 250, 300, 200],
            id="a sibling makes up for a source",
        ),
        pytest.param(
            [25, 50, 999, 999], [50, 100, 450, 200], id="then the other language"
        ),
        pytest.param(
            [25, 50, 100, 999], [50, 100, 200, 450], id="then the other domain"
        ),
        pytest.param([25, 50, 100, 10], [50, 100, 200, 20], id="all run short"),
    ],
)
def test_budget_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, supplies, budgets
):
    rows = [*zip(PATHS, supplies), (["none", "en", "s1"], 999)]
    leaves = spark.createDataFrame(rows, "path array<string>, supply long")
    assert_rows(
        allocate_leaf_budgets(leaves, Mixture(LEVELS, total_tokens=800, max_epochs=2)),
        zip(PATHS, supplies, budgets),
    )


def test_each_leaf_is_sampled_in_seeded_epoch_order_until_budget_is_met(
    spark, configure
):
    configure({ROWS_PER_SALT_CONF: 20, "spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)
    mixture = Mixture(LEVELS, total_tokens=30_001, max_epochs=3, seed=7)
    rows = [
        (
            i,
            *rng.choices(PATHS, [1, 20, 6, 8])[0],
            rng.choice([None, 0, -1, *range(1, 99)]),
        )
        for i in range(500)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, domain string, lang string, source string, tokens long"
    )

    candidates = defaultdict(list)
    for epoch in range(mixture.max_epochs):
        sort_key = xxhash64(
            lit(mixture.seed), lit(epoch).cast("long"), "doc_id", "tokens"
        )
        for row in docs.where("tokens > 0").orderBy(sort_key).collect():
            candidates[row[1:4]].append((row.doc_id, epoch, row.tokens))
    supplies = [
        (list(path), sum(item[2] for item in items) // mixture.max_epochs)
        for path, items in candidates.items()
    ]
    leaves = allocate_leaf_budgets(
        spark.createDataFrame(supplies, "path array<string>, supply long"), mixture
    ).collect()
    expected = []
    for path, _, budget in leaves:
        for doc_id, epoch, tokens in candidates[tuple(path)]:
            expected += [(doc_id, epoch)] * (budget > 0)
            budget -= tokens

    assert sum(leaf.budget for leaf in leaves) == mixture.total_tokens
    assert_rows(
        sample_mixture(docs.repartition(5), mixture, col("tokens")).select(
            "doc_id", "epoch"
        ),
        expected,
    )


def test_small_corpus_is_fully_sampled_with_edge_case_rows_and_extra_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        (1, "word " * 100_000),
    ]
    docs = make_documents_df(spark, rows).withColumn("epoch", lit("stale"))
    sampled = sample_mixture(
        docs, Mixture([MixtureLevel("path")], corpus_multiple=9, max_epochs=2)
    )
    assert sampled.columns == docs.columns
    expected = [
        (doc_id, text, "extra", epoch)
        for doc_id, text in rows
        if split_words(text)
        for epoch in (0, 1)
    ]
    assert_rows(sampled.select("doc_id", "text", "tokens", "epoch"), expected)


def test_duplicates_are_grouped_for_ordering_but_each_counts_against_budget(
    spark, monkeypatch
):
    total_before, captured = mixing.total_before, []
    monkeypatch.setattr(
        mixing,
        "total_before",
        lambda df, *args: captured.append(df) or total_before(df, *args),
    )
    docs = spark.range(3000).selectExpr("nullif(id % 30, 0) AS doc_id", "'s' AS source")
    sampled = sample_mixture(
        docs, Mixture([MixtureLevel("source")], total_tokens=2001), lit(2)
    )
    assert_rows(sampled.groupBy("doc_id").count().select("count"), [(100,)] * 11)
    assert captured[0].count() == 30


def test_job_meets_target_size_and_weights_without_python_udfs(spark, large_sample_dir):
    sampled = source_mixture(spark, large_sample_dir)
    target_size = 1.5 * sum(
        len(split_words(text)) for _, text in read_texts(large_sample_dir)
    )
    tokens = dict(sampled.groupBy("domain").sum("n_tokens").collect())
    assert target_size <= sum(tokens.values()) < 1.03 * target_size
    assert {
        domain: count / target_size for domain, count in tokens.items()
    } == pytest.approx(DOMAIN_WEIGHTS, abs=0.04)
    plan = sampled._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
