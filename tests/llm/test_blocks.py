"""Test that block sizes stay bounded when the input is skewed by duplicate rows."""

import random

import pytest
from pyspark.sql.functions import col, collect_list, struct

from shopclock.llm import blocks
from shopclock.llm.ngram_model import fit_ngram_model
from shopclock.llm.suffix_dedup import remove_repeated_passages
from tests.compare import assert_rows, sort_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_prose

BLOCK_BYTES = 40_000
REPEATED, WITHOUT_ID = (generate_prose(random.Random(seed), 30) for seed in (1, 2))
ROWS = (
    [(-1, REPEATED)] * 701
    + [(None, WITHOUT_ID)] * 700
    + [(0, WITHOUT_ID), (1, REPEATED), (2, None), (2, None)]
)
ROWS += [(doc_id, f"text {doc_id}") for doc_id in range(3, 700)]


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_COPIES_PER_RUN", 100)
    return make_documents_df(spark, ROWS)


def test_skewed_duplicates_are_distributed_across_blocks(docs):
    grouped, n_blocks = blocks.group_into_blocks(docs, BLOCK_BYTES)
    rows_by_block = dict(
        grouped.agg(
            collect_list(struct("doc_id", col("text").cast("string")))
        ).collect()
    )
    assert sorted(rows_by_block) == list(range(n_blocks))
    assert (
        max(sum(len(text) for _, text in rows) for rows in rows_by_block.values())
        < 1.3 * BLOCK_BYTES
    )
    assigned_rows = [tuple(row) for rows in rows_by_block.values() for row in rows]
    assert sort_rows(assigned_rows) == sort_rows(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_passage_dedup_across_blocks_keeps_text_for_smallest_id(docs):
    cleaned = remove_repeated_passages(docs, block_bytes=BLOCK_BYTES).select(
        "doc_id", col("kept").cast("string")
    )
    assert_rows(
        cleaned,
        [(doc_id, "" if doc_id in (None, 1) else text or "") for doc_id, text in ROWS],
    )


def test_distributing_duplicates_across_blocks_preserves_scores(docs):
    model = fit_ngram_model(docs)
    assert_rows(
        model.score(docs, max_broadcast_bytes=-1, block_bytes=BLOCK_BYTES),
        collect_sorted_rows(model.score(docs)),
    )
