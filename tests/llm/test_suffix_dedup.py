import math
import random
import re
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from shopclock.llm import suffix_dedup
from shopclock.llm.jobs import suffix_array_dedup
from shopclock.llm.suffix_dedup import remove_repeated_passages
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_texts,
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {}
    for _, rank, data in sorted(texts, key=lambda row: row[1], reverse=True):
        min_rank.update(
            (data[i : i + length], rank) for i in range(len(data) - length + 1)
        )
    result = []
    for doc_id, rank, data in texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if min_rank[data[i : i + length]] < rank:
                duplicate_mask[i : i + length] = b"\x01" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", duplicate_mask)
        ]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return result


def test_suffix_array_dedup_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            read_texts(corpus_dir), 50
        )
    ]
    assert_rows(suffix_array_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "length, crowded_trigger, block_bytes",
    [(50, 10**6, 10**7), (50, 3, 2000), (13, 40, 5000)],
)
def test_spliced_fragments_and_edge_case_rows_match_brute_force(
    spark, length, crowded_trigger, block_bytes
):
    rng = random.Random(length)
    sources = [
        generate_prose(rng, 60),
        *("".join(rng.choices(letters, k=400)) for letters in ("ab", "\0\0\0a")),
        "xyz" * 99,
    ]

    def sample_fragment() -> str:
        start = rng.randrange(200)
        return rng.choice(sources)[
            start : start + rng.choice([5, length - 1, length, length + 1, 2 * length])
        ]

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 5))) for _ in range(250)
    ] + 2 * EDGE_CASE_TEXTS
    rows = [(rng.choice([None, *range(-20, 200)]), text) for text in texts]
    rows += rows[:20]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), length, block_bytes, crowded_trigger
    )
    assert_rows(result, brute_force_dedup(rows, length))


def test_finds_passage_at_large_offset_and_never_matches_across_document_boundaries(
    spark,
):
    long_text = generate_prose(random.Random(0), 60_000)
    rows = [
        (1, long_text),
        (2, f"<{long_text[-70_000:-50]}>"),
        (3, long_text[:30]),
        (4, long_text[30:60]),
    ]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .filter("doc_id > 1")
        .select("doc_id", "kept")
    )
    assert_rows(
        result,
        [(2, b"<>"), (3, long_text[:30].encode()), (4, long_text[30:60].encode())],
    )


def test_long_runs_with_trigger_at_every_byte_match_brute_force(spark):
    rng = random.Random(0)

    def generate_runs() -> str:
        return "".join(
            rng.choice(["=", "ab"]) * rng.choice([30, 49, 50, 9000])
            + generate_prose(rng, 2)
            for _ in range(60)
        )

    rows = [(doc_id // 2, generate_runs()) for doc_id in range(10)]
    assert_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        brute_force_dedup(rows, 50),
    )


def test_phrase_comparison_on_long_run_uses_less_memory_than_materializing_contexts():
    block = suffix_dedup._ParsedBlock(
        pa.table({"doc_id": [1], "text": [b"=" * 10**6], "block": [0]}), 50
    )
    tracemalloc.start()
    first_matches = block.first_alike(block.phrases)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert not first_matches.any() and peak_bytes < 40 * len(first_matches)


@pytest.mark.parametrize("length", [12, 13, 50, 51, 500])
def test_every_window_of_match_length_contains_trigger(length):
    data = np.random.default_rng(0).integers(0, 256, 150_000, np.uint8)
    max_offset = suffix_dedup._max_trigger_offset(length)
    triggers = suffix_dedup._find_triggers(data, length - max_offset)
    assert (
        np.diff(triggers, prepend=-1, append=len(data) - length + max_offset + 1).max()
        <= max_offset + 1
    )


def test_documents_are_scanned_once(spark, sample_dir):
    result = suffix_array_dedup(spark, sample_dir)
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
