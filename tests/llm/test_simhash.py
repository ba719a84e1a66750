import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import bit_count, col, xxhash64

from shopclock.llm.components import connected_components
from shopclock.llm.jobs import simhash_near_dedup
from shopclock.llm.simhash import drop_near_duplicates, segment_counts, spanning_links
from shopclock.operators.joins import ROWS_PER_SALT_CONF
from tests.compare import assert_rows
from tests.llm.corpus import ascii_lower, make_documents_df, read_texts, split_words


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(
    ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while not np.array_equal(
        propagated_ids := np.where(adjacency, ids, ids.max()).min(axis=1), ids
    ):
        ids = propagated_ids
    return ids


def test_simhash_near_dedup_matches_brute_force(spark, corpus_dir):
    ids, texts = zip(*read_texts(corpus_dir))
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_component_ids(
        np.array(ids), np.array(fingerprints, np.uint64), 4
    ).tolist()
    assert_rows(
        simhash_near_dedup(spark, corpus_dir),
        zip(ids, map("{:016x}".format, fingerprints), components),
    )


@pytest.mark.parametrize("distance, points_per_slice", [(4, 1024), (4, 16), (9, 64)])
def test_spanning_links_preserve_connectivity_in_chains_and_dense_cells(
    spark, configure, distance, points_per_slice
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    values = [rng.getrandbits(64)]
    for _ in range(600):
        values.append(
            flip_bits(values[-1], rng.choice([distance, distance, distance + 1]))
        )
    values += [
        flip_bits(values[0], rng.randint(0, 8), bit_width=30) for _ in range(500)
    ]
    nodes = np.unique(np.array(values, np.uint64)).view(np.int64)

    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes.tolist()], "fingerprint long"
    )
    roots = reference_component_ids(nodes, nodes.view(np.uint64), distance)
    expected = [
        (node, root)
        for node, root in zip(nodes.tolist(), roots.tolist())
        if node != root
    ]
    assert_rows(
        connected_components(
            spanning_links(fingerprints_df, distance, points_per_slice)
        ),
        expected,
    )


def test_embedding_measures_manhattan_distance_between_bit_counts(spark):
    pairs_df = spark.range(300).select(
        xxhash64("id").alias("a"), xxhash64("id", "id").alias("b")
    )
    embedding_distance = bit_count(
        segment_counts(col("a")).bitwiseXOR(segment_counts(col("b")))
    )
    for a, b, distance in pairs_df.select("a", "b", embedding_distance).collect():
        assert distance == sum(
            abs((a >> i & 3).bit_count() - (b >> i & 3).bit_count())
            for i in range(0, 64, 2)
        )


def test_connected_components_on_long_path_and_skewed_star_graph(spark, configure):
    configure({ROWS_PER_SALT_CONF: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(999, i) for i in range(500, 900)]
        + [(7, 6), (-5, -5)]
    )
    expected = [(i, 0) for i in range(1, 61)] + [
        (i, 500) for i in [*range(501, 900), 999]
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_drop_near_duplicates_keeps_smallest_id_per_group(spark):
    expected = [
        (1, "a b c d e"),
        (2, "quite another text"),
        (3, None),
        (None, "has no id"),
    ]
    docs_df = make_documents_df(
        spark, [*expected, (2, "A  b\nC d e"), (None, "a b c d e"), (4, ""), (5, " ")]
    )
    result = drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    assert_rows(result.select("doc_id", "text"), expected)


def test_drop_near_duplicates_breaks_id_ties_deterministically(spark):
    rows = [(1, "a b c d e")] * 50 + [
        (1, "A b c d e"),
        (2, "a b c d e"),
        (1, "the same id again"),
        (7, "alone"),
    ]
    rows += [
        (None, "has no id"),
        (None, "HAS no id"),
        (None, "nor has this one"),
        (3, None),
        (3, None),
        (3, ""),
    ]
    docs_df = spark.createDataFrame(
        [(*row, {"n": n}) for n, row in enumerate(rows)], ["doc_id", "text", "place"]
    )
    result, repartitioned_result = (
        sorted(drop_near_duplicates(docs_df.repartition(count)).collect(), key=str)
        for count in (1, 5)
    )
    assert result == repartitioned_result and all(
        rows[row.place["n"]] == row[:2] for row in result
    )
    expected = [(1, "a b c d e"), (1, "the same id again"), (3, ""), (7, "alone")]
    expected += [(None, "has no id"), (None, "nor has this one")]
    assert (
        sorted(((row.doc_id, ascii_lower(row.text)) for row in result), key=str)
        == expected
    )
