import math
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from shopclock.llm.jobs import kd_tree_shards
from shopclock.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows, sort_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_texts


def bytes_by_shard(rows: list) -> dict[int, int]:
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_kd_tree_shards_balances_bytes_and_colocates_duplicates(
    spark, large_sample_dir
):
    texts = dict(read_texts(large_sample_dir))
    rows = kd_tree_shards(spark, large_sample_dir).collect()
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for i, text in texts.items()
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    mean_bytes = sum(row.size for row in rows) / 8
    assert bytes_by_shard(rows) == pytest.approx(
        dict.fromkeys(range(8), mean_bytes), abs=max(row.size for row in rows)
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_nodes_split_along_widest_dimension(spark):
    columns = (
        "id AS doc_id",
        "format_string('%04d', id) AS text",
        "id % 40 AS x",
        "id div 40 AS y",
    )
    grid_df = spark.range(1600).selectExpr(*columns)
    by_shard = (
        assign_shards(grid_df, ["x", "y"], shards=4)
        .join(grid_df, "doc_id")
        .groupBy("shard")
    )
    bounds_df = by_shard.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    assert_rows(
        bounds_df,
        [
            (0, 0, 19, 0, 19),
            (1, 0, 19, 20, 39),
            (2, 20, 39, 0, 19),
            (3, 20, 39, 20, 39),
        ],
    )


def test_shards_meet_target_size_with_heavy_duplication_and_constant_metadata(spark):
    columns = (
        "id AS doc_id",
        "format_string('%09d', if(id % 2 = 0, 0, id)) AS text",
        "'en' AS lang",
    )
    docs_df = spark.range(3000).selectExpr(*columns)
    sizes = bytes_by_shard(
        assign_shards(docs_df, ["lang"], target_bytes=6000).collect()
    )
    assert sizes == pytest.approx(dict.fromkeys(range(5), 6000), abs=20)


def test_edge_case_rows_are_assigned_to_shards_and_written(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        (1, "long " * 100_000),
    ]
    numbers = lit([None, math.nan, math.inf, -1e308, 1e308, 0.0])
    docs_df = make_documents_df(spark, rows).withColumn(
        "numbers", get(numbers, (col("doc_id") % 6).cast("int"))
    )
    assignments_df = assign_shards(
        docs_df, ["numbers", lit(None).cast("int"), "shard"], shards=3
    )
    assignments = assignments_df.collect()
    assert set(bytes_by_shard(assignments)) <= {0, 1, 2}
    assert sort_rows(row[:2] for row in assignments) == sort_rows(
        (i, len((text or "").encode()) + 1) for i, text in rows
    )

    write_shards(docs_df, assignments_df, f"{tmp_path}/shards")
    assert_rows(spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text"), rows)
    for shard in bytes_by_shard(assignments):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        by_slot = sorted(
            (row.slot, row.doc_id) for row in assignments if row.shard == shard
        )
        assert pq.ParquetFile(file).read()["doc_id"].to_pylist() == [
            doc_id for _, doc_id in by_slot
        ]
