"""Detect near-duplicates with SimHash fingerprints, embedded as per-segment bit counts.

Each fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are the
segments' bit counts. Flipping one bit changes one coordinate by one, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints.

The range join uses grids of unit cells. Scanning neighbouring cells is infeasible in 32 dimensions, so
the dimensions are grouped into bands instead: points within distance ``d`` differ in at most ``d`` bands,
and therefore share a cell in a grid over the remaining bands. There is one grid per combination of bands.
Candidate pairs in a cell are filtered by Manhattan distance and then verified by Hamming distance. There
are no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from shopclock.llm.arrays import (
    Words,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
    append_terminator,
)
from shopclock.llm.columns import unwrap_rows, utf8_bytes, wrap_rows
from shopclock.llm.components import connected_components
from shopclock.operators.joins import (
    join_group_summary,
    semi_join,
    anti_join,
    bloom_semi_join,
)
from shopclock.runtime import checkpoint_as_table

HASH_SEED = 42

# To limit skew, larger cells are split into slices and each pair of slices is searched in a separate task.
POINTS_PER_SLICE = 1024
# Cell sizes only affect that split, so they are estimated from a sample of about this many points per slice.
_SAMPLED_PER_SLICE = 32

# The text hash distinguishes rows with duplicate or null ids.
_ROW_KEYS = ["doc_id", "text_hash"]

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def simhash(text_col: str = "text", shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of a text column as a signed long.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words of a shorter text. A bit is 1 if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates. Null or blank text gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(batch, shingle_words)
                    for batch in iter_slices(texts)
                ]
            )
        )

    return fingerprint(utf8_bytes(text_col))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    points_per_slice: int = POINTS_PER_SLICE,
) -> DataFrame:
    """Assign each input row to a group of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's smallest id) and
    ``root`` (the group's smallest fingerprint, which identifies it even if ids are null or duplicated).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Blank texts have the
    fingerprint 0 and are treated like any other. Grouping depends only on the text, so duplicate rows get
    the same result. ``component_id`` is null only if every id in the group is null. Other input columns
    are ignored. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = checkpoint_as_table(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), fingerprint)
    )
    fingerprints = checkpoint_as_table(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        spanning_links(fingerprints, max_distance, points_per_slice)
    )
    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    groups = checkpoint_as_table(
        with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"), count("*").alias("members")
        )
    )
    assignments = join_group_summary(
        with_roots, groups, ["root"], size="members", spread_by="fingerprint"
    )
    assignments = checkpoint_as_table(
        assignments.select("fingerprint", "copies", "component_id", "root")
    )
    return join_group_summary(
        hashed_docs, assignments, ["fingerprint"], size="copies", spread_by="doc_id"
    ).drop("copies")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id.

    Ties, such as duplicate rows or groups with only null ids, are broken by the text hash and then by
    a hash of the whole row. Null and blank texts form one group.
    """
    groups = checkpoint_as_table(
        near_duplicate_groups(docs, shingle_words, max_distance).drop("fingerprint")
    )
    has_min_id = equal_null("doc_id", "component_id")
    tie_winners = checkpoint_as_table(
        groups.filter(has_min_id)
        .groupBy("root", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"), count("*").alias("tied"))
        .filter("tied > 1")
    )
    rows = wrap_rows(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    if tie_winners.isEmpty():
        return unwrap_rows(anti_join(rows, groups.filter(~has_min_id), _ROW_KEYS))

    tied_rows = semi_join(groups.filter(has_min_id).distinct(), tie_winners, ["root"])
    untied_rows = anti_join(
        rows, groups.filter(~has_min_id).unionByName(tied_rows), _ROW_KEYS
    )
    # Each task emits one row per id and text, so heavily duplicated rows don't cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEYS).orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated = (
        bloom_semi_join(rows, tie_winners, _ROW_KEYS)
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )
    return unwrap_rows(
        untied_rows.unionByName(semi_join(deduplicated, tie_winners, _ROW_KEYS))
    )


def spanning_links(
    fingerprints: DataFrame, max_distance: int, points_per_slice: int = POINTS_PER_SLICE
) -> DataFrame:
    """Build a sparse edge list (``a``, ``b``) over distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would. A task
    emits at most one edge per fingerprint, rather than every pair in a dense cluster.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"max_distance must be 0 to {_SEGMENTS - 1}")
    sample_interval = max(1, points_per_slice // _SAMPLED_PER_SLICE)
    hot_cells = checkpoint_as_table(
        _assign_grid_cells(
            fingerprints.filter(xxhash64("fingerprint") % sample_interval == 0),
            max_distance,
        )
        .groupBy("cell")
        .agg(ceil(count("*") * sample_interval / points_per_slice).alias("slices"))
        .filter("slices > 2")
    )
    # All other cells default to two slices, which form a single tile (a pair of slices).
    num_slices = coalesce("slices", lit(2))
    slice_id = pmod(xxhash64("cell", "fingerprint"), num_slices)
    other_slice_id = (slice_id + col("step")) % num_slices
    tiled = (
        _assign_grid_cells(fingerprints, max_distance)
        .join(hot_cells, "cell", "left")
        .withColumn("step", explode(sequence(lit(1), num_slices - 1)))
        .select(
            xxhash64(
                "cell",
                least(slice_id, other_slice_id),
                greatest(slice_id, other_slice_id),
            ).alias("tile"),
            "fingerprint",
        )
    )
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("point", segment_counts(col("fingerprint")))
        .mapInArrow(
            lambda batches: (
                _link_within_tiles(tiles, max_distance)
                for tiles in _iter_complete_tiles(batches)
            ),
            "a long, b long",
        )
    )


def segment_counts(fingerprint: Column) -> Column:
    """Pack the 32 bit counts into a long in unary (00, 01, 11), so that ``bit_count(a ^ b)`` is Manhattan distance."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _assign_grid_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per grid, with its ``cell`` in that grid.

    At distance 4 there are 70 grids, and two unrelated points have a 1 in 100,000 chance of colliding in any of them.
    """
    bands = np.array_split(np.arange(_SEGMENTS), max(8, max_distance + 1))
    band_masks = [sum(0b11 << 2 * int(segment) for segment in band) for band in bands]
    grid_masks = np.array(
        [sum(masks) for masks in combinations(band_masks, len(bands) - max_distance)],
        np.uint64,
    )
    exploded = fingerprints.select(
        "fingerprint", explode(lit(grid_masks.view(np.int64))).alias("grid")
    )
    coordinates = segment_counts(col("fingerprint")).bitwiseAND(col("grid"))
    return exploded.select(xxhash64("grid", coordinates).alias("cell"), "fingerprint")


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile into arrays of shape (3, n), so that no tile spans two arrays."""
    pending = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _link_within_tiles(tiles: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Compare the pairs within each tile, and link every fingerprint to the smallest one in its local component."""
    same_tile = tiles[0, 1:] == tiles[0, :-1]
    non_singletons = np.union1d(
        np.flatnonzero(same_tile), np.flatnonzero(same_tile) + 1
    )
    tile, fingerprint, point = np.ascontiguousarray(tiles[:, non_singletons]).view(
        np.uint64
    )
    nodes, node_idx = np.unique(fingerprint.view(np.int64), return_inverse=True)
    parent = np.arange(len(nodes))
    tile_end = np.searchsorted(tile.view(np.int64), tile.view(np.int64), side="right")

    left, offset = np.arange(len(tile)), 1
    while len(left := left[left + offset < tile_end[left]]):
        matches = left[
            np.bitwise_count(point[left] ^ point[left + offset]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(fingerprint[matches] ^ fingerprint[matches + offset])
            <= max_distance
        ]
        _union(parent, node_idx[matches], node_idx[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.record_batch(
        {"a": nodes[non_roots], "b": nodes[_find(parent, non_roots)]}
    )


def _union(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parent, left)
        right = _find(parent, right)
        left, right = (
            np.maximum(left, right)[left != right],
            np.minimum(left, right)[left != right],
        )
        np.minimum.at(parent, left, right)


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parent[parent[nodes]], parent[nodes]):
        parent[nodes] = ancestors
    return ancestors


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, lower_case=True)
    word_bytes, word_offsets = flatten_bytes(append_terminator(words.spelled(), b" "))
    width = np.minimum(words.per_text, shingle_words)
    shingle_counts = np.where(width > 0, words.per_text - width + 1, 0)
    text_idx = parent_indices(shingle_counts)
    first_word = concat_ranges(lengths_to_offsets(words.per_text)[:-1], shingle_counts)
    bounds = zip(
        word_offsets[first_word].tolist(),
        (word_offsets[first_word + width[text_idx]] - 1).tolist(),
    )
    word_bytes, digest = word_bytes.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(word_bytes[start:end], HASH_SEED) for start, end in bounds], np.uint64
    )

    # Build a histogram for each byte of the hashes, which takes an eighth of the work of counting each bit.
    bit_counts = [
        np.bincount(text_idx * 256 + values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1
    ).view(np.int64)[:, 0]
