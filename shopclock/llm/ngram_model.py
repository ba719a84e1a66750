"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Each text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token, which also
serves as the context of the first word. Every n-gram in the training texts is counted.

The model is a table of bounded-size *parts*, each covering one hash range of either the Bloom filter or the
exact word counts. A small enough model is broadcast, so scoring needs no shuffle. A larger model stays
distributed, and each document block shuffles its lookups (probes) to the parts. Both paths give the same scores.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from shopclock.llm.arrays import (
    SLICE_BYTES,
    Words,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
    iter_slices,
)
from shopclock.llm.blocks import (
    BLOCK_BYTES,
    MessageCodec,
    count_blocks,
    hash_to_bucket,
    select_ids_and_bytes,
    group_into_blocks,
)
from shopclock.llm.bloom import build_filter, probe_levels, level_to_count
from shopclock.runtime import checkpoint_as_table

MAX_BROADCAST_BYTES = 128 << 20

# Maximum interpolation weight of an order against the lower orders, and the context count that yields half of it.
MAX_ORDER_WEIGHT, HALF_WEIGHT_COUNT = 0.5, 20

_MIN_BUCKETS = 32
_OVERFLOW_COUNT = 255
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" "))
# The Bloom filter is approximate anyway, so the low 32 hash bits suffice as an n-gram's key within its bucket.
_WORDS = MessageCodec(keys=np.uint64, counts=np.uint32)
_NGRAMS = MessageCodec(keys=np.uint32, counts=np.uint32)
_WORD_PROBES = MessageCodec(keys=np.uint64)
_NGRAM_PROBES = MessageCodec(keys=np.uint32)
_MODEL_PART_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "content": pa.binary(),
        "tokens": pa.int64(),
        "words": pa.int64(),
    }
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    parts: DataFrame
    layout: "_Layout"
    train_tokens: int
    vocabulary_size: int
    size_bytes: int

    def score(
        self,
        docs: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` per row.

        Both scores are log10 probabilities of the whole text. ``base_score`` uses exact word counts with
        add-one smoothing. ``score`` uses only the Bloom filter: add-one unigram probabilities, interpolated
        with each higher order using a weight that grows with the context count.

        Null text is treated as empty, so it contains only the end token. Rows are scored independently,
        regardless of id, and other columns are ignored. ``max_broadcast_bytes`` and ``block_bytes`` don't
        affect the result.
        """
        scorer = _Scorer(self.layout, self.train_tokens + self.vocabulary_size + 1)
        if self.size_bytes <= max_broadcast_bytes:
            parts = {
                part.address: part.content for part in self.parts.toLocalIterator()
            }
            broadcast_parts = docs.sparkSession.sparkContext.broadcast(parts)
            return select_ids_and_bytes(docs).mapInArrow(
                lambda batches: scorer.score_at_hand(batches, broadcast_parts.value),
                _SCORES_SCHEMA,
            )

        blocks, _ = group_into_blocks(docs, block_bytes)
        probes = blocks.applyInArrow(
            lambda block: scorer.send_probes(block), _WORD_PROBES.schema
        )
        responses = (
            probes.groupBy("address")
            .cogroup(self.parts.groupBy("address"))
            .applyInArrow(
                lambda messages, part: scorer.answer_probes(messages, part),
                "address int, sender int, found binary",
            )
        )
        return blocks.cogroup(responses.groupBy("address")).applyInArrow(
            lambda block, messages: scorer.score_answered(block, messages),
            _SCORES_SCHEMA,
        )


def fit_ngram_model(
    docs: DataFrame, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> NgramModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in the ``text`` column.

    Duplicate rows are each counted, and null text is treated as empty.

    There is one hash bucket per ``block_bytes`` of text. Counts are pre-aggregated before the shuffle,
    so frequent words don't become hot keys. Words are identified by 64-bit hashes. A model fitted on an
    empty corpus scores every text 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    layout = _Layout(order, max(count_blocks(docs, block_bytes), _MIN_BUCKETS))
    partial_counts = select_ids_and_bytes(docs).mapInArrow(
        lambda batches: layout.count(batches, block_bytes), _WORDS.schema
    )
    part_schema = "address int, content binary, tokens long, words long"
    built_parts = partial_counts.groupBy("address").applyInArrow(
        lambda messages: layout.build_part(messages), part_schema
    )
    parts = checkpoint_as_table(built_parts)
    totals = parts.agg(
        F.sum("tokens"), F.sum("words"), F.sum(octet_length("content"))
    ).first()
    return NgramModel(parts, layout, *(total or 0 for total in totals))


class _TokenBatch:
    """Concatenated tokens of a batch of texts. Row ``n - 1`` of ``hashes`` holds the n-gram ending at each token."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = Words.of(texts, lower_case=True)
        encoded = words.spelled().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )
        hashes_by_order = [
            np.insert(
                vocabulary_hashes[encoded.indices.to_numpy()],
                lengths_to_offsets(words.per_text)[1:],
                _END_TOKEN_HASH,
            )
        ]
        while len(hashes_by_order) < order:
            hashes_by_order.append(
                mix64(np.roll(hashes_by_order[-1], 1)) ^ hashes_by_order[0]
            )
        self.hashes = np.array(hashes_by_order)
        self.per_text = words.per_text + 1
        # A text's first token follows the previous text's end token. Valid n-grams extend no further back than that.
        self.exists = (
            concat_ranges(np.zeros_like(self.per_text), self.per_text) + 1
            >= np.arange(order)[:, None]
        )


@dataclass(frozen=True)
class _Layout:
    """Maps hashes to part addresses: the first ``buckets`` hold word counts, the next ``buckets`` the Bloom filter."""

    order: int
    buckets: int

    def word_address(self, hashes: np.ndarray) -> np.ndarray:
        return hash_to_bucket(hashes, self.buckets)

    def filter_address(self, hashes: np.ndarray) -> np.ndarray:
        return hash_to_bucket(hashes, self.buckets) + self.buckets

    def count(
        self, batches: Iterator[pa.RecordBatch], block_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_slices(batch["text"], block_bytes):
                yield from self._count_block(block).to_batches()

    def _count_block(self, block: pa.Array) -> pa.Table:
        token_batches = [_TokenBatch(texts, self.order) for texts in iter_slices(block)]
        words, word_counts = _count_hashes(
            [tokens.hashes[0] for tokens in token_batches]
        )
        ngrams, ngram_counts = _count_hashes(
            [tokens.hashes[tokens.exists] for tokens in token_batches]
        )
        word_messages = _WORDS.pack(0, self.word_address(words), words, word_counts)
        return pa.concat_tables(
            [
                word_messages,
                _NGRAMS.pack(0, self.filter_address(ngrams), ngrams, ngram_counts),
            ]
        )

    def build_part(self, messages: pa.Table) -> pa.Table:
        address = messages["address"][0].as_py()
        _, keys, counts = (_WORDS if address < self.buckets else _NGRAMS).unpack(
            messages
        )
        keys, key_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(key_indices, counts)
        if address < self.buckets:
            part = {
                "content": _pack_word_counts(keys, counts),
                "tokens": int(counts.sum()),
                "words": len(keys),
            }
        else:
            part = {"content": build_filter(keys, counts).tobytes()}
        return pa.Table.from_pylist([{"address": address, **part}], _MODEL_PART_SCHEMA)

    def look_up(self, address: int, content: bytes | None, keys: bytes) -> bytes:
        """Return a count per word or a level per n-gram in ``keys``. ``content`` is None if the part is missing."""
        if address >= self.buckets:
            return probe_levels(
                np.frombuffer(content or bytes(1), np.uint8),
                np.frombuffer(keys, np.uint32),
            ).tobytes()
        return (
            _lookup_word_counts(content, np.frombuffer(keys, np.uint64)).tobytes()
            if content
            else bytes(len(keys))
        )


def _count_hashes(chunks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and their counts, avoiding the copies ``np.unique`` makes. Clears ``chunks``."""
    hashes = np.concatenate(chunks)
    chunks.clear()
    hashes.sort()
    starts = run_starts(hashes)
    return hashes[starts], np.diff(starts, append=len(hashes))


def _pack_word_counts(word_hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize the number of words, their sorted hashes, the overflow counts, and one saturating byte per count."""
    uint64_section = np.concatenate(
        [
            np.array([len(word_hashes)], np.uint64),
            word_hashes,
            counts[counts >= _OVERFLOW_COUNT].astype(np.uint64),
        ]
    )
    return (
        uint64_section.tobytes()
        + np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8).tobytes()
    )


def _lookup_word_counts(content: bytes, query_hashes: np.ndarray) -> np.ndarray:
    num_words = int(np.frombuffer(content, np.uint64, 1)[0])
    uint64_section, capped_counts = np.split(
        np.frombuffer(content, np.uint8), [-num_words]
    )
    _, word_hashes, overflow_counts = np.split(
        uint64_section.view(np.uint64), [1, 1 + num_words]
    )
    positions = np.searchsorted(word_hashes[:-1], query_hashes)
    counts = capped_counts[positions].astype(np.uint64)
    is_overflow = counts == _OVERFLOW_COUNT
    counts[is_overflow] = overflow_counts[
        np.searchsorted(
            np.flatnonzero(capped_counts == _OVERFLOW_COUNT), positions[is_overflow]
        )
    ]
    return counts * (word_hashes[positions] == query_hashes)


def _build_responses(probes: pa.Table, results: pa.Array) -> pa.Table:
    return pa.table(
        {"address": probes["sender"], "sender": probes["address"], "found": results}
    )


class _LookupRequest:
    """The deduplicated word and n-gram lookups needed to score a batch of texts."""

    def __init__(self, texts: pa.Array, layout: _Layout) -> None:
        self.tokens = _TokenBatch(texts, layout.order)
        self._layout = layout
        self._ngrams, self._ngram_at = np.unique(
            self.tokens.hashes, return_inverse=True
        )
        self._is_word = np.zeros(len(self._ngrams), bool)
        self._is_word[self._ngram_at[0]] = True

    def probes(self, sender: int) -> pa.Table:
        words = self._ngrams[self._is_word]
        word_probes = _WORD_PROBES.pack(sender, self._layout.word_address(words), words)
        ngram_probes = _NGRAM_PROBES.pack(
            sender, self._layout.filter_address(self._ngrams), self._ngrams
        )
        return pa.concat_tables([word_probes, ngram_probes])

    def read(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode each token's exact count and n-gram levels. Sorting responses by part restores hash order."""
        payload, _ = flatten_bytes(responses.sort_by("sender")["found"])
        word_counts, levels = np.split(payload, [-len(self._ngrams)])
        counts = np.zeros(len(self._ngrams))
        counts[self._is_word] = word_counts.view(np.uint64)
        return counts[self._ngram_at[0]], levels[self._ngram_at]


@dataclass(frozen=True)
class _Scorer:
    layout: _Layout
    smoothed_total: int  # add-one denominator: training tokens + vocabulary size + 1 for unknown words

    def score_at_hand(
        self, batches: Iterator[pa.RecordBatch], parts: Mapping[int, bytes]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"], 2 * SLICE_BYTES):
                request = _LookupRequest(texts, self.layout)
                responses = self._answer(request.probes(0), parts)
                yield from self._score(
                    batch["doc_id"].slice(offset, len(texts)), request, responses
                ).to_batches()
                offset += len(texts)

    def send_probes(self, block: pa.Table) -> pa.Table:
        return _LookupRequest(block["text"].combine_chunks(), self.layout).probes(
            block["block"][0].as_py()
        )

    def answer_probes(self, probes: pa.Table, part: pa.Table) -> pa.Table:
        """Batch the probes from all blocks into one lookup, since larger corpora send more and smaller messages."""
        results = pa.array([], pa.binary())
        if len(probes):
            keys, offsets = flatten_bytes(probes["keys"])
            content = part["content"][0].as_py() if len(part) else None
            payload = self.layout.look_up(
                probes["address"][0].as_py(), content, keys.tobytes()
            )
            results = unflatten_bytes(
                np.frombuffer(payload, np.uint8), offsets // (len(keys) // len(payload))
            )
        return _build_responses(probes, results)

    def score_answered(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        return self._score(
            block["doc_id"],
            _LookupRequest(block["text"].combine_chunks(), self.layout),
            responses,
        )

    def _answer(self, probes: pa.Table, parts: Mapping[int, bytes]) -> pa.Table:
        lookups = zip(probes["address"].to_pylist(), probes["keys"].to_pylist())
        results = pa.array(
            [
                self.layout.look_up(address, parts.get(address), keys)
                for address, keys in lookups
            ],
            pa.binary(),
        )
        return _build_responses(probes, results)

    def _score(
        self, doc_ids: pa.Array, request: _LookupRequest, responses: pa.Table
    ) -> pa.Table:
        tokens, (counts, levels) = request.tokens, request.read(responses)
        count_by_level = level_to_count(np.arange(256))
        probability = (count_by_level[levels[0]] + 1) / self.smoothed_total
        for context_len in range(1, self.layout.order):
            context_level = (
                np.roll(levels[context_len - 1], 1) * tokens.exists[context_len]
            )
            # An n-gram can't be more frequent than its prefix or suffix. Capping it removes most false positives.
            levels[context_len] = np.minimum(
                levels[context_len], np.minimum(context_level, levels[context_len - 1])
            )
            context_count = count_by_level[context_level]
            weight_per_count = MAX_ORDER_WEIGHT / (context_count + HALF_WEIGHT_COUNT)
            probability += weight_per_count * (
                count_by_level[levels[context_len]] - context_count * probability
            )
        text_indices = parent_indices(tokens.per_text)
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_tokens": tokens.per_text,
                "n_known": np.bincount(
                    text_indices[counts > 0], minlength=len(doc_ids)
                ),
                "base_score": np.bincount(
                    text_indices, np.log10((counts + 1) / self.smoothed_total)
                ),
                "score": np.bincount(
                    text_indices, np.log10(np.minimum(probability, 1))
                ),
            }
        )
