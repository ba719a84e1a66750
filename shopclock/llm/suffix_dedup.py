"""Deduplicate passages across documents by suffix sorting with prefix-free parsing.

A rolling hash marks certain short strings as *triggers*. They split the texts into *phrases*, each of which
ends with a trigger and has none before it. No suffix of a phrase is then a prefix of another, so two
suffixes of the corpus are ordered by the suffix array of the *dictionary* of distinct phrases, with ties
broken by the suffix array of the *parse*, the sequence of phrases that follows (Boucher et al.,
"Prefix-free parsing for building big BWTs", 2019). Repeated text is sorted once, in the dictionary.

The distributed implementation relies on three things:

- Only the first ``min_length`` bytes of a suffix matter, and triggers are chosen so that this prefix always
  contains one: a window is a trigger if its minimum rolling hash is at its first or last position.
- Suffixes that share that prefix have the same first trigger. Phrases are partitioned into buckets by
  trigger, and each bucket builds the two suffix arrays, and the corpus order, of its own suffixes.
- Triggers are counted first. A phrase whose trigger occurs only once cannot match, so it is not shuffled.

Hashes are only used for partitioning. Suffixes are matched by comparing their bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shopclock.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
)
from shopclock.llm.blocks import (
    BLOCK_BYTES,
    MessageCodec,
    TextMessageCodec,
    hash_to_bucket,
    group_into_blocks,
)

# To limit skew, the suffixes of more frequent triggers are partitioned individually, by a hash of all their bytes.
HOT_TRIGGER_THRESHOLD = 20_000

SHORTEST_MATCH, LONGEST_MATCH = 12, 500

_GRAM_SIZE = 4  # rolling hash width in bytes
_LANES = 16  # independently sorted sub-partitions per bucket, to keep the arrays small
_PHRASES_PER_BATCH = 1 << 15
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_COUNTS_CODEC = MessageCodec(keys=np.uint32, counts=np.uint32)
_REPEATED_KEYS_CODEC = MessageCodec(keys=np.uint32, crowded=np.bool_)


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_trigger_threshold: int = HOT_TRIGGER_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (the text's UTF-8 length), ``removed`` (the maximal
    removed spans, as half-open byte ranges) and ``kept`` (the remaining bytes; binary, since a span may
    split a character). Substrings are matched against the original input and never span two documents.

    Null text is treated as empty. Duplicates within a document, or among rows with the same id, are not
    removed. A null id is treated as the largest possible id. Other columns are ignored. Texts are never
    split, so task memory is proportional to the longest one. ``block_bytes`` and ``hot_trigger_threshold``
    don't affect the result.
    """
    if not SHORTEST_MATCH <= min_length <= LONGEST_MATCH:
        raise ValueError(f"min_length must be {SHORTEST_MATCH} to {LONGEST_MATCH}")
    blocks, num_blocks = group_into_blocks(docs, block_bytes)
    stages = _DedupStages(min_length, num_blocks, hot_trigger_threshold)

    trigger_counts = blocks.applyInArrow(
        lambda block: stages.count_triggers(block), _COUNTS_CODEC.schema
    )
    repeated = trigger_counts.groupBy("address").applyInArrow(
        lambda messages: stages.repeated_triggers(messages), _REPEATED_KEYS_CODEC.schema
    )
    phrases = blocks.cogroup(repeated.groupBy("address")).applyInArrow(
        lambda block, messages: stages.send_phrases(block, messages),
        stages.phrase_parcels.schema,
    )
    matches = phrases.groupBy("address").applyInArrow(
        lambda messages: stages.find_matches(messages), stages.match_parcels.schema
    )
    return blocks.cogroup(matches.groupBy("address")).applyInArrow(
        lambda block, messages: stages.cut(block, messages), _RESULT_SCHEMA
    )


class _Phrases(NamedTuple):
    """Phrase occurrences. Each represents the suffixes starting ``least`` to ``most`` bytes before its trigger."""

    trigger: np.ndarray  # byte offset within the block
    least: np.ndarray
    most: np.ndarray
    doc_id: np.ndarray
    route: np.ndarray  # partitioning hash, equal for phrases whose suffixes match

    def take(self, selector: np.ndarray | slice) -> "_Phrases":
        return _Phrases(*(field[selector] for field in self))


class _ParsedBlock:
    """A block's texts sorted by id, with their phrases. Reparsing is cheaper than persisting the result."""

    def __init__(self, block: pa.Table, length: int) -> None:
        self.rows = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = block["block"][0].as_py()
        self.length = length
        self.reach = _max_trigger_offset(length)
        self.data, self.offsets = flatten_bytes(self.rows["text"])
        self._padded = np.pad(self.data, (self.reach, length))

        width = length - self.reach
        triggers = _find_triggers(self.data, width)
        triggers_per_row = np.diff(np.searchsorted(triggers, self.offsets))
        min_offset = np.maximum(
            triggers + length - np.repeat(self.offsets[1:], triggers_per_row), 0
        ).astype(np.int16)
        max_offset = np.minimum(
            triggers - np.repeat(self.offsets[:-1], triggers_per_row), self.reach
        )
        max_offset = np.minimum(np.diff(triggers, prepend=-1) - 1, max_offset).astype(
            np.int16
        )
        doc_ids = np.repeat(
            self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(),
            triggers_per_row,
        )
        self.phrases = _Phrases(
            triggers, min_offset, max_offset, doc_ids, self._hash(triggers, width)
        ).take(min_offset <= max_offset)

    def single_suffixes(self, phrases: _Phrases) -> _Phrases:
        """Explode phrases into individual suffixes, each partitioned by a hash of all its ``length`` bytes."""
        phrase_idx, trigger_offset = _enumerate_suffixes(phrases.least, phrases.most)
        triggers = phrases.trigger[phrase_idx]
        return _Phrases(
            triggers,
            trigger_offset,
            trigger_offset,
            phrases.doc_id[phrase_idx],
            self._hash(triggers - trigger_offset, self.length),
        )

    def contexts(self, phrases: _Phrases) -> np.ndarray:
        """Encode each phrase as the bytes its suffixes cover, aligned at the trigger, then ``least`` and ``most``."""
        windows = sliding_window_view(self._padded, self.reach + self.length)[
            phrases.trigger
        ]
        positions = np.arange(-self.reach, self.length, dtype=np.int16)
        min_offset = phrases.least.astype(np.int16)[:, None]
        max_offset = phrases.most.astype(np.int16)[:, None]
        windows *= (positions >= -max_offset) & (positions < self.length - min_offset)
        return _as_strings(
            np.hstack(
                [windows, min_offset.astype(np.uint8), max_offset.astype(np.uint8)]
            )
        )

    def first_alike(self, phrases: _Phrases) -> np.ndarray:
        """Return, for each phrase, the index of the first phrase with the same context.

        In a run of one repeated character every byte is a trigger, so contexts are materialised in batches,
        sorted by ``route``. Only the distinct contexts of a batch's last route carry over to the next batch.
        """
        first_idx = np.zeros(len(phrases.route), np.int64)
        order = np.argsort(phrases.route, kind="stable")
        carryover = order[:0]
        for batch in _batch_slices(len(order)):
            indices = np.append(carryover, order[batch])
            codes = _dictionary_encode(self.contexts(phrases.take(indices)))
            distinct = indices[run_starts(np.maximum.accumulate(codes))]
            first_idx[indices] = distinct[codes]
            carryover = distinct[phrases.route[distinct] == phrases.route[indices[-1]]]
        return first_idx

    def _hash(self, starts: np.ndarray, width: int) -> np.ndarray:
        uint64_view = _sliding_integers(self._padded[self.reach :], np.uint64)
        hashes = np.zeros(len(starts), np.uint64)
        for batch in _batch_slices(len(starts)):
            for offset in [*range(0, width - 8, 8), width - 8]:
                hashes[batch] = mix64(
                    hashes[batch] ^ uint64_view[starts[batch] + offset]
                )
        return hashes


@dataclass(frozen=True)
class _DedupStages:
    """The five stages of the job, which alternate between document blocks and trigger buckets."""

    length: int
    buckets: int
    crowded_trigger: int

    @property
    def phrase_parcels(self) -> MessageCodec:
        context_dtype = f"S{_max_trigger_offset(self.length) + self.length + 2}"
        return TextMessageCodec(
            contexts=context_dtype, doc_ids=np.int64, triggers=np.uint32, lanes=np.uint8
        )

    @property
    def match_parcels(self) -> MessageCodec:
        return MessageCodec(
            triggers=np.uint32, leads=f"S{_max_trigger_offset(self.length) // 8 + 1}"
        )

    def count_triggers(self, block: pa.Table) -> pa.Table:
        parsed = _ParsedBlock(block, self.length)
        hashes, counts = np.unique(parsed.phrases.route, return_counts=True)
        return _COUNTS_CODEC.pack(
            parsed.number, hash_to_bucket(hashes, self.buckets), hashes, counts
        )

    def repeated_triggers(self, messages: pa.Table) -> pa.Table:
        blocks, keys, counts = _COUNTS_CODEC.unpack(messages)
        _, trigger_idx = np.unique(keys, return_inverse=True)
        totals = np.bincount(trigger_idx, counts)[trigger_idx]
        is_repeated = totals > 1
        fields = keys[is_repeated], totals[is_repeated] > self.crowded_trigger
        return _REPEATED_KEYS_CODEC.pack(
            messages["address"][0].as_py(), blocks[is_repeated], *fields
        )

    def send_phrases(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit the phrases that have a repeated trigger, keeping only the first occurrence of each context."""
        parsed = _ParsedBlock(block, self.length)
        buckets, keys, is_hot = _REPEATED_KEYS_CODEC.unpack(messages)
        repeated_keys = buckets.astype(np.int64) << 32 | keys
        phrases = parsed.phrases.take(self._among(parsed.phrases, repeated_keys))
        phrases = phrases.take(np.unique(parsed.first_alike(phrases)))
        needs_split = self._among(phrases, repeated_keys[is_hot])
        outgoing = _Phrases(
            *map(
                np.concatenate,
                zip(
                    phrases.take(~needs_split),
                    parsed.single_suffixes(phrases.take(needs_split)),
                ),
            )
        )
        fields = (
            parsed.contexts(outgoing),
            outgoing.doc_id,
            outgoing.trigger,
            outgoing.route % _LANES,
        )
        return self.phrase_parcels.pack(
            parsed.number, hash_to_bucket(outgoing.route, self.buckets), *fields
        )

    def find_matches(self, messages: pa.Table) -> pa.Table:
        """Find the suffixes of each phrase that also occur in a document with a smaller id."""
        blocks, contexts, doc_ids, triggers, lanes = self.phrase_parcels.unpack(
            messages
        )
        matched = np.zeros((len(contexts), _max_trigger_offset(self.length) + 1), bool)
        for lane in np.unique(lanes):
            indices = np.flatnonzero(lanes == lane)
            phrase_idx, trigger_offset, is_group_start = _sort_suffixes(
                _as_matrix(contexts[indices]), self.length
            )
            suffix_doc_ids = doc_ids[indices[phrase_idx]]
            is_duplicate = (
                suffix_doc_ids
                > np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_group_start))[
                    np.cumsum(is_group_start) - 1
                ]
            )
            matched[indices[phrase_idx[is_duplicate]], trigger_offset[is_duplicate]] = (
                True
            )
        has_match = matched.any(axis=1)
        offset_masks = _as_strings(np.packbits(matched[has_match], axis=1))
        return self.match_parcels.pack(
            messages["address"][0].as_py(),
            blocks[has_match],
            triggers[has_match],
            offset_masks,
        )

    def cut(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        parsed = _ParsedBlock(block, self.length)
        _, triggers, offset_masks = self.match_parcels.unpack(messages)
        phrase_idx, trigger_offset = np.nonzero(
            np.unpackbits(_as_matrix(offset_masks), axis=1)
        )
        matched = np.zeros(len(parsed.data), bool)
        matched[triggers[phrase_idx] - trigger_offset] = True

        # A phrase deduplicated before the shuffle matches its first occurrence or, within one document, inherits its matches.
        routes, counts = np.unique(parsed.phrases.route, return_counts=True)
        phrases = parsed.phrases.take(_is_in(parsed.phrases.route, routes[counts > 1]))
        first_idx = parsed.first_alike(phrases)
        for batch in _batch_slices(len(first_idx)):
            current = phrases.take(batch)
            first = phrases.take(first_idx[batch])
            phrase_idx, trigger_offset = _enumerate_suffixes(
                current.least, current.most
            )
            in_later_doc = (current.doc_id > first.doc_id)[phrase_idx]
            matched[current.trigger[phrase_idx] - trigger_offset] = (
                in_later_doc | matched[first.trigger[phrase_idx] - trigger_offset]
            )
        return _remove_matches(parsed, matched)

    def _among(self, phrases: _Phrases, trigger_keys: np.ndarray) -> np.ndarray:
        keys = hash_to_bucket(phrases.route, self.buckets).astype(
            np.int64
        ) << 32 | phrases.route.astype(np.uint32)
        return _is_in(keys, trigger_keys)


def _max_trigger_offset(length: int) -> int:
    """Return the maximum offset of the first trigger in a string of ``length`` bytes. The rest is the trigger width."""
    return length - (length + _GRAM_SIZE + 1) // 2


def _batch_slices(num_phrases: int) -> list[slice]:
    return [
        slice(start, start + _PHRASES_PER_BATCH)
        for start in range(0, num_phrases, _PHRASES_PER_BATCH)
    ]


def _find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of the ``width``-byte windows whose minimum rolling hash comes first or last."""
    triggers = [np.zeros(0, np.int64)]
    num_grams = width - _GRAM_SIZE + 1
    chunk_size = 1 << 16
    for start in range(0, len(data) - width + 1, chunk_size):
        hashes = _sliding_integers(
            data[start : start + chunk_size + width - 1], np.uint32
        ) * np.uint32(0x9E3779B1)
        window_min, span = hashes, 1
        while span < num_grams:
            shift = min(span, num_grams - span)
            window_min = np.minimum(window_min[:-shift], window_min[shift:])
            span = span + shift
        triggers.append(
            start
            + np.flatnonzero(
                window_min
                == np.minimum(hashes[: len(window_min)], hashes[num_grams - 1 :])
            )
        )
    return np.concatenate(triggers)


def _sort_suffixes(
    contexts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes represented by the contexts by their first ``length`` bytes.

    Returns three arrays in sorted order: each suffix's context index, how many bytes before the trigger
    it starts, and whether it differs from the previous suffix.
    """
    max_offset = _max_trigger_offset(length)
    phrases = _as_strings(np.hstack([contexts[:, :length], contexts[:, -2:]]))
    dictionary, entry_idx = np.unique(phrases, return_inverse=True)
    # The next phrase begins with this one's trigger. Phrases are prefix-free, so parse order equals byte order.
    parse_suffix_array = np.argsort(_as_strings(contexts[:, max_offset:-2]))

    parse_rank, trigger_offset = _enumerate_suffixes(
        contexts[parse_suffix_array, -2], contexts[parse_suffix_array, -1]
    )
    context_idx = parse_suffix_array[parse_rank]
    dictionary_rank = _dictionary_ranks(_as_matrix(dictionary), length)[
        entry_idx[context_idx], trigger_offset
    ]
    order = np.argsort(dictionary_rank << 32 | parse_rank)
    context_idx = context_idx[order]
    trigger_offset = trigger_offset[order]
    dictionary_rank = dictionary_rank[order]

    after_trigger = np.ascontiguousarray(contexts[:, length:-2])[context_idx]
    mismatches = after_trigger[1:] != after_trigger[:-1]
    common_prefix_len = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), max_offset
    )
    is_group_start = (dictionary_rank[1:] != dictionary_rank[:-1]) | (
        trigger_offset[1:] + common_prefix_len < max_offset
    )
    return context_idx, trigger_offset, np.concatenate([[True], is_group_start])


def _dictionary_ranks(dictionary: np.ndarray, length: int) -> np.ndarray:
    """Build the dictionary's inverse suffix array, indexed by phrase and trigger offset. Equal suffixes share a rank."""
    max_offset = _max_trigger_offset(length)
    entry_idx, trigger_offset = _enumerate_suffixes(
        dictionary[:, -2], dictionary[:, -1]
    )
    # No suffix is a prefix of another, so the padding never affects a comparison.
    padded = np.pad(dictionary[:, :length], ((0, 0), (0, max_offset)))
    suffixes = _as_strings(
        sliding_window_view(padded, length, axis=1)[
            entry_idx, max_offset - trigger_offset
        ]
    )
    ranks = np.zeros((len(dictionary), max_offset + 1), np.int64)
    ranks[entry_idx, trigger_offset] = np.unique(suffixes, return_inverse=True)[1]
    return ranks


def _remove_matches(parsed: _ParsedBlock, matched: np.ndarray) -> pa.Table:
    """Build a block's result table with duplicate spans removed, given a mask of match start positions."""
    boundaries = np.flatnonzero(np.diff(matched, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2] - 1 + parsed.length
    row = np.searchsorted(parsed.offsets, starts, side="right")
    is_new_span = np.ones(len(starts) + 1, bool)
    is_new_span[1:-1] = (starts[1:] > ends[:-1]) | (row[1:] != row[:-1])
    starts = starts[is_new_span[:-1]]
    ends = ends[is_new_span[1:]]
    doc_starts = parsed.offsets[row[is_new_span[:-1]] - 1]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(parsed.data)
    )
    retained_bytes = parsed.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    first_span = np.searchsorted(starts, parsed.offsets)
    spans = pa.StructArray.from_arrays(
        [pa.array(starts - doc_starts), pa.array(ends - doc_starts)], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": parsed.rows["doc_id"],
            "n_bytes": np.diff(parsed.offsets),
            "removed": pa.ListArray.from_arrays(first_span.astype(np.int32), spans),
            "kept": unflatten_bytes(
                retained_bytes,
                parsed.offsets - lengths_to_offsets(ends - starts)[first_span],
            ),
        }
    )


def _enumerate_suffixes(
    min_offset: np.ndarray, max_offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand phrases into suffixes, returning each one's phrase index and the offset of the trigger within it."""
    counts = max_offset.astype(np.int64) - min_offset + 1
    return parent_indices(counts), concat_ranges(min_offset, counts)


def _dictionary_encode(strings: np.ndarray) -> np.ndarray:
    values = unflatten_bytes(
        strings.view(np.uint8), np.arange(len(strings) + 1) * strings.itemsize
    )
    return values.dictionary_encode().indices.to_numpy()


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _sliding_integers(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return a strided view of the integer that starts at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def _as_matrix(strings: np.ndarray) -> np.ndarray:
    return strings.view(np.uint8).reshape(-1, strings.itemsize)
