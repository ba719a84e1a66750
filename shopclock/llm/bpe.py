"""Speculative byte-pair encoding (BPE) that produces the same token ids as the ``tokenizers`` library.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is *compatible*, that is,
would be encoded as that pair on its own (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023). All words are first tokenized by greedy longest match, all adjacent pairs are verified with vectorized
operations, and only words with an incompatible pair fall back to iterative merging.

Normalization and pre-tokenization are delegated to the tokenizer file's own rules, whose Unicode tables
must match exactly. They run once per distinct *segment* in a batch: a span of text that ends before whitespace.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from shopclock.llm.arrays import (
    Words,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from shopclock.llm.columns import WHITE_SPACE

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes of text within which segments are deduplicated, and the number of distinct segments encoded at a time.
_SHARED_BYTES = 32 << 20
_STRETCHES_PER_STEP = 10_000
# Vectorized merging is quadratic in word length. Longer words are merged individually, using a heap.
_MAX_VECTORIZED_LENGTH = 64
_NO_MERGE_RANK = np.iinfo(np.int32).max  # sentinel rank for pairs with no merge rule
# Possible last bytes of a UTF-8 whitespace character. There is no whitespace above U+3000.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(directory, name)


class BpeTokenizer:
    """Byte-level BPE encoder and decoder loaded from a ``tokenizers`` JSON file.

    Two kinds of tokenizer are supported: those that mark word ends and drop whitespace, and *lossless* ones,
    which keep whitespace in their tokens and decode to exactly the original text.

    The file is read on the driver and broadcast; its size doesn't depend on the corpus.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec_json = file.read()
        _check_supported(json.loads(spec_json))
        self._content = spark.sparkContext.broadcast(spec_json)

    def encode(self, docs: DataFrame, decode_again: bool = False) -> DataFrame:
        """Return each row's ``doc_id`` and the token ``ids`` of its ``text``, plus ``decoded`` if ``decode_again``.

        There is no truncation or padding, and null and blank texts produce no ids. Special tokens are not added,
        but are recognized where they appear in the text. Invalid UTF-8 is replaced with U+FFFD. Each row
        is encoded independently, regardless of its id, and other columns are ignored.
        """
        spec_broadcast = self._content

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = None
            for batch in batches:
                encoder = encoder or _TextEncoder(json.loads(spec_broadcast.value))
                row_offset = 0
                for ids in encoder.encode(batch["text"]):
                    result = pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].slice(row_offset, len(ids)),
                            "ids": ids,
                        }
                    )
                    yield (
                        result.append_column("decoded", encoder.decode(ids))
                        if decode_again
                        else result
                    )
                    row_offset += len(ids)

        texts = docs.select(
            "doc_id",
            make_valid_utf8(coalesce("text", lit(""))).cast("binary").alias("text"),
        )
        schema = f"doc_id {texts.dtypes[0][1]}, ids array<int>"
        return texts.mapInArrow(
            encode_batches, f"{schema}, decoded string" if decode_again else schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` into a new or replaced ``decoded`` column. Without a decoder, tokens are joined by spaces.

        Special tokens are kept. Null and unknown ids are skipped, and a null array decodes to an empty string.
        Incomplete UTF-8 sequences are replaced with U+FFFD.
        """
        spec_broadcast = self._content

        @arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = None
            for ids in batches:
                decoder = decoder or _TextDecoder(json.loads(spec_broadcast.value))
                yield decoder.decode(ids)

        return encoded.withColumn(
            "decoded", bpe_decode(coalesce("ids", array()).cast("array<int>"))
        )


class WordEncoder:
    """Vectorized word encoder that stores a BPE model's merge rules as arrays."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in rules], np.int64)
            .reshape(-1, 3)
            .T
        )
        self._ids = vocab
        self._size = max(vocab.values()) + 1
        self._pairs = pd.Index(left * self._size + right)
        self._merged = merged
        self._rank_of_pair = {
            pair: rank for rank, pair in enumerate(zip(left.tolist(), right.tolist()))
        }

        # Per token: the rank of the merge that produces it (-1 for base symbols) and that merge's two inputs.
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        ranks = np.arange(len(merged))
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        if (self._rank[merged] != ranks).any() or (
            np.maximum(self._rank[left], self._rank[right]) >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, which follows those of its parts"
            )
        self._build_trie(
            left.tolist(),
            right.tolist(),
            self.compatible(left, right, before=ranks).tolist(),
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Out-of-vocabulary characters are skipped."""
        symbols, lengths = self._symbols(words)
        tokens, word_idx = self.propose(symbols, lengths)
        pair_starts = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_rejected = np.zeros(len(words), bool)
        is_rejected[
            word_idx[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        merged, merged_word_idx = self.merge_exactly(
            symbols[np.repeat(is_rejected, lengths)], lengths[is_rejected]
        )
        tokens = np.concatenate([tokens[~is_rejected[word_idx]], merged]).astype(
            np.int32
        )
        word_idx = np.concatenate(
            [
                word_idx[~is_rejected[word_idx]],
                np.flatnonzero(is_rejected)[merged_word_idx],
            ]
        )
        offsets = lengths_to_offsets(
            np.bincount(word_idx, minlength=len(words))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, tokens[np.argsort(word_idx, kind="stable")]
        )

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words, given as flattened symbols, by greedy longest match. Return tokens and their word indices."""
        word_idx = parent_indices(lengths)
        offsets = lengths_to_offsets(lengths)
        word_end = offsets[1:][word_idx]
        longest_match = symbols.copy()
        match_end = np.arange(len(symbols)) + 1
        start = np.arange(len(symbols))
        node = symbols
        depth = 1
        while len(start):
            in_bounds = start + depth < word_end[start]
            start = start[in_bounds]
            edge = self._branches.get_indexer(
                node[in_bounds] * self._size + symbols[start + depth]
            )
            start = start[edge >= 0]
            edge = edge[edge >= 0]
            depth = depth + 1
            node = self._size + edge
            token = self._token_at[edge]
            longest_match[start[token >= 0]], match_end[start[token >= 0]] = (
                token[token >= 0],
                start[token >= 0] + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        cursor = offsets[:-1][lengths > 0]
        while len(cursor):
            is_token_start[cursor] = True
            cursor = match_end[cursor[match_end[cursor] < word_end[cursor]]]
        return longest_match[is_token_start], word_idx[is_token_start]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        before: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``before``.

        Merges adjacent to the boundary are undone in reverse order. At each step, a rule for the two
        tokens at the boundary must not take priority over the merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < before)
            is_compatible[pair_idx[has_conflict]] = False
            is_pending = ~has_conflict & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pair_idx = pair_idx[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            # A rule is applied from left to right, which breaks ties between equal ranks.
            undo_left = self._rank[left] > self._rank[right]
            before = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge_exactly(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to words in rank order. Return tokens and their word indices.

        Words of equal length form the rows of a matrix. Each row applies its lowest-ranked merge, then is
        batched with the words that are one symbol shorter.
        """
        starts = lengths_to_offsets(lengths)[:-1]
        results = [np.zeros((2, 0), np.int64)]
        for i in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            tokens = self._merge_long_word(
                symbols[starts[i] : starts[i] + lengths[i]].tolist()
            )
            results.append([tokens, [i] * len(tokens)])

        max_length = min(lengths.max(initial=0), _MAX_VECTORIZED_LENGTH)
        word_idx = np.zeros(0, np.int64)
        rows = np.zeros((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            new_idx = np.flatnonzero(lengths == length)
            word_idx = np.append(word_idx, new_idx)
            rows = np.vstack(
                [
                    rows,
                    symbols[concat_ranges(starts[new_idx], lengths[new_idx])].reshape(
                        -1, length
                    ),
                ]
            )
            ranks = np.full(rows.shape, _NO_MERGE_RANK)
            rule_idx = self._pairs.get_indexer(
                (rows[:, :-1] * self._size + rows[:, 1:]).ravel()
            )
            ranks[:, :-1] = np.where(rule_idx < 0, _NO_MERGE_RANK, rule_idx).reshape(
                len(rows), length - 1
            )
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks.min(axis=1)
            can_merge = min_rank < _NO_MERGE_RANK
            results.append(
                [rows[~can_merge].ravel(), np.repeat(word_idx[~can_merge], length)]
            )
            word_idx = word_idx[can_merge]
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.where(
                np.arange(length - 1) < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_pos] = self._merged[min_rank[can_merge]]
        return tuple(np.hstack(results))

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        get_rank = self._rank_of_pair.get
        tokens = [*symbols, None]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 2))
        heap = [
            (rank, i)
            for i, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            right_idx = next_idx[i]
            if get_rank((tokens[i], tokens[right_idx])) == rank:
                tokens[i], tokens[right_idx] = int(self._merged[rank]), None
                next_idx[i], prev_idx[next_idx[right_idx]] = next_idx[right_idx], i
                if (rank := get_rank((tokens[prev_idx[i]], tokens[i]))) is not None:
                    heapq.heappush(heap, (rank, prev_idx[i]))
                if (rank := get_rank((tokens[i], tokens[next_idx[i]]))) is not None:
                    heapq.heappush(heap, (rank, i))
        return [token for token in tokens if token is not None]

    def _build_trie(
        self, left: list[int], right: list[int], compatible_mask: list[bool]
    ) -> None:
        """Build a trie of the tokens that encode to themselves. Symbol ids double as node ids; longer prefixes follow."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        token_to_node = {symbol: symbol for symbol in token_symbols}
        edges = {}
        for token, left_id, right_id, is_compatible in zip(
            self._merged.tolist(), left, right, compatible_mask
        ):
            if is_compatible and left_id in token_symbols and right_id in token_symbols:
                node = token_to_node[left_id]
                for symbol in token_symbols[right_id]:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                token_symbols[token], token_to_node[token] = (
                    token_symbols[left_id] + token_symbols[right_id],
                    node,
                )
        node_to_token = np.full(self._size + len(edges), -1)
        node_to_token[list(token_to_node.values())] = list(token_to_node)
        self._branches, self._token_at = (
            pd.Index(np.fromiter(edges, np.int64)),
            node_to_token[self._size :],
        )

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened single-character tokens of all words, and the token count per word."""
        word_idx = parent_indices(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        key_idx, unique_keys = pd.factorize(
            2 * code_points + (np.diff(word_idx, append=-1) != 0)
        )
        symbol_ids = [
            self._ids.get(chr(key // 2) + self._word_end * (key % 2), -1)
            for key in unique_keys.tolist()
        ]
        symbols = np.array(symbol_ids, np.int64)[key_idx]
        return symbols[symbols >= 0], np.bincount(
            word_idx[symbols >= 0], minlength=len(words)
        )


class _TextEncoder:
    """Encodes texts, deduplicating segments so that each is tokenized once."""

    def __init__(self, spec: dict) -> None:
        tokenizer = _build_tokenizer_without_vocab(spec)
        self._stretches = (
            _split_keeping_whitespace if spec["decoder"] else _split_dropping_whitespace
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            spec["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._special = re.compile(
            "("
            + (
                "|".join(re.escape(token["content"]) for token in special_tokens)
                or "(?!)"
            )
            + ")"
        )
        # Prefix special tokens with a space to distinguish them from regular words, which never contain one.
        self._special_words = [" " + token["content"] for token in special_tokens]
        self._special_ids = pa.array(
            [[token["id"]] for token in special_tokens], pa.list_(pa.int32())
        )
        self._words = WordEncoder(spec["model"])
        self.decode = _TextDecoder(spec).decode

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of the texts in small batches, preserving input order."""
        for chunk in iter_slices(texts, _SHARED_BYTES):
            segments, batch_counts = zip(*map(self._stretches, iter_slices(chunk)))
            dict_array = pa.concat_arrays(segments).dictionary_encode()
            offsets = range(0, len(dict_array.dictionary) + 1, _STRETCHES_PER_STEP)
            ids = pa.concat_arrays(
                [
                    self._work_out(dict_array.dictionary.slice(i, _STRETCHES_PER_STEP))
                    for i in offsets
                ]
            )
            for start, counts in zip(
                lengths_to_offsets([counts.sum() for counts in batch_counts]),
                batch_counts,
            ):
                yield _concat_lists(
                    ids.take(dict_array.indices.slice(start, counts.sum())), counts
                )

    def _work_out(self, segments: pa.Array) -> pa.ListArray:
        segment_words = list(
            map(
                self._words_in,
                segments.cast(pa.string()).to_numpy(zero_copy_only=False),
            )
        )
        dict_array = pa.array(
            chain(self._special_words, *segment_words), pa.string()
        ).dictionary_encode()
        words = (
            dict_array.dictionary[len(self._special_words) :]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = pa.concat_arrays([self._special_ids, self._words.encode(words)])
        return _concat_lists(
            ids.take(dict_array.indices[len(self._special_words) :]),
            list(map(len, segment_words)),
        )

    def _words_in(self, segment: str) -> list[str]:
        words = []
        for i, part in enumerate(self._special.split(segment)):
            words += (
                [" " + part]
                if i % 2
                else [word for word, _ in self._split(self._normalise(part))]
            )
        return words


class _TextDecoder:
    """Decodes rows of token ids to text."""

    def __init__(self, spec: dict) -> None:
        self._is_lossless = bool(spec["decoder"])
        char_to_byte = _byte_alphabet()
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if self._is_lossless
                else token.encode()
            )
            for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_bytes.update(
            (token["id"], token["content"].encode()) for token in spec["added_tokens"]
        )
        # The trailing null is the sentinel for unknown ids.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def decode(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.minimum(ids.view(np.uint32), len(self._spellings) - 1)
        )
        offsets = lengths_to_offsets(pc.list_value_length(rows).to_numpy())
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        valid_tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if not self._is_lossless:
            return pc.binary_join(valid_tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(valid_tokens, b"").to_pylist()
            ],
            pa.string(),
        )


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Visible bytes represent themselves; the rest use code points from U+0100 up."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(code): byte for code, byte in enumerate(remapped, 0x100)
    }


def _split_dropping_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and discard it. Return the segments and the segment count per text."""
    words = Words.of(texts)
    return words.spelled(), words.per_text


def _split_keeping_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split losslessly where a whitespace run unambiguously starts. Return the segments and their count per text."""
    data, offsets = flatten_bytes(texts)
    is_run_start = np.isin(data[1:], list(WHITE_SPACE.encode())) & ~np.isin(
        data[:-1], _WHITESPACE_LAST_BYTES
    )
    boundaries = np.union1d(offsets, np.flatnonzero(is_run_start) + 1)
    return unflatten_bytes(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


def _build_tokenizer_without_vocab(spec: dict) -> Tokenizer:
    model = {**spec["model"], "vocab": {}, "merges": []}
    return Tokenizer.from_str(json.dumps({**spec, "model": model, "added_tokens": []}))


def _check_supported(spec: dict) -> None:
    """Raise ``ValueError`` if segment-wise encoding or decoding could differ from the ``tokenizers`` library."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"]
    unsupported = [
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    ]
    if (
        model["type"] != "BPE"
        or not pre_tokenizer
        or any(model.get(option) for option in unsupported)
    ):
        raise ValueError(
            f"the model must be BPE with a pre-tokenizer, and without {', '.join(unsupported)}"
        )
    flags = [
        "single_word",
        "normalized",
        *(["lstrip", "rstrip"] if spec["decoder"] else []),
    ]
    if any(token[flag] for token in spec["added_tokens"] for flag in flags):
        raise ValueError("added tokens must match as they are written")
    if spec["decoder"]:
        changes_text = (
            spec["normalizer"]
            or model.get("end_of_word_suffix")
            or pre_tokenizer.get("add_prefix_space")
        )
        is_byte_level = spec["decoder"]["type"] == pre_tokenizer[
            "type"
        ] == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if changes_text or not is_byte_level:
            raise ValueError(
                "a tokenizer with a decoder must be ByteLevel throughout, and leave the text as it is"
            )
    elif [
        word
        for word, _ in _build_tokenizer_without_vocab(
            spec
        ).pre_tokenizer.pre_tokenize_str(" a\tb\n")
    ] != ["a", "b"]:
        raise ValueError(
            "a tokenizer without a decoder must split at white space and drop it"
        )
