"""Compute per-text statistics for quality filtering: character classes, word types and repetition."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from shopclock.llm.arrays import (
    Words,
    unflatten_bytes,
    parent_indices,
    run_starts,
    mix64,
    iter_slices,
)
from shopclock.llm.columns import WHITE_SPACE, utf8_bytes
from shopclock.runtime import checkpoint_as_table

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

PROFILE_COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_letters": "ASCII letters, and all code points beyond ASCII",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words that begin and end with a letter, before one punctuation mark at most",
    "n_short_words": "plain words of up to three bytes, which in most languages are function words",
    "n_sentence_ends": "plain words that end with a full stop, a question mark or an exclamation mark",
    "n_distinct_words": "different words",
    "n_echo_words": "words equal to the word before",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}

_OTHER, _UNCOUNTED, _SMALL, _CAPITAL, _DIGIT, _SYMBOL, _PAUSE, _STOP, _EXCLAMATION = (
    _KINDS
) = range(9)


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _OTHER, np.uint8)
    # UTF-8 encodes a non-ASCII code point as a lead byte (0xC0 and up) followed by continuation bytes (0x80-0xBF).
    byte_classes[0x80:], byte_classes[0xC0:] = _UNCOUNTED, _SMALL
    class_members = [
        WHITE_SPACE,
        ascii_lowercase,
        ascii_uppercase,
        digits,
        SYMBOLS,
        ",;:",
        ".?",
        "!",
    ]
    for byte_class, characters in zip(_KINDS[1:], class_members, strict=True):
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


def with_profile(docs: DataFrame) -> DataFrame:
    """Add a ``profile`` struct column of :data:`PROFILE_COUNTS` over the whole ``text``. Null is treated as empty."""

    @arrow_udf(", ".join(f"{name} long" for name in PROFILE_COUNTS))
    def profile(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_profiles(Words.of(text_slice))
                for text_slice in iter_slices(texts)
            ]
        )

    return docs.withColumn("profile", profile(utf8_bytes()))


def materialize_profiles(docs: DataFrame) -> DataFrame:
    """Checkpoint each row's ``doc_id`` and ``profile`` so that fitting and scoring scan the texts only once."""
    return checkpoint_as_table(with_profile(docs).select("doc_id", "profile"))


def profile_count(name: str) -> Column:
    return col("profile")[name]


def profile_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts in the ``profile`` column, or 0 for an empty text."""
    return profile_count(numerator) / greatest(profile_count(denominator), lit(1))


def _compute_profiles(words: Words) -> pa.StructArray:
    byte_classes = _BYTE_CLASSES[words.data]
    counts = {
        **_count_characters(words, byte_classes),
        **_count_words(words, byte_classes),
        **_count_lines(words),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in PROFILE_COUNTS],
        list(PROFILE_COUNTS),
    )


def _count_characters(words: Words, byte_classes: np.ndarray) -> dict[str, np.ndarray]:
    num_bins = len(words.per_text) * len(_KINDS)
    row_offsets = np.repeat(
        np.arange(0, num_bins, len(_KINDS)), np.diff(words.text_offsets)
    )
    class_counts = (
        np.bincount(row_offsets + byte_classes, minlength=num_bins)
        .reshape(-1, len(_KINDS))
        .T
    )
    return {
        "word_chars": class_counts.sum(axis=0) - class_counts[_UNCOUNTED],
        "n_letters": class_counts[_SMALL] + class_counts[_CAPITAL],
        "n_capitals": class_counts[_CAPITAL],
        "n_digits": class_counts[_DIGIT],
        "n_symbols": class_counts[_SYMBOL],
        "n_exclamations": class_counts[_EXCLAMATION],
    }


def _count_words(words: Words, byte_classes: np.ndarray) -> dict[str, np.ndarray]:
    text_indices = parent_indices(words.per_text)
    num_texts = len(words.per_text)
    word_codes = words.spelled().dictionary_encode().indices.to_numpy()
    packed_keys = text_indices << 32 | word_codes
    trailing_class = byte_classes[words.ends - 1]
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.ends - 1 - (trailing_class >= _PAUSE)]
    is_plain = ((first_class == _SMALL) | (first_class == _CAPITAL)) & (
        (last_class == _SMALL) | (last_class == _CAPITAL)
    )
    masks = {
        "n_plain_words": is_plain,
        "n_short_words": is_plain & (words.ends - words.starts <= 3),
        "n_sentence_ends": is_plain & (trailing_class >= _STOP),
        "n_echo_words": np.diff(packed_keys, prepend=-1) == 0,
        "n_repeat_words": _in_repeated_window(packed_keys, text_indices),
    }
    counts = {
        name: np.bincount(text_indices[mask], minlength=num_texts)
        for name, mask in masks.items()
    }
    return {
        "n_words": words.per_text,
        "n_distinct_words": _count_distinct_per_text(packed_keys, num_texts),
        **counts,
    }


def _in_repeated_window(
    packed_keys: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag the words in any window that occurs more than once in its text. Windows are compared by 64-bit hash."""
    hashes, span = packed_keys.astype(np.uint64), 1
    while span < REPEAT_WINDOW:
        shift = min(span, REPEAT_WINDOW - span)
        hashes = (
            mix64(hashes[:-shift] + np.uint64(span)) * np.uint64(2 * span + 1)
            + hashes[shift:]
        )
        span += shift
    starts = np.flatnonzero(
        text_indices[: len(hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    duplicate_indices = np.flatnonzero(np.diff(hashes[starts]) == 0)
    repeated_starts = np.concatenate(
        [starts[duplicate_indices], starts[duplicate_indices + 1]]
    )
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _count_lines(words: Words) -> dict[str, np.ndarray]:
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    text_indices = parent_indices(
        np.diff(np.searchsorted(line_offsets, words.text_offsets))
    )[has_word]
    line_codes = (
        unflatten_bytes(words.data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()[has_word]
    )
    line_counts = np.bincount(text_indices, minlength=len(words.per_text))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - _count_distinct_per_text(text_indices << 32 | line_codes, len(line_counts)),
    }


def _count_distinct_per_text(packed_keys: np.ndarray, num_texts: int) -> np.ndarray:
    """Count distinct values per text. Each key packs a text index (high 32 bits) and a value code (low 32 bits)."""
    sorted_keys = np.sort(packed_keys)
    return np.bincount(sorted_keys[run_starts(sorted_keys)] >> 32, minlength=num_texts)
