import json
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from shopclock.llm.bpe import BpeTokenizer, WordEncoder, resolve_tokenizer_path
from shopclock.llm.jobs import bpe_round_trip
from shopclock.llm.recipe import TOKENIZER
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_texts

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_job_matches_tokenizers_library(spark, corpus_dir, library):
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        ids, decoded = reference_round_trip(library, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", [TOKENIZER, LOSSLESS_TOKENIZER_FILE])
def test_unicode_special_tokens_and_long_words_match_reference(spark, name):
    rng = random.Random(0)
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "Σ",
        "́",
        " ",
        "\xa0",
        "7",
    ]

    def generate_fragment() -> str:
        code_point = rng.choice(
            [
                rng.randrange(0x250),
                rng.randrange(0xD800),
                rng.randrange(0xE000, 0x20000),
            ]
        )
        return rng.choice([chr(code_point), rng.choice(fragments)])

    texts = ["".join(generate_fragment() for _ in range(40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices("aeinrst", k=30_000)),
        "!" * 5001,
        "ha" * 777,
    ]
    rows = [(rng.choice([None, 1, 2]), text) for text in texts]
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(name))
    docs = make_documents_df(spark, rows)
    expected = [
        (doc_id, *reference_round_trip(reference, text)) for doc_id, text in rows
    ]
    assert_rows(tokenizer.decode(tokenizer.encode(docs)), expected)
    assert_rows(tokenizer.encode(docs, decode_again=True), expected)
    blank = "" if name == LOSSLESS_TOKENIZER_FILE else " "
    assert_rows(
        tokenizer.encode(make_documents_df(spark, [(1, blank)]), decode_again=True),
        [(1, [], "")],
    )


def test_lossless_tokenizer_round_trips_text_with_any_whitespace(spark, corpus_dir):
    rng = random.Random(0)
    reference = Tokenizer.from_file(resolve_tokenizer_path(LOSSLESS_TOKENIZER_FILE))
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *" \n" * 12,
        *"aя7!\u180e\u200b" * 2,
        "'s",
        "word",
        "<|endoftext|>",
    ]
    rows = read_texts(corpus_dir) + [
        (None, "".join(rng.choices(fragments, k=30))) for _ in range(2000)
    ]
    result = BpeTokenizer(
        spark, resolve_tokenizer_path(LOSSLESS_TOKENIZER_FILE)
    ).encode(make_documents_df(spark, rows), decode_again=True)
    assert_rows(
        result,
        [
            (doc_id, reference_round_trip(reference, text)[0], text or "")
            for doc_id, text in rows
        ],
    )


def test_decoding_partial_utf8_sequences_matches_reference(spark):
    rng = random.Random(0)
    reference = Tokenizer.from_file(resolve_tokenizer_path(LOSSLESS_TOKENIZER_FILE))
    rows = [(rng.choices(range(300), k=12),) for _ in range(500)]
    decoded = BpeTokenizer(
        spark, resolve_tokenizer_path(LOSSLESS_TOKENIZER_FILE)
    ).decode(spark.createDataFrame(rows, "ids array<int>"))
    assert_rows(decoded, [(ids, reference.decode(ids)) for (ids,) in rows])


def test_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    tokenizer = BpeTokenizer(spark, resolve_tokenizer_path(TOKENIZER))
    rows = [(None,), ([],), ([-1, 320, None, 10**6, 49407],), ([321],)]
    ids = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    assert_rows(
        tokenizer.decode(ids).drop("ids"),
        [("",), ("",), ("a</w> <|endoftext|>",), ("b</w>",)],
    )
    invalid_utf8_ids = tokenizer.encode(
        spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    ).select("ids")
    assert_rows(invalid_utf8_ids, [(reference_round_trip(library, "a�")[0],)])


def test_only_incorrect_proposals_fall_back_to_exact_merge(library, monkeypatch):
    encoder = WordEncoder(
        json.loads(Path(resolve_tokenizer_path(TOKENIZER)).read_text("utf-8"))["model"]
    )
    rng = random.Random(0)
    merged = []
    merge = encoder.merge_exactly
    words = [
        "the",
        "photograph",
        *(
            "".join(rng.choices("aaeehlnorst", k=rng.randint(1, 12)))
            for _ in range(5000)
        ),
    ]
    monkeypatch.setattr(
        encoder,
        "merge_exactly",
        lambda symbols, sizes: merged.extend(sizes) or merge(symbols, sizes),
    )

    expected = [reference_round_trip(library, word)[0] for word in words]
    assert encoder.encode(words).to_pylist() == expected
    tokens, word_indices = encoder.propose(*encoder._symbols(words))
    proposals = np.split(tokens, np.flatnonzero(np.diff(word_indices)) + 1)
    n_incorrect = sum(
        proposal.tolist() != ids for proposal, ids in zip(proposals, expected)
    )
    assert 0 < len(merged) == n_incorrect < len(words)


def test_token_unreachable_by_merges_is_not_proposed():
    merges = [
        ("a", "a"),
        ("a", "b"),
        ("b", "a"),
        ("a", "ab"),
        ("aa", "aa"),
        ("ab", "a</w>"),
        ("a", "aa"),
    ]
    vocab = {
        token: i
        for i, token in enumerate(["a", "b", "a</w>", "b</w>", *map("".join, merges)])
    }
    reference = models.BPE(vocab, merges, end_of_word_suffix="</w>")
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("abx", repeat=length)
    ]
    encoder = WordEncoder(
        {"vocab": vocab, "merges": merges, "end_of_word_suffix": "</w>"}
    )
    assert encoder.encode(words).to_pylist() == [
        [token.id for token in reference.tokenize(word)] for word in words
    ]


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"model": {"type": "Unigram"}}, "must be BPE"),
        ({"normalizer": {"type": "Lowercase"}}, "leave the text as it is"),
        ({"decoder": {"type": "Metaspace"}}, "ByteLevel throughout"),
        ({"decoder": None}, "split at white space"),
    ],
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, change, complaint):
    spec = json.loads(
        Path(resolve_tokenizer_path(LOSSLESS_TOKENIZER_FILE)).read_text("utf-8")
    )
    (tmp_path / "changed.json").write_text(json.dumps(spec | change))
    with pytest.raises(ValueError, match=complaint):
        BpeTokenizer(spark, str(tmp_path / "changed.json"))
