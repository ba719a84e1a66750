import math
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    generate_prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus of edge cases.

    Includes low-quality text, exact and near duplicates, a boilerplate footer, nulls, and edge-case texts and vectors.
    """
    rng = random.Random(1)
    good = [
        generate_prose(rng, rng.randint(30, 600))
        + "\nAll rights reserved." * (i % 4 == 0)
        for i in range(120)
    ]
    good += (
        good[:10]
        + [f"{text} Thanks." for text in good[10:20]]
        + [good[20]] * 5
        + [generate_prose(rng, 30_000)]
    )
    bad = [generate_low_quality_text(rng, rng.randint(60, 300)) for _ in range(40)]
    languages = ["en", "de", None]
    sources = ["src0", "src1", "src5", None]
    documents = [
        (
            3 * i - 30,
            text,
            rng.choice(languages),
            rng.choice(sources),
            None if text is None else len(text),
        )
        for i, text in enumerate(good + bad + EDGE_CASE_TEXTS)
    ]
    labels = [
        (3 * i - 30, None if i % 11 == 0 else int(i < len(good)))
        for i in range(len(good + bad))
    ] + [(10**9, 1)]
    vectors = [[rng.choice([-0.5, 0.001, 0.25]) for _ in range(5)] for _ in range(310)]
    vectors[0], vectors[50], vectors[7], vectors[8] = (
        None,
        [None] * 5,
        [math.nan] * 5,
        [0, 0, 0, 0, math.inf],
    )
    embeddings = list(enumerate(vectors, start=-100))
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        embeddings=embeddings,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
