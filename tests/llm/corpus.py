"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "\n\n\n",
        " \t\x0b\x0c\r ",
        "a",
        "A b",
        "one two three",
        "one two three",
        "\x00" * 70,
    ),
    *(
        "a" * 200,
        "ab" * 90,
        "a" * 60 + "\x00",
        "É é ÄÖÜ ß İ ΟΔΟΣ",
        "no\xa0break space\x85here\x1cnow",
        "😀 " * 30,
    ),
    *(
        "line\r\nline\r\n\r\nline\nline",
        "it's 42 o'clock, isn't it?!",
        "é ́x",
        "日本語のテキスト。" * 9,
    ),
]

# Column names that the operators also use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row block profile score predicted kept lines dropped text_hash path tokens size shard draw _slice""".split()

_FUNCTION_WORDS = "the of and a to in is it on".split()
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_prose(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(
            rng.choice("bdklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(10, n_words - start)))
        for start in range(0, n_words, 10)
    )
    return "".join(
        sentence.capitalize() + "." + rng.choice("  \n") for sentence in sentences
    ).strip()


def generate_low_quality_text(rng: random.Random, n_words: int) -> str:
    words = generate_prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#$%") * 3 for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(word for word in words if len(word) > 4),
            " ".join(word for word in words[:3] for _ in range(n_words // 3)),
        ]
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to test for name collisions."""
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def write_corpus(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    for table, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def read_texts(data_dir: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
