"""Turn raw documents into training token ids: filter, clean, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. It
processes the full output of the previous stage, and every stage but the last preserves its input
columns, including any extras. All stages accept null and empty texts, and empty input yields empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from shopclock.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from shopclock.llm.columns import unwrap_rows, word_count, wrap_rows
from shopclock.llm.jobs import tokenize_documents
from shopclock.llm.line_dedup import remove_common_lines
from shopclock.llm.mixing import sample_mixture
from shopclock.llm.profiles import materialize_profiles, with_profile
from shopclock.llm.quality_ranker import fit_quality_ranker
from shopclock.llm.recipe import TOKENIZER, is_holdout_label, training_mixture
from shopclock.llm.simhash import drop_near_duplicates
from shopclock.llm.tables import read_documents, read_labels
from shopclock.runtime import IterationCheckpoint
from shopclock.sinks.folders import list_completed_dirs

# Fraction of the cleaned tokens to sample. The mixture uses one epoch to avoid reintroducing duplicates.
MIXTURE_SHARE = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier.

    Identical texts get the same prediction. If there are no usable labels, all documents are kept.
    """
    ranker = fit_quality_ranker(
        materialize_profiles(docs),
        read_labels(spark, sf_dir).filter(~is_holdout_label()),
    )
    # Recomputing the profiles is cheaper than shuffling the texts to join them with the materialized profiles.
    return unwrap_rows(
        ranker.score(with_profile(wrap_rows(docs, text=col("text")))).filter(
            "predicted = 1"
        )
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and update ``n_chars`` for changed texts. No rows are dropped."""
    wrapped = wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    # The nested text is about to be replaced, so blank it to keep it out of the shuffle.
    cleaned = remove_common_lines(
        wrapped.withColumn("row", col("row").withField("text", lit("")))
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    return unwrap_rows(cleaned, text=col("text"), n_chars=n_chars)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture by domain, language and source.

    Texts with no words are dropped. Null metadata is treated as a distinct value.
    """
    wrapped = wrap_rows(
        docs, doc_id=col("doc_id"), lang=col("lang"), source=col("source")
    )
    return unwrap_rows(
        sample_mixture(
            wrapped,
            training_mixture(MIXTURE_SHARE, max_epochs=1),
            word_count("row.text"),
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and the decoded text."""
    return tokenize_documents(
        docs, BpeTokenizer(spark, resolve_tokenizer_path(TOKENIZER))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixture", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def run_with_resume(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like :func:`run`, but retain each stage's output and resume after the last completed stage in ``output_dir``.

    Each stage attempt writes a new directory under ``output_dir/<stage>``, so nothing is overwritten or
    deleted. Input changes are not detected: use a separate ``output_dir`` for each version of a corpus.
    """

    def load_or_run_stage(stage_number: int) -> DataFrame:
        if stage_number == 0:
            return read_documents(spark, sf_dir)
        name, stage = STAGES[stage_number - 1]
        attempt_id = min(
            list_completed_dirs(spark, f"{output_dir}/{name}"), default=None
        )
        if attempt_id is None:
            attempt_id = uuid.uuid4().hex
            stage(spark, load_or_run_stage(stage_number - 1), sf_dir).write.parquet(
                f"{output_dir}/{name}/{attempt_id}"
            )
        return spark.read.parquet(f"{output_dir}/{name}/{attempt_id}")

    return load_or_run_stage(len(STAGES))
