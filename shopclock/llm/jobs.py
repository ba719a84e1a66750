"""Corpus jobs. Each runs one operator over a full table with its production settings.

When an operator produces text or token ids, its job outputs their counts and SHA-256 digests, so that
runs can be audited and compared without storing a second copy of the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    log1p,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from shopclock.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from shopclock.llm.columns import in_fold, utf8_bytes, word_count
from shopclock.llm.line_dedup import remove_common_lines
from shopclock.llm.mixing import sample_mixture
from shopclock.llm.ngram_model import fit_ngram_model
from shopclock.llm.profiles import profile_count, materialize_profiles
from shopclock.llm.quality_ranker import fit_quality_ranker
from shopclock.llm.quality_rules import fit_label_model
from shopclock.llm.recipe import (
    TOKENIZER,
    source_to_domain,
    is_holdout_label,
    training_mixture,
)
from shopclock.llm.sharding import assign_shards
from shopclock.llm.simhash import near_duplicate_groups
from shopclock.llm.suffix_dedup import remove_repeated_passages
from shopclock.llm.tables import read_documents, read_embeddings, read_labels
from shopclock.llm.top_k import quantise, top_k_by_inner_product


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_length: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents; report each document's removed bytes and spans and output digest."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), min_length)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Remove boilerplate lines shared by many documents; report each document's line counts and output digest."""
    cleaned = remove_common_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), min_documents
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2(utf8_bytes(), 256).alias("kept_sha256")
    )


def quality_classifier(
    spark: SparkSession, data_dir: str, pass_mark: float = 0.3
) -> DataFrame:
    """Score each document's quality from its text. One fifth of the labels is held out for evaluation."""
    profiled = materialize_profiles(read_documents(spark, data_dir))
    ranker = fit_quality_ranker(
        profiled, read_labels(spark, data_dir).filter(~is_holdout_label())
    )
    scored = ranker.score(profiled, pass_mark)
    return scored.select(
        "doc_id", is_holdout_label().alias("held_out"), "score", "predicted"
    )


def quality_rules(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Classify documents by a weighted vote of heuristic rules. Very short or repetitive ones are always rejected."""
    profiled = materialize_profiles(read_documents(spark, data_dir))
    n_words = profile_count("n_words")
    base_failed = (n_words < min_words) | (
        100 * profile_count("n_repeat_words") > max_repeat_percent * n_words
    )
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = fit_label_model(profiled).judge(profiled)
    return classified.select(
        "doc_id",
        *(profile_count(name).alias(name) for name in metric_names),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "quality_probability",
    )


def exact_top_k(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", quantise("embedding", scale).alias("vector")
    )
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document; report the token count and digests of the ids and decoded text."""
    tokenizer = BpeTokenizer(spark, tokenizer_path or resolve_tokenizer_path(TOKENIZER))
    return tokenize_documents(read_documents(spark, data_dir), tokenizer).drop("ids")


def kd_tree_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Partition documents by language, source and length into shards of nearly equal byte size.

    ``law`` names the metric balanced across shards. Adding a shard rebuilds the k-d tree, so
    ``grown_shard`` cannot be precomputed and is always null.
    """
    assigned = assign_shards(
        read_documents(spark, data_dir), ["lang", "source", log1p("n_chars")], shards
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    corpus_multiple: float = 1.5,
    max_epochs: int = 2,
) -> DataFrame:
    """Sample the training mixture over domains, languages and sources, with one row per sampled document and epoch."""
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id", "lang", "source", word_count().alias("n_tokens")
    )
    sampled = sample_mixture(
        doc_sizes, training_mixture(corpus_multiple, max_epochs), col("n_tokens")
    )
    return sampled.select(
        "doc_id",
        "epoch",
        source_to_domain().alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def simhash_near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def lm_scoring(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model fit with one seventh of the corpus held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, folds=7)
    model = fit_ngram_model(docs.filter(~held_out), order)
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def tokenize_documents(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests of the space-joined decimal ids and decoded text, and ``ids`` per row."""
    return tokenizer.encode(docs, decode_again=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
