"""Readers for the corpus tables. Each is a Parquet file or directory named ``<table>.parquet`` in ``data_dir``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id`` and ``quality`` (0 or 1), for a subset of the documents
- ``embeddings``: ``vec_id`` and ``embedding``, a numeric array
"""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
