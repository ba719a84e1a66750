"""Tests that Unicode NFC normalization runs entirely in the JVM. All text in this module is synthetic."""

import sys
import unicodedata

import pytest
from pyspark.sql.functions import col

from shopclock.functions.names import normalize_nfc
from shopclock.plans import wording
from shopclock.plans.quality import city_spelling_variants, open_past_by_usual_city
from tests.compare import assert_equals_sql, assert_rows
from tests.tables import business, review, write_tables


def test_normalize_nfc_matches_unicodedata(spark):
    normalizable_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.combining(char) or not unicodedata.is_normalized("NFKD", char)
    ]
    forms = [
        f"{char} {unicodedata.normalize('NFD', char)} a\u0307{char}"
        for char in normalizable_chars
    ]
    texts = [None, "", "null", "plain", "e\u0301\0\U0001f600", " ".join(forms)]
    df = spark.createDataFrame(enumerate(texts), "id int, text string")
    expected = [text and unicodedata.normalize("NFC", text) for text in texts]
    assert_rows(df.select("id", normalize_nfc(col("text"))), enumerate(expected))


def test_counts_words_without_python_udfs(spark, tmp_path, monkeypatch, capsys):
    duplicate = review("1", "a", text="Cafe\u0301, CAF\xc9 and tea")
    reviews = [
        duplicate,
        duplicate,
        review("2", "a", cool=0, text="caf\xe9"),
        review("3", "a", text=""),
        review("4", "a"),
    ]
    data_dir = write_tables(tmp_path, reviews=reviews)
    checkpoint_as_table = wording.checkpoint_as_table
    monkeypatch.setattr(
        wording,
        "checkpoint_as_table",
        lambda df: df.explain() or checkpoint_as_table(df),
    )
    assert_equals_sql(
        wording.cool_review_words(spark, data_dir), wording.cool_review_words, data_dir
    )
    plans = capsys.readouterr().out
    assert "regexp_extract_all" in plans and "EvalPython" not in plans


@pytest.mark.parametrize("job", [city_spelling_variants, open_past_by_usual_city])
def test_normalizes_city_names_without_python_udfs(spark, tmp_path, capsys, job):
    cities = ["Orl\xe9ans", "ORLE\u0301ANS", "Orleans", None]
    businesses = [
        business(str(index), "9:0-23:0", city=city) for index, city in enumerate(cities)
    ]
    data_dir = write_tables(tmp_path, businesses=businesses)
    result_df = job(spark, data_dir)
    result_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    assert_equals_sql(result_df, job, data_dir)
