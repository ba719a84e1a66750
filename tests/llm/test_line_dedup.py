from pyspark.sql.functions import lit

from shopclock.llm.jobs import line_dedup
from shopclock.llm.line_dedup import remove_common_lines
from shopclock.operators.joins import ROWS_PER_SALT_CONF
from tests.compare import assert_equals_sql, assert_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df


def test_job_matches_reference_sql(spark, corpus_dir, configure):
    configure({ROWS_PER_SALT_CONF: 4, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_equals_sql(line_dedup(spark, corpus_dir), line_dedup, corpus_dir)


def test_line_normalization_threshold_and_edge_cases(spark):
    cases = [
        ((1, "Menu\nÉ\n\nown"), ("É\n\nown", 4, 1)),
        ((2, "é\n \tMENU\r\n\nmenu"), ("é\n", 4, 2)),
        ((None, "menu"), ("", 1, 1)),
        ((None, "twice\né"), ("twice\né", 2, 0)),
        ((3, "twice\ntwice\n\nmenu\xa0"), ("twice\ntwice\n\nmenu\xa0", 4, 0)),
        ((3, "twice\nmenu"), ("twice", 2, 1)),
        ((3, "twice\nmenu"), ("twice", 2, 1)),
        ((4, None), (None, 1, 0)),
        ((5, ""), ("", 1, 0)),
        ((6, "menu\n" * 100_000 + "end"), ("end", 100_001, 100_000)),
    ]
    docs = make_documents_df(spark, [row for row, _ in cases]).withColumn(
        "n_lines", lit("stale")
    )
    cleaned = remove_common_lines(docs, min_documents=3)
    extras = ["extra"] * len(CONFLICTING_COLUMNS)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    assert_rows(
        cleaned,
        [(doc_id, text, *extras, *counts) for (doc_id, _), (text, *counts) in cases],
    )
