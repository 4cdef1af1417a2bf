from marketmill.llm import rows
from tests.llm.corpora import row_counts, make_corpus, edge_case_rows
from tests.test_scaling import LARGE_SCALE_CONF, largest_task_share, explain_plan


def test_join_source_rows_shuffles_text_once(spark, settings):
    docs = make_corpus(spark, edge_case_rows())
    with settings(LARGE_SCALE_CONF):
        joined = rows.join_source_rows(docs, docs.select(rows.row_key(docs)))
        assert explain_plan(joined).count("Exchange") == 2
        assert row_counts(joined, "row.*") == row_counts(docs, "*")


def test_join_source_rows_spreads_hot_key_across_tasks(spark, settings):
    ids = spark.range(60_000, numPartitions=16)
    docs = ids.selectExpr("if(id % 3 = 0, 7, id) as doc_id", "'text' as text")
    decisions = docs.select(rows.row_key(docs)).selectExpr("*", "rand(1) as decision")
    with settings({**LARGE_SCALE_CONF, "spark.sql.files.maxPartitionBytes": "1m"}):
        assert largest_task_share(rows.join_source_rows(docs, decisions)) < 0.1
