import hashlib

import corpus_pipeline
from reviewkit.llm.ngram_join import drop_near_duplicates


def test_stages_keep_clean_documents(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        before = docs.count()
        for _, apply in corpus_pipeline.STAGES[:-1]:
            after = apply(spark, docs, folder).cache()
            assert after.columns == docs.columns and 0.6 * docs.count() < after.count() <= docs.count()
            docs = after
        assert docs.count() > before / 2
        texts = {(r.doc_id, hashlib.sha256(r.text.encode()).hexdigest()) for r in docs.collect()}
        assert {(r.doc_id, r.text_sha256) for r in corpus_pipeline.encode(spark, docs, folder).collect()} == texts


def test_one_of_each_group_stays(spark, make_text):
    long = make_text(1, 100)
    rows = [(1, long), (2, long + " end"), (1, long), (3, make_text(2, 100)), (None, make_text(3, 50)), (4, None), (5, ""), (6, "a b"), (7, "A b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as copies")
    got = sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect())
    assert got == [0, 1, 3, 4, 5, 6]
