from pyspark.sql import functions as F

from reviewkit.llm.language import LanguageModel, document_languages, keep_known_language, predict_language, train_language_model


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    out = document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    right, total = out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 150 and right > 0.97


def test_unseen_words_fall_back_to_letters(spark):
    rows = [("the thing that thinks", "en")] * 3 + [("der schöne schein", "de")] * 3 + [(None, "en"), ("no label", None)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    odd = [(1, "THINKING thatch", 1), (2, "Schönheit", 2), (3, None, 3), (4, "", 4), (5, "12 + 3 — 4", 5), (6, "中文", 6), (7, "x" * 100_000, 7)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score int")
    got = {r.row.doc_id: r for r in predict_language(docs, model).collect()}
    assert [got[k].lang_pred for k in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert got[6].lang_pred in ("de", "en") and got[5].score == 0
    assert keep_known_language(docs, model).columns == docs.columns
    assert {r.doc_id for r in keep_known_language(docs, model).collect()} >= {1, 2}


def test_nothing_learned_and_no_rows(spark):
    docs = spark.createDataFrame([("a b", None)], "text string, lang string")
    model = train_language_model(docs)
    assert isinstance(model, LanguageModel) and predict_language(docs, model).first().lang_pred == "und"
    assert predict_language(docs.limit(0), model).count() == 0
