import os

import numpy as np

from reviewkit.llm.quality import STATISTICS, document_quality, score_quality, statistics, train_quality, train_trees, tree_scores


def stats(*texts):
    data = [t.encode() for t in texts]
    return [dict(zip(STATISTICS, row)) for row in statistics(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))]


def test_statistics_of_small_texts():
    empty, plain, loud = stats("", "a bb a bb a\n", "NO!! 7é")
    assert set(empty.values()) == {0}
    assert np.isclose(plain["letters"], 7 / 12) and np.isclose(plain["lines"], 1 / 12) and plain["plain_words"] == 1
    assert np.isclose(plain["words"], np.log(6)) and np.isclose(plain["word_bytes"], 7 / 5)
    assert np.isclose(plain["distinct_words"], 2 / 5) and np.isclose(plain["commonest_word"], 3 / 5) and np.isclose(plain["repeated_trigrams"], 2 / 3)
    assert np.isclose(loud["capitals"], 2 / 8) and np.isclose(loud["stops"], 2 / 8) and np.isclose(loud["other_bytes"], 2 / 8)


def test_trees_learn_a_rule_of_two_statistics():
    rng = np.random.default_rng(3)
    x = rng.random((6000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = train_trees(x[:4000], y[:4000])
    assert ((tree_scores(model, x[4000:]) > 0.5) == y[4000:]).mean() > 0.97
    assert np.allclose(tree_scores(train_trees(x[:50], np.ones(50)), x[:3]), 50.5 / 51)


def test_held_out_labels_are_predicted(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality is not null")
    rows = document_quality(spark, data_dir).join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([r.predicted for r in good]) > 0.95 and np.mean([r.predicted for r in bad]) < 0.2
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "text " * 9), (3, "x")], "doc_id long, text string").selectExpr("*", "1 as score")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0), (2, 0), (9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r.score for r in score_quality(docs, train_quality(docs, known)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), train_quality(docs.limit(0), labels)).count() == 0
