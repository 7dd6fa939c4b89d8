"""The published dataset, whole-table replacement and labels of daily runs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewkit.operators.sentiment import external_scorer, label_by_words, score_with
from reviewkit.plans import feeds, history, publishing, scoring
from reviewkit.plans.scoring import stored_reviews
from reviewkit.schemas import REVIEW_COLUMNS
from reviewkit.session import new_run_dir
from reviewkit.sources.raw import read_raw
from reviewkit.sources.stored import StoredTables


def counted(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def tables(spark):
    return StoredTables(spark, new_run_dir(spark, "t-publish"))


def folder_with(spark, data_dir, feeds_part):
    """A copy of the tables in which the feeds hold only some items."""
    out = new_run_dir(spark, "t-publish-data")
    for name in ("g_review", "g_business", "y_review", "y_business", "gazetteer", "xwalk"):
        read_raw(spark, data_dir, name).write.parquet(f"{out}/{name}.parquet")
    for name in ("g_feed", "y_feed"):
        read_raw(spark, data_dir, name).filter(feeds_part).write.parquet(f"{out}/{name}.parquet")
    return out


def test_two_runs_with_new_items_between_equal_one(spark, sf0001, tables):
    half = folder_with(spark, sf0001, F.pmod(F.xxhash64("reviews"), F.lit(2)) == 0)
    first = publishing.publish_review_dataset(spark, half, tables=tables, scorer=label_by_words)
    before = counted(first)
    after = counted(publishing.publish_review_dataset(spark, sf0001, tables=tables, scorer=label_by_words))
    assert not before - after and sum(after.values()) > sum(before.values()) > 0
    once = publishing.publish_review_dataset(spark, sf0001, scorer=label_by_words)
    assert after == counted(once)
    assert after == counted(publishing.publish_review_dataset(spark, sf0001, tables=tables, scorer=label_by_words))
    want = history.brand_reviews(spark, sf0001).unionByName(feeds.feed_reviews(spark, sf0001)).filter("text is not null")
    assert counted(once.select(*REVIEW_COLUMNS)) == counted(want.select(*REVIEW_COLUMNS))


def test_published_labels_agree_with_clear_ratings(spark, sf001):
    clear = publishing.publish_review_dataset(spark, sf001).filter("(stars >= 4 or stars <= 2) and text != ''")
    feed = feeds.feed_reviews(spark, sf001).select(*REVIEW_COLUMNS).distinct()
    for rows in (clear, clear.join(feed, REVIEW_COLUMNS[:4], "left_semi")):
        assert rows.agg(F.avg(((F.col("stars") >= 4) == (F.col("sentiment") == 1)).cast("double"))).first()[0] >= 0.8


def test_readers_find_one_whole_version(spark, tables, monkeypatch):
    def table(label, n):
        return spark.range(n).select(*[F.lit(None).cast(t).alias(c) for c, t in tables.read("review_sentiment").dtypes if c != "sentiment_label"],
                                     F.lit(label).alias("sentiment_label")).select(*tables.read("review_sentiment").columns)

    def labels():
        return counted(tables.read("review_sentiment").select("sentiment_label"))
    tables.append("review_sentiment", table("negative", 4))
    old = {("negative",): 4}

    def refuse(new):
        assert labels() == old and new.count() == 3
        raise RuntimeError("stopped")
    with pytest.raises(RuntimeError):  # after the write, before the switch
        tables.overwrite("review_sentiment", table("positive", 3), refuse)
    assert labels() == old
    with monkeypatch.context() as m:  # while writing
        m.setattr(StoredTables, "_write", lambda self, name, df, folder: refuse(df))
        with pytest.raises(RuntimeError):
            tables.overwrite("review_sentiment", table("positive", 3))
    assert labels() == old
    begun = tables.read("review_sentiment")
    tables.overwrite("review_sentiment", table("positive", 3))
    assert labels() == {("positive",): 3} and begun.count() == 4
    tables.append("review_sentiment", table("positive", 1))
    assert labels() == {("positive",): 4}


def test_relabelling_keeps_every_review(spark, sf0001, tables):
    scoring.score_all_reviews(spark, sf0001, tables=tables)
    old = tables.read("review_sentiment").checkpoint()
    moves = scoring.relabel_reviews(spark, sf0001, tables=tables).collect()
    new = tables.read("review_sentiment")
    assert counted(new) == counted(label_by_words(old.select(*REVIEW_COLUMNS)).select(*new.columns))
    was = Counter()
    for m in moves:
        was[m.source, m.old_label] += m.reviews
    assert was == {(r.source, r.sentiment_label): r["count"] for r in old.groupBy("source", "sentiment_label").count().collect()}
    assert all(m.old_label == m.new_label for m in scoring.relabel_reviews(spark, sf0001, tables=tables).collect())
    with pytest.raises(RuntimeError, match="without a label"):
        scoring.relabel(tables, lambda rows: rows.withColumns({"sentiment": F.lit(1), "sentiment_label": F.lit(None).cast("string")}), "none")
    assert counted(tables.read("review_sentiment")) == counted(new)


def test_daily_run_leaves_no_review_without_a_label(spark, sf001, tables):
    scoring.score_all_reviews(spark, sf001, tables=tables)
    feeds.daily_feed_run(spark, sf001, tables=tables)
    assert scoring.unscored_count(tables, stored_reviews(tables)) == 0


def test_jobs_take_an_outside_scorer(spark, sf0001, tables):
    def load():  # stands in for a model: texts with an even number of characters are positive
        return lambda texts: [len(t) % 2 == 0 for t in texts]
    scorer = external_scorer(load, chunk_chars=10_000_000)
    labelled = scoring.score_all_reviews(spark, sf0001, tables=tables, scorer=lambda rows: score_with(rows, scorer))
    assert labelled.count() > 0
    assert labelled.filter("sentiment != int(length(text) % 2 = 0)").count() == 0
