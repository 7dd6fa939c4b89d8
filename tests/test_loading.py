"""Incremental loads: statuses, idempotence, verification and resume."""

import os

import pytest
from pyspark.sql import functions as F

from reviewkit.plans import feeds, history
from reviewkit.plans.feeds import daily_feed_run
from reviewkit.plans.loading import append_new, verify_load
from reviewkit.plans.scoring import score_all, unscored_count
from reviewkit.schemas import REVIEW_COLUMNS
from reviewkit.session import new_run_dir
from reviewkit.sources.stored import StoredTables


def fresh(spark, label):
    return StoredTables(spark, new_run_dir(spark, label))


def test_second_load_adds_nothing(spark, sf0001):
    tables = fresh(spark, "t-load")
    first = history.load_history(spark, sf0001, tables=tables).collect()
    assert {r.status for r in first} == {"full load"}
    stored = {n: tables.read(n).count() for n in ("business_y", "review_y", "business_g", "review_g")}
    again = history.load_history(spark, sf0001, tables=tables).collect()
    assert all((r.status, r.rows_appended) == ("already loaded", 0) for r in again)
    assert stored == {n: tables.read(n).count() for n in stored}
    assert tables.read("load_log").count() >= 8


def test_partial_load_appends_only_missing_rows(spark, sf0001):
    tables = fresh(spark, "t-partial")
    batch = history.reviews_g_batch(spark, sf0001, years=None).checkpoint()
    half = batch.limit(max(1, batch.count() // 2))
    append_new(tables, "review_g", half, with_user=True)
    result = append_new(tables, "review_g", batch, with_user=True)
    assert result.status == "partial load"
    assert tables.read("review_g").count() == batch.count()
    assert verify_load(tables, "review_g", batch) == 0


def test_batch_copies_are_all_appended(spark):
    tables = fresh(spark, "t-copies")
    row = ("u", "b", 4.0, "same", 1, 2020, 3, "G")
    batch = spark.createDataFrame([row, row, row], ",".join(
        f"{c} {t}" for c, t in zip(REVIEW_COLUMNS, ["string", "string", "double", "string", "int", "int", "int", "string"])))
    assert append_new(tables, "review_g", batch, with_user=True).rows_appended == 3
    assert append_new(tables, "review_g", batch, with_user=True).status == "already loaded"


def test_scoring_resumes_without_relabelling(spark, sf0001):
    tables = fresh(spark, "t-score")
    reviews = history.brand_reviews(spark, sf0001, years=None).checkpoint()
    with_text = reviews.filter(F.col("text").isNotNull())
    part = with_text.limit(max(1, with_text.count() // 3))
    score_all(tables, part)
    first = tables.read("review_sentiment").count()
    score_all(tables, reviews)
    assert unscored_count(tables, reviews) == 0
    assert tables.read("review_sentiment").count() == with_text.count()
    assert first <= with_text.count()


def test_daily_run_then_rerun(spark, sf0001):
    tables = fresh(spark, "t-daily")
    first = {r.source: r for r in daily_feed_run(spark, sf0001, tables=tables).collect()}
    assert first["G"].status == "full load" and first["G"].rows_missing == 0
    again = {r.source: r for r in daily_feed_run(spark, sf0001, tables=tables).collect()}
    assert all((r.status, r.rows_appended, r.rows_scored) == ("already loaded", 0, 0) for r in again.values())


def test_data_dir_is_not_written(sf0001):
    assert not any(name.startswith("_") for name in os.listdir(sf0001))


def _without(spark, sf, missing):
    """A scratch data folder linking every table of ``sf`` except ``missing``."""
    folder = new_run_dir(spark, "t-missing")
    os.makedirs(folder)
    for name in os.listdir(sf):
        if name != f"{missing}.parquet":
            os.symlink(os.path.join(sf, name), os.path.join(folder, name))
    return folder


def test_failing_source_does_not_stop_the_other(spark, sf0001):
    folder = _without(spark, sf0001, "y_feed")
    out = {r.source: r for r in daily_feed_run(spark, folder, tables=fresh(spark, "t-fail")).collect()}
    assert out["Y"].status == "error"
    assert out["G"].status == "full load" and out["G"].rows_appended > 0


def test_failing_dataset_is_logged_and_others_continue(spark, sf0001):
    folder = _without(spark, sf0001, "g_review")
    tables = fresh(spark, "t-fail-hist")
    out = {r.dataset: r.status for r in history.load_history(spark, folder, tables=tables).collect()}
    assert out == {"business_y": "full load", "review_y": "full load", "business_g": "full load",
                   "review_g": "error"}
    logged = {r.dataset for r in tables.read("load_log").filter(F.col("description").startswith("error")).collect()}
    assert "review_g" in logged


def test_json_exports_with_damaged_lines_load(spark, sf0001):
    folder = _without(spark, sf0001, "y_review")
    raw = spark.read.parquet(os.path.join(sf0001, "y_review.parquet"))
    lines = raw.select(F.to_json(F.struct(*raw.columns)).alias("value"))
    # Two damaged lines, made up for the test.
    bad = spark.createDataFrame([('{"review_id": "broken',), ("not json",)], "value string")
    lines.unionByName(bad).repartition(3).write.text(os.path.join(folder, "y_review.json"))
    tables = fresh(spark, "t-json-load")
    out = {r.dataset: r for r in history.load_history(spark, folder, tables=tables).collect()}
    assert out["review_y"].status == "full load"
    assert out["review_y"].rows_appended == history.reviews_y_batch(spark, sf0001).count()
    notes = [r.description for r in tables.read("load_log").filter(F.col("dataset") == "review_y").collect()]
    assert sum(int(d.split()[0]) for d in notes if "unreadable" in d) == 2


def test_single_load_fails_loudly(spark, sf0001):
    folder = _without(spark, sf0001, "g_review")
    with open(os.path.join(folder, "g_review.parquet"), "w") as file:
        file.write("not a table")  # made up: a damaged export
    with pytest.raises(Exception, match="g_review"):
        history.load_reviews_g(spark, folder)


def test_daily_run_scores_what_a_stopped_run_left(spark, sf0001, tmp_path, monkeypatch):
    tables = StoredTables(spark, str(tmp_path / "tables"))
    (tmp_path / "tables/_models/sentiment").mkdir(parents=True)  # as a stopped save leaves it

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(feeds, "score_rows_into", stop)
        first = {r.source: r for r in feeds.daily_feed_run(spark, sf0001, tables).collect()}
    assert all(r.status == "full load" and r.rows_appended > 0 and r.rows_scored == 0 for r in first.values())
    second = {r.source: r for r in feeds.daily_feed_run(spark, sf0001, tables).collect()}
    for source, name in (("G", "review_g"), ("Y", "review_y")):
        assert second[source].status == "already loaded"
        assert second[source].rows_scored == tables.read(name).filter("text is not null").count()
    assert all(r.rows_scored == 0 for r in feeds.daily_feed_run(spark, sf0001, tables).collect())
