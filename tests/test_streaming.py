"""Feed streams equal the batch result whatever the landing order, and a
restart or a re-landing adds nothing."""

from pyspark.sql import functions as F

from reviewkit.plans.feeds import feed_reviews
from reviewkit.schemas import G_FEED, Y_FEED
from reviewkit.session import new_run_dir
from reviewkit.sources.raw import read_raw
from reviewkit.sources.stored import StoredTables
from reviewkit.streaming.feeds import latest_counts, run_feed_stream, run_rating_counts, stream_targets


def land(spark, sf, landing, part):
    """Land half of each feed's items (by placeId/businessId parity) as new files."""
    for name, key in (("g_feed", "placeId"), ("y_feed", "businessId")):
        items = read_raw(spark, sf, name)
        half = items.filter((F.abs(F.hash(key)) % 2) == part)
        half.coalesce(1).write.mode("append").parquet(f"{landing}/{name}-{part}.parquet")


def test_stream_equals_batch_and_is_replay_safe(spark, sf0001):
    root = new_run_dir(spark, "t-stream")
    landing = f"{root}/landing"
    tables = StoredTables(spark, f"{root}/tables")
    land(spark, sf0001, landing, 1)
    run_feed_stream(spark, sf0001, tables, f"{root}/ckpt", landing=landing, max_files=1)
    land(spark, sf0001, landing, 0)
    run_feed_stream(spark, sf0001, tables, f"{root}/ckpt", landing=landing, max_files=1)
    got = stream_targets(tables)
    want = feed_reviews(spark, sf0001).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    run_feed_stream(spark, sf0001, tables, f"{root}/ckpt", landing=landing)
    run_feed_stream(spark, sf0001, tables, f"{root}/ckpt-new", landing=landing)
    assert stream_targets(tables).count() == want.count()
    run_rating_counts(spark, tables, f"{root}/ckpt")
    counts = {(r.source, r.year, r.stars): r.reviews for r in latest_counts(spark, tables).collect()}
    expect = {(r.source, r.year, r.stars): r["count"] for r in want.groupBy("source", "year", "stars").count().collect()}
    assert counts == expect


def test_schemas_declared():
    assert "reviews" in G_FEED.fieldNames() and "debug" in Y_FEED.fieldNames()
