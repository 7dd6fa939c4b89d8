"""Who rates the brand how: current ratings, members against others, and
whether all listed reviews are held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit import BRAND
from reviewkit.functions.parse import epoch_ms_to_ts, parse_datetime, parse_iso_instant, parse_star_label
from reviewkit.operators.filters import filter_brand
from reviewkit.operators.joins import resolve_place_ids, reviews_of
from reviewkit.plans.conform import unwind_g_feed, unwind_y_feed, y_review_parts
from reviewkit.session import use_utc
from reviewkit.sources.raw import read_raw


def dated_ratings(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Every rating of the brand's stores in the exports, and of all stores in
    the feeds: source, business_id, user_id, day, stars."""
    g_ids = filter_brand(read_raw(spark, data_dir, "g_business", ["gmap_id", "name"]), brand)
    y_ids = filter_brand(read_raw(spark, data_dir, "y_business", ["business_id", "name"]), brand)
    history_g = reviews_of(read_raw(spark, data_dir, "g_review", ["user_id", "time", "rating", "gmap_id"]), g_ids, "gmap_id", "gmap_id")
    history_y = reviews_of(read_raw(spark, data_dir, "y_review", ["user_id", "business_id", "stars", "date"]), y_ids)
    feed_g = resolve_place_ids(unwind_g_feed(read_raw(spark, data_dir, "g_feed")), read_raw(spark, data_dir, "xwalk"))
    feed_y = unwind_y_feed(read_raw(spark, data_dir, "y_feed"))

    def ratings(rows: DataFrame, source: str, business, user, at, stars) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(business).alias("business_id"), F.col(user).alias("user_id"),
                           F.to_date(at).alias("day"), stars.cast("double").alias("stars"))
    return (ratings(history_g, "G", "gmap_id", "user_id", epoch_ms_to_ts("time"), F.col("rating"))
            .unionByName(ratings(history_y, "Y", "business_id", "user_id", parse_datetime("date"), F.col("stars")))
            .unionByName(ratings(feed_g, "G", "business_id", "reviewerId", parse_iso_instant("publishedAtDate"), F.col("stars")))
            .unionByName(ratings(feed_y, "Y", "businessId", "userIDs", parse_datetime("fechas", "yyyy-MM-dd"), parse_star_label("stars"))))


def current_ratings(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Each reviewer's first and current rating per store, and the change.

    Ratings of one day count as one, the highest. A review found twice, or in
    both history and feeds, therefore changes nothing. Ratings without a
    reviewer, stars or a valid day are left out.
    """
    use_utc(spark)
    rated = dated_ratings(spark, data_dir, brand).filter("user_id is not null and day is not null and stars is not null")
    daily = rated.groupBy("source", "business_id", "user_id", "day").agg(F.max("stars").alias("stars"))
    per = daily.groupBy("source", "business_id", "user_id").agg(
        F.count("*").alias("days"), F.min(F.struct("day", "stars")).alias("first"), F.max(F.struct("day", "stars")).alias("last"))
    return per.select("source", "business_id", "user_id", "days", F.col("first.day").alias("first_day"), F.col("last.day").alias("last_day"),
                      F.col("first.stars").alias("first_stars"), F.col("last.stars").alias("stars"),
                      (F.col("last.stars") - F.col("first.stars")).alias("change"))


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews each business is listed with against the distinct ones held.

    Listings and reviews meet in one aggregation by id, so a business found
    on one side alone keeps its row, and a store with very many reviews is
    counted before the shuffle.
    """
    def side(rows: DataFrame, source: str, key: str, listed, held: int) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(key).alias("business_id"), listed.cast("long").alias("listed"),
                           F.lit(held).cast("long").alias("held"))
    unlisted = F.lit(None)
    rows = (side(read_raw(spark, data_dir, "g_business", ["gmap_id", "num_of_reviews"]), "G", "gmap_id", F.col("num_of_reviews"), 0)
            .unionByName(side(read_raw(spark, data_dir, "g_review").distinct(), "G", "gmap_id", unlisted, 1))
            .unionByName(side(read_raw(spark, data_dir, "y_business", ["business_id", "review_count"]), "Y", "business_id", F.col("review_count"), 0))
            .unionByName(side(read_raw(spark, data_dir, "y_review").distinct(), "Y", "business_id", unlisted, 1)))
    return (rows.groupBy("source", "business_id").agg(F.max("listed").alias("listed"), F.sum("held").alias("held"))
            .withColumn("coverage", F.when(F.col("listed") != 0, F.col("held") / F.col("listed"))))


def elite_reviewer_gap(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """How the review site's elite members and its other users rate the brand
    per year, and how useful their reviews are found.

    A member counts as elite in the years that the elite field lists; the
    field writes 2020 as two parts, ``20,20``. Reviewers without a user row
    are ``unknown``.
    """
    use_utc(spark)
    ids = filter_brand(read_raw(spark, data_dir, "y_business", ["business_id", "name"]), brand)
    raw = read_raw(spark, data_dir, "y_review", ["user_id", "business_id", "stars", "useful", "date"])
    reviews = y_review_parts(reviews_of(raw, ids)).filter(F.col("year").isNotNull())
    listed = F.regexp_replace(F.concat(F.lit(","), F.regexp_replace(F.trim(F.coalesce("elite", F.lit(""))), " *, *", ","), F.lit(",")), ",20,20(?=,)", ",2020")
    users = read_raw(spark, data_dir, "y_user", ["user_id", "elite"]).groupBy("user_id").agg(F.concat_ws("", F.collect_set(listed)).alias("elite"))
    met = reviews.join(users, "user_id", "left")
    member = (F.when(F.col("elite").isNull(), "unknown")
              .when(F.contains("elite", F.concat(F.lit(","), F.col("year").cast("string"), F.lit(","))), "elite").otherwise("regular"))
    return (met.groupBy("year", member.alias("member"))
            .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"), F.avg("useful").alias("mean_useful")))
