"""The brand's maps stores against the beauty-industry competitors around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit import BRAND
from reviewkit.functions.text import clean_text
from reviewkit.operators.filters import exclude_closed, keyword_predicate
from reviewkit.operators.geo import within_radius
from reviewkit.operators.sentiment import Scorer, score_sentiment, train_sentiment_model
from reviewkit.plans.reports import BEAUTY_EXCLUDE_G, BEAUTY_INCLUDE, with_state_codes
from reviewkit.session import use_utc
from reviewkit.sources.raw import read_raw


def in_beauty(include: Sequence[str] = BEAUTY_INCLUDE, exclude: Sequence[str] = BEAUTY_EXCLUDE_G) -> Column:
    """Whether a maps place has a category of the beauty industry."""
    return F.coalesce(F.exists("category", lambda c: F.coalesce(keyword_predicate(c, include, exclude), F.lit(False))), F.lit(False))


def nearby_competitors(spark: SparkSession, data_dir: str, brand: str = BRAND, radius_km: float = 50.0) -> DataFrame:
    """Competitors within ``radius_km`` of each brand store, their review
    volume and the nearest one's distance. Closed places, and places without
    valid coordinates, are left out."""
    raw = exclude_closed(read_raw(spark, data_dir, "g_business", ["gmap_id", "name", "category", "latitude", "longitude", "num_of_reviews", "state"]))
    placed = raw.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    is_brand = F.col("name") == brand
    stores = placed.filter(is_brand).select(F.col("gmap_id").alias("business_id"), "latitude", "longitude").distinct()
    others = (placed.filter(~is_brand & in_beauty()).groupBy(F.col("gmap_id").alias("competitor"), "latitude", "longitude")
              .agg(F.max("num_of_reviews").alias("reviews")))
    near = within_radius(stores, others, radius_km).filter("business_id != competitor")
    each = near.groupBy("business_id", "competitor").agg(F.max("reviews").alias("reviews"), F.min("distance_km").alias("distance_km"))
    counts = each.groupBy("business_id").agg(F.count("*").alias("competitors"), F.sum("reviews").alias("competitor_reviews"),
                                             F.min("distance_km").alias("nearest_km"))
    return stores.select("business_id").distinct().join(counts, "business_id", "left").select(
        "business_id", F.coalesce("competitors", F.lit(0)).cast("long").alias("competitors"),
        F.coalesce("competitor_reviews", F.lit(0)).cast("long").alias("competitor_reviews"), "nearest_km")


def competitor_review_sentiment(spark: SparkSession, data_dir: str, brand: str = BRAND, scorer: Scorer | None = None) -> DataFrame:
    """Per state, how positive the reviews of the brand's open maps places and
    of their beauty-industry competitors are, labelled by one scorer.

    Repeated review rows count once. A place listed with several states or
    names takes the brand's row, then the smallest state code. Reviews with
    equal text are scored once per state and side. Without a ``scorer`` a
    classifier is trained on the star ratings of these reviews.
    """
    use_utc(spark)
    raw = exclude_closed(read_raw(spark, data_dir, "g_business", ["gmap_id", "name", "address", "category", "latitude", "longitude", "state"]))
    rival = F.col("name") != brand
    places = (with_state_codes(spark, data_dir, raw.filter(~rival | in_beauty())).filter(F.col("state_code").isNotNull())
              .groupBy("gmap_id").agg(F.min(F.struct(rival.alias("rival"), "state_code")).alias("place")).select("gmap_id", "place.*"))
    reviews = read_raw(spark, data_dir, "g_review").filter(F.col("text").isNotNull()).join(places, "gmap_id").distinct()
    texts = (reviews.groupBy("state_code", "rival", clean_text("text").alias("text"), F.col("rating").cast("double").alias("stars"))
             .agg(F.count("*").alias("n")).checkpoint())
    if scorer is None:
        model = train_sentiment_model(texts)

        def scorer(rows: DataFrame) -> DataFrame:
            return score_sentiment(rows, model)
    labelled = scorer(texts.groupBy("state_code", "rival", "text").agg(F.sum("n").alias("n")))

    def total(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).cast("long")
    positive, rival = F.col("sentiment") == 1, F.col("rival")
    per = labelled.groupBy("state_code").agg(
        total(~rival).alias("reviews_brand"), total(rival).alias("reviews_competitors"),
        total(~rival & positive).alias("positive_brand"), total(rival & positive).alias("positive_competitors"))
    return (per.withColumn("share_brand", F.when(F.col("reviews_brand") > 0, F.col("positive_brand") / F.col("reviews_brand")))
            .withColumn("share_competitors", F.when(F.col("reviews_competitors") > 0, F.col("positive_competitors") / F.col("reviews_competitors")))
            .withColumn("gap", F.col("share_brand") - F.col("share_competitors")))


def shared_reviewers(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Competitors whom the brand's own maps reviewers also review, and whom
    they rate higher.

    Ratings are first averaged per reviewer and name, so what meets in the
    join is one row for each of them, whatever the number of reviews.
    """
    raw = read_raw(spark, data_dir, "g_business", ["gmap_id", "name", "category"])
    ours = raw.filter(F.col("name") == brand).select("gmap_id").distinct()
    theirs = raw.filter(in_beauty()).select("gmap_id", "name").distinct().join(ours, "gmap_id", "left_anti")
    places = theirs.unionByName(ours.withColumn("name", F.lit(brand)))
    reviews = read_raw(spark, data_dir, "g_review").join(places.select("gmap_id").distinct(), "gmap_id", "left_semi").distinct()
    rated = reviews.select("gmap_id", "user_id", "rating").join(places, "gmap_id").groupBy("name", "user_id").agg(F.avg("rating").alias("rating")).checkpoint()
    own = rated.filter(F.col("name") == brand).select("user_id", F.col("rating").alias("own"), F.lit(True).alias("shared"))
    customers = own.count()
    both = F.col("own").isNotNull() & F.col("rating").isNotNull()
    return (rated.filter(F.col("name") != brand).join(own, "user_id", "left").groupBy("name").agg(
        F.count("*").alias("reviewers"), F.count("shared").alias("shared"), (F.count("shared") / F.lit(max(1, customers))).alias("share"),
        F.avg(F.when(both, F.col("own"))).alias("mean_brand"), F.avg(F.when(both, F.col("rating"))).alias("mean_competitor"),
        F.count_if(both & (F.col("own") > F.col("rating"))).alias("prefer_brand"),
        F.count_if(both & (F.col("own") < F.col("rating"))).alias("prefer_competitor")).filter("shared > 0"))
