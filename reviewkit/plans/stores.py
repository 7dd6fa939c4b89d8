"""Jobs about single stores: the same shop on both platforms, and the next scrape of each store's page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit import BRAND
from reviewkit.functions.parse import listing_url, parse_iso_instant
from reviewkit.functions.text import strip_ws
from reviewkit.operators.filters import filter_brand
from reviewkit.operators.geo import within_radius
from reviewkit.operators.joins import resolve_place_ids
from reviewkit.plans.reports import Y_PAGE_PREFIX
from reviewkit.session import new_run_dir, use_utc
from reviewkit.sources.raw import read_raw


def _placed(businesses: DataFrame, key: str) -> DataFrame:
    """Businesses with valid coordinates, each with its spots: the name without
    case and outer white space, and where it is."""
    at = F.struct(strip_ws(F.lower("name")).alias("shop"), "latitude", "longitude")
    return (businesses.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & F.col("name").isNotNull())
            .select(key, at.alias(f"{key}_spot")).distinct())


def link_stores(spark: SparkSession, data_dir: str, max_km: float = 1.0) -> DataFrame:
    """Each review-site business with the maps place that is the same shop.

    Candidates have the same name and lie within ``max_km``. Two are linked if
    each is the other's nearest candidate (ties to the smaller id), so no
    place is linked twice. A place's rating is taken from its listing with the
    most reviews. Closed businesses take part; ``gap`` is the maps rating
    minus the review site's.
    """
    site = read_raw(spark, data_dir, "y_business", ["business_id", "name", "latitude", "longitude", "stars"])
    maps = read_raw(spark, data_dir, "g_business", ["gmap_id", "name", "latitude", "longitude", "avg_rating", "num_of_reviews"])
    shops, places = _placed(site, "business_id"), _placed(maps, "gmap_id")

    def spots(placed: DataFrame, key: str) -> DataFrame:
        # Of the businesses on one spot, only the smallest id can be another's nearest.
        return placed.groupBy(f"{key}_spot").agg(F.min(key).alias(key)).select("*", f"{key}_spot.*")
    near = within_radius(spots(shops, "business_id"), spots(places, "gmap_id"), max_km, splits=1, equal=["shop"]).checkpoint()

    def nearest(placed: DataFrame, of: str, other: str) -> DataFrame:
        best = near.groupBy(f"{of}_spot").agg(F.min(F.struct("distance_km", other)).alias("best"))
        return placed.join(best, f"{of}_spot").groupBy(of).agg(F.min("best").alias("best")).select(of, "best.*")
    links = (nearest(shops, "business_id", "gmap_id")
             .join(nearest(places, "gmap_id", "business_id").drop("distance_km"), ["business_id", "gmap_id"]))
    rated = (maps.join(links, "gmap_id", "left_semi").groupBy("gmap_id")
             .agg(F.max(F.struct("num_of_reviews", "avg_rating")).alias("best")).select("gmap_id", F.col("best.avg_rating").alias("stars_g")))
    return site.join(links.join(rated, "gmap_id"), "business_id", "left").select(
        "business_id", "gmap_id", "distance_km", F.col("stars").alias("stars_y"), "stars_g", (F.col("stars_g") - F.col("stars")).alias("gap"))


def _last_day(finished: Column) -> Column:
    return F.to_date(F.max(parse_iso_instant(finished))).alias("since")


def plan_next_scrape(spark: SparkSession, data_dir: str, brand: str = BRAND, prefix: str = Y_PAGE_PREFIX,
                     suffix: str = "?sort_by=date_desc", out_dir: str | None = None) -> DataFrame:
    """Write a scrape request for each of the brand's store pages, as JSON
    lines, and return them as read back.

    ``since`` is the day of the store's latest successful scrape, whose
    reviews are asked for again, since some may have followed it. It is null,
    for all reviews, if there was none. Closed stores are included.
    """
    use_utc(spark)
    places = (filter_brand(read_raw(spark, data_dir, "g_business", ["gmap_id", "name", "url"]), brand)
              .groupBy(F.col("gmap_id").alias("business_id")).agg(F.min("url").alias("url")))
    visits = resolve_place_ids(read_raw(spark, data_dir, "g_feed", ["placeId", "scrapedAt"]), read_raw(spark, data_dir, "xwalk"))
    maps = places.join(visits.groupBy("business_id").agg(_last_day(F.col("scrapedAt"))), "business_id", "left")

    shops = (filter_brand(read_raw(spark, data_dir, "y_business", ["business_id", "name"]), brand)
             .select("business_id", listing_url("business_id", prefix, suffix).alias("url")))
    calls = read_raw(spark, data_dir, "y_feed", ["businessId", "error", "debug"]).filter(~F.col("error"))
    site = shops.join(calls.groupBy(F.col("businessId").alias("business_id")).agg(_last_day(F.col("debug.finishedAt"))), "business_id", "left")

    plan = maps.select(F.lit("G").alias("source"), "*").unionByName(site.select(F.lit("Y").alias("source"), "*"))
    out_dir = out_dir or new_run_dir(spark, "scrape-requests")
    plan.write.json(out_dir)
    return spark.read.schema("source string, business_id string, url string, since date").json(out_dir)
