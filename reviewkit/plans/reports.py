"""Market and brand reports over the raw exports and the conformed tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; nothing is collected except bounded lookups (the fixed region
table) and the final small results the caller asks for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewkit import BRAND
from reviewkit.functions.parse import parse_datetime, parse_iso_instant
from reviewkit.functions.text import strip_ws, word_count
from reviewkit.operators import aggregates as agg
from reviewkit.operators.filters import filter_contains, filter_facets, keyword_predicate
from reviewkit.operators.geo import nearest_points
from reviewkit.operators.joins import build_crosswalk as crosswalk_rows
from reviewkit.operators.joins import enrich_reviews as attach_city_state
from reviewkit.operators.joins import match_by_name as name_matches
from reviewkit.operators.joins import state_from_address as derive_state
from reviewkit.plans.conform import (
    conform_business_y, listing_urls as urls_of, region_slug, unwind_g_feed, unwind_y_feed,
)
from reviewkit.plans.feeds import feed_reviews
from reviewkit.plans.history import brand_ids_g, brand_reviews, brand_stores
from reviewkit.plans.loading import log_load
from reviewkit.session import new_run_dir, use_utc
from reviewkit.sources.files import write_lines
from reviewkit.sources.raw import read_raw
from reviewkit.sources.stored import StoredTables

# Keywords that pick the beauty industry's categories, matched ignoring case.
# The leading space of " spa" keeps "Spa" and "Spaces" out and "Day Spas" in.
BEAUTY_INCLUDE = ("beauty", "hair", " spa", "nail", "eyebrow", "eyelash", "skin", "barber",
                  "cosmetics", "salon", "massage")
# Categories containing these are not beauty businesses.
BEAUTY_EXCLUDE_Y = ("fencing", "space", "wheelchair", "sheepskin", "sports", "erotic")
BEAUTY_EXCLUDE_G = BEAUTY_EXCLUDE_Y + ("industry",)

# Address prefix of the review site's business pages.
Y_PAGE_PREFIX = "https://reviews.example.org/biz/"

# Largest region lookup built into an expression.
MAX_REGIONS = 10_000


def region_lookup(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """The fixed ``(state_name, state_code)`` table, size-checked."""
    rows = read_raw(spark, data_dir, "state_names").limit(MAX_REGIONS + 1).collect()
    if len(rows) > MAX_REGIONS:
        raise ValueError("region table too large to build into an expression")
    return [(r.state_name, r.state_code) for r in rows]


# Category reports.

def category_frequency_y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-site businesses per category (split on ',' and trimmed)."""
    parts = agg.category_parts(read_raw(spark, data_dir, "y_business", ["categories"]))
    return agg.category_frequency(parts, "businesses")


def category_frequency_g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maps listings per category element, every row counted."""
    raw = read_raw(spark, data_dir, "g_business", ["category"])
    return agg.category_frequency(raw.select(F.explode("category").alias("category")), "listings")


def category_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-site businesses per raw state code and category."""
    parts = agg.category_parts(read_raw(spark, data_dir, "y_business", ["state", "categories"]))
    return agg.category_by_state(parts).select("state", "category", "businesses")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories, trimmed and untrimmed, in one scan."""
    raw = read_raw(spark, data_dir, "y_business", ["categories"])
    parts = raw.select(F.explode(F.split("categories", ",")).alias("raw"))
    trimmed = strip_ws("raw")
    return parts.agg(
        F.count_distinct(F.when(F.length(trimmed) > 0, trimmed)).alias("categories"),
        F.count_distinct(F.when(F.length("raw") > 0, F.col("raw"))).alias("raw_categories"))


def industry_categories_y(spark: SparkSession, data_dir: str,
                          include: Sequence[str] = BEAUTY_INCLUDE,
                          exclude: Sequence[str] = BEAUTY_EXCLUDE_Y) -> DataFrame:
    """The review site's beauty categories with their business counts."""
    return category_frequency_y(spark, data_dir).filter(keyword_predicate("category", include, exclude))


def industry_categories_g(spark: SparkSession, data_dir: str,
                          include: Sequence[str] = BEAUTY_INCLUDE,
                          exclude: Sequence[str] = BEAUTY_EXCLUDE_G) -> DataFrame:
    """The maps platform's beauty categories with their listing counts."""
    return category_frequency_g(spark, data_dir).filter(keyword_predicate("category", include, exclude))


# Brand volumes and rankings.

def brand_review_volume_g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and summed review counts per maps business name."""
    raw = read_raw(spark, data_dir, "g_business", ["name", "num_of_reviews"])
    return agg.volume_by_name_g(raw).select("name", "places", "reviews")


def brand_review_volume_y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and review rows per review-site business name."""
    return agg.volume_by_name_y(read_raw(spark, data_dir, "y_business", ["business_id", "name"]),
                                read_raw(spark, data_dir, "y_review", ["business_id"]))


def top_brands_g(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return agg.top_by(brand_review_volume_g(spark, data_dir), n, "reviews").select("rank", "name", "reviews")


def top_brands_y(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return agg.top_by(brand_review_volume_y(spark, data_dir), n, "reviews").select("rank", "name", "reviews")


def compare_platforms(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Review volumes of names in both platforms' top lists (exact names)."""
    g = top_brands_g(spark, data_dir, n).select("name", F.col("reviews").alias("reviews_g"))
    y = top_brands_y(spark, data_dir, n).select("name", F.col("reviews").alias("reviews_y"))
    return g.join(y, "name").select("name", "reviews_g", "reviews_y")


def top_beauty_brands(spark: SparkSession, data_dir: str, n: int = 25,
                      include: Sequence[str] = BEAUTY_INCLUDE,
                      exclude: Sequence[str] = BEAUTY_EXCLUDE_G) -> DataFrame:
    """Beauty-industry maps names ranked by review volume."""
    raw = read_raw(spark, data_dir, "g_business", ["name", "category", "num_of_reviews"])
    beauty = raw.filter(F.exists(F.coalesce(F.col("category"), F.array().cast("array<string>")),
                                 lambda c: F.coalesce(keyword_predicate(c, include, exclude), F.lit(False))))
    vol = agg.volume_by_name_g(beauty)
    return agg.top_by(vol, n, "reviews").select("rank", "name", "places", "reviews")


def businesses_name_contains(spark: SparkSession, data_dir: str, s: str = "Beauty") -> DataFrame:
    raw = read_raw(spark, data_dir, "y_business",
                   ["business_id", "name", "city", "state", "stars", "review_count"])
    return filter_contains(raw, "name", s)


def match_by_name(spark: SparkSession, data_dir: str, category: str = "Beauty") -> DataFrame:
    """Names on both platforms among the review site's beauty businesses."""
    left = filter_contains(read_raw(spark, data_dir, "y_business", ["name", "categories"]),
                           "categories", category)
    right = read_raw(spark, data_dir, "g_business", ["name"])
    return name_matches(left, right).select("name", "y_businesses", "g_places", "pairs")


# Brand review reports, over the conformed brand reviews.

def brand_rating_histogram(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    use_utc(spark)
    return agg.rating_histogram(brand_reviews(spark, data_dir, brand, years=None)).select(
        "source", "year", "stars", "reviews")


def mean_rating_by_year(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    use_utc(spark)
    return agg.mean_rating(brand_reviews(spark, data_dir, brand, years=None)).select(
        "source", "year", "reviews", "mean_stars")


def history_and_feeds(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Stored brand reviews and both feeds' conformed rows, union all."""
    return brand_reviews(spark, data_dir, brand).unionByName(feed_reviews(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    use_utc(spark)
    rows = history_and_feeds(spark, data_dir, brand)
    return (rows.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("source", "year", "month")
            .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"),
                 agg.low_share().alias("low_share")))


def review_volume_by_hour(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    use_utc(spark)
    return (brand_reviews(spark, data_dir, brand)
            .groupBy("source", "hour").agg(F.count("*").alias("reviews")))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str, brand: str = BRAND,
                              rsd: float = 0.02) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct reviewers per store,
    platform and year; the sketches merge map-side, so a hot store costs
    one sketch per task."""
    use_utc(spark)
    rows = history_and_feeds(spark, data_dir, brand).filter(F.col("year").isNotNull())
    return (rows.groupBy("source", "business_id", "year")
            .agg(F.count("*").alias("reviews"),
                 F.approx_count_distinct("user_id", rsd).cast("long").alias("reviewers")))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str, brand: str = BRAND,
                                 accuracy: int = 10_000) -> DataFrame:
    """Review length in words per source: exact rows and maximum, and
    approximate 50th, 90th and 99th percentiles (rank error about
    ``rows / accuracy``)."""
    use_utc(spark)
    rows = brand_reviews(spark, data_dir, brand).filter(F.col("text").isNotNull())
    q = F.percentile_approx(word_count("text"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("source")
            .agg(F.count("*").alias("rows"), F.max(word_count("text")).cast("long").alias("max_tokens"),
                 q.alias("_q"))
            .select("source", "rows", "max_tokens",
                    F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))


def store_scorecard(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """One row per brand store and platform with its review figures."""
    use_utc(spark)
    stores = (brand_stores(spark, data_dir, brand)
              .groupBy("source", "business_id")
              .agg(F.min("city").alias("city"), F.min("state").alias("state")))
    figures = (brand_reviews(spark, data_dir, brand)
               .groupBy("source", "business_id")
               .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"),
                    agg.low_share().alias("low_share"),
                    F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    return (stores.join(figures, ["source", "business_id"], "left")
            .select("source", "business_id", "city", "state",
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                    "mean_stars", "low_share", "first_year", "last_year"))


def platform_rating_gap(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Per state present on both platforms: stores and mean store stars."""
    stores = brand_stores(spark, data_dir, brand).filter(F.col("state").isNotNull())
    per = (stores.groupBy("state")
           .agg(F.count_distinct(F.when(F.col("source") == "G", F.col("business_id"))).alias("stores_g"),
                F.count_distinct(F.when(F.col("source") == "Y", F.col("business_id"))).alias("stores_y"),
                F.avg(F.when(F.col("source") == "G", F.col("stars"))).alias("mean_stars_g"),
                F.avg(F.when(F.col("source") == "Y", F.col("stars"))).alias("mean_stars_y")))
    return (per.filter((F.col("stores_g") > 0) & (F.col("stores_y") > 0))
            .withColumn("gap", F.col("mean_stars_g") - F.col("mean_stars_y")))


# Exploration facets.

def enrich_reviews(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Brand reviews with their store's city and state."""
    use_utc(spark)
    return attach_city_state(brand_reviews(spark, data_dir, brand), brand_stores(spark, data_dir, brand))


FACET_COLUMNS = ("business_id", "source", "stars", "city", "state", "year", "month")
_NUMERIC_FACETS = ("stars", "year", "month")


def facet_options(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Sorted distinct values of each facet, as text with their position.

    Values are made distinct per facet before ranking, so each facet's
    window holds its distinct values only.
    """
    rows = enrich_reviews(spark, data_dir, brand)
    pairs = rows.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"),
                 (F.col(f).cast("double") if f in _NUMERIC_FACETS else F.lit(None).cast("double")).alias("num"))
        for f in FACET_COLUMNS])))
    distinct = pairs.filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy(F.col("num").asc_nulls_last(), F.col("value").asc())
    return distinct.withColumn("ord", F.row_number().over(w)).select("facet", "value", "ord")


def filter_facets_job(spark: SparkSession, data_dir: str,
                      selections: Mapping[str, Sequence] | None = None, brand: str = BRAND) -> DataFrame:
    """Enriched brand reviews matching every facet with a non-empty choice."""
    return filter_facets(enrich_reviews(spark, data_dir, brand), selections)


# Feeds.

def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from publication to the first scrape that saw a review."""
    use_utc(spark)
    g = (unwind_g_feed(read_raw(spark, data_dir, "g_feed"))
         .withColumn("_pub", parse_iso_instant("publishedAtDate"))
         .withColumn("_scr", parse_iso_instant("scrapedAt"))
         .filter(F.col("_pub").isNotNull() & F.col("_scr").isNotNull())
         .groupBy("placeId", "reviewerId", "stars", "text", "publishedAtDate")
         .agg(F.min("_scr").alias("_scr"), F.min("_pub").alias("_pub"))
         .select(F.lit("G").alias("source"),
                 F.floor((F.unix_millis("_scr") - F.unix_millis("_pub")) / 86_400_000).cast("int").alias("days_late")))
    y = (unwind_y_feed(read_raw(spark, data_dir, "y_feed"))
         .withColumn("_pub", F.to_date(parse_datetime("fechas", "yyyy-MM-dd")))
         .withColumn("_scr", F.to_date(parse_iso_instant("finishedAt")))
         .filter(F.col("_pub").isNotNull() & F.col("_scr").isNotNull())
         .groupBy("businessId", "userIDs", "fechas", "stars", "reviews")
         .agg(F.min("_scr").alias("_scr"), F.min("_pub").alias("_pub"))
         .select(F.lit("Y").alias("source"), F.datediff("_scr", "_pub").cast("int").alias("days_late")))
    return g.unionByName(y).groupBy("source", "days_late").agg(F.count("*").alias("reviews"))


def recent_feed_reviews(spark: SparkSession, data_dir: str, cutoff_y: date = date(2023, 6, 30),
                        start_g: date = date(2023, 7, 1)) -> DataFrame:
    """Feed reviews after ``cutoff_y`` (review site) or from ``start_g`` on
    (maps platform)."""
    use_utc(spark)
    g = (unwind_g_feed(read_raw(spark, data_dir, "g_feed"))
         .withColumn("_ts", parse_iso_instant("publishedAtDate"))
         .filter(F.col("_ts") >= F.lit(start_g).cast("timestamp"))
         .select(F.lit("G").alias("source"), F.col("placeId").alias("item_id"),
                 F.col("reviewerId").alias("reviewer"), F.to_date("_ts").alias("published"), "text"))
    y = (unwind_y_feed(read_raw(spark, data_dir, "y_feed"))
         .withColumn("_d", F.to_date(parse_datetime("fechas", "yyyy-MM-dd")))
         .filter(F.col("_d") > F.lit(cutoff_y))
         .select(F.lit("Y").alias("source"), F.col("businessId").alias("item_id"),
                 F.col("userIDs").alias("reviewer"), F.col("_d").alias("published"),
                 F.col("reviews").alias("text")))
    return g.unionByName(y)


# Stores, regions and crosswalks.

def build_crosswalk(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    return crosswalk_rows(read_raw(spark, data_dir, "g_business", ["gmap_id", "name", "address"]),
                          read_raw(spark, data_dir, "place_candidates"), brand)


def listing_urls(spark: SparkSession, data_dir: str, brand: str = BRAND, prefix: str = Y_PAGE_PREFIX,
                 suffix: str = "?sort_by=date_desc", out_dir: str | None = None) -> DataFrame:
    """Write each source's store page addresses as text lines (no header)
    and return them as read back."""
    out_dir = out_dir or new_run_dir(spark, "listing-urls")
    urls = urls_of(read_raw(spark, data_dir, "g_business", ["name", "url"]),
                   read_raw(spark, data_dir, "y_business", ["business_id", "name"]), brand, prefix, suffix)
    for source in ("G", "Y"):
        write_lines(urls.filter(F.col("source") == source), f"{out_dir}/{source}", "url")
    back = [spark.read.text(f"{out_dir}/{s}").select(F.lit(s).alias("source"), F.col("value").alias("url"))
            for s in ("G", "Y")]
    return back[0].unionByName(back[1])


def state_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "g_business", ["gmap_id", "address"])
    return derive_state(raw, region_lookup(spark, data_dir)).select("gmap_id", "address", "state_code", "method")


def fill_region_from_coords(spark: SparkSession, data_dir: str, max_km: float = 100.0,
                            tables: StoredTables | None = None) -> DataFrame:
    """For review-site businesses with a null or ``AB`` state, the nearest
    gazetteer point's region when within ``max_km``. How many of them stay
    unresolved is written to the load log."""
    raw = read_raw(spark, data_dir, "y_business", ["business_id", "state", "latitude", "longitude"])
    needs = F.col("state").isNull() | (F.col("state") == "AB")
    near = nearest_points(raw.filter(needs), read_raw(spark, data_dir, "gazetteer"))
    joined = raw.join(near, ["latitude", "longitude"], "left")
    within = needs & (F.col("distance_km") <= max_km)
    filled = joined.select("business_id", F.col("state").alias("old_state"),
                           F.when(within, region_slug(F.col("point_state"))).otherwise(F.col("state")).alias("new_state"),
                           F.when(needs, F.col("distance_km")).alias("distance_km")).checkpoint()
    log_load(tables or StoredTables(spark, new_run_dir(spark, "regions")), f"{unresolved_regions(filled)} rows with unresolved state", "business_y")
    return filled


def unresolved_regions(filled: DataFrame) -> int:
    """Rows that needed a region and kept their old state."""
    return filled.filter((F.col("old_state").isNull() | (F.col("old_state") == "AB"))
                         & F.col("new_state").eqNullSafe(F.col("old_state"))).count()


def with_state_codes(spark: SparkSession, data_dir: str, raw: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Add ``state_code`` and ``method`` to maps places: from the address,
    else from the nearest gazetteer point within ``max_km`` whose region is
    known (``coords``). Every input row stays one row."""
    regions = region_lookup(spark, data_dir)
    coded = derive_state(raw, regions)
    near = nearest_points(coded.filter(F.col("state_code").isNull()),
                          read_raw(spark, data_dir, "gazetteer"), within_km=max_km)
    names = spark.createDataFrame([(n.lower(), c) for n, c in regions], "name_lc string, region_code string")
    near = near.join(F.broadcast(names), F.lower(F.col("point_state")) == F.col("name_lc"), "left")
    out = coded.join(near.select("latitude", "longitude", "region_code"), ["latitude", "longitude"], "left")
    by_coords = F.col("state_code").isNull() & F.col("region_code").isNotNull()
    return (out.withColumns({
        "state_code": F.when(by_coords, F.col("region_code")).otherwise(F.col("state_code")),
        "method": F.when(by_coords, F.lit("coords")).otherwise(F.col("method")),
    }).drop("region_code"))


def assign_state_g(spark: SparkSession, data_dir: str, max_km: float = 100.0) -> DataFrame:
    """A state code for every maps place: from the address, else from the
    nearest gazetteer point within ``max_km`` whose region is known."""
    raw = read_raw(spark, data_dir, "g_business", ["gmap_id", "address", "latitude", "longitude"])
    return with_state_codes(spark, data_dir, raw, max_km).select("gmap_id", "state_code", "method")


def competitor_rating_gap(spark: SparkSession, data_dir: str, brand: str = BRAND,
                          include: Sequence[str] = BEAUTY_INCLUDE,
                          exclude: Sequence[str] = BEAUTY_EXCLUDE_G) -> DataFrame:
    """Per state, the brand's maps places against beauty-industry competitors:
    places, mean place rating, the rating gap and the brand's share of the
    two groups' review volume. Listings are counted as they appear, open or
    closed; states come from addresses, else from coordinates."""
    raw = read_raw(spark, data_dir, "g_business",
                   ["gmap_id", "name", "address", "latitude", "longitude", "category", "avg_rating",
                    "num_of_reviews"])
    beauty = F.exists(F.coalesce(F.col("category"), F.array().cast("array<string>")),
                      lambda c: F.coalesce(keyword_predicate(c, include, exclude), F.lit(False)))
    rows = (with_state_codes(spark, data_dir, raw)
            .withColumn("_group", F.when(F.col("name") == brand, F.lit("brand"))
                        .when(beauty, F.lit("competitor")))
            .filter(F.col("_group").isNotNull() & F.col("state_code").isNotNull()))
    is_brand = F.col("_group") == "brand"
    per = (rows.groupBy("state_code")
           .agg(F.count_if(is_brand).alias("brand_places"),
                F.avg(F.when(is_brand, F.col("avg_rating"))).alias("brand_mean_rating"),
                F.count_if(~is_brand).alias("competitor_places"),
                F.avg(F.when(~is_brand, F.col("avg_rating"))).alias("competitor_mean_rating"),
                F.sum(F.when(is_brand, F.col("num_of_reviews"))).alias("_brand_reviews"),
                F.sum("num_of_reviews").alias("_all_reviews")))
    return per.select("state_code", "brand_places", "brand_mean_rating", "competitor_places",
                      "competitor_mean_rating",
                      (F.col("brand_mean_rating") - F.col("competitor_mean_rating")).alias("rating_gap"),
                      F.try_divide(F.coalesce(F.col("_brand_reviews"), F.lit(0)).cast("double"),
                                   F.col("_all_reviews").cast("double")).alias("brand_review_share"))


def store_monthly_trend(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Monthly volume, mean stars and low-star share per brand store and
    platform, history and feeds together, to spot stores that slip."""
    use_utc(spark)
    rows = history_and_feeds(spark, data_dir, brand)
    return (rows.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("source", "business_id", "year", "month")
            .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"),
                 agg.low_share().alias("low_share")))


def business_y_with_regions(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    return conform_business_y(read_raw(spark, data_dir, "y_business"), read_raw(spark, data_dir, "gazetteer"),
                              brand)


def owner_response_report(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """How often and how fast the brand's open maps stores reply to reviews,
    per store and year: raw review rows (copies counted, known time only),
    rows with an owner reply, their share, and the mean days from review to
    reply over replies with a time."""
    use_utc(spark)
    raw = read_raw(spark, data_dir, "g_review", ["gmap_id", "time", "resp"])
    rows = (raw.join(brand_ids_g(spark, data_dir, brand).withColumnRenamed("business_id", "gmap_id"),
                     "gmap_id", "left_semi")
            .filter(F.col("time").isNotNull())
            .withColumn("year", F.year(F.timestamp_millis("time"))))
    replied = F.col("resp").isNotNull()
    delay = F.when(replied & F.col("resp.time").isNotNull(), (F.col("resp.time") - F.col("time")) / 86_400_000.0)
    return (rows.groupBy(F.col("gmap_id").alias("business_id"), "year")
            .agg(F.count("*").alias("reviews"), F.count_if(replied).alias("replied"),
                 F.avg(delay).alias("mean_reply_days"))
            .withColumn("reply_share", F.col("replied") / F.col("reviews"))
            .select("business_id", "year", "reviews", "replied", "reply_share", "mean_reply_days"))

