"""Declared schemas of the raw feeds and the conformed tables.

Raw reads name only the columns a job uses, so Parquet scans read no more.
"""

from pyspark.sql import types as T

# Raw maps-platform place metadata.
G_BUSINESS = T.StructType([
    T.StructField("gmap_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("num_of_reviews", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("hours", T.ArrayType(T.StringType())),
    T.StructField("MISC", T.StructType([
        T.StructField("service_options", T.ArrayType(T.StringType())),
        T.StructField("accessibility", T.ArrayType(T.StringType())),
        T.StructField("payments", T.ArrayType(T.StringType())),
    ])),
    T.StructField("state", T.StringType()),
    T.StructField("relative_results", T.ArrayType(T.StringType())),
    T.StructField("url", T.StringType()),
])

# Raw maps-platform reviews; user ids are 21-digit text.
G_REVIEW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("pics", T.ArrayType(T.StringType())),
    T.StructField("resp", T.StructType([
        T.StructField("time", T.LongType()),
        T.StructField("text", T.StringType()),
    ])),
    T.StructField("gmap_id", T.StringType()),
])

# Raw review-site businesses.
Y_BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", T.MapType(T.StringType(), T.StringType())),
])

# Raw review-site reviews; ``date`` is text as exported.
Y_REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

Y_USER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("elite", T.StringType()),
    T.StructField("average_stars", T.DoubleType()),
])

CROSSWALK = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("place_id", T.StringType()),
])

PLACE_CANDIDATES = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
])

G_FEED_REVIEW = T.StructType([
    T.StructField("reviewerId", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("publishedAtDate", T.StringType()),
])

# Maps scraper output: one item per place per scrape.
G_FEED = T.StructType([
    T.StructField("placeId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("scrapedAt", T.StringType()),
    T.StructField("reviews", T.ArrayType(G_FEED_REVIEW)),
])

Y_FEED_REVIEW = T.StructType([
    T.StructField("userIDs", T.StringType()),
    T.StructField("fechas", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("reviews", T.StringType()),
])

# Review-site scraper output: one item per business page scrape.
Y_FEED = T.StructType([
    T.StructField("businessId", T.StringType()),
    T.StructField("reviews", T.ArrayType(Y_FEED_REVIEW)),
    T.StructField("error", T.BooleanType()),
    T.StructField("debug", T.StructType([
        T.StructField("requestId", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("retryCount", T.LongType()),
        T.StructField("statusCode", T.LongType()),
        T.StructField("finishedAt", T.StringType()),
    ])),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STATE_NAMES = T.StructType([
    T.StructField("state_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("state", T.StringType()),
])

RAW = {
    "g_business": G_BUSINESS,
    "g_review": G_REVIEW,
    "y_business": Y_BUSINESS,
    "y_review": Y_REVIEW,
    "y_user": Y_USER,
    "xwalk": CROSSWALK,
    "place_candidates": PLACE_CANDIDATES,
    "g_feed": G_FEED,
    "y_feed": Y_FEED,
    "listing_pages": LISTING_PAGES,
    "state_names": STATE_NAMES,
    "gazetteer": GAZETTEER,
}

# Conformed business table, shared by both platforms.
BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("source", T.StringType()),
])

# Conformed review table. A review has no key: its identity is the whole row.
REVIEW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

REVIEW_SENTIMENT = T.StructType(REVIEW.fields + [
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("sentiment_label", T.StringType()),
])

REVIEW_ENRICHED = T.StructType(REVIEW.fields + [
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

# What other tools read: reviews with their label and their store's place.
REVIEW_PUBLISHED = T.StructType(REVIEW_ENRICHED.fields + [
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("sentiment_label", T.StringType()),
])

LOAD_LOG = T.StructType([
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
    T.StructField("dataset", T.StringType()),
])

REVIEW_COLUMNS = [f.name for f in REVIEW.fields]
BUSINESS_COLUMNS = [f.name for f in BUSINESS.fields]
