"""Conforming pipelines: raw exports and feeds to the common tables.

Step order is part of the meaning: for example the maps reviews are
deduplicated on raw text before the text is cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewkit import BRAND
from reviewkit.functions.parse import (
    date_parts, epoch_ms_to_ts, listing_url, map_codes, parse_address, parse_datetime,
    parse_iso_instant, parse_star_label, replace_codes,
)
from reviewkit.functions.text import clean_text, slug
from reviewkit.operators.filters import exclude_closed, filter_brand, filter_years
from reviewkit.operators.geo import nearest_points
from reviewkit.operators.joins import resolve_place_ids, reviews_of
from reviewkit.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS

# Review-site state codes and the names the business table stores for them.
# Any other code becomes null, except Alberta's AB, which is kept to be
# resolved from coordinates.
Y_STATE_NAMES = {
    "PA": "pennsylvania", "FL": "florida", "NV": "nevada", "LA": "louisiana",
    "AZ": "arizona", "IN": "indiana", "TN": "tennessee", "MO": "missouri",
    "CA": "california", "ID": "idaho", "NJ": "new_jersey", "DE": "delaware",
    "IL": "illinois", "AB": "AB",
}

# Maps-platform state codes and the names stored for them; other values stay.
G_STATE_NAMES = {
    "TX": "texas", "MT": "montana", "CA": "california", "FL": "florida",
    "IL": "illinois", "MD": "maryland", "MA": "massachusetts", "PA": "pennsylvania",
    "NY": "new_york", "OH": "ohio", "OK": "oklahoma", "MO": "missouri",
    "CT": "connecticut", "NJ": "new_jersey", "NC": "north_carolina",
}

DEFAULT_YEARS = (2019, 2021)


def region_slug(c):
    """A gazetteer region name in the business table's convention."""
    return slug(c)


def conform_business_y(raw: DataFrame, gazetteer: DataFrame, brand: str = BRAND,
                       codes: dict[str, str] = Y_STATE_NAMES, max_km: float = 100.0) -> DataFrame:
    """Brand listings of the review site in the business table's shape.

    Closed stores stay and nothing is deduplicated. A state that is unknown
    or Alberta's ``AB`` is replaced by the region of the nearest gazetteer
    point within ``max_km``; otherwise it is kept. Adds ``state_unresolved``.
    """
    rows = (filter_brand(raw, brand)
            .select("business_id", slug("city").alias("city"), map_codes("state", codes).alias("state"),
                    "postal_code", "latitude", "longitude", "stars", "review_count"))
    needs = F.col("state").isNull() | (F.col("state") == "AB")
    near = nearest_points(rows.filter(needs), gazetteer, within_km=max_km)
    fixed = (rows.join(near, ["latitude", "longitude"], "left")
             .withColumn("_fix", needs & F.col("point_state").isNotNull())
             .withColumn("state", F.when(F.col("_fix"), region_slug(F.col("point_state"))).otherwise(F.col("state")))
             .withColumn("state_unresolved", needs & ~F.col("_fix")))
    return fixed.select(*[c for c in BUSINESS_COLUMNS if c != "source"], F.lit("Y").alias("source"),
                        "state_unresolved")


def conform_business_g(raw: DataFrame, brand: str = BRAND,
                       codes: dict[str, str] = G_STATE_NAMES) -> DataFrame:
    """Open brand places of the maps platform in the business table's shape.

    Permanently closed places drop (null status stays), the address is parsed
    positionally, and identical output rows appear once.
    """
    city, state, postal = parse_address("address", brand)
    rows = (exclude_closed(filter_brand(raw, brand))
            .select(F.col("gmap_id").alias("business_id"),
                    slug(city, strip=True).alias("city"),
                    replace_codes(state, codes).alias("state"),
                    postal.alias("postal_code"), "latitude", "longitude",
                    F.col("avg_rating").alias("stars"),
                    F.col("num_of_reviews").alias("review_count"),
                    F.lit("G").alias("source")))
    return rows.dropDuplicates()


def y_review_parts(raw: DataFrame) -> DataFrame:
    """Add ``_ts`` and its month, year and hour from the export's date text."""
    ts = parse_datetime("date")
    month, year, hour = date_parts(ts)
    return raw.withColumn("_ts", ts).withColumns({"month": month, "year": year, "hour": hour})


def conform_reviews_y(raw: DataFrame, businesses: DataFrame,
                      years: tuple[int, int] | None = DEFAULT_YEARS) -> DataFrame:
    """Review-site reviews of the given businesses, in the review table's shape.

    Dates must read as ``yyyy-MM-dd HH:mm:ss``; others give null parts and
    fail the year filter. No dedupe. ``years=None`` keeps every year (but
    still drops rows whose date cannot be read).
    """
    rows = y_review_parts(reviews_of(raw, businesses))
    rows = filter_years(rows, *years) if years else rows.filter(F.col("year").isNotNull())
    return rows.select("user_id", "business_id", "stars", clean_text("text").alias("text"),
                       "month", "year", "hour", F.lit("Y").alias("source"))


def conform_reviews_g(raw: DataFrame, businesses: DataFrame,
                      years: tuple[int, int] | None = DEFAULT_YEARS,
                      dedupe: str | None = "raw") -> DataFrame:
    """Maps reviews of the given businesses, in the review table's shape.

    Rows with null text drop (empty text stays). ``dedupe="raw"`` removes
    rows identical before cleaning, so two rows differing only in letter case
    both remain; ``"clean"`` dedupes after cleaning; ``None`` keeps all.
    ``years=None`` keeps every year with a known time.
    """
    ts = epoch_ms_to_ts("time")
    month, year, hour = date_parts(ts)
    rows = (reviews_of(raw, businesses, review_key="gmap_id")
            .withColumns({"month": month, "year": year, "hour": hour}))
    rows = filter_years(rows, *years) if years else rows.filter(F.col("year").isNotNull())
    rows = (rows.filter(F.col("text").isNotNull())
            .select("user_id", F.col("gmap_id").alias("business_id"),
                    F.col("rating").cast("double").alias("stars"), "text", "month", "year", "hour"))
    if dedupe == "raw":
        rows = rows.dropDuplicates()
    rows = rows.withColumn("text", clean_text("text")).withColumn("source", F.lit("G"))
    if dedupe == "clean":
        rows = rows.dropDuplicates()
    return rows.select(*REVIEW_COLUMNS)


def parse_nested(raw: DataFrame, column: str, element) -> DataFrame:
    """Turn a JSON-text list column into ``array<element>``; a column that
    is already an array is left as it is. Unparseable text gives null,
    which unwinds to no rows."""
    if dict(raw.dtypes)[column] == "string":
        return raw.withColumn(column, F.from_json(column, T.ArrayType(element)))
    return raw


def unwind_g_feed(raw: DataFrame) -> DataFrame:
    """One row per nested review with its item's place id and scrape time."""
    return (raw.select("placeId", "scrapedAt", F.explode("reviews").alias("r"))
            .select("placeId", "scrapedAt", "r.reviewerId", "r.stars", "r.text", "r.publishedAtDate"))


def unwind_y_feed(raw: DataFrame) -> DataFrame:
    """One row per nested review with its item's business id; the item's
    ``error`` and ``debug`` fields are dropped."""
    return (raw.select("businessId", F.col("debug.finishedAt").alias("finishedAt"),
                       F.explode("reviews").alias("r"))
            .select("businessId", "finishedAt", "r.userIDs", "r.fechas", "r.stars", "r.reviews"))


def conform_feed_g(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Maps scraper feed to review rows with crosswalk-resolved store ids.

    Null text drops; reviews identical in place, reviewer, stars, text and
    publication time are kept once; no year filter.
    """
    rows = (unwind_g_feed(raw).filter(F.col("text").isNotNull())
            .select("placeId", "reviewerId", "stars", "text", "publishedAtDate")
            .dropDuplicates())
    ts = parse_iso_instant("publishedAtDate")
    month, year, hour = date_parts(ts)
    rows = resolve_place_ids(rows, crosswalk)
    return rows.select(F.col("reviewerId").alias("user_id"), "business_id", "stars",
                       clean_text("text").alias("text"), month.alias("month"), year.alias("year"),
                       hour.alias("hour"), F.lit("G").alias("source"))


def conform_feed_y(raw: DataFrame) -> DataFrame:
    """Review-site scraper feed to review rows.

    Stars come from the label's leading number; a ``yyyy-MM-dd`` date gives
    year and month with hour 0, any other text nulls all three. Repeats
    across scrapes stay.
    """
    ts = parse_datetime("fechas", "yyyy-MM-dd")
    month, year, hour = date_parts(ts)
    return (unwind_y_feed(raw)
            .select(F.col("userIDs").alias("user_id"), F.col("businessId").alias("business_id"),
                    parse_star_label("stars").alias("stars"), clean_text("reviews").alias("text"),
                    month.alias("month"), year.alias("year"), hour.alias("hour"),
                    F.lit("Y").alias("source")))


def listing_urls(business_g: DataFrame, business_y: DataFrame, brand: str, prefix: str,
                 suffix: str = "?sort_by=date_desc") -> DataFrame:
    """Page addresses of the brand's stores on both platforms, closed ones
    included; one row per distinct (source, url)."""
    g = filter_brand(business_g, brand).select(F.lit("G").alias("source"), F.col("url"))
    y = filter_brand(business_y, brand).select(F.lit("Y").alias("source"),
                                               listing_url("business_id", prefix, suffix).alias("url"))
    return g.unionByName(y).filter(F.col("url").isNotNull()).distinct()
