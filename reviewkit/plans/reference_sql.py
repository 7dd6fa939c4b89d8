"""Reference SQL for the deterministic jobs, written for DuckDB over the raw
tables registered as views under their own names.

Each constant states, in plain SQL, what one job returns with its default
parameters; tests compare the Spark job with it. The SQL favours clarity
over speed (for example, nearest points by scanning every point).
"""

from __future__ import annotations

from reviewkit.operators.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS

BRAND = "'Zentrova Beauty'"

# White space as Python's str methods know it.
WS = r"\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def clean(c: str) -> str:
    return "regexp_replace(lower(" + c + "), '[^a-z0-9" + WS + "]', '', 'g')"


def strip(c: str) -> str:
    return "regexp_replace(" + c + ", '^[" + WS + "]+|[" + WS + "]+$', '', 'g')"


def y_ts(c: str) -> str:
    return ("CASE WHEN regexp_matches(" + c + r", '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') "
            "THEN try_strptime(" + c + ", '%Y-%m-%d %H:%M:%S') END")


def iso_ts(c: str) -> str:
    return ("CASE WHEN regexp_matches(" + c + r", '^\d{4}-\d{2}-\d{2}T') "
            "THEN timezone('UTC', TRY_CAST(" + c + " AS TIMESTAMPTZ)) END")


def day_ts(c: str) -> str:
    return ("CASE WHEN regexp_matches(" + c + r", '^\d{4}-\d{2}-\d{2}$') "
            "THEN try_strptime(" + c + ", '%Y-%m-%d') END")


def reviews_g(years: bool = True) -> str:
    year_filter = "year BETWEEN 2019 AND 2021" if years else "year IS NOT NULL"
    return f"""
    SELECT user_id, business_id, stars, {clean('text')} AS text,
           CAST(month AS INTEGER) AS month, CAST(year AS INTEGER) AS year, CAST(hour AS INTEGER) AS hour,
           'G' AS source
    FROM (
      SELECT DISTINCT user_id, gmap_id AS business_id, CAST(rating AS DOUBLE) AS stars, text,
             month(epoch_ms(time)) AS month, year(epoch_ms(time)) AS year, hour(epoch_ms(time)) AS hour
      FROM g_review
      WHERE gmap_id IN (SELECT gmap_id FROM g_business
                        WHERE name = {BRAND} AND state IS DISTINCT FROM 'Permanently closed')
        AND text IS NOT NULL AND time IS NOT NULL
    ) WHERE {year_filter}"""


def reviews_y(years: bool = True) -> str:
    year_filter = "year(ts) BETWEEN 2019 AND 2021" if years else "ts IS NOT NULL"
    return f"""
    SELECT user_id, business_id, stars, {clean('text')} AS text,
           CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
           CAST(hour(ts) AS INTEGER) AS hour, 'Y' AS source
    FROM (SELECT *, {y_ts('date')} AS ts FROM y_review)
    WHERE business_id IN (SELECT business_id FROM y_business WHERE name = {BRAND}) AND {year_filter}"""


def reviews(years: bool = True) -> str:
    return f"({reviews_g(years)} UNION ALL {reviews_y(years)})"


FEED_G = f"""
    SELECT reviewerId AS user_id, x.business_id, stars, {clean('text')} AS text,
           CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
           CAST(hour(ts) AS INTEGER) AS hour, 'G' AS source
    FROM (
      SELECT *, {iso_ts('publishedAtDate')} AS ts FROM (
        SELECT DISTINCT placeId, r.reviewerId AS reviewerId, r.stars AS stars, r.text AS text,
               r.publishedAtDate AS publishedAtDate
        FROM (SELECT placeId, unnest(reviews) AS r FROM g_feed)
        WHERE r.text IS NOT NULL)) f
    JOIN (SELECT business_id, CASE WHEN place_id = 'Sin Valores' THEN business_id ELSE place_id END AS place_id
          FROM (SELECT DISTINCT business_id, place_id FROM xwalk)) x
      ON x.place_id = f.placeId"""

FEED_Y = f"""
    SELECT userIDs AS user_id, businessId AS business_id,
           TRY_CAST(split_part(stars, ' ', 1) AS DOUBLE) AS stars, {clean('reviews')} AS text,
           CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
           CAST(hour(ts) AS INTEGER) AS hour, 'Y' AS source
    FROM (SELECT businessId, r.userIDs AS userIDs, r.stars AS stars, r.reviews AS reviews,
                 {day_ts('r.fechas')} AS ts
          FROM (SELECT businessId, unnest(reviews) AS r FROM y_feed))"""

BUSINESS_G = f"""
    SELECT DISTINCT gmap_id AS business_id,
           replace(lower({strip("string_split(rest, ',')[2]")}), ' ', '_') AS city,
           CASE st WHEN 'TX' THEN 'texas' WHEN 'MT' THEN 'montana' WHEN 'CA' THEN 'california'
             WHEN 'FL' THEN 'florida' WHEN 'IL' THEN 'illinois' WHEN 'MD' THEN 'maryland'
             WHEN 'MA' THEN 'massachusetts' WHEN 'PA' THEN 'pennsylvania' WHEN 'NY' THEN 'new_york'
             WHEN 'OH' THEN 'ohio' WHEN 'OK' THEN 'oklahoma' WHEN 'MO' THEN 'missouri'
             WHEN 'CT' THEN 'connecticut' WHEN 'NJ' THEN 'new_jersey' WHEN 'NC' THEN 'north_carolina'
             ELSE st END AS state,
           pc AS postal_code, latitude, longitude, avg_rating AS stars, num_of_reviews AS review_count,
           'G' AS source
    FROM (
      SELECT *, string_split(string_split(rest, ',')[3], ' ')[2] AS st,
             string_split(string_split(rest, ',')[3], ' ')[3] AS pc
      FROM (SELECT *, {strip("replace(address, 'Zentrova Beauty,', '')")} AS rest FROM g_business
            WHERE name = {BRAND} AND state IS DISTINCT FROM 'Permanently closed'))"""

NEAREST = """
    SELECT b.latitude, b.longitude,
           arg_min(g.state, (d, g.point_id)) AS point_state, min(d) AS distance_km
    FROM (SELECT DISTINCT latitude, longitude FROM {src}) b,
         LATERAL (SELECT g.*, 2 * 6371 * asin(least(1, sqrt(
                    pow(sin((radians(g.latitude) - radians(b.latitude)) / 2), 2)
                    + cos(radians(b.latitude)) * cos(radians(g.latitude))
                      * pow(sin((radians(g.longitude) - radians(b.longitude)) / 2), 2)))) AS d
                  FROM gazetteer g) g
    GROUP BY b.latitude, b.longitude"""

BUSINESS_Y = f"""
    WITH b AS (
      SELECT business_id, replace(lower(city), ' ', '_') AS city,
             CASE state WHEN 'PA' THEN 'pennsylvania' WHEN 'FL' THEN 'florida' WHEN 'NV' THEN 'nevada'
               WHEN 'LA' THEN 'louisiana' WHEN 'AZ' THEN 'arizona' WHEN 'IN' THEN 'indiana'
               WHEN 'TN' THEN 'tennessee' WHEN 'MO' THEN 'missouri' WHEN 'CA' THEN 'california'
               WHEN 'ID' THEN 'idaho' WHEN 'NJ' THEN 'new_jersey' WHEN 'DE' THEN 'delaware'
               WHEN 'IL' THEN 'illinois' WHEN 'AB' THEN 'AB' END AS state,
             postal_code, latitude, longitude, stars, review_count
      FROM y_business WHERE name = {BRAND}),
    n AS ({NEAREST.format(src="b")})
    SELECT business_id, b.city,
           CASE WHEN (b.state IS NULL OR b.state = 'AB') AND n.distance_km <= 100
                THEN replace(lower(n.point_state), ' ', '_') ELSE b.state END AS state,
           postal_code, b.latitude, b.longitude, stars, review_count, 'Y' AS source
    FROM b LEFT JOIN n ON b.latitude = n.latitude AND b.longitude = n.longitude"""

STORES = f"(SELECT * FROM ({BUSINESS_G}) UNION ALL SELECT * FROM ({BUSINESS_Y}))"

CATEGORY_PARTS_Y = f"""
    SELECT *, {strip('part')} AS category
    FROM (SELECT *, unnest(string_split(categories, ',')) AS part FROM y_business)"""

CATEGORY_FREQUENCY_Y = f"""
SELECT category, count(*) AS businesses FROM ({CATEGORY_PARTS_Y}) WHERE length(category) > 0 GROUP BY category"""

CATEGORY_FREQUENCY_G = """
SELECT category, count(*) AS listings
FROM (SELECT unnest(category) AS category FROM g_business) WHERE category IS NOT NULL GROUP BY category"""

CATEGORY_BY_STATE = f"""
SELECT state, category, count(*) AS businesses FROM ({CATEGORY_PARTS_Y})
WHERE length(category) > 0 AND state IS NOT NULL GROUP BY state, category"""

DISTINCT_CATEGORIES = f"""
SELECT count(DISTINCT CASE WHEN length(category) > 0 THEN category END) AS categories,
       count(DISTINCT CASE WHEN length(part) > 0 THEN part END) AS raw_categories
FROM ({CATEGORY_PARTS_Y})"""

BEAUTY = ("regexp_matches({c}, '(?i)(beauty|hair| spa|nail|eyebrow|eyelash|skin|barber|cosmetics|salon|massage)') "
          "AND NOT regexp_matches({c}, '(?i)(fencing|space|wheelchair|sheepskin|sports|erotic{extra})')")

INDUSTRY_CATEGORIES_Y = f"""
SELECT * FROM ({CATEGORY_FREQUENCY_Y}) WHERE {BEAUTY.format(c='category', extra='')}"""

INDUSTRY_CATEGORIES_G = f"""
SELECT * FROM ({CATEGORY_FREQUENCY_G}) WHERE {BEAUTY.format(c='category', extra='|industry')}"""

BRAND_REVIEW_VOLUME_G = """
SELECT name, count(*) AS places, coalesce(sum(num_of_reviews), 0) AS reviews
FROM g_business WHERE name IS NOT NULL GROUP BY name"""

BRAND_REVIEW_VOLUME_Y = """
SELECT b.name, any_value(n.businesses) AS businesses, count(*) AS reviews
FROM y_review r JOIN y_business b ON r.business_id = b.business_id
JOIN (SELECT name, count(*) AS businesses FROM y_business GROUP BY name) n ON n.name = b.name
WHERE b.name IS NOT NULL GROUP BY b.name"""

TOP_BRANDS_G = f"""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, name) AS INTEGER) AS rank, name, reviews
FROM ({BRAND_REVIEW_VOLUME_G}) ORDER BY reviews DESC, name LIMIT 100"""

TOP_BRANDS_Y = f"""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, name) AS INTEGER) AS rank, name, reviews
FROM ({BRAND_REVIEW_VOLUME_Y}) ORDER BY reviews DESC, name LIMIT 100"""

COMPARE_PLATFORMS = f"""
SELECT g.name, g.reviews AS reviews_g, y.reviews AS reviews_y
FROM ({TOP_BRANDS_G}) g JOIN ({TOP_BRANDS_Y}) y ON g.name = y.name"""

TOP_BEAUTY_BRANDS = f"""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, name) AS INTEGER) AS rank, name, places, reviews
FROM (SELECT name, count(*) AS places, coalesce(sum(num_of_reviews), 0) AS reviews
      FROM g_business
      WHERE name IS NOT NULL
        AND len(list_filter(category, lambda c: c IS NOT NULL AND {BEAUTY.format(c='c', extra='|industry')})) > 0
      GROUP BY name)
ORDER BY reviews DESC, name LIMIT 25"""

BUSINESSES_NAME_CONTAINS = """
SELECT business_id, name, city, state, stars, review_count FROM y_business WHERE contains(name, 'Beauty')"""

MATCH_BY_NAME = """
SELECT y.name, y.n AS y_businesses, g.n AS g_places, y.n * g.n AS pairs
FROM (SELECT name, count(*) AS n FROM y_business WHERE contains(categories, 'Beauty') GROUP BY name) y
JOIN (SELECT name, count(*) AS n FROM g_business GROUP BY name) g ON y.name = g.name"""

BLANK_SHARE_ELITE = """
SELECT 100.0 * count(*) FILTER (WHERE elite = '') / count(*) AS blank_pct FROM y_user"""

DUPLICATE_REPORT = """
SELECT 'g_business' AS table_name, (SELECT count(*) FROM g_business) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM g_business)) AS rows_after,
       (SELECT count(*) FROM g_business) - (SELECT count(*) FROM (SELECT DISTINCT * FROM g_business)) AS removed
UNION ALL
SELECT 'g_review', (SELECT count(*) FROM g_review), (SELECT count(*) FROM (SELECT DISTINCT * FROM g_review)),
       (SELECT count(*) FROM g_review) - (SELECT count(*) FROM (SELECT DISTINCT * FROM g_review))"""

BUILD_CROSSWALK = f"""
SELECT s.gmap_id AS business_id, coalesce(c.place_id, 'Sin Valores') AS place_id
FROM (SELECT gmap_id, regexp_replace(lower({strip('address')}), ' +', ' ', 'g') AS addr
      FROM g_business WHERE name = {BRAND}) s
LEFT JOIN (SELECT addr, arg_min(place_id, (rank, place_id)) AS place_id
           FROM (SELECT *, regexp_replace(lower({strip('address')}), ' +', ' ', 'g') AS addr FROM place_candidates)
           GROUP BY addr) c ON s.addr = c.addr"""

LISTING_URLS = f"""
SELECT DISTINCT * FROM (
  SELECT 'G' AS source, url FROM g_business WHERE name = {BRAND}
  UNION ALL
  SELECT 'Y', 'https://reviews.example.org/biz/' || business_id || '?sort_by=date_desc'
  FROM y_business WHERE name = {BRAND}) WHERE url IS NOT NULL"""

LOAD_BUSINESS_G = BUSINESS_G
LOAD_BUSINESS_Y = BUSINESS_Y
LOAD_REVIEWS_G = reviews_g()
LOAD_REVIEWS_Y = reviews_y()
INGEST_FEED_G = FEED_G
INGEST_FEED_Y = FEED_Y

BRAND_RATING_HISTOGRAM = f"""
SELECT source, year, stars, count(*) AS reviews FROM {reviews(False)} GROUP BY source, year, stars"""

MEAN_RATING_BY_YEAR = f"""
SELECT source, year, count(*) AS reviews, avg(stars) AS mean_stars FROM {reviews(False)} GROUP BY source, year"""

REVIEW_VOLUME_BY_HOUR = f"""
SELECT source, hour, count(*) AS reviews FROM {reviews()} GROUP BY source, hour"""

HISTORY_AND_FEEDS = f"({reviews_g()} UNION ALL {reviews_y()} UNION ALL {FEED_G} UNION ALL {FEED_Y})"

MONTHLY_RATING_TREND = f"""
SELECT source, year, month, count(*) AS reviews, avg(stars) AS mean_stars,
       CAST(count(*) FILTER (WHERE stars <= 2) AS DOUBLE) / nullif(count(stars), 0) AS low_share
FROM {HISTORY_AND_FEEDS} WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY source, year, month"""

ENRICH_REVIEWS = f"""
SELECT r.*, s.city, s.state FROM {reviews()} r
LEFT JOIN (SELECT source, business_id, any_value(city) AS city, any_value(state) AS state
           FROM {STORES} GROUP BY source, business_id) s
  ON r.source = s.source AND r.business_id = s.business_id"""

FILTER_FACETS = ENRICH_REVIEWS

FACET_OPTIONS = f"""
WITH e AS ({ENRICH_REVIEWS}),
v AS (
  SELECT DISTINCT 'business_id' AS facet, business_id AS value, NULL::DOUBLE AS num FROM e
  UNION SELECT DISTINCT 'source', source, NULL FROM e
  UNION SELECT DISTINCT 'stars', CAST(stars AS VARCHAR), stars FROM e
  UNION SELECT DISTINCT 'city', city, NULL FROM e
  UNION SELECT DISTINCT 'state', state, NULL FROM e
  UNION SELECT DISTINCT 'year', CAST(year AS VARCHAR), year FROM e
  UNION SELECT DISTINCT 'month', CAST(month AS VARCHAR), month FROM e)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY num, value COLLATE "C") AS INTEGER) AS ord
FROM v WHERE value IS NOT NULL"""

STORE_SCORECARD = f"""
SELECT s.source, s.business_id, s.city, s.state, coalesce(r.reviews, 0) AS reviews, r.mean_stars, r.low_share,
       r.first_year, r.last_year
FROM (SELECT source, business_id, any_value(city) AS city, any_value(state) AS state
      FROM {STORES} GROUP BY source, business_id) s
LEFT JOIN (SELECT source, business_id, count(*) AS reviews, avg(stars) AS mean_stars,
                  CAST(count(*) FILTER (WHERE stars <= 2) AS DOUBLE) / nullif(count(stars), 0) AS low_share,
                  min(year) AS first_year, max(year) AS last_year
           FROM {reviews()} GROUP BY source, business_id) r
  ON s.source = r.source AND s.business_id = r.business_id"""

PLATFORM_RATING_GAP = f"""
SELECT state, stores_g, stores_y, mean_stars_g, mean_stars_y, mean_stars_g - mean_stars_y AS gap FROM (
  SELECT state,
         count(DISTINCT business_id) FILTER (WHERE source = 'G') AS stores_g,
         count(DISTINCT business_id) FILTER (WHERE source = 'Y') AS stores_y,
         avg(stars) FILTER (WHERE source = 'G') AS mean_stars_g,
         avg(stars) FILTER (WHERE source = 'Y') AS mean_stars_y
  FROM {STORES} WHERE state IS NOT NULL GROUP BY state)
WHERE stores_g > 0 AND stores_y > 0"""

FEED_LATENESS = f"""
SELECT source, days_late, count(*) AS reviews FROM (
  SELECT 'G' AS source, CAST(floor((epoch_ms(min(scr)) - epoch_ms(any_value(pub))) / 86400000) AS INTEGER) AS days_late
  FROM (SELECT placeId, r.reviewerId AS a, r.stars AS b, r.text AS c, r.publishedAtDate AS d,
               {iso_ts('r.publishedAtDate')} AS pub, {iso_ts('scrapedAt')} AS scr
        FROM (SELECT placeId, scrapedAt, unnest(reviews) AS r FROM g_feed))
  WHERE pub IS NOT NULL AND scr IS NOT NULL
  GROUP BY placeId, a, b, c, d
  UNION ALL
  SELECT 'Y', CAST(date_diff('day', any_value(pub), min(scr)) AS INTEGER)
  FROM (SELECT businessId, r.userIDs AS a, r.fechas AS b, r.stars AS c, r.reviews AS d,
               CAST({day_ts('r.fechas')} AS DATE) AS pub, CAST({iso_ts('fin')} AS DATE) AS scr
        FROM (SELECT businessId, debug.finishedAt AS fin, unnest(reviews) AS r FROM y_feed))
  WHERE pub IS NOT NULL AND scr IS NOT NULL
  GROUP BY businessId, a, b, c, d)
GROUP BY source, days_late"""

RECENT_FEED_REVIEWS = f"""
SELECT 'G' AS source, placeId AS item_id, r.reviewerId AS reviewer, CAST(ts AS DATE) AS published, r.text AS text
FROM (SELECT placeId, r, {iso_ts('r.publishedAtDate')} AS ts FROM (SELECT placeId, unnest(reviews) AS r FROM g_feed))
WHERE ts >= TIMESTAMP '2023-07-01 00:00:00'
UNION ALL
SELECT 'Y', businessId, r.userIDs, CAST(ts AS DATE), r.reviews
FROM (SELECT businessId, r, {day_ts('r.fechas')} AS ts FROM (SELECT businessId, unnest(reviews) AS r FROM y_feed))
WHERE CAST(ts AS DATE) > DATE '2023-06-30'"""

FILL_REGION_FROM_COORDS = f"""
WITH n AS ({NEAREST.format(src="(SELECT * FROM y_business WHERE state IS NULL OR state = 'AB')")})
SELECT business_id, state AS old_state,
       CASE WHEN (state IS NULL OR state = 'AB') AND n.distance_km <= 100
            THEN replace(lower(n.point_state), ' ', '_') ELSE state END AS new_state,
       CASE WHEN state IS NULL OR state = 'AB' THEN n.distance_km END AS distance_km
FROM y_business b LEFT JOIN n ON b.latitude = n.latitude AND b.longitude = n.longitude"""

STATE_CODES = """
    WITH p AS (SELECT ', (' || string_agg(state_code, '|' ORDER BY length(state_code) DESC, state_code)
                      || ')( |$)' AS pat FROM state_names),
    g AS (SELECT row_number() OVER () AS rid, * FROM g_business),
    c AS (SELECT rid, regexp_extract_all(address, (SELECT pat FROM p), 1)[-1] AS code FROM g),
    n AS (SELECT g.rid, arg_min(s.state_code, (-length(s.state_name), s.state_code)) AS code
          FROM g JOIN state_names s ON contains(lower(g.address), lower(s.state_name)) GROUP BY g.rid),
    coded AS (
      SELECT g.rid, g.gmap_id, g.address, g.latitude, g.longitude,
             coalesce(c.code, n.code) AS state_code,
             CASE WHEN c.code IS NOT NULL THEN 'code' WHEN n.code IS NOT NULL THEN 'name' END AS method
      FROM g LEFT JOIN c USING (rid) LEFT JOIN n USING (rid))"""

STATE_FROM_ADDRESS = STATE_CODES + """
SELECT gmap_id, address, state_code, method FROM coded"""

ASSIGN_STATE_G = STATE_CODES + f""",
    near AS ({NEAREST.format(src="(SELECT * FROM coded WHERE state_code IS NULL)")})
SELECT k.gmap_id,
       coalesce(k.state_code, CASE WHEN near.distance_km <= 100 THEN sn.state_code END) AS state_code,
       CASE WHEN k.state_code IS NOT NULL THEN k.method
            WHEN near.distance_km <= 100 AND sn.state_code IS NOT NULL THEN 'coords' END AS method
FROM coded k
LEFT JOIN near ON k.state_code IS NULL AND near.latitude = k.latitude AND near.longitude = k.longitude
LEFT JOIN state_names sn ON lower(sn.state_name) = lower(near.point_state)"""

COMPETITOR_RATING_GAP = STATE_CODES + f""",
    near AS ({NEAREST.format(src="(SELECT * FROM coded WHERE state_code IS NULL)")}),
    placed AS (
      SELECT g.*, coalesce(k.state_code, CASE WHEN near.distance_km <= 100 THEN sn.state_code END) AS st,
             CASE WHEN g.name = {BRAND} THEN 'brand'
                  WHEN len(list_filter(g.category, lambda c: c IS NOT NULL AND {BEAUTY.format(c='c', extra='|industry')})) > 0
                  THEN 'competitor' END AS grp
      FROM g JOIN coded k USING (rid)
      LEFT JOIN near ON k.state_code IS NULL AND near.latitude = k.latitude AND near.longitude = k.longitude
      LEFT JOIN state_names sn ON lower(sn.state_name) = lower(near.point_state))
SELECT st AS state_code,
       count(*) FILTER (WHERE grp = 'brand') AS brand_places,
       avg(avg_rating) FILTER (WHERE grp = 'brand') AS brand_mean_rating,
       count(*) FILTER (WHERE grp = 'competitor') AS competitor_places,
       avg(avg_rating) FILTER (WHERE grp = 'competitor') AS competitor_mean_rating,
       avg(avg_rating) FILTER (WHERE grp = 'brand') - avg(avg_rating) FILTER (WHERE grp = 'competitor') AS rating_gap,
       CAST(coalesce(sum(num_of_reviews) FILTER (WHERE grp = 'brand'), 0) AS DOUBLE)
         / nullif(sum(num_of_reviews), 0) AS brand_review_share
FROM placed WHERE grp IS NOT NULL AND st IS NOT NULL GROUP BY st"""

STORE_MONTHLY_TREND = f"""
SELECT source, business_id, year, month, count(*) AS reviews, avg(stars) AS mean_stars,
       CAST(count(*) FILTER (WHERE stars <= 2) AS DOUBLE) / nullif(count(stars), 0) AS low_share
FROM {HISTORY_AND_FEEDS} WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY source, business_id, year, month"""

OWNER_RESPONSE_REPORT = f"""
SELECT gmap_id AS business_id, CAST(year(epoch_ms(time)) AS INTEGER) AS year, count(*) AS reviews,
       count(*) FILTER (WHERE resp IS NOT NULL) AS replied,
       CAST(count(*) FILTER (WHERE resp IS NOT NULL) AS DOUBLE) / count(*) AS reply_share,
       avg((resp.time - time) / 86400000.0) FILTER (WHERE resp IS NOT NULL AND resp.time IS NOT NULL) AS mean_reply_days
FROM g_review
WHERE time IS NOT NULL AND gmap_id IN (SELECT gmap_id FROM g_business
                                       WHERE name = {BRAND} AND state IS DISTINCT FROM 'Permanently closed')
GROUP BY gmap_id, year(epoch_ms(time))"""

EXPORT_PARQUET_BY_STATE = "SELECT * FROM y_business"
REWRITE_SIZED_PARQUET = "SELECT * FROM g_review"
EXPORT_REVIEWS_CSV = "SELECT user_id, gmap_id, time, rating, text FROM g_review"
READ_REVIEW_TREE = "SELECT *, 'r' || coalesce(CAST(rating AS VARCHAR), 'null') AS state FROM g_review"
OVERWRITE_CROSSWALK_TABLE = "SELECT business_id, place_id FROM xwalk"
CORRUPT_RECORD_REPORT = """
SELECT count(*) FILTER (WHERE NOT starts_with(review_id, 'A')) AS valid_rows,
       count(*) FILTER (WHERE starts_with(review_id, 'A')) AS corrupt_rows FROM y_review"""

REVIEW_QUALITY_QUARANTINE = f"""
SELECT source, reason, count(*) AS rows FROM (
  SELECT 'Y' AS source,
         CASE WHEN {y_ts('date')} IS NULL THEN 'bad_date'
              WHEN text IS NULL THEN 'null_text'
              WHEN business_id NOT IN (SELECT business_id FROM y_business WHERE business_id IS NOT NULL) THEN 'unknown_business'
              WHEN user_id NOT IN (SELECT user_id FROM y_user WHERE user_id IS NOT NULL) THEN 'unknown_user'
              ELSE 'ok' END AS reason
  FROM y_review
  UNION ALL
  SELECT 'G',
         CASE WHEN time IS NULL THEN 'null_time' WHEN rating IS NULL THEN 'null_rating'
              WHEN gmap_id NOT IN (SELECT gmap_id FROM g_business WHERE gmap_id IS NOT NULL) THEN 'unknown_business'
              ELSE 'ok' END
  FROM g_review)
GROUP BY source, reason"""


LOAD_HISTORY = f"""
SELECT 'business_y' AS dataset, 'full load' AS status, (SELECT count(*) FROM ({BUSINESS_Y})) AS rows_appended
UNION ALL SELECT 'review_y', 'full load', (SELECT count(*) FROM ({reviews_y()}))
UNION ALL SELECT 'business_g', 'full load', (SELECT count(*) FROM ({BUSINESS_G}))
UNION ALL SELECT 'review_g', 'full load', (SELECT count(*) FROM ({reviews_g()}))"""

DAILY_FEED_RUN = f"""
SELECT 'G' AS source, 'full load' AS status, count(*) AS rows_appended, 0 AS rows_missing,
       count(text) AS rows_scored FROM ({FEED_G})
UNION ALL
SELECT 'Y', 'full load', count(*), 0, count(text) FROM ({FEED_Y})"""

STREAM_FEED_REVIEWS = f"SELECT DISTINCT * FROM ({FEED_G} UNION ALL {FEED_Y})"

STREAM_RATING_COUNTS = f"""
SELECT source, year, stars, count(*) AS reviews FROM ({STREAM_FEED_REVIEWS}) GROUP BY source, year, stars"""

# The lexicon scorer's default word lists.
POSITIVE = POSITIVE_WORDS
NEGATIVE = NEGATIVE_WORDS


def _words(ws) -> str:
    return "[" + ", ".join(f"'{w}'" for w in ws) + "]"


SENTIMENT_LEXICON_SCORE = f"""
SELECT user_id, business_id, stars, text, month, year, hour, source, pos_hits, neg_hits,
       pos_hits - neg_hits AS score, CAST(pos_hits - neg_hits > 0 AS INTEGER) AS sentiment,
       CASE WHEN pos_hits - neg_hits > 0 THEN 'positive' ELSE 'negative' END AS sentiment_label
FROM (
  SELECT *, CAST(len(list_filter(tok, lambda t: list_contains({_words(POSITIVE)}, t))) AS INTEGER) AS pos_hits,
            CAST(len(list_filter(tok, lambda t: list_contains({_words(NEGATIVE)}, t))) AS INTEGER) AS neg_hits
  FROM (SELECT *, list_filter(regexp_split_to_array(text, '[{WS}]+'), lambda t: length(t) > 0) AS tok
        FROM {reviews()} WHERE text IS NOT NULL))"""


def _in_beauty(categories: str) -> str:
    return f"len(list_filter({categories}, lambda c: c IS NOT NULL AND {BEAUTY.format(c='c', extra='|industry')})) > 0"


CURRENT_RATINGS = f"""
WITH rated AS (
  SELECT 'G' AS source, gmap_id AS business_id, user_id, CAST(epoch_ms(time) AS DATE) AS day, CAST(rating AS DOUBLE) AS stars
  FROM g_review WHERE gmap_id IN (SELECT gmap_id FROM g_business WHERE name = {BRAND})
  UNION ALL
  SELECT 'Y', business_id, user_id, CAST({y_ts('date')} AS DATE), stars
  FROM y_review WHERE business_id IN (SELECT business_id FROM y_business WHERE name = {BRAND})
  UNION ALL
  SELECT 'G', x.business_id, r.reviewerId, CAST({iso_ts('r.publishedAtDate')} AS DATE), r.stars
  FROM (SELECT placeId, unnest(reviews) AS r FROM g_feed)
  JOIN (SELECT business_id, CASE WHEN place_id = 'Sin Valores' THEN business_id ELSE place_id END AS place_id FROM xwalk) x ON place_id = placeId
  UNION ALL
  SELECT 'Y', businessId, r.userIDs, CAST({day_ts('r.fechas')} AS DATE), TRY_CAST(split_part(r.stars, ' ', 1) AS DOUBLE)
  FROM (SELECT businessId, unnest(reviews) AS r FROM y_feed)
), daily AS (
  SELECT source, business_id, user_id, day, max(stars) AS stars FROM rated
  WHERE user_id IS NOT NULL AND stars IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT source, business_id, user_id, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
       arg_min(stars, day) AS first_stars, arg_max(stars, day) AS stars, arg_max(stars, day) - arg_min(stars, day) AS change
FROM daily GROUP BY source, business_id, user_id"""

REVIEW_COVERAGE = """
SELECT source, business_id, listed, coalesce(held, 0) AS held, CASE WHEN listed <> 0 THEN coalesce(held, 0) / listed END AS coverage
FROM (SELECT 'G' AS source, gmap_id AS business_id, max(num_of_reviews) AS listed FROM g_business GROUP BY ALL
      UNION ALL SELECT 'Y', business_id, max(review_count) FROM y_business GROUP BY ALL)
FULL JOIN (SELECT 'G' AS source, gmap_id AS business_id, count(*) AS held FROM (SELECT DISTINCT * FROM g_review) GROUP BY ALL
           UNION ALL SELECT 'Y', business_id, count(*) FROM (SELECT DISTINCT * FROM y_review) GROUP BY ALL)
USING (source, business_id)"""

ELITE_REVIEWER_GAP = f"""
WITH listed AS (
  SELECT user_id, ',' || regexp_replace(trim(coalesce(elite, '')), ' *, *', ',', 'g') || ',' AS years FROM y_user
)
SELECT CAST(year(ts) AS INTEGER) AS year,
       CASE WHEN years IS NULL THEN 'unknown'
            WHEN contains(replace(years, ',20,20,', ',2020,'), ',' || year(ts) || ',') THEN 'elite' ELSE 'regular' END AS member,
       count(*) AS reviews, avg(stars) AS mean_stars, avg(useful) AS mean_useful
FROM (SELECT *, {y_ts('date')} AS ts FROM y_review WHERE business_id IN (SELECT business_id FROM y_business WHERE name = {BRAND}))
LEFT JOIN listed USING (user_id) WHERE ts IS NOT NULL GROUP BY ALL"""

NEARBY_COMPETITORS = f"""
WITH open AS (
  SELECT * FROM g_business WHERE state IS DISTINCT FROM 'Permanently closed' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT s.gmap_id AS business_id, c.gmap_id AS competitor, c.num_of_reviews AS reviews,
         2 * 6371 * asin(least(1, sqrt(sin(radians(c.latitude - s.latitude) / 2) ** 2
           + cos(radians(s.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ** 2))) AS km
  FROM open s JOIN open c ON s.name = {BRAND} AND c.name <> {BRAND} AND s.gmap_id <> c.gmap_id AND {_in_beauty('c.category')}
), near AS (
  SELECT business_id, competitor, coalesce(max(reviews), 0) AS reviews, min(km) AS km FROM pairs WHERE km <= 50 GROUP BY ALL
)
SELECT business_id, count(competitor) AS competitors, CAST(coalesce(sum(reviews), 0) AS BIGINT) AS competitor_reviews, min(km) AS nearest_km
FROM (SELECT DISTINCT gmap_id AS business_id FROM open WHERE name = {BRAND}) LEFT JOIN near USING (business_id) GROUP BY business_id"""

SHARED_REVIEWERS = f"""
WITH ours AS (SELECT DISTINCT gmap_id FROM g_business WHERE name = {BRAND}),
places AS (
  SELECT gmap_id, {BRAND} AS name FROM ours
  UNION ALL SELECT DISTINCT gmap_id, name FROM g_business WHERE {_in_beauty('category')} AND gmap_id NOT IN (FROM ours)
), rated AS (
  SELECT p.name, r.user_id, avg(r.rating) AS rating FROM (SELECT DISTINCT * FROM g_review) r JOIN places p USING (gmap_id) GROUP BY ALL
), own AS (SELECT user_id, rating AS own FROM rated WHERE name = {BRAND})
SELECT name, count(*) AS reviewers, count(own.user_id) AS shared, count(own.user_id) / (SELECT count(*) FROM own) AS share,
       avg(own) FILTER (rating IS NOT NULL) AS mean_brand, avg(rating) FILTER (own IS NOT NULL) AS mean_competitor,
       count(*) FILTER (own > rating) AS prefer_brand, count(*) FILTER (own < rating) AS prefer_competitor
FROM rated LEFT JOIN own USING (user_id) WHERE name <> {BRAND} GROUP BY name HAVING count(own.user_id) > 0"""

INGEST_JSON_PAYLOADS = f"SELECT DISTINCT * FROM ({INGEST_FEED_G} UNION ALL {INGEST_FEED_Y})"


def _reference() -> dict[str, str]:
    return {
        "category_frequency_y": CATEGORY_FREQUENCY_Y,
        "category_frequency_g": CATEGORY_FREQUENCY_G,
        "category_by_state": CATEGORY_BY_STATE,
        "distinct_categories": DISTINCT_CATEGORIES,
        "industry_categories_y": INDUSTRY_CATEGORIES_Y,
        "industry_categories_g": INDUSTRY_CATEGORIES_G,
        "brand_review_volume_g": BRAND_REVIEW_VOLUME_G,
        "brand_review_volume_y": BRAND_REVIEW_VOLUME_Y,
        "top_brands_g": TOP_BRANDS_G,
        "top_brands_y": TOP_BRANDS_Y,
        "compare_platforms": COMPARE_PLATFORMS,
        "top_beauty_brands": TOP_BEAUTY_BRANDS,
        "businesses_name_contains": BUSINESSES_NAME_CONTAINS,
        "match_by_name": MATCH_BY_NAME,
        "blank_share_elite": BLANK_SHARE_ELITE,
        "duplicate_report": DUPLICATE_REPORT,
        "build_crosswalk": BUILD_CROSSWALK,
        "listing_urls": LISTING_URLS,
        "load_business_g": LOAD_BUSINESS_G,
        "load_business_y": LOAD_BUSINESS_Y,
        "load_reviews_g": LOAD_REVIEWS_G,
        "load_reviews_y": LOAD_REVIEWS_Y,
        "ingest_feed_g": INGEST_FEED_G,
        "ingest_feed_y": INGEST_FEED_Y,
        "brand_rating_histogram": BRAND_RATING_HISTOGRAM,
        "mean_rating_by_year": MEAN_RATING_BY_YEAR,
        "review_volume_by_hour": REVIEW_VOLUME_BY_HOUR,
        "monthly_rating_trend": MONTHLY_RATING_TREND,
        "enrich_reviews": ENRICH_REVIEWS,
        "filter_facets": FILTER_FACETS,
        "facet_options": FACET_OPTIONS,
        "store_scorecard": STORE_SCORECARD,
        "platform_rating_gap": PLATFORM_RATING_GAP,
        "feed_lateness": FEED_LATENESS,
        "recent_feed_reviews": RECENT_FEED_REVIEWS,
        "fill_region_from_coords": FILL_REGION_FROM_COORDS,
        "state_from_address": STATE_FROM_ADDRESS,
        "competitor_rating_gap": COMPETITOR_RATING_GAP,
        "store_monthly_trend": STORE_MONTHLY_TREND,
        "owner_response_report": OWNER_RESPONSE_REPORT,
        "load_history": LOAD_HISTORY,
        "daily_feed_run": DAILY_FEED_RUN,
        "stream_feed_reviews": STREAM_FEED_REVIEWS,
        "stream_rating_counts": STREAM_RATING_COUNTS,
        "sentiment_lexicon_score": SENTIMENT_LEXICON_SCORE,
        "assign_state_g": ASSIGN_STATE_G,
        "export_parquet_by_state": EXPORT_PARQUET_BY_STATE,
        "rewrite_sized_parquet": REWRITE_SIZED_PARQUET,
        "export_reviews_csv": EXPORT_REVIEWS_CSV,
        "read_review_tree": READ_REVIEW_TREE,
        "overwrite_crosswalk_table": OVERWRITE_CROSSWALK_TABLE,
        "corrupt_record_report": CORRUPT_RECORD_REPORT,
        "review_quality_quarantine": REVIEW_QUALITY_QUARANTINE,
        "current_ratings": CURRENT_RATINGS,
        "review_coverage": REVIEW_COVERAGE,
        "elite_reviewer_gap": ELITE_REVIEWER_GAP,
        "nearby_competitors": NEARBY_COMPETITORS,
        "shared_reviewers": SHARED_REVIEWERS,
        "ingest_json_payloads": INGEST_JSON_PAYLOADS,
    }


def reference_sql() -> dict[str, str]:
    """Query name to a self-contained DuckDB statement."""
    return _reference()
