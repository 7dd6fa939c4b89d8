"""Joins: semi-join reduction, crosswalks, whole-row differences, lookups.

Equality on whole rows is null-safe (``<=>``), which Spark plans as an
ordinary hash or sort-merge equi join. Small dimensions are left to the
adaptive planner, which broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit import SENTINEL_PLACE
from reviewkit.functions.parse import fill_sentinel
from reviewkit.functions.text import collapse_spaces


def reviews_of(reviews: DataFrame, businesses: DataFrame,
               review_key: str = "business_id", business_key: str = "business_id") -> DataFrame:
    """Reviews of the selected businesses (left semi join)."""
    ids = businesses.select(F.col(business_key).alias(review_key))
    return reviews.join(ids, review_key, "left_semi")


def clean_crosswalk(crosswalk: DataFrame, sentinel: str = SENTINEL_PLACE) -> DataFrame:
    """Repeated pairs kept once; a sentinel place id becomes the business id."""
    return (crosswalk.select("business_id", "place_id").distinct()
            .withColumn("place_id", fill_sentinel("place_id", sentinel, "business_id")))


def resolve_place_ids(feed: DataFrame, crosswalk: DataFrame, place_col: str = "placeId") -> DataFrame:
    """Each feed row takes the business id of every crosswalk pair whose
    place id equals its own; rows with none drop (inner join)."""
    xw = clean_crosswalk(crosswalk).withColumnRenamed("place_id", place_col)
    return feed.join(xw, place_col, "inner")


def build_crosswalk(businesses: DataFrame, places: DataFrame, brand: str,
                    sentinel: str = SENTINEL_PLACE) -> DataFrame:
    """Brand stores to place-search ids.

    Addresses match after trimming, lower-casing and collapsing space runs;
    the candidate with the smallest rank (then place id) wins, else the
    sentinel. One row per brand store row.
    """
    best = (places.withColumn("_addr", collapse_spaces("address"))
            .groupBy("_addr")
            .agg(F.min(F.struct("rank", "place_id")).alias("_b"))
            .select("_addr", F.col("_b.place_id").alias("_place")))
    stores = (businesses.filter(F.col("name") == F.lit(brand))
              .select("gmap_id", collapse_spaces("address").alias("_addr")))
    return (stores.join(best, "_addr", "left")
            .select(F.col("gmap_id").alias("business_id"),
                    F.coalesce(F.col("_place"), F.lit(sentinel)).alias("place_id")))


def match_by_name(left: DataFrame, right: DataFrame, name: str = "name") -> DataFrame:
    """Names present on both sides with their row counts and the size of
    the many-to-many match, computed from counts rather than pairs."""
    lc = left.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("y_businesses"))
    rc = right.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("g_places"))
    return (lc.join(rc, name)
            .withColumn("pairs", F.col("y_businesses") * F.col("g_places")))


def existing_row_counts(target: DataFrame, batch: DataFrame, with_user: bool) -> tuple[int, int]:
    """Stored rows whose business occurs in the batch and, separately,
    stored rows whose user occurs in the batch."""
    by_business = target.join(batch.select("business_id").distinct(), "business_id", "left_semi").count()
    by_user = 0
    if with_user:
        by_user = target.join(batch.select("user_id").distinct(), "user_id", "left_semi").count()
    return by_business, by_user


def shares_keys(target: DataFrame, batch: DataFrame, with_user: bool) -> bool:
    """Whether any stored row shares a business id with the batch or, with
    ``with_user``, a user id (two separate tests, not pairs).

    Only existence matters: the union of the two semi joins is cut to one
    row in each task and then overall, in one job, so each task stops
    reading at its first hit instead of counting every overlapping row.
    """
    hits = target.join(batch.select("business_id").distinct(), "business_id", "left_semi").select("business_id")
    if with_user:
        by_user = target.join(batch.select("user_id").distinct(), "user_id", "left_semi").select("business_id")
        hits = hits.unionByName(by_user)
    return hits.limit(1).count() > 0


def _null_safe_on(left_cols: Sequence[str], right_prefix: str) -> Column:
    cond = F.lit(True)
    for c in left_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(right_prefix + c))
    return cond


def new_rows(batch: DataFrame, target: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Batch rows with no equal stored row (all columns, nulls equal).

    Copies within the batch all survive. Copies are first counted per input
    partition, so a heavily repeated row crosses the shuffle once per
    partition instead of once per copy, and is expanded again after the
    anti join; no expansion holds more rows than one input partition had.
    """
    cols = list(columns or batch.columns)
    counted = (batch.groupBy(*cols, F.spark_partition_id().alias("_part"))
               .agg(F.count("*").alias("_n")))
    stored = target.select([F.col(c).alias("_t_" + c) for c in cols])
    fresh = counted.join(stored, _null_safe_on(cols, "_t_"), "left_anti")
    return (fresh.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))))
            .select(*cols))


def missing_copies(batch: DataFrame, target: DataFrame) -> DataFrame:
    """The difference of two multisets: each distinct batch row as often as
    the target has fewer copies of it (nulls equal).

    Copies of both sides combine to one count before the shuffle. Counts are
    expanded in two steps, so that no array grows with the number of copies.
    """
    cols, step = batch.columns, 1_000_000
    both = batch.withColumn("_n", F.lit(1)).unionByName(target.select(*cols, F.lit(-1).alias("_n")))
    lacking = both.groupBy(*cols).agg(F.sum("_n").alias("_n")).filter("_n > 0")
    return (lacking.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(step).cast("long"))))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.least(F.col("_n") - F.col("_from"), F.lit(step)).cast("int"))))
            .select(*cols))


def unscored_reviews(reviews: DataFrame, scored: DataFrame, review_columns: Sequence[str]) -> DataFrame:
    """Reviews with no equal row in the scored table, ignoring the labels."""
    return new_rows(reviews.select(*review_columns), scored.select(*review_columns), review_columns)


def code_regex(codes: Sequence[str]) -> str:
    """``, <code>`` followed by a space or the end of the text."""
    alts = "|".join(r"\Q" + c + r"\E" for c in sorted(codes, key=len, reverse=True))
    return f", ({alts})(?= |$)"


def state_from_address(df: DataFrame, states: Sequence[tuple[str, str]],
                       address: str = "address") -> DataFrame:
    """Add ``state_code`` and ``method`` derived from the address.

    A code is the rightmost ``", XX"`` followed by a space or the end
    (case-sensitive); else the longest state name found anywhere ignoring
    case (ties to the smaller code); else null. ``states`` is the bounded
    lookup of ``(state_name, state_code)`` pairs, built into the expression.
    """
    codes = [c for _, c in states]
    found_codes = F.regexp_extract_all(F.col(address), F.lit(code_regex(codes)), 1)
    by_code = F.get(found_codes, F.size(found_codes) - 1)
    lowered = F.lower(F.col(address))
    names = F.array(*[F.struct(F.lit(-len(n)).alias("neg_len"), F.lit(c).alias("code"),
                               F.lit(n.lower()).alias("name"))
                      for n, c in states])
    hits = F.filter(names, lambda s: F.instr(lowered, s["name"]) > 0)
    by_name = F.get(F.array_sort(F.transform(hits, lambda s: F.struct(s["neg_len"], s["code"]))), 0)["code"]
    has_code = F.size(found_codes) > 0
    code = F.when(F.col(address).isNull(), F.lit(None)).when(has_code, by_code).otherwise(by_name)
    method = (F.when(F.col(address).isNull(), F.lit(None))
              .when(has_code, F.lit("code"))
              .when(by_name.isNotNull(), F.lit("name")))
    return df.withColumn("state_code", code).withColumn("method", method)


def enrich_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """City and state of each review's store, by (source, business_id).

    If a store's rows disagree, the one whose city, then state, sorts first
    decides (nulls last), so every review row stays one row.
    """
    place = F.struct(F.col("city").isNull(), "city", F.col("state").isNull(), "state")
    stores = (businesses.groupBy("source", "business_id").agg(F.min(place).alias("_place"))
              .select("source", "business_id", "_place.city", "_place.state"))
    return reviews.join(stores, ["source", "business_id"], "left").select(*reviews.columns, "city", "state")
