"""The published review dataset: what dashboards and the topic jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit import BRAND
from reviewkit.operators.joins import enrich_reviews, missing_copies
from reviewkit.operators.sentiment import Scorer
from reviewkit.plans.feeds import load_feeds
from reviewkit.plans.history import run_load_business_g, run_load_business_y, run_load_reviews_g, run_load_reviews_y
from reviewkit.plans.loading import LoadFailed, log_load
from reviewkit.plans.scoring import HISTORY_TABLES, stored_reviews, trained_scorer
from reviewkit.schemas import REVIEW_COLUMNS
from reviewkit.session import new_run_dir, use_utc
from reviewkit.sources.stored import StoredTables

DATASET = "review_dataset"


def unpublished(tables: StoredTables, reviews: DataFrame) -> DataFrame:
    """Stored reviews that the dataset has fewer copies of.

    Everything published was stored, so a month with as many rows on both
    sides has the same rows. Only the other months are compared row by row.
    """
    published = tables.read(DATASET).select(*REVIEW_COLUMNS)
    month = ("source", "year", "month")
    open_months = (reviews.select(*month, F.lit(1).alias("n")).unionByName(published.select(*month, F.lit(-1).alias("n")))
                   .groupBy(*month).agg(F.sum("n").alias("n")).filter("n != 0").select(*month).collect())
    if not open_months:
        return reviews.limit(0)
    wanted = F.lit(False)
    for m in open_months:
        wanted = wanted | (F.col("source").eqNullSafe(m.source) & F.col("year").eqNullSafe(m.year) & F.col("month").eqNullSafe(m.month))
    return missing_copies(reviews.filter(wanted), published.filter(wanted))


def publish(tables: StoredTables, scorer: Scorer | None = None) -> DataFrame:
    """Add the stored reviews with text that the dataset lacks, each with its
    label and its store's city and state; returns the dataset.

    Identical reviews are counted, so a rerun adds exactly the missing copies.
    Rows once published stay as they are. A review whose store isn't stored
    has no city and state. If a stored review is still missing afterwards,
    the audit row says so and the job fails.
    """
    reviews = stored_reviews(tables)
    pending = unpublished(tables, reviews).checkpoint()
    n = pending.count()
    if n:
        scorer = scorer or trained_scorer(tables, stored_reviews(tables, HISTORY_TABLES))
        stores = tables.read("business_g").unionByName(tables.read("business_y"))
        tables.append(DATASET, scorer(enrich_reviews(pending, stores)))
    missing = unpublished(tables, reviews).count()
    log_load(tables, f"{'error: ' if missing else ''}{n} reviews published, {missing} missing", DATASET)
    if missing:
        raise LoadFailed(f"{missing} stored reviews missing from the published dataset")
    return tables.read(DATASET)


def publish_review_dataset(spark: SparkSession, data_dir: str, brand: str = BRAND,
                           tables: StoredTables | None = None, scorer: Scorer | None = None) -> DataFrame:
    """Load what is new in the data folder, history and feeds, and publish it."""
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "publish"))
    for load in (run_load_business_y, run_load_business_g, run_load_reviews_y, run_load_reviews_g):
        load(spark, data_dir, tables, brand)
    load_feeds(spark, data_dir, tables)
    return publish(tables, scorer)
