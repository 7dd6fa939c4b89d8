"""Bulk and weekly sentiment labelling of stored reviews, and relabelling.

Labels go to the append-only ``review_sentiment`` table. Rows already there
(review columns compared, nulls equal) are skipped, so a stopped run resumes
where it left off. Every job takes a ``scorer``; without one, a classifier is
trained on star ratings, saved once and reused by later runs.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit import BRAND
from reviewkit.operators.filters import lookback_months, month_predicate
from reviewkit.operators.joins import missing_copies, new_rows, unscored_reviews
from reviewkit.operators.sentiment import Scorer, label_by_words, load_or_train, score_sentiment
from reviewkit.plans.conform import DEFAULT_YEARS
from reviewkit.plans.loading import log_load, stored_slice
from reviewkit.schemas import REVIEW_COLUMNS
from reviewkit.session import new_run_dir, use_utc
from reviewkit.sources.stored import StoredTables

HISTORY_TABLES = ("review_g", "review_y")
# Feed reviews kept apart from history, so that a review found in both counts twice.
FEED_TABLES = ("feed_review_g", "feed_review_y")


def stored_reviews(tables: StoredTables, names: tuple[str, ...] = HISTORY_TABLES + FEED_TABLES) -> DataFrame:
    """Stored reviews with text, of all the tables that exist, union all.
    Filters on year and month reach the tables' folders."""
    parts = [tables.read(n).select(*REVIEW_COLUMNS) for n in names if tables.exists(n)]
    return reduce(DataFrame.unionByName, parts or [tables.read(names[0])]).filter(F.col("text").isNotNull())


def trained_scorer(tables: StoredTables, training: DataFrame | None = None, model_path: str | None = None) -> Scorer:
    """The tables' own classifier, trained on ``training`` (default: the
    stored reviews) and saved at first use."""
    return partial(score_sentiment, model=load_or_train(training if training is not None else stored_reviews(tables),
                                                        model_path or tables.path("_models/sentiment")))


def score_rows_into(tables: StoredTables, reviews: DataFrame, scorer: Scorer, materialized: bool = False) -> int:
    """Label the rows of ``reviews`` with text that the scored table lacks
    and append them; returns how many were appended. The rows are
    materialised once unless the caller already did."""
    rows = reviews.select(*REVIEW_COLUMNS).filter(F.col("text").isNotNull())
    if not materialized:
        rows = rows.checkpoint()
    pending = unscored_reviews(rows, stored_slice(tables, "review_sentiment", rows), REVIEW_COLUMNS).checkpoint()
    n = pending.count()
    if n:
        tables.append("review_sentiment", scorer(pending))
    return n


def unscored_count(tables: StoredTables, reviews: DataFrame) -> int:
    rows = reviews.select(*REVIEW_COLUMNS).filter(F.col("text").isNotNull())
    return new_rows(rows, stored_slice(tables, "review_sentiment", rows).select(*REVIEW_COLUMNS)).count()


def score_all(tables: StoredTables, reviews: DataFrame, model_path: str | None = None,
              scorer: Scorer | None = None) -> DataFrame:
    """Label every review with text; resumable. Returns the scored table."""
    rows = reviews.select(*REVIEW_COLUMNS).filter(F.col("text").isNotNull()).checkpoint()
    n = score_rows_into(tables, rows, scorer or trained_scorer(tables, rows, model_path), materialized=True)
    missing = unscored_count(tables, rows)
    log_load(tables, f"scored {n} rows, {missing} left unscored", "review_sentiment")
    return tables.read("review_sentiment")


def load_if_empty(spark: SparkSession, data_dir: str, tables: StoredTables, brand: str = BRAND,
                  years: tuple[int, int] = DEFAULT_YEARS, feeds: bool = False) -> None:
    """Load the reviews of a data folder into tables that hold none yet."""
    from reviewkit.plans.feeds import load_feeds
    from reviewkit.plans.history import run_load_reviews_g, run_load_reviews_y
    if not any(tables.exists(n) for n in HISTORY_TABLES + FEED_TABLES):
        run_load_reviews_g(spark, data_dir, tables, brand, years)
        run_load_reviews_y(spark, data_dir, tables, brand, years)
        if feeds:
            load_feeds(spark, data_dir, tables)


def score_all_reviews(spark: SparkSession, data_dir: str, brand: str = BRAND,
                      years: tuple[int, int] = DEFAULT_YEARS, tables: StoredTables | None = None,
                      scorer: Scorer | None = None) -> DataFrame:
    """Label every stored review of both platforms. Tables without reviews
    are loaded from the data folder first."""
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "score-all"))
    load_if_empty(spark, data_dir, tables, brand, years)
    return score_all(tables, stored_reviews(tables), scorer=scorer)


def score_pending(tables: StoredTables, reviews: DataFrame, as_of: date, days: int = 8,
                  scorer: Scorer | None = None, training: DataFrame | None = None) -> DataFrame:
    """Label the reviews of the months touched by the last ``days`` days that
    the scored table lacks; returns the rows labelled by this run.

    The month predicate is on the partition columns, so a stored review
    table is read only for those months.
    """
    months = lookback_months(as_of, days)
    selected = (reviews.filter(month_predicate(months)).select(*REVIEW_COLUMNS)
                .filter(F.col("text").isNotNull()).checkpoint())
    scorer = scorer or trained_scorer(tables, training if training is not None else reviews)
    scored = tables.read("review_sentiment").filter(month_predicate(months))
    pending = unscored_reviews(selected, scored, REVIEW_COLUMNS).checkpoint()
    labelled = scorer(pending).checkpoint()
    for source in ("G", "Y"):
        n = labelled.filter(F.col("source") == source).count()
        log_load(tables, f"weekly scoring {as_of.isoformat()}: {n} rows", f"review_sentiment_{source}")
    if not labelled.isEmpty():
        tables.append("review_sentiment", labelled)
    left = unscored_count(tables, selected)
    log_load(tables, f"weekly scoring check: {left} selected rows unscored", "review_sentiment")
    return labelled


def score_pending_weekly(spark: SparkSession, data_dir: str, as_of: date = date(2021, 10, 5),
                         days: int = 8, brand: str = BRAND, tables: StoredTables | None = None,
                         scorer: Scorer | None = None) -> DataFrame:
    """Weekly catch-up over stored history and feeds together. Tables without
    reviews are loaded from the data folder first."""
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "score-weekly"))
    load_if_empty(spark, data_dir, tables, brand, feeds=True)
    history = stored_reviews(tables, HISTORY_TABLES)
    return score_pending(tables, stored_reviews(tables), as_of, days, scorer, training=history)


def relabel(tables: StoredTables, scorer: Scorer = label_by_words, name: str | None = None) -> DataFrame:
    """Label every scored review anew and replace the scored table as a whole.

    Before readers are switched to the new version, it is checked to hold
    every review as often as the old one, each with a label; if not, the old
    version stays and the error is logged. Returns ``source, old_label,
    new_label, reviews``: how many rows went from one label to the other.
    """
    old = tables.read("review_sentiment")
    name = name or getattr(scorer, "__name__", type(scorer).__name__)
    labelled = scorer(old.select(*REVIEW_COLUMNS, F.col("sentiment_label").alias("old_label"))).checkpoint()

    def check(new: DataFrame) -> None:
        lost = missing_copies(old.select(*REVIEW_COLUMNS), new.select(*REVIEW_COLUMNS)).count()
        extra = new.count() + lost - old.count()
        blank = new.filter(~F.coalesce(F.col("sentiment_label").isin("positive", "negative"), F.lit(False))).count()
        if lost or extra or blank:
            raise RuntimeError(f"{lost} reviews lost, {extra} added, {blank} without a label")
    try:
        tables.overwrite("review_sentiment", labelled.select(*old.columns), check)
    except Exception as exc:
        log_load(tables, f"error: relabelling with {name}: {exc}", "review_sentiment")
        raise
    moves = (labelled.groupBy("source", "old_label", F.col("sentiment_label").alias("new_label"))
             .agg(F.count("*").alias("reviews"))).checkpoint()
    total = moves.agg(F.coalesce(F.sum("reviews"), F.lit(0)).alias("n"),
                      F.coalesce(F.sum(F.when(F.col("old_label") != F.col("new_label"), F.col("reviews"))), F.lit(0)).alias("changed")).first()
    log_load(tables, f"relabelled {total.n} rows with {name}, {total.changed} labels changed", "review_sentiment")
    return moves


def relabel_reviews(spark: SparkSession, data_dir: str, scorer: Scorer = label_by_words, name: str | None = None,
                    tables: StoredTables | None = None) -> DataFrame:
    """Replace the labels of all scored reviews by another scorer's and report
    what changed. Tables without labels are scored by the classifier first."""
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "relabel"))
    if not tables.exists("review_sentiment"):
        score_all_reviews(spark, data_dir, tables=tables)
    return relabel(tables, scorer, name)
