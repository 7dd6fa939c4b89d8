"""Scraper feed ingest: conform, append new rows, verify, score and log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators.sentiment import Scorer
from reviewkit.plans.conform import conform_feed_g, conform_feed_y
from reviewkit.plans.loading import ERROR, LoadFailed, LoadResult, batch_months_predicate, load_and_log, load_copies, log_load
from reviewkit.plans.scoring import score_rows_into, trained_scorer
from reviewkit.schemas import REVIEW_COLUMNS
from reviewkit.session import new_run_dir, use_utc
from reviewkit.sources.raw import read_raw
from reviewkit.sources.stored import StoredTables


def feed_g_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_feed_g(read_raw(spark, data_dir, "g_feed"), read_raw(spark, data_dir, "xwalk"))


def feed_y_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_feed_y(read_raw(spark, data_dir, "y_feed"))


def feed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' conformed review rows, union all."""
    return feed_g_batch(spark, data_dir).unionByName(feed_y_batch(spark, data_dir))


def run_ingest(tables: StoredTables, name: str, batch: DataFrame) -> tuple[LoadResult, DataFrame]:
    """Append the batch's new rows to a review table, verify and log.

    The batch is materialised first, so the append, the verification and
    any scoring see the same rows.
    """
    batch = batch.select(*REVIEW_COLUMNS).checkpoint()
    return load_and_log(tables, name, batch, with_user=True, verify=True, materialized=True), batch


def ingest_feed_g(spark: SparkSession, data_dir: str, tables: StoredTables | None = None) -> DataFrame:
    """Conform the maps feed and append its new rows to ``review_g``;
    returns the conformed batch."""
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "ingest-feed-g"))
    _, batch = run_ingest(tables, "review_g", feed_g_batch(spark, data_dir))
    return batch


def ingest_feed_y(spark: SparkSession, data_dir: str, tables: StoredTables | None = None) -> DataFrame:
    """Conform the review-site feed and append its new rows to ``review_y``;
    returns the conformed batch."""
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "ingest-feed-y"))
    _, batch = run_ingest(tables, "review_y", feed_y_batch(spark, data_dir))
    return batch


def load_feeds(spark: SparkSession, data_dir: str, tables: StoredTables) -> None:
    """Store both feeds' reviews apart from history, every copy kept."""
    load_copies(tables, "feed_review_g", feed_g_batch(spark, data_dir))
    load_copies(tables, "feed_review_y", feed_y_batch(spark, data_dir))


def open_months(tables: StoredTables, name: str) -> DataFrame:
    """Months with appended rows that no run has finished labelling."""
    return (tables.read("scoring_months").filter(F.col("dataset") == name)
            .groupBy("run", "dataset", "year", "month").agg(F.max("done").alias("done")).filter("not done"))


def daily_feed_run(spark: SparkSession, data_dir: str, tables: StoredTables | None = None,
                   model_path: str | None = None, scorer: Scorer | None = None) -> DataFrame:
    """Ingest both feeds, then label what has text and no label yet.

    One outcome row per source; a failing source is reported as ``error``
    and the other still runs. The months of each batch are noted before its
    load, and crossed off once every stored review of theirs has a label; a
    later run takes up the months of one that stopped in between. A scoring
    failure is logged and leaves the load's own outcome as it is. Returns
    ``source, status, rows_appended, rows_missing, rows_scored``.
    """
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "daily-feed"))
    run, loads = uuid.uuid4().hex, {}
    for source, name, make in (("G", "review_g", feed_g_batch), ("Y", "review_y", feed_y_batch)):
        try:
            batch = make(spark, data_dir).select(*REVIEW_COLUMNS).checkpoint()
            tables.append("scoring_months", batch.select(F.lit(run).alias("run"), F.lit(name).alias("dataset"),
                                                         "year", "month", F.lit(False).alias("done")).distinct())
            loads[source] = (name, load_and_log(tables, name, batch, with_user=True, materialized=True))
        except Exception as exc:  # the other source still runs
            loads[source] = (name, LoadResult(name, ERROR, 0))
            if not isinstance(exc, LoadFailed):
                log_load(tables, f"{ERROR}: {type(exc).__name__}: {exc}", name)
    out = []
    for source, (name, result) in loads.items():
        scored = 0
        if tables.exists(name):
            try:
                months = open_months(tables, name).checkpoint()
                label = scorer or trained_scorer(tables, model_path=model_path)
                scored = score_rows_into(tables, tables.read(name).filter(batch_months_predicate(months)), label)
                tables.append("scoring_months", months.withColumn("done", F.lit(True)))
                log_load(tables, f"scored {scored} rows", name)
            except Exception as exc:  # the months stay open and the next run takes them up
                log_load(tables, f"{ERROR} in scoring: {type(exc).__name__}: {exc}", name)
        out.append((source, result.status, result.rows_appended, result.rows_missing, scored))
    return spark.createDataFrame(
        out, "source string, status string, rows_appended bigint, rows_missing bigint, rows_scored bigint")
