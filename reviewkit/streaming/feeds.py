"""Feed streams: conform each micro-batch and append only unseen rows.

The feeds land as files; each is read as an append-only file stream with a
declared schema. Every micro-batch is conformed as a batch DataFrame inside
``foreachBatch`` and anti-joined (null-safe, whole row) against the target
before the append. The target, not a state store, remembers what was seen,
so no watermark is needed and late reviews are kept. A batch replayed after
a stop finds its rows already stored and appends nothing, which makes the
sink idempotent on top of the checkpointed source offsets.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators.joins import new_rows
from reviewkit.operators.sentiment import Scorer, load_or_train, score_sentiment
from reviewkit.plans.conform import conform_feed_g, conform_feed_y
from reviewkit.plans.loading import log_load, stored_slice
from reviewkit.schemas import G_FEED, REVIEW, REVIEW_COLUMNS, Y_FEED
from reviewkit.session import new_run_dir, use_utc
from reviewkit.sources.raw import read_raw
from reviewkit.sources.stored import StoredTables

STREAM_TABLES = {"G": "stream_review_g", "Y": "stream_review_y"}


# Landed feeds: Parquet files or folders named ``g_feed*`` and ``y_feed*``
# in the landing folder.
FEED_FILES = {"G": "g_feed*", "Y": "y_feed*"}


def feed_stream(spark: SparkSession, folder: str, pattern: str, schema,
                max_files: int | None = None) -> DataFrame:
    """Parquet files under ``folder/pattern`` as an append-only stream;
    files landed later are picked up by later triggers."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def conformer(source: str, crosswalk: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
    if source == "G":
        return lambda items: conform_feed_g(items, crosswalk)
    return conform_feed_y


def _append_unseen(tables: StoredTables, name: str, conform, items: DataFrame, batch_id: int) -> None:
    """Append the batch's distinct conformed rows the target lacks, verify
    and log."""
    rows = conform(items).select(*REVIEW_COLUMNS).distinct().checkpoint()
    delta = new_rows(rows, stored_slice(tables, name, rows)).checkpoint()
    n = delta.count()
    if n:
        tables.append(name, delta)
    missing = new_rows(rows, stored_slice(tables, name, rows)).count()
    log_load(tables, f"batch {batch_id}: {n} rows appended, {missing} missing", name)
    if missing:
        raise RuntimeError(f"{missing} rows of batch {batch_id} missing from {name}")


def run_feed_stream(spark: SparkSession, data_dir: str, tables: StoredTables, checkpoint_root: str,
                    sources: tuple[str, ...] = ("G", "Y"), landing: str | None = None,
                    max_files: int | None = None) -> None:
    """Process all available feed input, one stream per source, each into
    its own append-only table; returns when the streams have caught up.
    Feed files are read from ``landing`` (default: the data folder)."""
    crosswalk = read_raw(spark, data_dir, "xwalk")
    folder = landing or data_dir
    schemas = {"G": G_FEED, "Y": Y_FEED}
    for source in sources:
        name = STREAM_TABLES[source]
        conform = conformer(source, crosswalk)
        query = (feed_stream(spark, folder, FEED_FILES[source], schemas[source], max_files).writeStream
                 .foreachBatch(lambda items, batch_id, name=name, conform=conform:
                               _append_unseen(tables, name, conform, items, batch_id))
                 .option("checkpointLocation", f"{checkpoint_root}/{name}")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()


def stream_targets(tables: StoredTables) -> DataFrame:
    parts = [tables.read(n, REVIEW) for n in STREAM_TABLES.values()]
    return parts[0].unionByName(parts[1])


def stream_feed_reviews(spark: SparkSession, data_dir: str, tables: StoredTables | None = None) -> DataFrame:
    """Stream both feeds to their targets; returns the targets' rows."""
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "feed-stream"))
    run_feed_stream(spark, data_dir, tables, tables.path("_checkpoints"))
    return stream_targets(tables)


def run_rating_counts(spark: SparkSession, tables: StoredTables, checkpoint_root: str) -> None:
    """Keep ``(source, year, stars)`` counts of the stream targets with a
    stateful streaming aggregation; each trigger rewrites the small result
    table with the complete counts."""
    for name in STREAM_TABLES.values():
        if not tables.exists(name):
            tables.append(name, spark.createDataFrame([], REVIEW))
    rows = None
    for name in STREAM_TABLES.values():
        s = spark.readStream.schema(REVIEW).option("basePath", tables.path(name)).parquet(tables.path(name))
        rows = s if rows is None else rows.unionByName(s)
    counts = rows.groupBy("source", "year", "stars").agg(F.count("*").alias("reviews"))

    def publish(result: DataFrame, batch_id: int) -> None:
        # Each trigger adds a complete snapshot; nothing earlier is rewritten.
        result.write.mode("errorifexists").parquet(
            f"{tables.path('rating_counts')}/{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    (counts.writeStream.outputMode("complete").foreachBatch(publish)
     .option("checkpointLocation", f"{checkpoint_root}/rating_counts")
     .trigger(availableNow=True).start().awaitTermination())


def stream_rating_counts(spark: SparkSession, data_dir: str, tables: StoredTables | None = None) -> DataFrame:
    """Distinct feed reviews per source, year and stars, kept by streams."""
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "rating-stream"))
    run_feed_stream(spark, data_dir, tables, tables.path("_checkpoints"))
    run_rating_counts(spark, tables, tables.path("_checkpoints"))
    return latest_counts(spark, tables).select("source", "year", "stars", F.col("reviews").cast("long"))


def latest_counts(spark: SparkSession, tables: StoredTables) -> DataFrame:
    """The newest complete snapshot of the streaming counts."""
    root = tables.path("rating_counts")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [st.getPath().getName() for st in fs.listStatus(jvm_path)
            if st.isDirectory() and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    if not done:
        return spark.createDataFrame([], "source string, year int, stars double, reviews bigint")
    return spark.read.parquet(f"{root}/{max(done)}")


def _score_unseen(tables: StoredTables, conform, scorer: Scorer, items: DataFrame, batch_id: int) -> None:
    rows = (conform(items).select(*REVIEW_COLUMNS).filter(F.col("text").isNotNull()).distinct())
    rows = rows.checkpoint()
    scored_table = stored_slice(tables, "stream_review_sentiment", rows)
    pending = new_rows(rows, scored_table.select(*REVIEW_COLUMNS)).checkpoint()
    n = pending.count()
    if n:
        tables.append("stream_review_sentiment", scorer(pending))
    log_load(tables, f"batch {batch_id}: {n} rows labelled", "stream_review_sentiment")


def stream_score_feed(spark: SparkSession, data_dir: str, tables: StoredTables | None = None,
                      training: DataFrame | None = None, landing: str | None = None,
                      scorer: Scorer | None = None) -> DataFrame:
    """Label each distinct conformed feed review with text once, as the
    feeds arrive in ``landing`` (default: the data folder). Unless a scorer is
    given, a model is trained once (on the stored brand reviews unless
    ``training`` is given) and saved before the streams start, so a restart
    labels with the same model."""
    from reviewkit.plans.history import brand_reviews
    use_utc(spark)
    tables = tables or StoredTables(spark, new_run_dir(spark, "score-stream"))
    if scorer is None:
        training = training if training is not None else brand_reviews(spark, data_dir).filter(F.col("text").isNotNull())
        scorer = partial(score_sentiment, model=load_or_train(training, tables.path("_models/sentiment")))
    crosswalk = read_raw(spark, data_dir, "xwalk")
    for source, schema in (("G", G_FEED), ("Y", Y_FEED)):
        conform = conformer(source, crosswalk)
        (feed_stream(spark, landing or data_dir, FEED_FILES[source], schema).writeStream
         .foreachBatch(lambda items, batch_id, conform=conform:
                       _score_unseen(tables, conform, scorer, items, batch_id))
         .option("checkpointLocation", tables.path(f"_checkpoints/score_{source}"))
         .trigger(availableNow=True).start().awaitTermination())
    return tables.read("stream_review_sentiment")
