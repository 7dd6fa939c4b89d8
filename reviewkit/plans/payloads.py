"""Scraper payloads as they land: files that hold one JSON array of items each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewkit.operators.joins import new_rows
from reviewkit.plans.conform import conform_feed_g, conform_feed_y
from reviewkit.plans.loading import ERROR, LoadFailed, log_load, stored_slice
from reviewkit.schemas import G_FEED, LOAD_LOG, REVIEW_COLUMNS, Y_FEED
from reviewkit.session import use_utc
from reviewkit.sources.files import read_payloads
from reviewkit.sources.stored import StoredTables

_FILE = ["file", "length", "modified"]


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, size and time of every file below a folder; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file"), "length", F.col("modificationTime").alias("modified"))


def ingest_source(tables: StoredTables, source: str, folder: str, schema: T.StructType, conform) -> None:
    """Read the payloads that the ledger doesn't know, and append what they add.

    A payload that can't be read as a whole gives no rows; the ledger and the
    log name it, and it is tried again only once the file has changed. The
    ledger is written last: a run that stopped before is simply repeated, and
    finds the rows that it has appended.
    """
    spark, name = tables.spark, f"review_{source.lower()}"
    ledger = tables.read("payload_files").filter(F.col("source") == source)
    pending = landed_files(spark, folder).join(ledger, _FILE, "left_anti").checkpoint()
    # Names of new files only; Spark lists the files to read on the driver as well.
    paths = [r.file for r in pending.select("file").toLocalIterator()]
    if not paths:
        log_load(tables, "no new payloads", name)
        return
    items = read_payloads(spark, paths, schema).checkpoint()
    damaged = items.filter("damaged").select("file").distinct()
    rows = conform(items.filter("not damaged").select(*schema.fieldNames())).select(*REVIEW_COLUMNS).distinct().checkpoint()
    delta = new_rows(rows, stored_slice(tables, name, rows)).checkpoint()
    n = delta.count()
    if n:
        tables.append(name, delta)
    missing = new_rows(rows, stored_slice(tables, name, rows)).count()
    tables.append("load_log", damaged.select(
        F.current_timestamp().alias("logged_at"), F.concat(F.lit("damaged payload set aside: "), "file").alias("description"),
        F.lit(name).alias("dataset")).select(*[F.col(f.name).cast(f.dataType) for f in LOAD_LOG.fields]))
    log_load(tables, f"{ERROR + ': ' if missing else ''}{len(paths)} payloads, {damaged.count()} damaged, {n} rows appended, {missing} missing", name)
    if missing:
        raise LoadFailed(f"{name}: {missing} rows missing after the load")
    known = pending.join(damaged.withColumn("damaged", F.lit(True)), "file", "left")
    tables.append("payload_files", known.select(F.lit(source).alias("source"), *_FILE, F.coalesce("damaged", F.lit(False)).alias("damaged")))


def ingest_json_payloads(spark: SparkSession, folders: dict[str, str], crosswalk: DataFrame, tables: StoredTables) -> DataFrame:
    """Load the payloads landed in each source's folder (``G`` and ``Y``).

    Returns the stored reviews of both sources. Every distinct row is stored
    once, however items are spread over files or repeated by later ones.
    """
    use_utc(spark)
    ingest_source(tables, "G", folders["G"], G_FEED, lambda items: conform_feed_g(items, crosswalk))
    ingest_source(tables, "Y", folders["Y"], Y_FEED, conform_feed_y)
    return tables.read("review_g").unionByName(tables.read("review_y"))
