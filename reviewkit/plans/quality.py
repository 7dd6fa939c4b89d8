"""Data quality jobs: duplicates, null profiles, blank shares and the
quarantine of raw review rows that cannot be conformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.functions.parse import parse_datetime
from reviewkit.operators import aggregates as agg
from reviewkit.session import new_run_dir
from reviewkit.sources.raw import read_raw


def duplicate_report(spark: SparkSession, data_dir: str,
                     tables: tuple[str, ...] = ("g_business", "g_review")) -> DataFrame:
    """Whole-row duplicates of each raw table."""
    parts = [agg.duplicate_report(read_raw(spark, data_dir, t), t) for t in tables]
    return agg.union_sources(*parts)


def null_profile(spark: SparkSession, data_dir: str,
                 tables: tuple[str, ...] = ("y_business", "g_business")) -> DataFrame:
    """Null counts of every top-level column of each raw table."""
    parts = [agg.null_profile(spark.read.parquet(f"{data_dir.rstrip('/')}/{t}.parquet"), t) for t in tables]
    return agg.union_sources(*parts)


def blank_share_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of review-site users whose elite-years field is empty."""
    return agg.blank_share(read_raw(spark, data_dir, "y_user", ["elite"]), "elite")


def _member(df: DataFrame, ids: DataFrame, key: str, flag: str, splits: int = 16) -> DataFrame:
    """Add a boolean ``flag``: whether ``key`` occurs in ``ids``. The id set
    is made distinct first, so the left join keeps every row once. The rows
    of a key are dealt over ``splits`` tasks, each with its copy of the ids."""
    marks = (ids.select(F.col(ids.columns[0]).alias(key)).distinct()
             .select(key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))).alias("_split"), F.lit(True).alias(flag)))
    return (df.withColumn("_split", F.pmod(F.xxhash64(*df.columns), F.lit(splits))).join(marks, [key, "_split"], "left")
            .select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)))


def quarantine_y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review-site rows with the first failing check, else ``ok``."""
    raw = read_raw(spark, data_dir, "y_review")
    rows = _member(raw, read_raw(spark, data_dir, "y_business", ["business_id"]), "business_id", "_known_b")
    rows = _member(rows, read_raw(spark, data_dir, "y_user", ["user_id"]), "user_id", "_known_u")
    reason = (F.when(parse_datetime("date").isNull(), F.lit("bad_date"))
              .when(F.col("text").isNull(), F.lit("null_text"))
              .when(~F.col("_known_b"), F.lit("unknown_business"))
              .when(~F.col("_known_u"), F.lit("unknown_user"))
              .otherwise(F.lit("ok")))
    return rows.withColumn("reason", reason).drop("_known_b", "_known_u").withColumn("source", F.lit("Y"))


def quarantine_g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw maps review rows with the first failing check, else ``ok``.
    Null text is no failure here; conforming drops it later."""
    raw = read_raw(spark, data_dir, "g_review")
    ids = read_raw(spark, data_dir, "g_business", ["gmap_id"])
    rows = _member(raw, ids, "gmap_id", "_known_b")
    reason = (F.when(F.col("time").isNull(), F.lit("null_time"))
              .when(F.col("rating").isNull(), F.lit("null_rating"))
              .when(~F.col("_known_b"), F.lit("unknown_business"))
              .otherwise(F.lit("ok")))
    return rows.withColumn("reason", reason).drop("_known_b").withColumn("source", F.lit("G"))


def review_quality_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check both raw review exports; write failing rows with their reason
    and clean rows unchanged, and return counts per (source, reason)."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    counts = []
    for source, checked in (("Y", quarantine_y(spark, data_dir)), ("G", quarantine_g(spark, data_dir))):
        checked = checked.checkpoint()
        bad = checked.filter(F.col("reason") != "ok")
        bad.write.mode("errorifexists").partitionBy("reason").parquet(f"{out_dir}/quarantine_{source}")
        (checked.filter(F.col("reason") == "ok").drop("reason", "source")
         .write.mode("errorifexists").parquet(f"{out_dir}/clean_{source}"))
        counts.append(checked.groupBy("source", "reason").agg(F.count("*").alias("rows")))
    return counts[0].unionByName(counts[1])
