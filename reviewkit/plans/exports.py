"""Exports and file round trips: Parquet by state, size-bounded Parquet,
CSV for outside tools, raw JSON with damaged lines, folder trees and the
crosswalk table load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewkit.schemas import CROSSWALK, G_REVIEW, Y_BUSINESS
from reviewkit.session import new_run_dir
from reviewkit.sources.files import (
    convert_to_parquet, list_folders, read_csv, read_exported_csv, read_json_tree,
    read_jsonl, write_csv, write_sized_parquet,
)
from reviewkit.sources.raw import read_raw
from reviewkit.sources.stored import StoredTables


def export_parquet_by_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the review-site listings as Parquet with one folder per state
    (null state in its own folder) and return them as read back."""
    out_dir = out_dir or new_run_dir(spark, "business-by-state")
    path = f"{out_dir}/y_business"
    convert_to_parquet(read_raw(spark, data_dir, "y_business"), path, ["state"])
    back = spark.read.schema(Y_BUSINESS).parquet(path)
    return back.select(*Y_BUSINESS.fieldNames())


def state_folders(spark: SparkSession, path: str) -> list[str]:
    return list_folders(spark, path)


def rewrite_sized_parquet(spark: SparkSession, data_dir: str, max_mb: float = 100.0,
                          out_dir: str | None = None) -> DataFrame:
    """Rewrite the maps review export as Parquet files of at most
    ``max_mb`` MB and return the rows as read back."""
    out_dir = out_dir or new_run_dir(spark, "sized-parquet")
    write_sized_parquet(read_raw(spark, data_dir, "g_review"), f"{out_dir}/data", max_mb)
    return spark.read.schema(G_REVIEW).parquet(f"{out_dir}/data")


CSV_REVIEW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("gmap_id", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def export_reviews_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write maps reviews as CSV with a header and return them as read back;
    quotes, commas, line breaks and empty strings survive."""
    out_dir = out_dir or new_run_dir(spark, "reviews-csv")
    rows = read_raw(spark, data_dir, "g_review", CSV_REVIEW.fieldNames())
    write_csv(rows, f"{out_dir}/g_review", mode="errorifexists")
    return read_exported_csv(spark, f"{out_dir}/g_review", CSV_REVIEW)


def count_corrupt_lines(spark: SparkSession, path: str, schema: T.StructType,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Read newline-delimited JSON without failing on damaged lines.

    Damaged lines are counted per input file and, with ``quarantine_dir``,
    written there as text with their file. Returns one row with
    ``valid_rows`` and ``corrupt_rows``.
    """
    rows = read_jsonl(spark, path, schema, corrupt_column="_corrupt_record")
    # A data column is aggregated alongside the corrupt-record column, since
    # Spark refuses a JSON query that reads only the latter.
    marked = rows.select(F.col("_corrupt_record").isNotNull().alias("_bad"),
                         F.col("_metadata.file_path").alias("file"),
                         F.col(schema.fieldNames()[0]).alias("_first"), "_corrupt_record")
    marked = marked.checkpoint()
    if quarantine_dir:
        (marked.filter("_bad").select("file", F.col("_corrupt_record").alias("line"))
         .write.mode("errorifexists").parquet(quarantine_dir))
    per_file = marked.groupBy("file").agg(F.count_if(~F.col("_bad")).alias("valid"),
                                          F.count_if("_bad").alias("corrupt"))
    return per_file.agg(F.coalesce(F.sum("valid"), F.lit(0)).cast("long").alias("valid_rows"),
                        F.coalesce(F.sum("corrupt"), F.lit(0)).cast("long").alias("corrupt_rows"))


def corrupt_lines_per_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    rows = read_jsonl(spark, path, schema, corrupt_column="_corrupt_record")
    parsed = rows.select(F.col("_metadata.file_path").alias("file"),
                         F.col("_corrupt_record").isNotNull().alias("_bad"),
                         F.col(schema.fieldNames()[0])).checkpoint()
    return parsed.groupBy("file").agg(F.count_if("_bad").alias("corrupt_rows"), F.count("*").alias("lines"))


def read_review_tree(spark: SparkSession, root: str, schema: T.StructType = G_REVIEW) -> DataFrame:
    """Every ``.json`` file below ``root``, with ``state`` taken from the
    second ``-`` field of its folder's name."""
    return read_json_tree(spark, root, schema, folder_field=2, column="state")


def load_crosswalk_csv(spark: SparkSession, csv_path: str, tables: StoredTables) -> DataFrame:
    """Replace the crosswalk table with a CSV export's rows (header, quoted
    fields, a leading index column dropped); returns the table."""
    rows = read_csv(spark, csv_path, drop_index=True).select(
        *[F.col(c).cast("string") for c in CROSSWALK.fieldNames()])
    tables.overwrite("crosswalk", rows.checkpoint())
    return tables.read("crosswalk")
