"""File readers and writers for exports, feeds and reports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType,
               corrupt_column: str | None = None) -> DataFrame:
    """Newline-delimited JSON with a declared schema.

    With ``corrupt_column`` damaged lines are kept as text in that column
    (PERMISSIVE mode) instead of failing the read.
    """
    reader = spark.read
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).json(path)


def read_json_tree(spark: SparkSession, root: str, schema: T.StructType,
                   folder_field: int = 2, column: str = "state",
                   suffix: str = ".json") -> DataFrame:
    """All JSON files below ``root`` at any depth, skipping other files.

    The folder of each file is named ``<a>-<b>-...``; field ``folder_field``
    (1-based) of that name becomes ``column``.
    """
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", f"*{suffix}")
          .json(root))
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return df.withColumn(column, F.get(F.split(folder, "-"), folder_field - 1))


def read_payloads(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Landed scraper payloads: a JSON array of items per file.

    Adds ``file`` and ``damaged``. A file that can't be read to its end gives
    no items but one row that is marked as damaged; an empty array gives none.
    """
    whole = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    rows = (spark.read.schema(whole).option("multiLine", "true").option("recursiveFileLookup", "true")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").json(paths if isinstance(paths, str) else list(paths)))
    return rows.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("file"), F.col("_corrupt_record").isNotNull().alias("damaged"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             drop_index: bool = True) -> DataFrame:
    """CSV with a header, quoted fields and line breaks inside quotes.

    A leading unnamed index column (as pandas writes it) is dropped.
    """
    reader = (spark.read.option("header", "true").option("multiLine", "true")
              .option("escape", '"').option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if drop_index:
        first = df.columns[0]
        if first in ("", "_c0") or first.startswith("Unnamed"):
            df = df.drop(first)
    return df


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header row, quoting as needed and doubling quotes. Leading
    and trailing white space is kept; an empty string is written as ``""``
    and a null as nothing, so the two stay apart."""
    (df.write.mode(mode).option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


# Read as the null marker: an unquoted empty field becomes it (and so null),
# while a quoted empty field stays the empty string.
_NULL_MARK = "\u0000"


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back files written by :func:`write_csv`, nulls and empty
    strings kept apart."""
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("nullValue", _NULL_MARK).option("mode", "FAILFAST")
            .csv(path))


def write_lines(df: DataFrame, path: str, column: str, mode: str = "errorifexists") -> None:
    """One value per line, no header."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def convert_to_parquet(df: DataFrame, path: str, by: list[str]) -> None:
    """Write a raw table as Parquet with one folder per value of ``by``.

    Rows are clustered by the partition columns first, so each task writes
    few folders and each folder gets few files; the rebalance lets adaptive
    execution split a value holding a large share of the rows over several
    tasks instead of one.
    """
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)


def write_sized_parquet(df: DataFrame, path: str, max_mb: float = 100.0) -> None:
    """Write a table as Parquet files of at most ``max_mb`` MB (10^6 bytes).

    The table is written in parallel as it comes. Files that turn out too big
    are written again in parts, by their measured bytes per row, until none is
    left; all others stay as they are. Fails if a single row is too big.
    """
    spark, limit = df.sparkSession, max_mb * 1e6
    fs = spark._jvm.org.apache.hadoop.fs
    df.write.mode("errorifexists").parquet(path)
    while big := {name: size for name, size in file_sizes(spark, path).items() if size > limit}:
        rows = spark.read.schema(df.schema).parquet(*big)
        held = rows.groupBy(F.col("_metadata.file_name").alias("file")).count()
        count = {r.file: r["count"] for r in held.toLocalIterator()}
        if min(count.values()) == 1:
            raise ValueError(f"a row takes more than {max_mb} MB")
        most = min(count[name.rsplit("/", 1)[1]] * limit / size for name, size in big.items())
        rows.write.mode("append").option("maxRecordsPerFile", max(1, math.floor(most * 0.8))).parquet(path)
        for name in big:  # written above, and again in parts since
            fs.Path(name).getFileSystem(spark._jsc.hadoopConfiguration()).delete(fs.Path(name), False)


def file_sizes(spark: SparkSession, path: str, suffix: str = ".parquet") -> dict[str, int]:
    """Size in bytes of each data file below ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    it = fs.listFiles(jvm_path, True)
    sizes = {}
    while it.hasNext():
        status = it.next()
        if status.getPath().getName().endswith(suffix):
            sizes[status.getPath().toString()] = status.getLen()
    return sizes


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(jvm_path) if s.isDirectory())
