"""Stored tables kept as Parquet folders below one root.

Tables grow by appends. A table can also be replaced as a whole: the new
version is written beside the old one, and a marker file then switches readers
to it. One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewkit.schemas import BUSINESS, LOAD_LOG, REVIEW, REVIEW_PUBLISHED, REVIEW_SENTIMENT, CROSSWALK

# Stored tables, their schemas and partition columns. Reviews are partitioned
# by year and month so month-bounded jobs read only those folders.
TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "business_y": (BUSINESS, []),
    "business_g": (BUSINESS, []),
    "review_y": (REVIEW, ["year", "month"]),
    "review_g": (REVIEW, ["year", "month"]),
    "review_sentiment": (REVIEW_SENTIMENT, ["source", "year", "month"]),
    "load_log": (LOAD_LOG, []),
    "crosswalk": (CROSSWALK, []),
    "unreadable_files": (T.StructType([T.StructField("file", T.StringType()),
                                       T.StructField("unreadable", T.LongType()),
                                       T.StructField("dataset", T.StringType())]), []),
    "feed_review_g": (REVIEW, ["year", "month"]),
    "feed_review_y": (REVIEW, ["year", "month"]),
    "review_dataset": (REVIEW_PUBLISHED, ["source", "year", "month"]),
    "scoring_months": (T.StructType([T.StructField("run", T.StringType()), T.StructField("dataset", T.StringType()),
                                     T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                                     T.StructField("done", T.BooleanType())]), []),
    "payload_files": (T.StructType([T.StructField("source", T.StringType()), T.StructField("file", T.StringType()),
                                    T.StructField("length", T.LongType()), T.StructField("modified", T.TimestampType()),
                                    T.StructField("damaged", T.BooleanType())]), []),
    "stream_review_g": (REVIEW, ["year", "month"]),
    "stream_review_y": (REVIEW, ["year", "month"]),
    "stream_review_sentiment": (REVIEW_SENTIMENT, ["source", "year", "month"]),
}


@dataclass
class StoredTables:
    """The stored tables of one warehouse root."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _file_system(self, path: str):
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm_path

    def _markers(self, name: str) -> list[str]:
        fs, folder = self._file_system(self.path(f"_versions/{name}"))
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def location(self, name: str) -> str:
        """The folder of the table's current version, which the last marker names."""
        markers = self._markers(name)
        return f"{self.path(name)}.{markers[-1].split('-')[1]}" if markers else self.path(name)

    def exists(self, name: str) -> bool:
        fs, folder = self._file_system(self.location(name))
        return fs.exists(folder)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows in its declared column order; empty if absent."""
        declared, _ = TABLES.get(name, (schema, []))
        schema = schema or declared
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.location(name))
        return df.select(*[f.name for f in schema.fields])

    def partitioning(self, name: str) -> list[str]:
        return TABLES.get(name, (None, []))[1]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows. For partitioned tables the rows are rebalanced by the
        partition columns first: adaptive execution then splits a month
        holding a large share of the rows and merges small ones, so files
        stay few and tasks even."""
        self._write(name, df, self.location(name))

    def _write(self, name: str, df: DataFrame, folder: str) -> None:
        parts = self.partitioning(name)
        if parts:
            df = df.hint("rebalance", *parts)
        writer = df.write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(folder)

    def overwrite(self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None) -> None:
        """Replace the table's contents as a whole.

        Readers have the old version until the marker is there, and the new
        one from then on; a stop in between changes nothing for them.
        ``check`` gets the rows of the new version as written, and raises to
        keep the old one. Old versions stay on disk for readers that have
        already begun.
        """
        version = uuid.uuid4().hex
        folder = f"{self.path(name)}.{version}"
        self._write(name, df, folder)
        if check:
            check(self.spark.read.schema(df.schema).parquet(folder).select(*df.columns))
        fs, marker = self._file_system(self.path(f"_versions/{name}/{len(self._markers(name)) + 1:09d}-{version}"))
        fs.create(marker, False).close()
