"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewkit.session import new_run_dir

BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python by bytes, not by thousands of rows: texts can be long, and a worker holds a batch several times."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a result once and read it back: cuts lineage, survives lost executors."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
