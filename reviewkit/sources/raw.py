"""Raw export tables below a data folder.

A table is ``<name>.parquet`` (a file or folder), or else newline-delimited
JSON in ``<name>.json`` or ``<name>/``, as the exports arrive. JSON is read
with the declared schema in PERMISSIVE mode: damaged lines do not fail the
read; they are left out of the rows and counted by :func:`unreadable_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewkit.schemas import RAW

CORRUPT = "_corrupt_record"


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _json_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    for candidate in (f"{data_dir.rstrip('/')}/{name}.json", f"{data_dir.rstrip('/')}/{name}"):
        if _exists(spark, candidate):
            return candidate
    return None


def _schema(name: str, columns: list[str] | None) -> T.StructType:
    schema = RAW[name]
    if columns is not None:
        by_name = {f.name: f for f in schema.fields}
        schema = T.StructType([by_name[c] for c in columns])
    return schema


def read_raw(spark: SparkSession, data_dir: str, name: str,
             columns: list[str] | None = None) -> DataFrame:
    """Read a raw table with its declared schema.

    ``columns`` narrows the declared schema, so the scan's ReadSchema holds
    only those columns.
    """
    schema = _schema(name, columns)
    parquet = raw_path(data_dir, name)
    if _exists(spark, parquet):
        return spark.read.schema(schema).parquet(parquet)
    json_path = _json_path(spark, data_dir, name)
    if json_path is None:
        raise FileNotFoundError(f"no raw table {name} in {data_dir}")
    full = T.StructType(RAW[name].fields + [T.StructField(CORRUPT, T.StringType())])
    rows = (spark.read.schema(full).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(json_path))
    return rows.filter(F.col(CORRUPT).isNull()).select(*schema.fieldNames())


def is_json(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether the raw table arrives as JSON lines rather than Parquet."""
    return not _exists(spark, raw_path(data_dir, name)) and _json_path(spark, data_dir, name) is not None


def unreadable_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Damaged lines of a JSON raw table per input file (empty for Parquet).

    The parsed rows are materialised with a data column before counting,
    since Spark refuses a JSON query that reads only the corrupt-record
    column.
    """
    json_path = None if _exists(spark, raw_path(data_dir, name)) else _json_path(spark, data_dir, name)
    if json_path is None:
        return spark.createDataFrame([], "file string, unreadable bigint")
    full = T.StructType(RAW[name].fields + [T.StructField(CORRUPT, T.StringType())])
    rows = (spark.read.schema(full).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(json_path))
    first = RAW[name].fieldNames()[0]
    parsed = rows.select(F.col("_metadata.file_path").alias("file"), F.col(CORRUPT).isNotNull().alias("_bad"),
                         F.col(first)).checkpoint()
    return (parsed.groupBy("file").agg(F.count_if("_bad").alias("unreadable"))
            .filter(F.col("unreadable") > 0))
