"""Shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. Only prefixes with too many bytes
take another bit, so shards stay under the limit without moving the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import stage

MAX_BYTES = 64 << 20
MORE_BITS = 5
_ALL_BITS = 60


def _prefix(value: str | Column, bits: int | Column) -> Column:
    """The first bits of a 60-bit hash."""
    return F.call_function("shiftright", value if isinstance(value, Column) else F.col(value), F.lit(_ALL_BITS) - bits)


def _directory(cells: DataFrame, bits: int, known: int, max_bytes: int) -> DataFrame:
    """The shallowest prefix of each cell that fits a shard, with its bytes; null where none does."""
    prefixes = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(known), F.lit(bits))).alias("depth"))
    prefixes = prefixes.withColumn("prefix", F.call_function("shiftright", F.col("cell"), F.lit(bits) - F.col("depth")))
    fitting = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= max_bytes)
    best = prefixes.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("shard"))
    return cells.select("cell", "bytes").join(best, "cell", "left")


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Give every row a shard with at most ``max_bytes`` bytes of text.

    Returns ``row`` (all columns of ``docs``), ``bytes`` (of its text), ``shard``
    (the shard's hash prefix as bits, empty if one shard holds everything) and
    ``shard_bytes``. Null texts have no bytes. The hash covers doc_id and text,
    so repeated rows share a shard; a single text above the limit, or repeated
    rows that exceed it together, get a shard of their own above the limit.
    """
    hashed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select(
        "row", F.coalesce(F.octet_length(F.col("row.text")), F.lit(0)).cast("long").alias("bytes"),
        F.call_function("shiftrightunsigned", F.xxhash64("row.doc_id", "row.text"), F.lit(64 - _ALL_BITS)).alias("hash"))
    sizes = stage(hashed.groupBy("hash").agg(F.sum("bytes").alias("bytes")), "sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    known, bits = 0, min(_ALL_BITS, max(1, total // max_bytes).bit_length() + MORE_BITS)
    levels, open_ = [], sizes
    while True:
        cells = open_.groupBy(_prefix("hash", bits).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        found = stage(_directory(cells, bits, known, max_bytes), "directory")
        if bits == _ALL_BITS:
            alone = F.struct(F.lit(bits).alias("depth"), F.col("cell").alias("prefix"), F.col("bytes").alias("shard_bytes"))
            found = found.withColumn("shard", F.coalesce("shard", alone))
        levels.append((bits, found.where("shard is not null")))
        left = found.where("shard is null").select("cell")
        if bits == _ALL_BITS or left.isEmpty():
            break
        open_ = open_.join(left, _prefix("hash", bits) == F.col("cell"), "left_semi")
        known, bits = bits + 1, min(_ALL_BITS, bits + 2 * MORE_BITS)

    def look_up(rows: DataFrame, level: tuple[int, DataFrame]) -> DataFrame:
        depth, directory = level
        own = directory.select(F.col("cell").alias(f"cell{depth}"), F.col("shard").alias(f"shard{depth}"))
        return rows.join(own, _prefix("hash", depth) == F.col(f"cell{depth}"), "left")
    shard = F.coalesce(*[F.col(f"shard{depth}") for depth, _ in levels])
    placed = reduce(look_up, levels, hashed).select("row", "bytes", shard.alias("shard"))
    bits_text = F.when(F.col("shard.depth") == 0, "").otherwise(F.expr("lpad(bin(shard.prefix), shard.depth, '0')"))
    return placed.select("row", "bytes", bits_text.alias("shard"), F.col("shard.shard_bytes").alias("shard_bytes"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_BYTES) -> None:
    """Write each shard's rows to a folder of its own below ``path``."""
    placed = assign_shards(docs, max_bytes)
    rows = placed.select(F.concat(F.lit("s"), "shard").alias("shard"), "row")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select("row.doc_id", "bytes", "shard", "shard_bytes")
