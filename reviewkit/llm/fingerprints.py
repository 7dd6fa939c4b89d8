"""Document fingerprints: the smallest hashes of a text's word shingles.

All functions take and return columns and run inside Spark's own expressions.
Fingerprints of parts merge into the fingerprint of the whole, and two of them
estimate how alike two texts are, how much of one the other holds, and how
many distinct shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5


def fingerprint(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending.

    Words end at white space; case doesn't count. A text with fewer words than
    a shingle is one shingle; one without words, or null, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def smallest(h: Column) -> Column:
        rolled = F.transform(F.sequence(F.lit(0), F.size(h) - shingle), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(shingle)]))
        whole = F.array(F.aggregate(h, F.lit(0).cast("long"), lambda done, w: F.xxhash64(done, w)))
        none = F.array().cast("array<bigint>")
        return F.slice(F.sort_array(F.array_distinct(F.when(F.size(h) >= shingle, rolled).when(F.size(h) > 0, whole).otherwise(none))), 1, size)
    # Binding the hashes to a lambda variable computes them once.
    return F.get(F.transform(F.array(hashes), smallest), F.lit(0))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles that two texts have in common; 1 for two texts without any."""
    share = F.get(F.transform(F.array(merged(a, b, size)), lambda both: F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)), F.lit(0))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(share)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while they all fit the fingerprint."""
    spread = (F.get(a, F.lit(size - 1)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / spread)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has; 0 for a text without any."""
    alike = resemblance(a, b, size)
    common = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def merge_by(parts: DataFrame, key: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint per key from those of its parts, such as pages of a site.

    Each task keeps a key's smallest hashes before the shuffle, so a key with
    any number of parts stays small. Keys whose parts are all empty are left out.
    """
    hashes = parts.select(key, F.explode(column).alias("hash"))
    rank = F.dense_rank().over(Window.partitionBy(key).orderBy("hash"))
    kept = hashes.withColumn("rank", rank).where(F.col("rank") <= size)
    return kept.groupBy(key).agg(F.sort_array(F.collect_set("hash")).alias(column))


def as_text(a: Column) -> Column:
    """A fingerprint as a string; equal fingerprints give equal strings."""
    return F.array_join(a.cast("array<string>"), " ")
