"""Aggregations and rankings: category counts, rating tables, brand volumes,
quality profiles and top-k lists.

Grouped counts and sums combine partially on the map side before the
shuffle, so a hot key (one store with a third of the reviews) costs one
partial row per task, not one shuffled row per review.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewkit.functions.text import split_categories


def category_parts(df: DataFrame, column: str = "categories", trim: bool = True) -> DataFrame:
    """One row per category part of a ``,``-separated list."""
    return df.select("*", F.explode(split_categories(column, trim)).alias("category"))


def category_frequency(parts: DataFrame, count_name: str) -> DataFrame:
    """Rows per non-null category."""
    return (parts.filter(F.col("category").isNotNull())
            .groupBy("category").agg(F.count("*").alias(count_name)))


def category_by_state(parts: DataFrame, state: str = "state") -> DataFrame:
    """Rows per (state, category); null keys left out."""
    return (parts.filter(F.col(state).isNotNull() & F.col("category").isNotNull())
            .groupBy(state, "category").agg(F.count("*").alias("businesses")))


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.agg(F.count_distinct(column).alias(name))


def duplicate_report(df: DataFrame, table_name: str) -> DataFrame:
    """Rows before and after removing whole-row duplicates, nested values
    and nulls compared too. Copies are counted per distinct row, so the
    shuffle carries one partial count per distinct row and task."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("_n"))
    return (groups.agg(F.sum("_n").cast("long").alias("rows_before"), F.count("*").alias("rows_after"))
            .select(F.lit(table_name).alias("table_name"),
                    F.coalesce(F.col("rows_before"), F.lit(0)).alias("rows_before"), "rows_after")
            .withColumn("removed", F.col("rows_before") - F.col("rows_after")))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, SQL type, non-null and null counts and null
    percentage rounded half to even to 2 places. One scan."""
    fields = df.schema.fields
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    stack = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)]))
    return (counts.select("_rows", stack)
            .select(F.lit(table_name).alias("table_name"), "column_name", "position", "data_type",
                    "non_null", (F.col("_rows") - F.col("non_null")).alias("nulls"), "_rows")
            .withColumn("null_pct", F.bround(F.try_divide(100.0 * F.col("nulls"), F.col("_rows")), 2))
            .drop("_rows"))


def blank_share(df: DataFrame, column: str) -> DataFrame:
    """Empty strings as a percentage of all rows, unrounded."""
    return df.agg((100.0 * F.try_divide(F.count_if(F.col(column) == F.lit("")),
                                        F.count("*"))).alias("blank_pct"))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Reviews per (source, year, stars); null year left out."""
    return (reviews.filter(F.col("year").isNotNull())
            .groupBy("source", "year", "stars").agg(F.count("*").alias("reviews")))


def mean_rating(reviews: DataFrame, by: Sequence[str] = ("source", "year")) -> DataFrame:
    """Rows and mean non-null stars per group."""
    return (reviews.filter(F.col("year").isNotNull())
            .groupBy(*by).agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars")))


def low_share(stars: str = "stars", cutoff: float = 2) -> Column:
    """Share of rows with stars at or below ``cutoff`` among non-null stars."""
    return F.try_divide(F.count_if(F.col(stars) <= cutoff).cast("double"), F.count(stars).cast("double"))


def volume_by_name_g(business: DataFrame) -> DataFrame:
    """Rows and summed review counts per non-null name."""
    return (business.filter(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count("*").alias("places"),
                 F.coalesce(F.sum("num_of_reviews"), F.lit(0)).cast("long").alias("reviews")))


def volume_by_name_y(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows per business name, counted per business first and then
    joined to the listings, so the review table is shuffled as counts."""
    per_business = reviews.groupBy("business_id").agg(F.count("*").alias("_n"))
    named = business.filter(F.col("name").isNotNull()).select("business_id", "name")
    listed = named.groupBy("name").agg(F.count("*").alias("businesses"))
    reviewed = (named.join(per_business, "business_id")
                .groupBy("name").agg(F.sum("_n").alias("reviews")))
    return listed.join(reviewed, "name").select("name", "businesses", F.col("reviews").cast("long"))


def top_by(df: DataFrame, n: int, value: str, name: str = "name") -> DataFrame:
    """The ``n`` rows with the largest ``value`` (ties by name, code point
    order), ranked 1..n. The cut is a distributed top-k; only ``n`` rows are
    ranked in one task."""
    top = df.orderBy(F.col(value).desc(), F.col(name).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(name).asc())
    return top.withColumn("rank", F.row_number().over(w))


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    return df.orderBy(*order).limit(n)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union all, aligned by column name, missing columns null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
