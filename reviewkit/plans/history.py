"""Historical loads of the four raw exports into the stored tables.

Businesses load first because their ids select the reviews. Each dataset is
one Spark plan: scan, filter, semi join, project, anti join, append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit import BRAND
from reviewkit.operators.filters import exclude_closed, filter_brand
from reviewkit.plans.conform import (
    DEFAULT_YEARS, conform_business_g, conform_business_y, conform_reviews_g, conform_reviews_y,
    y_review_parts,
)
from reviewkit.plans.loading import LoadFailed, LoadResult, load_and_log, log_load, results_frame
from reviewkit.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS
from reviewkit.session import new_run_dir, use_utc
from reviewkit.sources.raw import is_json, read_raw, unreadable_rows
from reviewkit.sources.stored import StoredTables


def business_y_batch(spark: SparkSession, data_dir: str, brand: str = BRAND,
                     max_km: float = 100.0) -> DataFrame:
    """Conformed review-site listings of the brand, with ``state_unresolved``."""
    return conform_business_y(read_raw(spark, data_dir, "y_business"),
                              read_raw(spark, data_dir, "gazetteer"), brand, max_km=max_km)


def business_g_batch(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    return conform_business_g(read_raw(spark, data_dir, "g_business"), brand)


def brand_ids_y(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Ids of every review-site listing named exactly ``brand``."""
    return filter_brand(read_raw(spark, data_dir, "y_business"), brand).select("business_id")


def brand_ids_g(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Ids of the brand's maps places that are not permanently closed."""
    raw = read_raw(spark, data_dir, "g_business")
    return exclude_closed(filter_brand(raw, brand)).select(F.col("gmap_id").alias("business_id"))


def reviews_y_batch(spark: SparkSession, data_dir: str, brand: str = BRAND,
                    years: tuple[int, int] | None = DEFAULT_YEARS,
                    businesses: DataFrame | None = None) -> DataFrame:
    ids = businesses if businesses is not None else brand_ids_y(spark, data_dir, brand)
    return conform_reviews_y(read_raw(spark, data_dir, "y_review"), ids, years)


def reviews_g_batch(spark: SparkSession, data_dir: str, brand: str = BRAND,
                    years: tuple[int, int] | None = DEFAULT_YEARS,
                    businesses: DataFrame | None = None, dedupe: str | None = "raw") -> DataFrame:
    ids = businesses if businesses is not None else brand_ids_g(spark, data_dir, brand)
    return conform_reviews_g(read_raw(spark, data_dir, "g_review"), ids, years, dedupe)


def brand_reviews(spark: SparkSession, data_dir: str, brand: str = BRAND,
                  years: tuple[int, int] | None = DEFAULT_YEARS) -> DataFrame:
    """Both platforms' conformed brand reviews, union all."""
    return reviews_g_batch(spark, data_dir, brand, years).unionByName(
        reviews_y_batch(spark, data_dir, brand, years))


def brand_stores(spark: SparkSession, data_dir: str, brand: str = BRAND) -> DataFrame:
    """Both platforms' conformed brand stores, union all."""
    return business_g_batch(spark, data_dir, brand).unionByName(
        business_y_batch(spark, data_dir, brand).drop("state_unresolved"))


def bad_date_count(spark: SparkSession, data_dir: str, brand: str = BRAND) -> int:
    """Brand review-site rows dropped because their date cannot be read."""
    rows = y_review_parts(read_raw(spark, data_dir, "y_review").join(
        brand_ids_y(spark, data_dir, brand), "business_id", "left_semi"))
    return rows.filter(F.col("_ts").isNull()).count()


RAW_INPUTS = {
    "business_y": ("y_business", "gazetteer"),
    "review_y": ("y_review",),
    "business_g": ("g_business",),
    "review_g": ("g_review",),
}


def log_unreadable(spark: SparkSession, data_dir: str, tables: StoredTables, dataset: str) -> None:
    """Store the per-file counts of lines that could not be read and log
    their total; only that one summary row reaches the driver."""
    for name in RAW_INPUTS[dataset]:
        if not is_json(spark, data_dir, name):
            continue
        per_file = unreadable_rows(spark, data_dir, name)
        total = per_file.agg(F.coalesce(F.sum("unreadable"), F.lit(0)).alias("n"),
                             F.count("*").alias("files")).first()
        if total.n:
            tables.append("unreadable_files", per_file.withColumn("dataset", F.lit(dataset)))
            log_load(tables, f"{total.n} unreadable rows in {total.files} files of {name}", dataset)


def _tables(spark: SparkSession, tables: StoredTables | None, label: str) -> StoredTables:
    return tables or StoredTables(spark, new_run_dir(spark, label))


def run_load_business_y(spark, data_dir, tables, brand=BRAND, max_km=100.0) -> tuple[LoadResult, DataFrame]:
    batch = business_y_batch(spark, data_dir, brand, max_km).checkpoint()
    unresolved = batch.filter("state_unresolved").count()
    batch = batch.select(*BUSINESS_COLUMNS)
    result = load_and_log(tables, "business_y", batch, with_user=False, materialized=True)
    log_load(tables, f"{unresolved} rows with unresolved state", "business_y")
    return result, batch


def run_load_business_g(spark, data_dir, tables, brand=BRAND) -> tuple[LoadResult, DataFrame]:
    batch = business_g_batch(spark, data_dir, brand)
    return load_and_log(tables, "business_g", batch, with_user=False), batch


def run_load_reviews_y(spark, data_dir, tables, brand=BRAND, years=DEFAULT_YEARS,
                       businesses=None) -> tuple[LoadResult, DataFrame]:
    batch = reviews_y_batch(spark, data_dir, brand, years, businesses).select(*REVIEW_COLUMNS).checkpoint()
    result = load_and_log(tables, "review_y", batch, with_user=True, materialized=True)
    log_load(tables, f"{bad_date_count(spark, data_dir, brand)} rows dropped for bad dates", "review_y")
    return result, batch


def run_load_reviews_g(spark, data_dir, tables, brand=BRAND, years=DEFAULT_YEARS,
                       businesses=None) -> tuple[LoadResult, DataFrame]:
    batch = reviews_g_batch(spark, data_dir, brand, years, businesses).select(*REVIEW_COLUMNS).checkpoint()
    return load_and_log(tables, "review_g", batch, with_user=True, materialized=True), batch


def load_business_y(spark: SparkSession, data_dir: str, brand: str = BRAND, max_km: float = 100.0,
                    tables: StoredTables | None = None) -> DataFrame:
    """Load the brand's review-site listings; returns the stored table."""
    use_utc(spark)
    tables = _tables(spark, tables, "load-business-y")
    run_load_business_y(spark, data_dir, tables, brand, max_km)
    return tables.read("business_y")


def load_business_g(spark: SparkSession, data_dir: str, brand: str = BRAND,
                    tables: StoredTables | None = None) -> DataFrame:
    """Load the brand's open maps places; returns the stored table."""
    use_utc(spark)
    tables = _tables(spark, tables, "load-business-g")
    run_load_business_g(spark, data_dir, tables, brand)
    return tables.read("business_g")


def load_reviews_y(spark: SparkSession, data_dir: str, brand: str = BRAND,
                   years: tuple[int, int] = DEFAULT_YEARS, tables: StoredTables | None = None) -> DataFrame:
    """Load the brand's review-site reviews for ``years``; returns the stored table."""
    use_utc(spark)
    tables = _tables(spark, tables, "load-reviews-y")
    run_load_reviews_y(spark, data_dir, tables, brand, years)
    return tables.read("review_y").select(*REVIEW_COLUMNS)


def load_reviews_g(spark: SparkSession, data_dir: str, brand: str = BRAND,
                   years: tuple[int, int] = DEFAULT_YEARS, tables: StoredTables | None = None) -> DataFrame:
    """Load the maps reviews of the brand's open stores for ``years``."""
    use_utc(spark)
    tables = _tables(spark, tables, "load-reviews-g")
    run_load_reviews_g(spark, data_dir, tables, brand, years)
    return tables.read("review_g").select(*REVIEW_COLUMNS)


def load_history(spark: SparkSession, data_dir: str, brand: str = BRAND,
                 years: tuple[int, int] = DEFAULT_YEARS, tables: StoredTables | None = None) -> DataFrame:
    """Run the four historical loads in order, one outcome per dataset.

    The review loads take their business ids from the same run's business
    batches. A failing dataset is logged as ``error`` and the rest go on.
    """
    use_utc(spark)
    tables = _tables(spark, tables, "load-history")
    results = []
    steps = [
        ("business_y", lambda: run_load_business_y(spark, data_dir, tables, brand)),
        ("review_y", lambda: run_load_reviews_y(spark, data_dir, tables, brand, years,
                                                batches.get("business_y"))),
        ("business_g", lambda: run_load_business_g(spark, data_dir, tables, brand)),
        ("review_g", lambda: run_load_reviews_g(spark, data_dir, tables, brand, years,
                                                batches.get("business_g"))),
    ]
    batches: dict[str, DataFrame] = {}
    for name, step in steps:
        try:
            log_unreadable(spark, data_dir, tables, name)
            result, batch = step()
            batches[name] = batch.select("business_id")
        except Exception as exc:  # the next dataset still runs
            result = LoadResult(name, "error", 0, note=type(exc).__name__)
            if not isinstance(exc, LoadFailed):
                log_load(tables, f"error: {type(exc).__name__}: {exc}", name)
        results.append(result)
    return results_frame(spark, results).select("dataset", "status", "rows_appended")
