"""Incremental loads: append only unstored rows, verify and log.

A load never rewrites what is stored. The rows to append are computed by a
null-safe anti join against the target and written once to the shared
checkpoint folder before the append, because the append changes the very
table the difference was computed from. If a run stops part way, the next
run's anti join finds exactly the rows still missing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators.joins import missing_copies, new_rows, shares_keys
from reviewkit.schemas import LOAD_LOG
from reviewkit.sources.stored import StoredTables

FULL = "full load"
PARTIAL = "partial load"
ALREADY = "already loaded"
ERROR = "error"


@dataclass
class LoadResult:
    dataset: str
    status: str
    rows_appended: int
    rows_missing: int = 0
    note: str = ""
    delta: DataFrame | None = None


class LoadFailed(RuntimeError):
    """A load that stopped or left rows out; its audit row is written."""


def batch_months_predicate(batch: DataFrame):
    """A predicate on the ``year`` and ``month`` partition columns that keeps
    only the folders the batch's rows fall in, null parts included."""
    months = [r.m for r in batch.select((F.col("year") * 100 + F.col("month")).alias("m")).distinct().collect()]
    named = (F.col("year") * 100 + F.col("month")).isin([m for m in months if m is not None])
    return named | F.col("year").isNull() | F.col("month").isNull() if None in months else named


def stored_slice(tables: StoredTables, name: str, batch: DataFrame) -> DataFrame:
    """The stored rows a batch can equal: for tables partitioned by year and
    month only the batch's folders are listed and read."""
    target = tables.read(name)
    if tables.exists(name) and tables.partitioning(name)[-2:] == ["year", "month"]:
        return target.filter(batch_months_predicate(batch))
    return target


def append_new(tables: StoredTables, name: str, batch: DataFrame, with_user: bool,
               materialized: bool = False) -> LoadResult:
    """Append the batch rows the table lacks and report how.

    ``full load`` when no stored row shares a business id with the batch
    (nor, with ``with_user``, a user id): the whole batch is appended.
    Otherwise only rows absent from the table are appended (``partial load``)
    or nothing is (``already loaded``). Copies within the batch all count.
    """
    target = tables.read(name)
    batch = batch.select(*target.columns)
    if not tables.exists(name) or not shares_keys(target, batch, with_user):
        delta = batch if materialized else batch.checkpoint()
        status = FULL
    else:
        delta = new_rows(batch, stored_slice(tables, name, batch)).checkpoint()
        status = PARTIAL
    n = delta.count()
    if n == 0 and status == PARTIAL:
        return LoadResult(name, ALREADY, 0)
    if n:
        tables.append(name, delta)
    return LoadResult(name, status, n, delta=delta)


def verify_load(tables: StoredTables, name: str, batch: DataFrame) -> int:
    """Batch rows still absent from the table; zero passes."""
    target = stored_slice(tables, name, batch)
    return new_rows(batch.select(*target.columns), target).count()


def log_load(tables: StoredTables, description: str, dataset: str,
             at: datetime | None = None) -> None:
    """Append one audit row."""
    at = at or datetime.now(timezone.utc).replace(tzinfo=None)
    row = tables.spark.range(1).select(
        F.lit(at.isoformat(sep=" ")).cast("timestamp").alias("logged_at"),
        F.lit(description).alias("description"), F.lit(dataset).alias("dataset"))
    tables.append("load_log", row.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_LOG.fields]))


def load_and_log(tables: StoredTables, name: str, batch: DataFrame, with_user: bool,
                 verify: bool = True, materialized: bool = False) -> LoadResult:
    """Append new rows, verify and log the outcome. A failure, or rows still
    missing afterwards, are logged as an error and raised as
    :class:`LoadFailed`."""
    try:
        result = append_new(tables, name, batch, with_user, materialized)
        if verify:
            result.rows_missing = verify_load(tables, name, batch)
        if result.rows_missing:
            raise RuntimeError(f"{result.rows_appended} rows appended, {result.rows_missing} missing")
    except Exception as exc:
        log_load(tables, f"{ERROR}: {type(exc).__name__}: {exc}", name)
        raise LoadFailed(f"{name}: {exc}") from exc
    desc = f"{result.status}: {result.rows_appended} rows appended, {result.rows_missing} missing"
    log_load(tables, f"{desc}; {result.note}" if result.note else desc, name)
    return result


def load_copies(tables: StoredTables, name: str, batch: DataFrame) -> int:
    """Append the copies of batch rows that the table lacks, so that it holds
    each row at least as often as the batch; verify and log. Several runs over
    a growing batch leave what one run over the last one would."""
    batch = batch.select(*tables.read(name).columns).checkpoint()
    delta = missing_copies(batch, stored_slice(tables, name, batch)).checkpoint()
    n = delta.count()
    if n:
        tables.append(name, delta)
    missing = missing_copies(batch, stored_slice(tables, name, batch)).count()
    log_load(tables, f"{ERROR + ': ' if missing else ''}{n} rows appended, {missing} missing", name)
    if missing:
        raise LoadFailed(f"{name}: {missing} rows missing after the load")
    return n


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [(r.dataset, r.status, r.rows_appended, r.rows_missing) for r in results]
    return spark.createDataFrame(rows, "dataset string, status string, rows_appended bigint, rows_missing bigint")
