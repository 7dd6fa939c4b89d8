"""Row filters and column-shape operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.parse import parse_datetime


def filter_brand(df: DataFrame, name: str, column: str = "name") -> DataFrame:
    """Exact, case-sensitive name match."""
    return df.filter(F.col(column) == F.lit(name))


def exclude_closed(df: DataFrame, column: str = "state",
                   closed: str = "Permanently closed") -> DataFrame:
    """Drop rows whose opening status is ``closed``; null status is kept."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(closed)))


def filter_ids(df: DataFrame, column: str, ids: Iterable[str]) -> DataFrame:
    """Membership in a literal id list; use a semi join when ids are a table."""
    return df.filter(F.col(column).isin(list(ids)))


def filter_years(df: DataFrame, lo: int, hi: int, column: str = "year") -> DataFrame:
    """Inclusive year range; null years fail."""
    return df.filter(F.col(column).between(lo, hi))


def drop_missing_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop null text; empty strings stay."""
    return df.filter(F.col(column).isNotNull())


def filter_contains(df: DataFrame, column: str, s: str) -> DataFrame:
    """Case-sensitive substring match; nulls never match."""
    return df.filter(F.col(column).contains(s))


def keyword_predicate(column, include: Sequence[str], exclude: Sequence[str] = ()) -> Column:
    """Matches any include term and no exclude term, ignoring case.

    Terms are literal text, spaces included (``" spa"`` differs from ``"spa"``).
    """
    c = F.col(column) if isinstance(column, str) else column
    inc = "(?i)(" + "|".join(re.escape(t) for t in include) + ")"
    pred = c.rlike(inc)
    if exclude:
        exc = "(?i)(" + "|".join(re.escape(t) for t in exclude) + ")"
        pred = pred & ~c.rlike(exc)
    return pred


def filter_keywords(df: DataFrame, column: str, include: Sequence[str],
                    exclude: Sequence[str] = ()) -> DataFrame:
    return df.filter(keyword_predicate(column, include, exclude))


FACETS = ("business_id", "source", "stars", "city", "state", "year", "month")


def facet_predicate(selections: Mapping[str, Sequence] | None) -> Column:
    """AND across facets, OR within one; an empty or missing list does not
    filter. A null value passes only facets without a list."""
    pred = F.lit(True)
    for facet, values in (selections or {}).items():
        values = list(values or [])
        if values:
            pred = pred & F.col(facet).isin(values)
    return pred


def filter_facets(df: DataFrame, selections: Mapping[str, Sequence] | None) -> DataFrame:
    return df.filter(facet_predicate(selections))


def lookback_months(as_of: date, days: int = 8) -> list[tuple[int, int]]:
    """Every calendar (year, month) from that of ``as_of - days`` to that of
    ``as_of``, across year ends."""
    start = as_of - timedelta(days=days)
    y, m = start.year, start.month
    out = []
    while (y, m) <= (as_of.year, as_of.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_predicate(months: Sequence[tuple[int, int]]) -> Column:
    """OR of ``year = y AND month = m`` literals, so a table partitioned by
    year and month is pruned to those folders."""
    pred = F.lit(False)
    for y, m in months:
        pred = pred | ((F.col("year") == y) & (F.col("month") == m))
    return pred


def filter_lookback_months(df: DataFrame, as_of: date, days: int = 8) -> DataFrame:
    return df.filter(month_predicate(lookback_months(as_of, days)))


def filter_since(df: DataFrame, column: str, cutoff, inclusive: bool) -> DataFrame:
    """Strictly after ``cutoff``, or from it on when ``inclusive``."""
    c = F.col(column)
    return df.filter(c >= F.lit(cutoff) if inclusive else c > F.lit(cutoff))


def project(df: DataFrame, rename: Mapping[str, str] | None = None,
            columns: Sequence[str] | None = None,
            constants: Mapping[str, object] | None = None) -> DataFrame:
    """Rename, add constant columns, then keep ``columns`` in that order."""
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if constants:
        df = df.withColumns({k: F.lit(v) for k, v in constants.items()})
    if columns:
        df = df.select(*columns)
    return df


def drop_duplicate_columns(df: DataFrame, keep_first: int | None = None) -> DataFrame:
    """Keep the first of each repeated column name, or the first N columns."""
    seen, unique = set(), []
    for i, n in enumerate(df.columns):
        unique.append(n if n not in seen else f"__dup_{i}")
        seen.add(n)
    renamed = df.toDF(*unique)
    if keep_first is not None:
        return renamed.select(unique[:keep_first])
    return renamed.select([u for u in unique if not u.startswith("__dup_")])


def snake_case(name: str) -> str:
    """Insert ``_`` between a lower- and an upper-case letter, then lower."""
    return re.sub(r"([a-z])([A-Z])", r"\1_\2", name).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case(c) for c in df.columns])


def valid_datetime(column: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return parse_datetime(column, fmt).isNotNull()
