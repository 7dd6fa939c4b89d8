"""Parsing and lookup expressions for the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewkit.functions.text import strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_address(c, brand: str) -> tuple[Column, Column, Column]:
    """City, state and postal code of a maps address.

    Every ``"<brand>,"`` is removed and the rest stripped; comma field 2 is
    the city and space fields 2 and 3 of comma field 3 are state and postal
    code (1-based). Parsing is positional, so a suite number shifts the
    fields. A missing part gives null.
    """
    rest = strip_ws(F.replace(_col(c), F.lit(brand + ","), F.lit("")))
    parts = F.split(rest, ",")
    region = F.split(F.get(parts, 2), " ")
    return F.get(parts, 1), F.get(region, 1), F.get(region, 2)


def map_codes(c, mapping: Mapping[str, str]) -> Column:
    """Strict lookup: an unmapped value becomes null."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, _col(c))


def replace_codes(c, mapping: Mapping[str, str]) -> Column:
    """Lenient lookup: an unmapped value is kept."""
    return F.coalesce(map_codes(c, mapping), _col(c))


def epoch_ms_to_ts(c) -> Column:
    return F.timestamp_millis(_col(c))


def parse_datetime(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in ``fmt``; anything else, impossible dates included, is null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_iso_instant(c) -> Column:
    """ISO-8601 instant such as ``2021-10-14T10:34:34.000Z``; else null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}T"), F.try_to_timestamp(c))


def date_parts(ts) -> tuple[Column, Column, Column]:
    """Month, year and hour (0-23) of a timestamp, in the session zone."""
    ts = _col(ts)
    return F.month(ts), F.year(ts), F.hour(ts)


def normalize_hour(c) -> Column:
    """``14`` or ``"14:05:09"`` becomes 14."""
    return F.substring_index(_col(c).cast("string"), ":", 1).try_cast("int")


def parse_display_date(c) -> Column:
    """``Jan 5, 2024`` becomes the date 2024-01-05; else null."""
    return F.to_date(F.try_to_timestamp(strip_ws(_col(c)), F.lit("MMM d, yyyy")))


def parse_star_label(c) -> Column:
    """Leading number of a label such as ``4 star rating``; else null."""
    return F.substring_index(_col(c), " ", 1).try_cast("double")


def fill_sentinel(c, sentinel: str, fallback) -> Column:
    """Replace a sentinel value with ``fallback``."""
    c = _col(c)
    return F.when(c == F.lit(sentinel), _col(fallback)).otherwise(c)


def listing_url(c, prefix: str, suffix: str = "") -> Column:
    return F.concat(F.lit(prefix), _col(c), F.lit(suffix))


def sentiment_label(c) -> Column:
    """1 is ``positive``, anything else ``negative``."""
    return F.when(_col(c) == 1, F.lit("positive")).otherwise(F.lit("negative"))
