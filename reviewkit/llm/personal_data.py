"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The field reads the stretches of text around digits and @ signs,
scores whole candidate spans and picks boundaries and kinds together, so it
also finds what the patterns miss, such as phone numbers without a country
code. It learns from the patterns' own matches, some with their marks taken
away, in a bounded sample of stretches.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import text_parts

KINDS = ["email", "ip", "card", "phone"]
TRAINING_STRETCHES = 600
LONGEST_SPAN = 14
WINDOW = 4096

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in values[1::2]) % 10


def valid(kind: str, text: str) -> bool:
    """Whether a span's content can be of a kind at all."""
    digits = re.sub("[^0-9]", "", text) if len(text) < 100 else ""
    if kind == "email":
        at = text.find("@")
        return at > 0 and set(text[:at]) <= _LOCAL and _DOMAIN.fullmatch(text, at + 1) is not None
    if kind == "ip":
        return _IP.fullmatch(text) is not None and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans, leftmost and not overlapping within a kind, by start and kind."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    for m in _IP.finditer(text):
        if valid("ip", m[0]):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@lru_cache(1 << 16)
def _features(shape: str, before: str, after: str) -> np.ndarray:
    """What a whole span looks like. In a shape, digits are 9 and letters a."""
    digits, words = shape.count("9"), shape.count("a")
    groups = re.findall("9+", shape)
    return np.array([
        1, digits < 7, 10 <= digits <= 11, 12 <= digits <= 13, 14 <= digits <= 19, digits > 19, words > 0,
        shape.count("@") == 1, "@" in shape and "." in shape.split("@")[-1], shape.count(".") == 3 and len(groups) == 4 and not words,
        shape[0] == "+", "(" in shape and ")" in shape, "-" in shape, " " in shape, len(groups) == 1, len(groups) in (3, 4),
        not (shape[0] in "9a+("), not (shape[-1] in "9a"), before in ("9", "a", "+", "-", ".", "@"), after in ("9", "a", "@"), shape.count("(") != shape.count(")"),
    ], float)


FEATURES = len(_features("9", "", ""))


def _shape(text: str) -> str:
    return "".join("9" if c in "0123456789" else "a" if c.isalpha() else c for c in text)


def _candidates(text: str) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
    """Token edges, candidate spans of up to LONGEST_SPAN tokens, and their features."""
    edges = [m.start() for m in _TOKEN.finditer(text)] + [len(text)]
    shape = _shape(text)
    spans = [(i, j) for j in range(1, len(edges)) for i in range(max(0, j - LONGEST_SPAN), j) if edges[j] - edges[i] < 100]
    rows = [_features(shape[edges[i]:edges[j]], shape[edges[i] - 1:edges[i]], shape[edges[j]:edges[j] + 1]) for i, j in spans]
    return edges, spans, np.array(rows).reshape(-1, FEATURES)


def _likelihood_step(spans, rows: np.ndarray, gold: list[tuple[int, int]], n: int, weights: np.ndarray) -> np.ndarray:
    """Gradient of the log likelihood of one stretch's labelled spans (forward-backward)."""
    scores = rows @ weights.T
    forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    forward[0] = backward[n] = 0
    total = np.logaddexp.reduce(scores, 1)
    for (i, j), score in zip(spans, total):
        if i == max(0, j - LONGEST_SPAN) or forward[j] == -np.inf:
            forward[j] = np.logaddexp(forward[j], forward[j - 1])
        forward[j] = np.logaddexp(forward[j], forward[i] + score)
    by_start = sorted(range(len(spans)), key=lambda k: (-spans[k][0], spans[k][1]))
    seen = n
    for k in by_start:
        i, j = spans[k]
        if i < seen:
            backward[i], seen = backward[i + 1], i
        backward[i] = np.logaddexp(backward[i], backward[j] + total[k])
    ends = np.array(spans)
    chance = np.exp(forward[ends[:, 0], None] + scores + backward[ends[:, 1], None] - forward[n])
    for k, kind in gold:
        chance[k, kind] -= 1
    return -(chance.T @ rows)


def train_spans(stretches: list[str], passes: int = 12, rate: float = 0.3) -> np.ndarray:
    """Weights per kind and feature, learned from the patterns' matches in some stretches."""
    examples = []
    for text in stretches:
        marked = pattern_spans(text)
        examples.append((text, marked))
        for kind, start, end in marked:
            if kind == "phone" and (bare := re.sub(r"^\+[0-9]+ ?", "", text[start:end])) and valid("phone", bare):
                examples.append((text[:start] + bare + text[end:], [("phone", start, start + len(bare))]))
    prepared = []
    for text, marked in examples:
        edges, spans, rows = _candidates(text)
        at = {(edges[i], edges[j]): k for k, (i, j) in enumerate(spans)}
        gold = [(at[start, end], KINDS.index(kind)) for kind, start, end in marked if (start, end) in at]
        if len(edges) <= 60 and spans:
            prepared.append((spans, rows, gold, len(edges) - 1))
    weights, seen = np.zeros((len(KINDS), FEATURES)), np.full((len(KINDS), FEATURES), 1e-6)
    weights[:, 0] = -2
    for _ in range(passes):
        for example in prepared:
            slope = _likelihood_step(*example, weights) - 1e-4 * weights
            seen += slope ** 2
            weights += rate * slope / np.sqrt(seen)
    return weights


class _Shapes(dict):
    """Digits are 9 and letters a; everything else stays."""

    def __missing__(self, code: int) -> str:
        self[code] = _shape(chr(code))
        return self[code]


_shapes = _Shapes()


def _possible(text: str) -> tuple[np.ndarray, Iterator[tuple[int, int]]]:
    """Token edges, and the candidate spans (by last, then first token) with as many digits or marks as some kind needs."""
    edges = np.fromiter((m.start() for m in _TOKEN.finditer(text)), np.int64)
    edges = np.append(edges, len(text))
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    digits, dots, ats = (np.concatenate(([0], np.cumsum(x, dtype=np.int32)))[edges] for x in ((codes >= 0x30) & (codes <= 0x39), codes == 0x2E, codes == 0x40))

    def spans() -> Iterator[tuple[int, int]]:
        for lo in range(1, len(edges), WINDOW):
            last = np.arange(lo, min(lo + WINDOW, len(edges)))[:, None]
            first = last - np.arange(LONGEST_SPAN, 0, -1)
            inside = np.maximum(first, 0)
            fits = (first >= 0) & (edges[last] - edges[inside] < 100) & (
                ((digits[last] - digits[inside] >= 10) & (digits[last] - digits[inside] <= 19)) | (ats[last] > ats[inside]) | (dots[last] - dots[inside] == 3))
            for row, column in zip(*(x.tolist() for x in np.nonzero(fits))):
                yield int(first[row, column]), lo + row
    return edges, spans()


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The best segmentation of every stretch of a text; kinds that a span's content rules out don't count.

    A stretch is read in windows of tokens. What is kept of earlier ones are
    the places where the best score rose, so memory stays small however long
    a table of numbers is.
    """
    found = []
    for m in _STRETCH.finditer(text):
        if "@" not in m[0] and sum(map(m[0].count, "0123456789")) < 7:
            continue
        edges, spans = _possible(m[0])
        shape = m[0].translate(_shapes)
        stops, scores, steps = [0], [0.0], [(0, 0)]
        for i, j in spans:
            lo, hi = int(edges[i]), int(edges[j])
            own = weights @ _features(shape[lo:hi], shape[max(lo - 1, 0):lo], shape[hi:hi + 1])
            if own.max() <= 0:
                continue
            before = scores[bisect_right(stops, i) - 1]
            for kind in np.flatnonzero(own > 0).tolist():
                if before + own[kind] > scores[-1] and valid(KINDS[kind], m[0][lo:hi]):
                    if stops[-1] == j:
                        scores[-1], steps[-1] = before + own[kind], (i, kind)
                    else:
                        stops.append(j), scores.append(before + own[kind]), steps.append((i, kind))
        at = len(stops) - 1
        while at:
            i, kind = steps[at]
            found.append((KINDS[kind], m.start() + int(edges[i]), m.start() + int(edges[stops[at]])))
            at = bisect_right(stops, i) - 1
    return found


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and those with the field's spans that touch none of them."""
    base = pattern_spans(text)
    reach, starts = list(accumulate((b[2] for b in base), max)), [b[1] for b in base]

    def free(span: Span) -> bool:
        before = bisect_left(starts, span[2])
        return not before or reach[before - 1] <= span[1]
    return base, sorted(base + list(filter(free, field_spans(text, weights))), key=lambda s: (s[1], KINDS.index(s[0])))


def _suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts with a digit or an @ sign; no other can hold a span."""
    marks = np.concatenate(([0], np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40))))
    return np.flatnonzero(marks[offsets[1:]] > marks[offsets[:-1]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
SPANS = "array<struct<kind: string, start: long, end: long, base: boolean>>"


def _find(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_parts(batch):
            out: list[list[dict]] = [[] for _ in range(len(part))]
            for row in _suspects(data, offsets).tolist():
                base, spans = all_spans(data[offsets[row]:offsets[row + 1]].tobytes().decode(), weights)
                exact = set(base)
                out[row] = [{"kind": k, "start": a, "end": b, "base": (k, a, b) in exact} for k, a, b in spans]
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), pa.array(out, _SPANS)], ["row", "text", "spans"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_parts(batch):
            own = [m[0] for row in _suspects(data, offsets).tolist() for m in _STRETCH.finditer(data[offsets[row]:offsets[row + 1]].tobytes().decode()) if len(m[0]) < 200]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string())], ["stretch"])


def train_personal_data(docs: DataFrame, stretches: int = TRAINING_STRETCHES) -> np.ndarray:
    """Fit the field on up to ``stretches`` stretches around digits and @ signs, chosen by a hash."""
    sample = (docs.select(F.col("text").cast("string").alias("text")).where("text is not null").mapInArrow(_stretches, "stretch string")
              .select("stretch", F.xxhash64("stretch").alias("h")).orderBy("h", "stretch").limit(stretches))
    return train_spans([r.stretch for r in sample.collect()])


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Spans of personal data in every text.

    Returns ``row`` (all columns of ``docs`` but text), ``text`` and ``spans``:
    kind, first and past-the-end character, and whether an exact pattern found
    it; by start, then kind. Null and empty texts have none.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"),
                       F.array().cast(SPANS).alias("spans"))
    return rows.select("row", "text").mapInArrow(partial(_find, weights=weights), rows.schema)


def mask_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace each span by its kind in brackets, such as [EMAIL]; same rows and columns as ``docs``.

    Of spans that overlap, the first stands for all of them.
    """
    found = find_personal_data(docs, weights)
    masked = F.expr("""aggregate(spans, named_struct('out', '', 'end', 0L), (done, s) -> if(s.start < done.end,
        named_struct('out', concat(done.out, ''), 'end', greatest(done.end, s.end)),
        named_struct('out', concat(done.out, substring(text, int(done.end) + 1, int(s.start - done.end)), '[', upper(s.kind), ']'), 'end', s.end)),
        done -> concat(done.out, substring(text, int(done.end) + 1)))""")
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text")).alias("text")
    return found.select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by kind and all spans of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_personal_data(docs))
    base = F.filter("spans", lambda s: s["base"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.base and s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
