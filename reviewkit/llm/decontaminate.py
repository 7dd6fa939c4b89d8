"""Benchmark phrases inside training documents.

The corpus is never shuffled: each task keeps the words that also occur in
the benchmark, in runs long enough to hold a phrase, indexes them shard by
shard, and searches all phrases of a benchmark block backwards in that index.
Benchmarks of any size work, a block of bounded size at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fm_index import PhraseIndex
from .words import SYMBOLS, find_words, hash_words, rows_of, separator_table, text_parts

BLOCK_CHARS = 1_000_000
SHARD_WORDS = 1 << 19
SHARD_BYTES = 1 << 24


class Phrases:
    """Distinct windows of benchmark items, as numbers in the benchmark's own vocabulary."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        data = "".join(text for _, text in items).encode()
        offsets = np.concatenate(([0], np.cumsum([len(text.encode()) for _, text in items]))).astype(np.int64)
        starts, ends = find_words(np.frombuffer(data, np.uint8), offsets, separator_table(SYMBOLS))
        hashes = hash_words(np.frombuffer(data, np.uint8), starts, ends)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        bounds = rows_of(starts, offsets).tolist()
        owners: dict[tuple[int, ...], set[str]] = {}
        for (name, _), lo, hi in zip(items, bounds[:-1], bounds[1:]):
            words = (numbers[lo:hi] + 1).tolist()
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[k:k + window]), set()).add(name)
        self.owners = [sorted(names) for names in owners.values()]
        self.lengths = np.array([len(words) for words in owners], np.int64)
        self.words = np.array([[0] * (window - len(words)) + list(words) for words in owners], np.int64).reshape(-1, window)
        self.coarse = np.zeros(1 << 16, bool)
        self.coarse[(self.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers from 1; 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int64)
        maybe = np.flatnonzero(self.coarse[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes[maybe]
        out[maybe[known]] = at[known] + 1
        return out


SPANS = "array<struct<word: long, words: long, start: long, end: long>>"
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "words", "start", "end")]))


def merge_spans(spans: list[dict]) -> list[dict]:
    """Join spans that overlap; ``word`` and ``words`` are the first word and how many there are."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["word"]):
        if out and span["word"] < out[-1]["word"] + out[-1]["words"]:
            last = max(out[-1], span, key=lambda s: s["word"] + s["words"])
            out[-1] = out[-1] | {"words": last["word"] + last["words"] - out[-1]["word"], "end": last["end"]}
        else:
            out.append(span)
    return out


def _shard_spans(symbols: np.ndarray, row: np.ndarray, word: np.ndarray, start: np.ndarray, end: np.ndarray, phrases: Phrases):
    """Spans covered by phrases, as (row, span), and the (row, phrase) pairs of one shard."""
    which, at = PhraseIndex(symbols).search(phrases.words, phrases.lengths)
    if not len(at):
        return [], set()
    order = np.argsort(at)
    which, at = which[order], at[order]
    reach = np.maximum.accumulate(at + phrases.lengths[which])
    heads = np.flatnonzero(np.concatenate(([True], at[1:] >= reach[:-1])))
    first, last = at[heads], reach[np.append(heads[1:], len(at)) - 1] - 1
    spans = [(r, dict(zip(("word", "words", "start", "end"), span))) for r, *span in zip(
        row[first].tolist(), word[first].tolist(), (last - first + 1).tolist(), start[first].tolist(), end[last].tolist())]
    return spans, set(zip(row[at].tolist(), which.tolist()))


def _candidates(data: np.ndarray, offsets: np.ndarray, phrases: Phrases, shortest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word counts, and runs of benchmark words that can hold a phrase, each run ended by a zero row.

    Columns: word number, text row, word position, first and past-the-end character.
    """
    starts, ends = find_words(data, offsets, separator_table(SYMBOLS))
    numbers = phrases.number(hash_words(data, starts, ends))
    bounds = rows_of(starts, offsets)
    known = numbers > 0
    new = np.concatenate(([True], ~known[:-1]))[:len(known)]
    new[bounds[:-1][bounds[:-1] < len(known)]] = True
    run = np.cumsum(new) - 1
    at = np.flatnonzero(known & (np.bincount(run, known, len(known))[run] >= shortest)) if len(known) else np.zeros(0, np.int64)
    row = np.searchsorted(bounds, at, "right") - 1
    stop = np.append((at[1:] != at[:-1] + 1) | (row[1:] != row[:-1]), True)[:len(at)]
    spot = np.arange(len(at)) + np.cumsum(stop) - stop
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    columns = []
    for values in (numbers[at], row, at - bounds[row], chars[starts[at]] - chars[offsets[row]], chars[ends[at]] - chars[offsets[row]]):
        column = np.zeros(len(at) + int(stop.sum()), np.int64)
        column[spot] = values
        columns.append(column)
    return np.diff(bounds), columns


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    """Add what this block of phrases finds to the rows' ``items`` and ``spans``."""
    shortest = int(phrases.lengths.min(initial=1 << 30))
    parts: list[pa.RecordBatch] = []
    counts: list[np.ndarray] = []
    kept: list[list[np.ndarray]] = []
    held = rows = 0

    def index() -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        names, spans = {}, {}
        for row, which in (found := _shard_spans(*(np.concatenate(x) for x in zip(*kept)), phrases) if kept else ([], []))[1]:
            names.setdefault(row, set()).update(phrases.owners[which])
        for row, span in found[0]:
            spans.setdefault(row, []).append(span)
        old_items, old_spans = table["items"], table["spans"]
        items = [sorted(names[k] | set(old_items[k].as_py())) if k in names else old_items[k] for k in range(len(table))] if names else old_items
        merged = [merge_spans(spans[k] + old_spans[k].as_py()) if k in spans else old_spans[k] for k in range(len(table))] if spans else old_spans
        columns = {"row": table["row"], "text": table["text"], "n_words": pa.array(np.concatenate(counts)),
                   "items": _lists(items, pa.list_(pa.string())), "spans": _lists(merged, _SPANS)}
        return pa.table(columns).combine_chunks().to_batches()[0]

    for batch in batches:
        for part, data, offsets in text_parts(batch):
            words, columns = _candidates(data, offsets, phrases, shortest)
            if len(columns[0]):
                columns[1][columns[0] > 0] += rows
                kept.append(columns)
            parts.append(part)
            counts.append(words)
            rows += len(part)
            held += len(data)
            if held >= SHARD_BYTES:
                yield index()
                parts, counts, kept, held, rows = [], [], [], 0, 0
    if rows:
        yield index()


def _lists(values, kind: pa.DataType):
    if isinstance(values, pa.ChunkedArray):
        return values.cast(kind)
    return pa.array([v.as_py() if isinstance(v, pa.Scalar) else v for v in values], kind)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about BLOCK_CHARS characters."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").cast("string").alias("text")).where("text is not null and item_id is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(max(1, blocks)):
        own = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(max(1, blocks))) == block)
        yield Phrases([(r.name, r.text) for r in own.toLocalIterator()], window)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find benchmark phrases (``window`` words in a row, or a whole shorter item) in documents.

    Returns, per row of ``docs``: ``row`` (all its columns but text), ``text``,
    ``n_words``, ``items`` (sorted ids of the benchmark items with a phrase in
    the text) and ``spans`` (merged stretches covered by phrases: first word,
    number of words, first and past-the-end character). Words are runs of
    ASCII letters, digits and non-ASCII characters; A-Z count as a-z. Null and
    empty texts have no words; benchmark rows without id or text are ignored.
    Repeated rows are each reported.
    """
    rest = [c for c in docs.columns if c != "text"]
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<string>").alias("items"), F.array().cast(SPANS).alias("spans"))
    for phrases in _blocks(benchmark, window):
        found = found.mapInArrow(partial(_search, phrases=phrases), found.schema)
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Cut benchmark phrases out of documents; same columns as ``docs``.

    A document with nothing but white space left after a cut is dropped;
    documents without a phrase stay as they are.
    """
    found = find_leaks(docs, benchmark, window)
    pieces = F.expr("""array_join(transform(sequence(0, size(spans)), i -> substring(text,
        cast(if(i = 0, 0, spans[i - 1].end) + 1 as int),
        cast(if(i = size(spans), length(text), spans[i].start) - if(i = 0, 0, spans[i - 1].end) as int))), '')""")
    cut = found.withColumn("text", F.when(F.size("spans") > 0, pieces).otherwise(F.col("text"))).where("size(spans) = 0 or text rlike '[^\\s]'")
    return cut.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark phrases, and the items they come from."""
    found = find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")
