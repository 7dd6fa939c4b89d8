"""Text quality by gradient-boosted trees over statistics of whole documents.

Statistics are sorted into a few bins each, trees of fixed depth are grown from
histograms of the bins, and all trees lie in flat arrays, so that numpy walks
every document through a level of a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SPACES, find_words, hash_words, mix, rows_of, separator_table, text_parts

SAMPLE_DOCS = 20_000
BINS = 64
STATISTICS = ["characters", "letters", "capitals", "digits", "spaces", "lines", "stops", "symbols", "other_bytes", "entropy",
              "words", "word_bytes", "word_spread", "short_words", "long_words", "plain_words", "distinct_words", "commonest_word", "repeated_trigrams"]


class TreeModel(NamedTuple):
    """Bin edges of each statistic; statistic and bin to split at for each tree's inner nodes, level by level; and values of its leaves."""

    edges: np.ndarray
    split: np.ndarray
    at: np.ndarray
    leaf: np.ndarray
    base: float


def _byte_kinds() -> np.ndarray:
    """A column of flags for each kind of byte: letters, capitals, digits, spaces, lines, stops, symbols, beyond ASCII."""
    kinds = np.zeros((256, 8))
    for kind, members in enumerate([range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), SPACES, b"\n", b".,;:!?'\"-()"]):
        kinds[list(members), kind] = 1
    kinds[:128, 6] = kinds[:128].sum(1) == 0
    kinds[128:, 7] = 1
    return kinds


_KINDS = _byte_kinds()


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; zeros for an empty one."""
    texts = len(offsets) - 1
    row = np.repeat(np.arange(texts), np.diff(offsets))
    counts = np.bincount(row * 256 + data, minlength=256 * texts).reshape(texts, 256)
    size = np.diff(offsets)
    share = _share(counts, size[:, None])
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(1)

    starts, ends = find_words(data, offsets, separator_table(SPACES))
    bounds = rows_of(starts, offsets)
    own, length = np.diff(bounds), (ends - starts).astype(float)
    word_row = np.repeat(np.arange(texts), own)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_row, values, texts)
    mean = _share(total(length), own)
    spread = np.sqrt(np.maximum(_share(total(length ** 2), own) - mean ** 2, 0))
    odd = np.concatenate(([0], np.cumsum(_KINDS[data, 6])))
    plain = odd[ends] == odd[starts]
    words = hash_words(data, starts, ends)
    keys, times = np.unique(mix(word_row.astype(np.uint64)) + words, return_inverse=True, return_counts=True)[1:]
    first = np.bincount(word_row, 1 / times[keys], texts) if len(words) else np.zeros(texts)
    most = np.zeros(texts)
    np.maximum.at(most, word_row, times[keys] if len(words) else np.zeros(0))
    grams = mix(mix(words[:-2]) + mix(words[1:-1] + np.uint64(1)) + words[2:] + mix(word_row[2:].astype(np.uint64)))[word_row[:-2] == word_row[2:]]
    gram_row = word_row[2:][word_row[:-2] == word_row[2:]]
    number, often = np.unique(grams, return_inverse=True, return_counts=True)[1:]
    again = np.bincount(gram_row, often[number] > 1, texts) if len(grams) else np.zeros(texts)
    return np.column_stack([np.log1p(size), _share(counts @ _KINDS, size[:, None]), entropy, np.log1p(own), mean, spread, _share(total(length <= 2), own),
                            _share(total(length > 12), own), _share(total(plain), own), _share(first, own), _share(most, own), _share(again, own - 2)])


def _bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, "right") for e, v in zip(edges, values.T)], 1)


def train_trees(values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 2.0) -> TreeModel:
    """Boost trees for the log odds of label 1. Without rows of both labels there are no trees, only the labels' own share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    inner, wide = (1 << depth) - 1, values.shape[1]
    if len(labels) == 0 or labels.min() == labels.max():
        return TreeModel(np.zeros((wide, BINS - 1)), np.zeros((0, inner), np.int64), np.zeros((0, inner), np.int64), np.zeros((0, inner + 1)), base)
    edges = np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T
    bins = _bins(edges, values)
    cells = bins + np.arange(wide) * BINS
    split, at, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS), np.zeros((trees, inner + 1))
    odds = np.full(len(labels), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            count = 1 << level
            place = (node[:, None] * (wide * BINS) + cells).ravel()
            g, h = (np.bincount(place, np.repeat(x, wide), count * wide * BINS).reshape(count, wide, BINS).cumsum(2) for x in (slope, bend))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge)
            gain[(h < 1) | (h_all - h < 1)] = 0
            best = gain.reshape(count, -1).argmax(1)
            nodes = count - 1 + np.arange(count)
            split[tree, nodes] = best // BINS
            at[tree, nodes] = np.where(gain.reshape(count, -1)[np.arange(count), best] > 1e-6, best % BINS, BINS)
            node = 2 * node + (bins[np.arange(len(node)), split[tree, nodes][node]] > at[tree, nodes][node])
        leaf[tree] = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + ridge)
        odds += leaf[tree, node]
    return TreeModel(edges, split, at, leaf, base)


def tree_scores(model: TreeModel, values: np.ndarray) -> np.ndarray:
    """Probability of label 1."""
    bins, odds, rows = _bins(model.edges, values), np.full(len(values), model.base), np.arange(len(values))
    for split, at, leaf in zip(model.split, model.at, model.leaf):
        node = np.zeros(len(values), np.int64)
        while len(node) and node[0] < len(split):
            node = 2 * node + 1 + (bins[rows, split[node]] > at[node])
        odds += leaf[node - len(split)]
    return 1 / (1 + np.exp(-odds))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_parts(batch):
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(list(statistics(data, offsets)), pa.list_(pa.float64()))], ["quality", "statistics"])


def _score(batches: Iterator[pa.RecordBatch], model: TreeModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_parts(batch):
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(tree_scores(model, statistics(data, offsets)))], ["row", "score"])


def train_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> TreeModel:
    """Learn ``quality`` (0 or 1) of up to ``sample_docs`` labelled documents, chosen by a hash of their id.

    Labels without a document, null labels and null ids are passed over.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("id"), "id", "quality").limit(sample_docs))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    found = texts.select("quality", "text").mapInArrow(_measure, "quality int, statistics array<double>").toArrow()
    order = sorted(zip(found["quality"].to_pylist(), found["statistics"].to_pylist()))
    return train_trees(np.array([s for _, s in order], float).reshape(-1, len(STATISTICS)), np.array([q for q, _ in order], float))


def score_quality(docs: DataFrame, model: TreeModel) -> DataFrame:
    """Score every text: ``row`` (all columns of ``docs`` but text) and ``score``, the probability of label 1.

    Null texts count as empty, and empty texts are scored like any other.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_score, model=model), rows.select("row", F.lit(0.0).alias("score")).schema)


def held_out() -> Column:
    """Whether a document's label is left out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    found = score_quality(docs, train_quality(docs, labels)).select("row.doc_id", "score")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
