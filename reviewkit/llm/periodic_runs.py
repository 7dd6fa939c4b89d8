"""Stretches of a text that repeat themselves word for word.

A run is a stretch with a smallest period of at most half its length that
neither neighbour continues. All runs are found exactly: each has a Lyndon
root, the longest Lyndon word at some position for the order of words or its
reverse. Every such root is extended to both sides by common extensions, which
suffix trees of the text and of its reversal answer in constant time.

Most texts have none. A run repeats some words in a row one period further on,
so only stretches between such repeats go into trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACES, find_words, hash_words, mix, rows_of, separator_table, text_parts

SHORTEST = 12


def suffix_tree(text: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's tree of a text that ends with a symbol of its own.

    Returns the start and end of each node's label (node 0 is the root), and
    the child below a node by ``node * width + symbol``, where ``width`` is
    the largest symbol plus one.
    """
    n, width = len(text), max(text) + 1
    start, end, link, children = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting += 1
        fresh = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(start)
                start.append(i), end.append(n), link.append(0)
                if fresh:
                    link[fresh], fresh = node, 0
            else:
                size = min(end[child], i + 1) - start[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                middle = start[child] + length
                if text[middle] == symbol:
                    length += 1
                    if fresh:
                        link[fresh] = node
                    break
                split = len(start)
                start += [start[child], i]
                end += [middle, n]
                link += [0, 0]
                children[key], children[split * width + symbol], children[split * width + text[middle]] = split, split + 1, child
                start[child] = middle
                if fresh:
                    link[fresh] = split
                fresh = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, children


class CommonExtensions:
    """How far the suffixes at two positions of a text agree.

    A tour of the suffix tree notes, between each leaf and the next one, the
    depth of their lowest common ancestor. For leaves further apart it is the
    least of these, which minima over 2^k leaves in a row give at once.
    """

    def __init__(self, symbols: np.ndarray):
        text = [*symbols.tolist(), 0]
        self.size, width = len(text), max(text) + 1
        start, end, children = suffix_tree(text)
        keys = np.sort(np.fromiter(children, np.int64, len(children)))
        self._first = np.searchsorted(keys // width, np.arange(len(start) + 1)).tolist()
        self._children = [children[key] for key in keys.tolist()]
        self._ends_text = (keys % width == 0).tolist()
        self._label = (np.array(end) - np.array(start)).tolist()
        leaves, depths = self._tour(reverse=False)
        self.rank = self._places(leaves)
        self.reverse_rank = self._places(self._tour(reverse=True)[0])
        self._least = [np.array(depths, np.int32)]
        while 1 << len(self._least) <= self.size:
            half = 1 << (len(self._least) - 1)
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    def _places(self, leaves: list[int]) -> np.ndarray:
        rank = np.empty(self.size, np.int64)
        rank[leaves] = np.arange(self.size)
        return rank

    def _tour(self, reverse: bool) -> tuple[list[int], list[int]]:
        """Suffixes in the order of their symbols, or with that order reversed, and the depths between.
        The end of the text comes first in both."""
        leaves, depths, least, stack = [], [], 0, [(0, 0)]
        while stack:
            node, above = stack.pop()
            least = min(least, above)
            depth, lo, hi = above + self._label[node], self._first[node], self._first[node + 1]
            if lo == hi:
                leaves.append(self.size - depth)
                depths.append(least)
                least = self.size
                continue
            below = self._children[lo:hi]
            if not reverse:
                below.reverse()
            elif self._ends_text[lo]:
                below.append(below.pop(0))
            stack += [(child, depth) for child in below]
        return leaves, depths

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common extension of each pair of different positions."""
        lo, hi = np.sort([self.rank[a], self.rank[b]], 0)
        level = np.frexp(hi - lo)[1] - 1
        out = np.zeros(len(lo), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            out[own] = np.minimum(self._least[k][lo[own] + 1], self._least[k][hi[own] + 1 - (1 << k)])
        return out


def lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each position ends: at the next smaller suffix."""
    order, ends, open_ = rank.tolist(), [0] * len(rank), []
    for i, r in enumerate(order):
        while open_ and order[open_[-1]] > r:
            ends[open_.pop()] = i
        open_.append(i)
    return np.array(ends[:-1], np.int64)


def stretch_runs(symbols: np.ndarray, shortest: int) -> np.ndarray:
    """Start, length and period of every run of a sequence of positive numbers, by start and period."""
    n = len(symbols)
    ahead, back = CommonExtensions(symbols), CommonExtensions(symbols[::-1])
    found = []
    for rank in (ahead.rank, ahead.reverse_rank):
        start = np.arange(n)
        end = lyndon_ends(rank)
        before = back.lengths(n - start, n - end)
        found.append(np.stack([start - before, end + ahead.lengths(start, end) - start + before, end - start], 1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(shortest, 2 * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeating_stretches(words: np.ndarray, bounds: np.ndarray, grams: int) -> list[tuple[int, int]]:
    """Stretches of texts that hold all of their runs.

    In a run, ``grams`` words in a row stand again at most one period later,
    and this goes on for nearly a period at least. So a stretch reaches from
    such words to where they stand next, and repeats further apart than their
    number in the stretch allows don't count.
    """
    count = len(words) - grams + 1
    if count <= 0:
        return []
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = mix(row[:count].astype(np.uint64))
    for k in range(grams):
        keys = mix(keys + words[k:k + count])
    inside = np.flatnonzero(row[:count] == row[grams - 1:])
    order = inside[np.argsort(keys[inside], kind="stable")]
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    at, to = order[again], order[again + 1]
    while len(at):
        # Two cells a word, so that stretches of neighbouring texts stay apart.
        change = np.zeros(2 * len(words) + 1, np.int64)
        np.add.at(change, 2 * at, 1)
        np.add.at(change, 2 * (to + grams) - 1, -1)
        covered = np.concatenate(([False], np.cumsum(change) > 0))
        starts, ends = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
        stretch = np.searchsorted(starts, 2 * at, "right") - 1
        near = to - at < np.bincount(stretch, minlength=len(starts))[stretch] + grams
        if near.all():
            return list(zip((starts // 2).tolist(), ((ends + 1) // 2).tolist()))
        at, to = at[near], to[near]
    return []


def text_runs(words: np.ndarray, bounds: np.ndarray, shortest: int) -> np.ndarray:
    """Start (among all words), length and period of the runs of some texts."""
    found = [np.zeros((0, 3), np.int64)]
    for a, b in repeating_stretches(words, bounds, shortest // 2):
        runs = stretch_runs(np.unique(words[a:b], return_inverse=True)[1] + 1, shortest)
        found.append(runs + np.array([a, 0, 0]))
    return np.concatenate(found)


def _find(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_parts(batch):
            starts, ends = find_words(data, offsets, separator_table(SPACES))
            bounds = rows_of(starts, offsets)
            runs = text_runs(hash_words(data, starts, ends, exact=True), bounds, shortest)
            own = np.searchsorted(runs[:, 0], bounds)
            local = runs[:, 0] - np.repeat(bounds[:-1], np.diff(own))
            lists = pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(local), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]))

            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
            size = ends[kept] - starts[kept] + 1
            heads = np.concatenate(([0], np.cumsum(size)))
            letters = np.append(data, np.uint8(0x20))[np.repeat(starts[kept] - heads[:-1], size) + np.arange(heads[-1])]
            letters[heads[1:] - 1] = 0x20
            edges = heads[np.searchsorted(kept, bounds)]
            text, edges = letters.tobytes(), edges.tolist()
            collapsed = [text[a:max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(np.diff(bounds)), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             ["row", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find the runs of at least ``shortest`` words in every text.

    Returns ``row`` (all columns of ``docs`` but text), ``n_words``, ``runs``
    (start, length and period in words, by start and period) and
    ``collapsed``: the text with one period of each run, words joined by one
    space. Words end at white space and compare exactly. Null and empty texts
    have no words; repeated rows are each reported.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string").alias("text"))
    empty = F.array().cast("array<struct<start: long, length: long, period: long>>")
    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), empty.alias("runs"), F.lit("").alias("collapsed")).schema
    return rows.mapInArrow(partial(_find, shortest=shortest), schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text"))
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")])), "\n")
    best = found.select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"),
                        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = -F.col("best.col1"), F.col("best.period")
    return best.select("doc_id", "n_runs", F.col("best.start").alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
