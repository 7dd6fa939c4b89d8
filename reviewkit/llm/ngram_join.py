"""Join of documents whose sets of word n-grams are nearly equal.

Documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. The join is exact and never lists the pairs of a group:

1. Each text becomes a sorted array of n-gram hashes. Sizes fall into bands,
   and each band cuts the hash range into more slices than two linked sets
   can differ in, so linked sets agree on a whole slice.
2. Slice hashes are sorted by Spark; sets that share one gather under the
   smallest set of that slice (their lead).
3. The sets under a lead are dealt into tiles by size band. Within a pair of
   tiles, bit counts of hashed bitmaps bound the overlap from above. Only sets
   that this leaves a partner have their arrays sent, and sorted-array
   intersection decides.
4. Tiles return a spanning forest of their links; connected components of
   all of them are the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .staging import stage
from .words import SPACES, as_long, find_words, hash_words, mix, rows_of, separator_table, text_parts

TILE_GRAMS = 1 << 18
LEAST_GRAMS = 64
BROADCAST_ROWS = 1 << 20
_RETRIES = 6


def gram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, end to end, and where each text's begin.

    A text with fewer than n words has its whole word sequence as one gram;
    one without words has an empty set.
    """
    starts, ends = find_words(data, offsets, separator_table(SPACES))
    words = hash_words(data, starts, ends)
    grams = np.zeros(len(words), np.uint64)
    width = len(words) - n + 1
    if width > 0:
        for k in range(n):
            grams[:width] = mix(grams[:width] + words[k:k + width])
    bounds = rows_of(starts, offsets)
    count = np.diff(bounds)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    heads = np.concatenate(([0], np.cumsum(size)))
    flat = grams[np.repeat(bounds[:-1] - heads[:-1], size) + np.arange(heads[-1])]
    for row in np.flatnonzero((count > 0) & (count < n)):
        whole = np.full(1, count[row], np.uint64)
        for word in words[bounds[row]:bounds[row + 1]]:
            whole = mix(whole + word)
        flat[heads[row]] = whole[0]
    return distinct_sorted(flat, heads)


def distinct_sorted(flat: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run of values and drop its repeats."""
    for lo, hi in zip(heads[:-1].tolist(), heads[1:].tolist()):
        flat[lo:hi].sort()
    keep = np.ones(len(flat), bool)
    keep[1:] = flat[1:] != flat[:-1]
    keep[heads[:-1][np.diff(heads) > 0]] = True
    return flat[keep], np.concatenate(([0], np.cumsum(keep)))[heads]


def set_keys(grams: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """One hash for each whole set; equal sets have equal keys."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams))))
    return mix(total[heads[1:]] - total[heads[:-1]] + np.diff(heads).astype(np.uint64)).view(np.int64)


def size_bands(percent: int, longest: int) -> list[tuple[int, int, int]]:
    """(smallest size, most differing grams, slices) of each band.

    Sets of sizes a <= b with similarity p/100 differ in at most
    a * (100 - p) / p grams. Slices are that many plus one, and some more
    where slices may come out empty.
    """
    low = -(-percent // (100 - percent)) if percent < 100 else longest + 1
    bands = []
    while low <= longest:
        high = max(low + low // 2, low + 1)
        differ = (high - 1) * (100 - percent) // percent
        slices = differ + 1
        while differ > 2 and slices * (1 - np.exp(-low / slices)) < (differ + 1) * 1.02 + 1:
            slices += 1 + slices // 64
        bands.append((low, differ, slices))
        low = high
    return bands


def _pick(grams: np.ndarray, heads: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.diff(heads)[rows]
    new = np.concatenate(([0], np.cumsum(size)))
    return grams[np.repeat(heads[:-1][rows] - new[:-1], size) + np.arange(new[-1])], new


def slice_hashes(grams: np.ndarray, heads: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that any two linked, different sets have at least one of in common.

    A set takes the layout of its own band, and of bands below where a smaller
    partner may sit. If a set fills no more slices than may differ, any
    partner with which it shares none is in the same position, so both move on
    to slices cut by another hash. After the last cut they share one common
    hash for the layout. Sets too small for a different partner have none.

    Returns the hashes and the row of the set that each belongs to.
    """
    size = np.diff(heads)
    bands = np.array(size_bands(percent, 2 * int(size.max(initial=0)) + 2), np.int64).reshape(-1, 3)
    lows = bands[:, 0]
    own = np.searchsorted(lows, size, "right") - 1
    partner = -(-size * percent // 100)
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for below in range(len(bands)):
        rows = np.flatnonzero(own >= below)
        if below:
            rows = rows[partner[rows] < lows[own[rows] - below + 1]]
        if not len(rows):
            break
        band = own[rows] - below
        for turn in range(_RETRIES):
            values, at = _pick(grams, heads, rows)
            if turn:
                values, at = distinct_sorted(mix(values + np.uint64(turn)), at)
            row = np.repeat(np.arange(len(rows)), np.diff(at))
            place = ((values >> np.uint64(32)) * bands[band, 2].astype(np.uint64)[row]) >> np.uint64(32)
            new = np.ones(len(values), bool)
            new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            row = row[first]
            layout = (band[row].astype(np.uint64) << np.uint64(40)) + np.uint64(turn << 56)
            hashes.append(mix(np.add.reduceat(mix(values), first) + mix(place[first] + layout)))
            owners.append(rows[row])
            short = np.bincount(row, minlength=len(rows)) <= bands[band, 1]
            rows, band = rows[short], band[short]
            if not len(rows):
                break
        else:
            hashes.append(mix((band.astype(np.uint64) << np.uint64(40)) + np.uint64(_RETRIES << 56)))
            owners.append(rows)
    return np.concatenate(hashes), np.concatenate(owners)


def bitmaps(grams: np.ndarray, heads: np.ndarray) -> pa.Array:
    """A bitmap of each set's hashes, with two to four bits for each gram and 64 at least."""
    bits = 64 << np.ceil(np.log2(np.maximum(np.diff(heads) / 32, 1))).astype(np.int64)
    first = np.concatenate(([0], np.cumsum(bits)))
    row = np.repeat(np.arange(len(bits)), np.diff(heads))
    flags = np.zeros(first[-1], bool)
    flags[first[row] + (grams & (bits[row] - 1).astype(np.uint64)).astype(np.int64)] = True
    return pa.Array.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer((first // 8).astype(np.int32)), pa.py_buffer(np.packbits(flags))])


def _describe(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_parts(batch):
            grams, heads = gram_sets(data, offsets, n)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(heads)), pa.array(set_keys(grams, heads)), bitmaps(grams, heads)],
                                             ["doc_id", "n_shingles", "set", "bitmap"])


def _slices(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(slice, set) rows; a set that the task has met before adds none."""
    seen: set[int] = set()
    for batch in batches:
        for _, data, offsets in text_parts(batch):
            grams, heads = gram_sets(data, offsets, n)
            keys = set_keys(grams, heads)
            fresh = [k for k, key in enumerate(keys.tolist()) if not (key in seen or seen.add(key))]
            hashes, owners = slice_hashes(*_pick(grams, heads, np.array(fresh, np.int64)), percent)
            yield pa.RecordBatch.from_arrays([as_long(hashes), pa.array(keys[fresh][owners])], ["slice", "set"])


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by slice to (lead, set), its own lead included, where a slice has several sets.

    The lead is the slice's smallest set in the batch where the slice begins.
    """
    last, lead = None, 0
    for batch in batches:
        slices, sets = (np.asarray(c) for c in batch.columns)
        if not len(slices):
            continue
        first = np.flatnonzero(np.concatenate(([True], slices[1:] != slices[:-1])))
        least = np.minimum.reduceat(sets, first)
        if slices[0] == last:
            least[0] = lead
        last, lead = slices[-1], least[-1]
        leads = np.repeat(least, np.diff(np.append(first, len(slices))))
        other = leads != sets
        pairs = np.unique(np.stack([np.tile(leads[other], 2), np.concatenate([sets[other], leads[other]])], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["lead", "set"])


def _arrays(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_parts(batch):
            grams, heads = gram_sets(data, offsets, n)
            own = [grams[lo:hi].tobytes() for lo, hi in zip(heads[:-1], heads[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(grams, heads)), pa.array(own, pa.binary())], ["set", "grams"])


def _may_link(size: int, others: np.ndarray, own: np.ndarray, maps: np.ndarray, percent: int) -> np.ndarray:
    """Whether bitmaps leave room for a link: a bit that one set alone has stands for a gram that it alone has."""
    only_own = np.bitwise_count(own & ~maps).sum(1, dtype=np.int64)
    only_other = np.bitwise_count(maps & ~own).sum(1, dtype=np.int64)
    most = np.minimum(size - only_own, others - only_other)
    return 100 * most >= percent * (size + others - most)


def with_partners(size: np.ndarray, maps: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """Which of a tile's sets may link with another one, by size and bitmap.

    Longer bitmaps are folded to the length of the shorter one's. Two sets that
    both have a partner already are not compared.
    """
    words = np.array([len(x) for x in maps])
    near = np.zeros(len(size), bool)
    for width in np.unique(words):
        rows = np.flatnonzero((words >= width) & (words * percent <= width * 200))
        folded = np.stack([np.bitwise_or.reduce(maps[k].reshape(-1, width)) for k in rows])
        for at, i in enumerate(rows[:-1]):
            later = rows[at + 1:]
            open_ = ~near[later] if near[i] else np.ones(len(later), bool)
            if words[i] != width:
                open_ &= words[later] == width
            if side is not None:
                open_ &= side[later] != side[i]
            there = np.flatnonzero(open_)
            there = there[np.minimum(size[i], size[later[there]]) * 100 >= percent * np.maximum(size[i], size[later[there]])]
            there = there[_may_link(size[i], size[later[there]], folded[at], folded[at + 1 + there], percent)]
            if len(there):
                near[i] = near[later[there]] = True
    return near


def _screen_tile(table: pa.Table, percent: int) -> pa.Table:
    """The (lead, set) rows of a tile whose set may have a partner there."""
    side = np.asarray(table["side"])
    maps = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["bitmap"]]
    near = with_partners(np.asarray(table["n_shingles"]), maps, percent, side if side.any() else None)
    kept = table.filter(pa.array(near))
    return pa.table({"lead": pa.array([x["lead"] for x in kept["tile"].to_pylist()], pa.int64()), "set": kept["set"]})


def link_sets(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """A spanning forest of the links among a tile's sorted sets.

    ``side`` marks the two tiles of a pair; then only links across count.
    """
    size = np.array([len(x) for x in sets])
    bits = 64
    while bits < 2 * size.max():
        bits *= 2
    flags = np.zeros((len(sets), bits), bool)
    for k, grams in enumerate(sets):
        flags[k, (grams & np.uint64(bits - 1)).astype(np.int64)] = True
    maps = np.packbits(flags, axis=1).view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        near = np.flatnonzero((np.minimum(size[i], size[i + 1:]) * 100 >= percent * np.maximum(size[i], size[i + 1:]))
                              & (group[i + 1:] != group[i])) + i + 1
        if side is not None:
            near = near[side[near] != side[i]]
        if not len(near):
            continue
        near = near[_may_link(size[i], size[near], maps[i], maps[near], percent)]
        if not len(near):
            continue
        grams = np.concatenate([sets[j] for j in near])
        at = np.searchsorted(sets[i], grams)
        at[at == size[i]] = 0
        heads = np.concatenate(([0], np.cumsum(size[near])[:-1]))
        both = np.add.reduceat((sets[i][at] == grams).astype(np.int64), heads)
        for j in near[100 * both >= percent * (size[i] + size[near] - both)]:
            if group[i] != group[j]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _link_tile(table: pa.Table, percent: int) -> pa.Table:
    keys, side = np.asarray(table["set"]), np.asarray(table["side"])
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
    found = link_sets(sets, percent, side if side.any() else None)
    return pa.table({"a": pa.array([keys[i] for i, _ in found], pa.int64()), "b": pa.array([keys[j] for _, j in found], pa.int64())})


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Deal the sets under each lead into tiles and pair the tiles that can hold links.

    Adds ``tile`` (the pair of tiles) and ``side``. Sets under one lead that
    fit a single tile stay together; else bands are so wide that linked sets
    are in the same band or the next one, and each band has as many tiles as
    its grams need. A set counts as LEAST_GRAMS at least, which bounds a
    tile's sets. Each set is sent once for each tile that it meets, so fewer,
    larger tiles send less.
    """
    weight = F.greatest("n_shingles", F.lit(LEAST_GRAMS))
    total = members.groupBy("lead").agg(F.sum(weight).alias("grams"))
    step = F.lit(float(np.log(100 / percent) * 1.001 + 1e-9))
    banded = members.join(total, "lead").select(
        "lead", "set", F.when(F.col("grams") <= TILE_GRAMS, 0).otherwise((F.log("n_shingles") / step).cast("long") + 1).alias("band"), "n_shingles")
    tiles = banded.groupBy("lead", "band").agg(F.ceil(F.sum(weight) / TILE_GRAMS).alias("tiles"))
    own = banded.join(tiles, ["lead", "band"]).withColumn("own", F.pmod(F.xxhash64("set"), "tiles"))
    reach = own.withColumn("shift", F.explode(F.when(F.col("band") == 0, F.array(F.lit(0))).otherwise(F.array(F.lit(-1), F.lit(0), F.lit(1)))))
    other = tiles.select("lead", (F.col("band")).alias("other_band"), F.col("tiles").alias("others"))
    met = (reach.withColumn("other_band", F.col("band") + F.col("shift")).join(other, ["lead", "other_band"])
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1))))
    here, there = F.struct("band", "own"), F.struct(F.col("other_band").alias("band"), F.col("other").alias("own"))
    return met.select("set", F.struct("lead", F.least(here, there).alias("x"), F.greatest(here, there).alias("y")).alias("tile"),
                      (here > there).cast("int").alias("side"))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, screen: bool = True) -> DataFrame:
    """Group documents linked by n-gram sets with a similarity of percent/100 or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest doc_id reachable by links,
    its own included. Words end at white space and A-Z count as a-z. Null and
    empty texts have an empty set and stand alone; repeated rows and copies
    link with each other. Columns other than doc_id and text are ignored.

    ``screen`` compares bitmaps in a step of its own before any arrays are
    sent. It spares shuffle at low thresholds, where many candidates are
    false, and costs a step at high ones. The result is the same.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(partial(_describe, n=n), "doc_id long, n_shingles long, set long, bitmap binary")
    described = stage(found if screen else found.drop("bitmap"), "sets")
    sets = described.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"))

    slices = texts.select("text").mapInArrow(partial(_slices, n=n, percent=percent), "slice long, set long")
    leads = stage(slices.repartition("slice").sortWithinPartitions("slice")
                  .mapInArrow(_leads, "lead long, set long").distinct(), "leads")

    sized = sets.select("set", "n_shingles")
    if screen:
        marked = (described.select("set", "n_shingles", "bitmap").join(leads.select("set").distinct(), "set", "left_semi")
                  .groupBy("set").agg(F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap")))
        possible = (_tiles(leads.join(sized, "set"), percent).join(marked, "set").groupBy("tile")
                    .applyInArrow(_tile_function(_screen_tile, percent), "lead long, set long"))
        leads = stage(possible.distinct(), "screened")

    wanted = leads.select("set").distinct().join(sets, "set")
    ids = stage(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "wanted")
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    arrays = texts.join(ids, texts["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select("text").mapInArrow(partial(_arrays, n=n), "set long, grams binary")
    tiles = _tiles(leads.join(sized, "set"), percent)
    links = (tiles.join(arrays, "set").groupBy("tile")
             .applyInArrow(_tile_function(_link_tile, percent), "a long, b long"))

    roots = connected_components(links)
    grouped = roots.join(sets, roots["node"] == sets["set"])
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = grouped.join(smallest, "root").select("set", "component_id")
    labels = sets.join(merged, "set", "left").select("set", F.coalesce("component_id", "first_id").alias("component_id"))
    return described.join(labels, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _tile_function(work: Callable[[pa.Table, int], pa.Table], percent: int) -> Callable[[pa.Table], pa.Table]:
    def apply(table: pa.Table) -> pa.Table:
        return work(table, percent)
    return apply


def trigram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 90% alike."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, percent=90, screen=False)


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id, once if its row is repeated.

    Returns the columns of ``docs``. Documents without words have no group and stay.
    """
    groups = near_duplicate_groups(docs, n, percent)
    kept = stage(groups.where("doc_id <=> component_id").groupBy("doc_id").agg(F.count("*").alias("copies")), "kept")
    once, repeated = kept.where("copies = 1"), stage(kept.where("copies > 1"), "repeated")
    if kept.count() <= BROADCAST_ROWS:
        once, repeated = F.broadcast(once), F.broadcast(repeated)

    def rows_in(ids: DataFrame) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")
    return rows_in(once).unionByName(rows_in(repeated).dropDuplicates(["doc_id", "text"]))
