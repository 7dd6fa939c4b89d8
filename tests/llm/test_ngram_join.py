import random
import re

import numpy as np
import pytest

from reviewkit.llm.ngram_join import bitmaps, link_sets, near_duplicate_groups, slice_hashes, with_partners


def brute_force(rows, n, percent):
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[find(k)] = min(doc_id, least.get(find(k), doc_id))
    return sorted((doc_id, len(sets[k]), least[find(k)]) for k, (doc_id, _) in enumerate(rows))


def edited(text, changes, seed):
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_groups_match_brute_force(spark, make_text, n, percent):
    texts = [None, "", " \t ", "one", "One", "one two", "one two", "solo word here", "x" * 50_000]
    for seed in range(40):
        base = make_text(seed, random.Random(seed).choice([4, 9, 12, 15, 20, 40, 90, 300]))
        texts += [base, base.upper()] + [edited(base, k % 4 + 1, 100 * seed + k) for k in range(6)] + [base + " tail", "head " + base]
    for k in range(150):
        texts.append(edited(make_text(1000, 200), k % 9, k))
    random.Random(1).shuffle(texts)
    rows = [(7 * k + 1, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as component_id", "1 as set").repartition(5)
    got = sorted(tuple(r) for r in near_duplicate_groups(docs, n, percent).collect())
    assert got == brute_force(rows, n, percent)


def test_empty_table_and_null_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {3}


def test_linked_sets_share_a_slice():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for _ in range(1500):
            size = int(rng.integers(percent // (100 - percent), 400))
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            spare = (len(a) * (100 - percent)) // percent
            drop = int(rng.integers(0, spare + 1))
            b = np.unique(np.concatenate([a[drop:], rng.integers(0, 2**64, int(rng.integers(0, spare - drop + 1)), np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both):
                hashes = [set(slice_hashes(x, np.array([0, len(x)]), percent)[0].tolist()) for x in (a, b)]
                assert hashes[0] & hashes[1]


def test_tile_links_span_each_group():
    sets = [np.arange(k, k + 40, dtype=np.uint64) for k in (0, 1, 2, 3, 500)]
    assert len(link_sets(sets, 90)) == 3


def test_bitmaps_keep_every_set_with_a_partner():
    rng = np.random.default_rng(5)
    sets = []
    for size in (5, 31, 33, 60, 70, 130, 500, 520, 3000):
        base = rng.integers(0, 1 << 63, size, np.uint64)
        edited = base.copy()
        edited[:size // 10] = rng.integers(0, 1 << 63, size // 10, np.uint64)
        sets += [np.unique(base), np.unique(edited), np.unique(rng.integers(0, 1 << 63, size, np.uint64))]
    heads = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
    maps = [np.frombuffer(x.as_buffer(), np.uint64) for x in bitmaps(np.concatenate(sets), heads)]
    near = with_partners(np.diff(heads), maps, 80)
    linked = {k for pair in link_sets(sets, 80) for k in pair}
    assert linked and all(near[k] for k in linked)
    assert not near[-1]
