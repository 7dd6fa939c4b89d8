import random
import re

import numpy as np

from reviewkit.llm import decontaminate
from reviewkit.llm.decontaminate import find_leaks, remove_leaks
from reviewkit.llm.fm_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for name, item in items:
            phrase = words(item)
            for k in range(max(1, len(phrase) - window + 1) if phrase else 0):
                part = phrase[k:k + window]
                for at in range(len(own) - len(part) + 1):
                    if own[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found.add(str(name))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out)


def planted(make_text):
    items = [(k, make_text(k, random.Random(k).choice([1, 3, 9, 10, 11, 30]), 3000).replace(" ", ". ")) for k in range(5, 40)]
    items += [(90, items[9][1]), (91, None), (92, ""), (93, "..."), (94, "été à Zürich")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, items[8][1].upper()), (4, "x été, à zürich y"), (5, "ab " * 3000)]
    for k in range(60):
        rng = random.Random(k)
        text = make_text(500 + k, rng.randrange(1, 300), 3000).split(" ")
        for _ in range(k % 3):
            at = rng.randrange(len(text) + 1)
            text[at:at] = (rng.choice(items[:34])[1]).split(" ")[:rng.choice([5, 12, 99])]
        docs.append((10 + k, "\n".join(text)))
    return docs + docs[20:24], items


def test_leaks_match_brute_force(spark, make_text, monkeypatch):
    docs, items = planted(make_text)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as items", "2 as row").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for chars in (1_000_000, 700):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
        got = [(r.row.doc_id, r.n_words, sum(s.words for s in r.spans), r["items"]) for r in find_leaks(frame, bench).collect()]
        assert sorted((a, b, c, sorted(d)) for a, b, c, d in got) == brute_force(docs, items)


def test_removal_leaves_clean_text_alone(spark, make_text):
    docs, items = planted(make_text)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("text", "doc_id", "'k' as spans")
    out = remove_leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert out.columns == frame.columns
    left = {}
    for r in out.collect():
        left.setdefault(r.doc_id, r.text)
    clean = {d for d, _, hit, _ in brute_force(docs, items) if not hit}
    assert all(left[d] == t for d, t in docs if d in clean)
    assert 3 not in left and left[4] == "x  y"


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, bench).count() == 0
    assert find_leaks(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), bench).first().n_words == 2


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 4, 3000)
    symbols[-1] = 0
    phrases = np.array([[0, 1, 2], [1, 1, 1], [0, 0, 3], [3, 2, 1], [9, 9, 9]])
    which, at = PhraseIndex(symbols).search(phrases, np.array([2, 3, 1, 3, 3]))
    text = "".join(map(str, symbols))
    want = {(k, m.start()) for k, p in enumerate(["12", "111", "3", "321"]) for m in re.finditer(f"(?={p})", text)}
    assert set(zip(which.tolist(), at.tolist())) == want and len(at) == len(want)
