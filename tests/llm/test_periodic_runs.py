import random

import numpy as np

from reviewkit.llm.periodic_runs import find_runs, stretch_runs


def plain_runs(words, shortest):
    """Every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_runs_of_short_sequences_equal_plain_search():
    rng = random.Random(1)
    for trial in range(1500):
        words = [rng.randint(1, rng.choice((1, 2, 3))) for _ in range(rng.randint(1, 40))]
        shortest = rng.choice((2, 4, 12))
        assert stretch_runs(np.array(words), shortest).tolist() == [list(r) for r in plain_runs(words, shortest)], words


def test_texts_with_odd_rows(spark):
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, " \t "), (3, "one"), (4, "ab  ab\nab " * 4), (5, "la " * 3000), (6, "é ü é ü " * 5 + "end"), (6, "é ü é ü " * 5 + "end")]
    for doc_id in range(7, 400):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(80))]
        at, period = rng.randrange(len(words) + 1), rng.randrange(1, 9)
        words[at:at] = (words[at:at + period] or ["x"]) * rng.randrange(1, 12)
        rows.append((doc_id, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'x' as runs").repartition(3)
    got = sorted((r.row.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect())
    want = []
    for doc_id, text in rows:
        words = (text or "").split()
        runs = plain_runs(words, 12) if doc_id != 5 else [(0, 3000, 1)]
        want.append((doc_id, len(words), runs, collapsed(words, runs)))
    assert got == sorted(want)
    assert find_runs(docs.limit(0)).count() == 0
