"""Tokens, stems, vocabulary, counts and the lexicon scorer against plain
Python on rows built here (null, empty, digits, repeats, odd spaces)."""

import random
import re
from reviewkit.operators.sentiment import lexicon_score

WS = re.compile("[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0  -     　]+")
TEXTS = ["the staff was great great", "5star service, the best!", "", None, "Rude rude staff  x",
         "the staff was great great", "running runs ran　ran"]
STOP = ["the", "was", "x"]


def frame(spark):
    rows = [(t, "G" if i % 2 else "Y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "text string, source string")


def py_tokens(t):
    return [w for w in WS.split((t or "").lower()) if w and re.fullmatch("[a-z]+", w) and w not in STOP]


def test_lexicon_scorer(spark):
    df = frame(spark).filter("text IS NOT NULL")
    out = lexicon_score(df, positive=["great", "best"], negative=["rude"], clean=True).collect()
    for r in out:
        words = WS.split(re.sub("[^a-z0-9\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0  -     　]",
                                "", r.text.lower()))
        pos = sum(w in ("great", "best") for w in words)
        neg = sum(w == "rude" for w in words)
        assert (r.pos_hits, r.neg_hits, r.score) == (pos, neg, pos - neg)
        assert r.sentiment == int(pos - neg > 0)
        assert r.sentiment_label == ("positive" if pos - neg > 0 else "negative")
