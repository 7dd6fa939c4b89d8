import random
import re

from reviewkit.llm.personal_data import KINDS, field_spans, find_personal_data, mask_personal_data, passes_luhn, pattern_spans, train_personal_data

# All addresses and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def test_patterns_match_plain_search():
    rng = random.Random(4)
    pieces = ["a@b.co", "@", "x.", "1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-2030", "+", "-", ".", " ", "9", "256.1.1.1", "b@c", "é", "4111-1111-1111-1111", "0"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert pattern_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "+1" + " " * 200_000, "1." * 100_000, "@" * 200_000):
        pattern_spans(text)


def test_field_adds_spans_and_keeps_base(spark):
    rng = random.Random(2)
    rows = []
    for k in range(300):
        n = lambda d: "".join(str(rng.randrange(10)) for _ in range(d))
        rows.append((k, rng.choice([f"word +1 ({n(3)}) {n(3)}-{n(4)} word", f"mail u{n(2)}@h{n(1)}.example.com now", f"year {n(4)} and {n(2)} of {n(3)}-{n(2)}", f"at 10.{n(2)}.1.{n(1)} up"])))
    odd = [(900, None), (901, ""), (902, "no data"), (903, "call (555) 010-2030 now"), (904, "in 2019, 14 of 200 items"), (904, "7 " * 60_000)]
    docs = spark.createDataFrame(rows + odd, "row long, text string").selectExpr("row as doc_id", "text", "1 as spans")
    weights = train_personal_data(docs)
    assert field_spans("call (555) 010-2030 now", weights) == [("phone", 5, 19)]
    got = {r.row.doc_id: r.spans for r in find_personal_data(docs, weights).where("row.doc_id < 904").collect()}
    for doc_id, text in rows:
        assert [(s.kind, s.start, s.end) for s in got[doc_id] if s.base] == plain(text)
    assert [(s.kind, s.base) for s in got[903]] == [("phone", False)] and got[900] == got[901] == got[902] == []
    masked = mask_personal_data(docs, weights)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    text = {r.doc_id: r.text for r in masked.where("doc_id between 900 and 903").collect()}
    assert text == {900: None, 901: "", 902: "no data", 903: "call [PHONE] now"}
    assert find_personal_data(docs.limit(0), weights).count() == 0
