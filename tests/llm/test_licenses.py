import re

from reviewkit.llm.licenses import PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def base(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    return len(words), len(at), min(at, default=(None,))[0], max(at, default=(None,))[0], sorted({x for _, x in at})


def test_phrases_and_templates(spark, make_text):
    bsd = TEMPLATES[6][1]
    changed = bsd.replace("and binary", "and also binary").replace("with or without", "with, or even without")
    texts = [None, "", "!", "MIT License", "the mit\n-license! Apache License, apache license", "general public", "license mit license", "mit " * 30 + "license",
             make_text(1, 50) + " " + bsd + " " + make_text(2, 50), make_text(3, 20) + " " + changed, " ".join(bsd.split()[:6]), "GNU General Public License " * 4000, make_text(4, 300)]
    texts += texts[3:5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as uid", "2 as label").repartition(3)
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base) == base(text)
        assert 0 <= r.score <= 1
    assert got[8].found == got[9].found == ["bsd"] and got[8].score == 1 and got[10].found == [] and got[12].score == 0
    assert scan_licenses(docs.limit(0)).count() == 0


def test_scattered_pieces_of_a_template_are_no_license(spark):
    template = next(text for label, text in TEMPLATES if label == "bsd")
    words = template.split()
    scattered = " zebra ".join(" ".join(words[k:k + 3]) for k in range(len(words) - 2))
    changed = " ".join(words[:8] + ["indeed"] + words[8:12] + words[13:])
    docs = spark.createDataFrame([(1, template), (2, scattered), (3, f"x y z {changed} and more"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: (r.found, r.score) for r in scan_licenses(docs).collect()}
    assert found[1] == (["bsd"], 1.0) and found[3][0] == ["bsd"] and 0.8 < found[3][1] < 1
    assert found[2][0] == [] and found[2][1] < 0.5 and found[4] == ([], 0.0)
