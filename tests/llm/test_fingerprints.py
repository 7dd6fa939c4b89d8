import pytest
from pyspark.sql import functions as F

from reviewkit.llm.fingerprints import containment, distinct_shingles, fingerprint, merge_by, merged, resemblance


def shingles(text):
    words = text.lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def test_estimates_are_close(spark, make_text):
    rows = []
    for k in range(60):
        a, b = make_text(k, 1500, 5000).split(), make_text(900 + k, 1500, 5000).split()
        rows.append((k, " ".join(a), " ".join(a[:25 * k] + b[25 * k:])))
    df = spark.createDataFrame(rows, "k int, a string, b string").select("*", fingerprint(F.col("a")).alias("fa"), fingerprint(F.col("b")).alias("fb"))
    a, b = F.col("fa"), F.col("fb")
    for r in df.select("a", "b", resemblance(a, b).alias("r"), containment(a, b).alias("c"), distinct_shingles(a).alias("n")).collect():
        x, y = shingles(r.a), shingles(r.b)
        assert r.r == pytest.approx(len(x & y) / len(x | y), abs=0.17)
        assert r.c == pytest.approx(len(x & y) / len(x), abs=0.25)
        assert r.n == pytest.approx(len(x), rel=0.35)


def test_short_empty_and_equal_texts(spark):
    rows = [(None, ""), ("one two", "ONE  two"), ("one two", "two one"), ("", "x"), ("a b c d e f", "a b c d e f")]
    df = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    assert [r[0] for r in df.select(resemblance(F.col("a"), F.col("b"))).collect()] == [1, 1, 0, 0, 1]


def test_parts_merge_into_the_whole(spark, make_text):
    parts = [make_text(k, 400) for k in range(5)]
    df = spark.createDataFrame([(1, p) for p in parts] + [(2, "")], "site int, text string").select("site", fingerprint(F.col("text")).alias("fingerprint"))
    got = merge_by(df, "site").collect()
    rows = [r.fingerprint for r in df.where("site = 1").collect()]
    assert len(got) == 1 and got[0].fingerprint == sorted(set().union(*rows))[:128]
    two = spark.createDataFrame([(rows[0], rows[1])], "a array<long>, b array<long>")
    assert two.select(merged(F.col("a"), F.col("b"))).first()[0] == sorted({*rows[0], *rows[1]})[:128]
