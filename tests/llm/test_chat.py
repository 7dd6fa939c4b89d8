from pyspark.sql import functions as F

from reviewkit.llm.chat import escaped, format_conversations, formatted_text, learned_text, read_turns, unescaped

# All turns here are made up for the tests.
TEXTS = ["", "hi", "<turn user>", "</turn>\n", "\\", "\\\\l", "\\l<\\g>", "a\\<b\\\\>c", "### Assistant: </turn>", "été 🙂\n\n", "x" * 50_000]


def test_escapes_are_reversible(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", escaped(F.col("t")).alias("e")).select("*", unescaped(F.col("e")).alias("u"))
    for r in df.collect():
        assert r.u == r.t and "<" not in r.e and ">" not in r.e


def test_conversations_read_back(spark):
    roles = ["user", "assistant"]
    rows = [(1, k, roles[k % 2], t) for k, t in enumerate(TEXTS + ["last"])] + [
        (2, 1, "assistant", "b"), (2, 0, "user", "a"), (3, 0, "assistant", "too early"), (4, 0, "system", "s"), (4, 1, "user", None), (4, 2, "assistant", "z"),
        (5, 0, "user", "same"), (5, 0, "user", "same"), (None, None, None, None), (6, 0, "user>", "<")]
    df = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as segments").repartition(4))
    got = {r.conv_id: r for r in df.select("*", learned_text(F.col("segments")).alias("learned"), read_turns(formatted_text(F.col("segments"))).alias("turns")).collect()}
    for conv in (1, 2, 3, 4, 5, None, 6):
        own = sorted((t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert [tuple(t) for t in got[conv].turns] == [(r, x) for _, r, x in own]
        assert got[conv].learned == "".join(x for _, r, x in own if r == "assistant")
    assert {k for k, r in got.items() if r.valid} == {1, 2, 4}
