import pytest

from reviewkit.llm.sharding import assign_shards, write_shards


@pytest.mark.parametrize("limit", [100, 5000, 10**9])
def test_shards_fit_and_split_no_more_than_needed(spark, make_text, limit):
    rows = [(k, make_text(k, k % 50)) for k in range(600)] + [(900, "y" * 7000), (901, None), (902, ""), (None, "z"), (7, "copy " * 30), (7, "copy " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' as shard").repartition(3)
    got = assign_shards(docs, limit).collect()
    assert len(got) == len(rows)
    size, members = {}, {}
    for r in got:
        assert r.bytes == len((r.row.text or "").encode())
        size[r.shard] = size.get(r.shard, 0) + r.bytes
        members.setdefault(r.shard, set()).add((r.row.doc_id, r.row.text))
    for shard, total in size.items():
        assert {r.shard_bytes for r in got if r.shard == shard} == {total}
        assert total <= limit or len(members[shard]) == 1
        # No shard lies inside another, and each one's parent was too large.
        assert not any(other != shard and other.startswith(shard) for other in size)
        assert not shard or sum(b for other, b in size.items() if other.startswith(shard[:-1])) > limit


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.createDataFrame([(k, "word " * 20) for k in range(100)], "doc_id long, text string")
    write_shards(docs, str(tmp_path / "out"), 1000)
    assert spark.read.parquet(str(tmp_path / "out")).select("row.doc_id").distinct().count() == 100
    assert assign_shards(docs.limit(0)).count() == 0
