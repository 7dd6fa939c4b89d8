"""Round trips through Parquet, CSV and JSON files written here."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reviewkit.plans import exports
from reviewkit.schemas import G_REVIEW, Y_REVIEW
from reviewkit.session import new_run_dir
from reviewkit.sources.files import file_sizes, list_folders, write_sized_parquet


def same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_csv_keeps_every_text_value(spark):
    # Made-up review texts with quotes, separators, line breaks and spaces.
    rows = [("100000000000000000001", "g", 1, 5, 'say "hi", then\nleave'), ("2", "g", None, None, ""),
            ("3", "g", 3, 1, None), ("4", "g", 4, 2, "\t padded  "), ("5", "g", 5, 3, "ünï ☃")]
    df = spark.createDataFrame(rows, exports.CSV_REVIEW)
    out = new_run_dir(spark, "t-csv")
    from reviewkit.sources.files import read_exported_csv, write_csv
    write_csv(df, out)
    back = read_exported_csv(spark, out, exports.CSV_REVIEW)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_parquet_by_state_has_a_folder_per_state(spark, sf001):
    out = new_run_dir(spark, "t-bystate")
    back = exports.export_parquet_by_state(spark, sf001, out_dir=out)
    raw = spark.read.parquet(os.path.join(sf001, "y_business.parquet"))
    assert same_rows(back, raw.select(*back.columns))
    states = {r.state for r in raw.select("state").distinct().collect()}
    assert len(list_folders(spark, f"{out}/y_business")) == len(states)


@pytest.mark.parametrize("max_mb", [0.02, 0.05, 100])
def test_sized_files_stay_under_the_cap(spark, sf001, max_mb):
    out = new_run_dir(spark, "t-sized")
    df = spark.read.schema(G_REVIEW).parquet(os.path.join(sf001, "g_review.parquet"))
    write_sized_parquet(df, out, max_mb)
    sizes = file_sizes(spark, out).values()
    assert max(sizes) <= max_mb * 1e6 and (len(sizes) > 1 or max_mb == 100)
    assert same_rows(spark.read.schema(G_REVIEW).parquet(out), df)


def test_a_row_over_the_cap_is_refused(spark):
    df = spark.range(3).selectExpr("id", "array_join(transform(sequence(1, 2000), x -> sha2(string(x * id), 256)), '') as text")
    with pytest.raises(ValueError, match="a row takes more"):
        write_sized_parquet(df, new_run_dir(spark, "t-sized-row"), max_mb=0.01)


def test_damaged_json_lines_are_counted_not_fatal(spark):
    root = new_run_dir(spark, "t-json")
    good = [{"review_id": f"r{i}", "user_id": "u", "business_id": "b", "stars": 4.0, "useful": 0,
             "funny": 0, "cool": 0, "text": "ok", "date": "2020-01-01 00:00:00"} for i in range(5)]
    lines = [json.dumps(g) for g in good] + ['{"review_id": "cut', "not json at all"]
    spark.createDataFrame([(x,) for x in lines], "value string").repartition(2).write.text(root)
    out = exports.count_corrupt_lines(spark, root, Y_REVIEW, quarantine_dir=root + "_bad").first()
    assert (out.valid_rows, out.corrupt_rows) == (5, 2)
    assert spark.read.parquet(root + "_bad").count() == 2


def test_json_tree_takes_state_from_folder(spark):
    root = new_run_dir(spark, "t-tree")
    df = spark.createDataFrame([("1", None, 5, 4, "a", None, None, "g")], G_REVIEW)
    df.write.json(f"{root}/review-ny")
    df.write.json(f"{root}/deeper/review-tx")
    spark.createDataFrame([("x",)], "value string").write.text(f"{root}/other")
    back = exports.read_review_tree(spark, root)
    assert sorted(r.state for r in back.collect()) == ["ny", "tx"]
    assert {r.user_id for r in back.collect()} == {"1"}


def test_crosswalk_table_is_replaced(spark):
    from reviewkit.sources.stored import StoredTables
    root = new_run_dir(spark, "t-xwalk")
    csv = f"{root}/x.csv"
    spark.createDataFrame([("0", "a", "p1"), ("1", "a", "p1"), ("2", "b", "Sin Valores")],
                          "_c string, business_id string, place_id string").toDF("", "business_id", "place_id") \
        .coalesce(1).write.option("header", "true").option("quoteAll", "true").csv(csv)
    tables = StoredTables(spark, f"{root}/t")
    exports.load_crosswalk_csv(spark, csv, tables)
    out = exports.load_crosswalk_csv(spark, csv, tables)
    assert sorted(map(tuple, out.collect())) == [("a", "p1"), ("a", "p1"), ("b", "Sin Valores")]
    assert out.filter(F.col("place_id").isNull()).count() == 0


def test_feed_payload_json_arrays(spark):
    from reviewkit.schemas import Y_FEED
    from reviewkit.sources.files import read_payloads
    root = new_run_dir(spark, "t-feed")
    # Made-up scraper payloads: one with two items, one empty array, one cut off.
    items = [{"businessId": "b1", "error": False, "reviews": [{"userIDs": "u1", "fechas": "2023-01-02",
                                                                "stars": "5 star rating", "reviews": "ok"}]},
             {"businessId": "b2", "error": True, "reviews": []}]
    for k, text in enumerate([json.dumps(items), "[]", json.dumps(items)[:-5], json.dumps(items, indent=2)]):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{root}/{k}")
    rows = read_payloads(spark, root, Y_FEED).collect()
    assert sorted(r.businessId for r in rows if not r.damaged) == ["b1", "b1", "b2", "b2"]
    assert [(r.businessId, "/2/" in r.file) for r in rows if r.damaged] == [(None, True)]


def test_null_profile_matches_pandas(spark, odd):
    from reviewkit.operators.aggregates import null_profile
    path = os.path.join(odd, "y_business.parquet")
    pdf = spark.read.parquet(path).toPandas()
    got = {r.column_name: (r.position, r.non_null, r.nulls, r.null_pct)
           for r in null_profile(spark.read.parquet(path), "y_business").collect()}
    n = len(pdf)
    for i, c in enumerate(pdf.columns):
        nulls = int(pdf[c].isna().sum())
        assert got[c] == (i + 1, n - nulls, nulls, round(100 * nulls / n, 2))


def test_drop_duplicate_columns(spark):
    from reviewkit.operators.filters import drop_duplicate_columns
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    assert drop_duplicate_columns(df).collect()[0].asDict() == {"a": 1, "b": 2}
    assert drop_duplicate_columns(df, keep_first=1).columns == ["a"]


def test_corrupt_lines_per_file(spark):
    root = new_run_dir(spark, "t-json-files")
    # Made-up damaged line next to a readable one.
    spark.createDataFrame([('{"review_id": "r1"}',), ('{"review_id": ',)], "value string").coalesce(1).write.text(root)
    rows = exports.corrupt_lines_per_file(spark, root, Y_REVIEW).collect()
    assert [(r.corrupt_rows, r.lines) for r in rows] == [(1, 2)]
