"""Column functions and filters on small rows built here, odd values included."""

from datetime import date

from pyspark.sql import functions as F

from reviewkit.functions.parse import (
    date_parts, epoch_ms_to_ts, map_codes, normalize_hour, parse_address, parse_display_date,
    parse_star_label, replace_codes,
)
from reviewkit.functions.text import clean_text, slug, split_ws
from reviewkit.operators.filters import (
    exclude_closed, facet_predicate, keyword_predicate, lookback_months, snake_case,
)


def one(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_clean_text_keeps_letters_digits_and_every_white_space(spark):
    # Made-up review snippets with punctuation, accents and odd spaces.
    df = spark.createDataFrame([("Don't GO!! 5-star café",), ("!!!",), (None,),
                                ("A b c　d​e\tf",)], "t string")
    out = one(df, clean_text("t"))
    # U+200B (zero-width space) is not white space, so it is deleted.
    assert out == ["dont go 5star caf", "", None, "a b c　de\tf"]


def test_slug_strips_only_when_asked(spark):
    df = spark.createDataFrame([(" St. Louis Park",)], "c string")
    assert one(df, slug("c", strip=True)) == ["st._louis_park"]
    assert one(df, slug("c")) == ["_st._louis_park"]


def test_parse_address_is_positional(spark):
    rows = [("Acme, 1 Main St, New York, NY 01001",), ("Acme, 1 Main St, Suite 2, New York, NY 01001",),
            ("Acme, 1 Main St",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    city, state, postal = parse_address("a", "Acme")
    got = [tuple(r) for r in df.select(city, state, postal).collect()]
    assert got == [(" New York", "NY", "01001"), (" Suite 2", "New", "York"), (None, None, None),
                   (None, None, None)]


def test_strict_and_lenient_code_maps(spark):
    df = spark.createDataFrame([("WA",), ("PA",), (None,)], "c string")
    m = {"PA": "pennsylvania"}
    assert one(df, map_codes("c", m)) == [None, "pennsylvania", None]
    assert one(df, replace_codes("c", m)) == ["WA", "pennsylvania", None]


def test_epoch_boundary_instant(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(1577836799999,)], "t long")
    month, year, hour = date_parts(epoch_ms_to_ts("t"))
    assert tuple(df.select(year, month, hour).first()) == (2019, 12, 23)


def test_small_parsers(spark):
    df = spark.createDataFrame([("14:05:09", "Jan 5, 2024", "4 star rating"), ("7", "2024-01-05", "n/a"),
                                (None, None, None)], "h string, d string, s string")
    assert one(df, normalize_hour("h")) == [14, 7, None]
    assert one(df, parse_display_date("d")) == [date(2024, 1, 5), None, None]
    assert one(df, parse_star_label("s")) == [4.0, None, None]


def test_split_ws_drops_empty_tokens(spark):
    df = spark.createDataFrame([("  a  b\n",), ("",), (None,)], "t string")
    assert one(df, split_ws("t")) == [["a", "b"], [], []]


def test_exclude_closed_keeps_null_status(spark):
    df = spark.createDataFrame([(1, None), (2, "Permanently closed"), (3, "Open")], "id int, state string")
    assert sorted(one(exclude_closed(df), "id")) == [1, 3]


def test_keyword_filter_respects_the_space(spark):
    df = spark.createDataFrame([("Day Spas",), ("Spa",), ("Event Spaces",), (None,)], "c string")
    kept = df.filter(F.coalesce(keyword_predicate("c", [" spa"], ["space"]), F.lit(False)))
    assert one(kept, "c") == ["Day Spas"]


def test_empty_facet_selection_keeps_all_rows(spark):
    df = spark.createDataFrame([("G", 5.0), ("Y", None), (None, 1.0)], "source string, stars double")
    assert df.filter(facet_predicate({"source": [], "stars": []})).count() == 3
    assert df.filter(facet_predicate({"source": ["G", "Y"], "stars": [5.0]})).count() == 1


def test_lookback_months_cross_year_ends():
    assert lookback_months(date(2024, 1, 5)) == [(2023, 12), (2024, 1)]
    assert lookback_months(date(2024, 3, 8)) == [(2024, 2), (2024, 3)]
    assert lookback_months(date(2024, 3, 9)) == [(2024, 3)]


def test_snake_case():
    assert snake_case("reviewCount") == "review_count"
    assert snake_case("HTMLBody") == "htmlbody"


def test_long_numeric_id_in_json_stays_whole(spark, tmp_path_factory):
    from reviewkit.session import new_run_dir
    from reviewkit.sources.files import read_jsonl
    from pyspark.sql import types as T
    root = new_run_dir(spark, "t-id")
    spark.createDataFrame([('{"user_id": 100000000000000000001}',)], "value string").write.text(root)
    schema = T.StructType([T.StructField("user_id", T.StringType())])
    assert read_jsonl(spark, root, schema).first().user_id == "100000000000000000001"


def test_maps_review_dedupe_before_or_after_cleaning(spark):
    from reviewkit.plans.conform import conform_reviews_g
    raw = spark.createDataFrame(
        [("u", "g1", 1577836700000, 5, "Good!"), ("u", "g1", 1577836700000, 5, "good")],
        "user_id string, gmap_id string, time long, rating int, text string")
    stores = spark.createDataFrame([("g1",)], "business_id string")
    assert conform_reviews_g(raw, stores, years=None).count() == 2
    assert conform_reviews_g(raw, stores, years=None, dedupe="clean").count() == 1


def test_nested_reviews_from_json_text(spark):
    from reviewkit.plans.conform import parse_nested, unwind_g_feed
    from reviewkit.schemas import G_FEED_REVIEW
    # Made-up feed items whose review lists arrive as JSON text.
    raw = spark.createDataFrame(
        [("p1", "2021-01-01T00:00:00Z", '[{"reviewerId": "1", "stars": 5, "text": "ok", "publishedAtDate": "2021-01-01T00:00:00Z"}]'),
         ("p2", "2021-01-01T00:00:00Z", "not json"), ("p3", "2021-01-01T00:00:00Z", None)],
        "placeId string, scrapedAt string, reviews string")
    rows = unwind_g_feed(parse_nested(raw, "reviews", G_FEED_REVIEW)).collect()
    assert [(r.placeId, r.reviewerId, r.stars) for r in rows] == [("p1", "1", 5.0)]


def test_small_filters_and_projection(spark):
    from reviewkit.operators.filters import filter_ids, filter_since, filter_years, project
    df = spark.createDataFrame([("a", 2019, date(2023, 6, 30)), ("b", 2021, date(2023, 7, 1)),
                                ("c", None, None), ("d", 2022, date(2023, 7, 2))],
                               "id string, year int, d date")
    assert sorted(one(filter_ids(df, "id", ["a", "d", "z"]), "id")) == ["a", "d"]
    assert sorted(one(filter_years(df, 2019, 2021), "id")) == ["a", "b"]
    assert sorted(one(filter_since(df, "d", date(2023, 7, 1), inclusive=True), "id")) == ["b", "d"]
    assert sorted(one(filter_since(df, "d", date(2023, 7, 1), inclusive=False), "id")) == ["d"]
    out = project(df, rename={"id": "business_id"}, columns=["source", "business_id"], constants={"source": "Y"})
    assert out.columns == ["source", "business_id"] and set(one(out, "source")) == {"Y"}
