"""Whole-row differences, crosswalk resolution and name matching."""

from reviewkit.operators.joins import match_by_name, new_rows, resolve_place_ids, state_from_address


def test_new_rows_is_null_safe_and_keeps_batch_copies(spark):
    batch = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z"), (3, "z")], "a int, b string")
    target = spark.createDataFrame([(1, "x"), (2, None)], "a int, b string")
    assert sorted(tuple(r) for r in new_rows(batch, target).collect()) == [(3, "z"), (3, "z")]


def test_new_rows_against_empty_target_is_the_batch(spark):
    batch = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "a int, b string")
    empty = spark.createDataFrame([], "a int, b string")
    assert sorted(map(tuple, new_rows(batch, empty).collect()), key=str) == sorted(
        [(1, "x"), (1, "x"), (None, None)], key=str)


def test_repeated_crosswalk_pair_gives_one_row(spark):
    feed = spark.createDataFrame([("p1", "r1"), ("p9", "r2")], "placeId string, review string")
    xw = spark.createDataFrame([("b1", "p1"), ("b1", "p1"), ("b2", "Sin Valores")], "business_id string, place_id string")
    out = sorted(tuple(r) for r in resolve_place_ids(feed, xw).select("review", "business_id").collect())
    assert out == [("r1", "b1")]


def test_match_by_name_is_case_sensitive(spark):
    left = spark.createDataFrame([("SEPHORA",), ("Acme",)], "name string")
    right = spark.createDataFrame([("Sephora",), ("Acme",), ("Acme",)], "name string")
    out = [tuple(r) for r in match_by_name(left, right).collect()]
    assert out == [("Acme", 1, 2, 2)]


def test_state_from_address_rightmost_code_then_longest_name(spark):
    states = [("Kansas", "KS"), ("Arkansas", "AR"), ("New York", "NY"), ("New Jersey", "NJ"), ("York", "YK")]
    rows = [("a, NY 1, NJ 2",), ("somewhere in arkansas",), ("x, NYC",), ("x, NY",), (None,), ("nothing",)]
    df = spark.createDataFrame(rows, "address string")
    got = [(r.state_code, r.method) for r in state_from_address(df, states).collect()]
    assert got == [("NJ", "code"), ("AR", "name"), (None, None), ("NY", "code"), (None, None), (None, None)]


def test_existing_rows_are_two_separate_membership_tests(spark):
    from reviewkit.operators.joins import existing_row_counts, shares_keys
    target = spark.createDataFrame([("b1", "u9"), ("b7", "u1"), ("b8", "u8")], "business_id string, user_id string")
    batch = spark.createDataFrame([("b1", "u1")], "business_id string, user_id string")
    assert existing_row_counts(target, batch, with_user=True) == (1, 1)
    assert shares_keys(target, batch, with_user=False)
    other = spark.createDataFrame([("b5", "u5")], "business_id string, user_id string")
    assert existing_row_counts(target, other, with_user=True) == (0, 0)
    assert not shares_keys(target, other, with_user=True)
