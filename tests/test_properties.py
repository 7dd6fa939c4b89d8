"""Property checks of the whole-row difference against a Python model."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewkit.operators.joins import new_rows

ROW = st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "x", "y"]))


@settings(max_examples=15, deadline=None)
@given(batch=st.lists(ROW, max_size=12), target=st.lists(ROW, max_size=12))
def test_new_rows_is_batch_minus_stored_keys(spark, batch, target):
    schema = "a int, b string"
    got = Counter(map(tuple, new_rows(spark.createDataFrame(batch, schema),
                                      spark.createDataFrame(target, schema)).collect()))
    stored = set(target)
    want = Counter(r for r in batch if r not in stored)
    assert got == want
