"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from reviewkit.operators.filters import month_predicate
from reviewkit.operators.geo import nearest_points
from reviewkit.operators.joins import new_rows
from reviewkit.plans import history, reports
from reviewkit.plans.loading import stored_slice
from reviewkit.plans.scoring import stored_reviews
from reviewkit.session import new_run_dir
from reviewkit.sources.raw import read_raw
from reviewkit.sources.stored import StoredTables

PAIRWISE = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_brand_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(history.brand_reviews(spark, sf001))
    assert "EqualTo(name,Zentrova Beauty)" in text
    g_review_schema = [ln for ln in text.splitlines() if "ReadSchema" in ln and "gmap_id" in ln and "time" in ln]
    assert g_review_schema and all("pics" not in ln and "resp" not in ln for ln in g_review_schema)
    assert not any(p in text for p in PAIRWISE)


def test_stored_table_reads_only_batch_months(spark, sf001):
    tables = StoredTables(spark, new_run_dir(spark, "t-plan"))
    history.load_reviews_g(spark, sf001, tables=tables)
    batch = tables.read("review_g").filter("year = 2020 AND month = 3")
    filters = [ln for ln in plan(stored_slice(tables, "review_g", batch)).splitlines() if ln.startswith("PartitionFilters")]
    assert filters and all("year" in ln and "month" in ln for ln in filters)


def test_scoring_reads_only_its_months(spark, sf0001):
    tables = StoredTables(spark, new_run_dir(spark, "t-plan-scoring"))
    history.load_reviews_g(spark, sf0001, tables=tables)
    filters = [ln for ln in plan(stored_reviews(tables).filter(month_predicate([(2020, 3)]))).splitlines() if ln.startswith("PartitionFilters")]
    assert filters and all("year" in ln and "month" in ln for ln in filters)


def test_row_difference_and_nearest_points_use_equi_joins(spark, sf001):
    batch = read_raw(spark, sf001, "y_review")
    assert not any(p in plan(new_rows(batch, batch)) for p in PAIRWISE)
    near = nearest_points(read_raw(spark, sf001, "y_business"), read_raw(spark, sf001, "gazetteer"), within_km=100)
    text = plan(near)
    assert not any(p in text for p in PAIRWISE) and "BroadcastHashJoin" in text


def test_review_volume_aggregates_before_joining(spark, sf001):
    text = plan(reports.brand_review_volume_y(spark, sf001))
    assert text.count("HashAggregate") >= 4 and not any(p in text for p in PAIRWISE)
