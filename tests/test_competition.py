"""Joins by distance against brute force, and comparisons with competitors."""

import math

from pyspark.sql import functions as F

from reviewkit.operators.geo import within_radius
from reviewkit.plans.competition import competitor_review_sentiment
from reviewkit.plans.reports import assign_state_g
from reviewkit.sources.raw import read_raw


def km(a, b):
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_pairs_within_a_radius_equal_brute_force(spark):
    # Along the 180th meridian, at a pole, in one crowded place, and far from everything.
    centres = [(0, 179.9), (0, -179.9), (89.9, 10), (-90, 0), (40.0, -75.0), (10, 10)]
    points = ([(lat, lon) for lat in (-0.3, 0.0, 0.3) for lon in (179.5, 179.8, -179.8, -179.5, 180, -180)]
              + [(89.8, -170), (89.5, 100), (-89.9, 77), (90, 0)] + [(40 + k / 900, -75 - k / 700) for k in range(300)])
    left = spark.createDataFrame([(k, *map(float, c)) for k, c in enumerate(centres)], "store int, latitude double, longitude double")
    right = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(points)], "place int, latitude double, longitude double")
    for radius in (0.0, 1.0, 30.0, 60.0, 25_000.0):
        got = {(r.store, r.place): r.distance_km for r in within_radius(left, right, radius).collect()}
        want = {(i, j): km(c, p) for i, c in enumerate(centres) for j, p in enumerate(points) if km(c, p) <= radius}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_cells_listed_for_a_join_are_never_broadcast(spark):
    # Both sides are small before each point lists its cells, which the size estimate doesn't count.
    left = spark.range(3).selectExpr("id as store", "40D as latitude", "id * 1D as longitude")
    right = spark.range(3).selectExpr("id as place", "40D as latitude", "id * 1D as longitude")
    near = within_radius(left, right, 1.0)
    assert near.count() == 3 and "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_sentiment_counts_every_distinct_review_of_the_places(spark, sf001):
    out = {r.state_code: r for r in competitor_review_sentiment(spark, sf001).collect()}
    places = read_raw(spark, sf001, "g_business").filter("name = 'Zentrova Beauty' and not (state <=> 'Permanently closed')").select("gmap_id").distinct()
    states = assign_state_g(spark, sf001).filter("state_code is not null").groupBy("gmap_id").agg(F.min("state_code").alias("state_code"))
    reviews = read_raw(spark, sf001, "g_review").filter("text is not null").distinct().join(places, "gmap_id", "left_semi").join(states, "gmap_id")
    want = {r.state_code: r["count"] for r in reviews.groupBy("state_code").count().collect()}
    assert {s: r.reviews_brand for s, r in out.items() if r.reviews_brand} == want
    assert all(r.positive_brand <= r.reviews_brand and r.positive_competitors <= r.reviews_competitors for r in out.values())
