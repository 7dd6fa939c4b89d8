"""Linked shops and scrape requests, against plain Python over small tables made up for the test."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from reviewkit.plans.stores import link_stores, plan_next_scrape


def km(a, b):
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def linked(site, maps, max_km):
    """business_id -> (gmap_id, distance) of mutual nearest candidates."""
    def valid(lat, lon):
        return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180
    pairs = {}
    for b, name, *at, _ in site:
        for g, other, lat, lon, _, _ in maps:
            if name and other and name.strip().lower() == other.strip().lower() and valid(*at) and valid(lat, lon):
                far = km(at, (lat, lon))
                if far <= max_km:
                    pairs[b, g] = min(far, pairs.get((b, g), far))
    of_b, of_g = {}, {}
    for (b, g), far in pairs.items():
        of_b[b], of_g[g] = min(of_b.get(b, (far, g)), (far, g)), min(of_g.get(g, (far, b)), (far, b))
    return {b: (g, far) for b, (far, g) in of_b.items() if of_g[g][1] == b}


def test_linked_stores_equal_brute_force(spark, tmp_path):
    site = [(f"b{k:02}", ["Shine", " shine ", "SHINE", "Other"][k % 4], 40 + k * 0.004, -75 + k % 3 * 0.003, k % 5 + 1.0) for k in range(40)]
    site += [("nan", "Shine", float("nan"), -75.0, 3.0), ("far", "Shine", 91.0, -75.0, 3.0), ("tie1", "Twin", 10.0, 10.0, 3.0), ("tie2", "Twin", 10.0, 10.0, 4.0)]
    maps = [(f"g{k % 45:02}", ["shine", "Shine ", "other"][k % 3], 40 + k * 0.0031, -75 + k % 4 * 0.002, None if k % 7 == 0 else k % 4 + 1.5, k if k % 5 else None)
            for k in range(60)]
    maps += [("t2", "twin", 10.0, 10.0, 2.0, 5), ("t1", "twin", 10.0, 10.0, 1.0, 5), ("t1", "twin", 10.0, 10.0, 4.5, 5), ("t1", "twin", 10.0, 10.0, 5.0, None)]
    write(spark, tmp_path, "y_business", site, "business_id string, name string, latitude double, longitude double, stars double")
    write(spark, tmp_path, "g_business", maps, "gmap_id string, name string, latitude double, longitude double, avg_rating double, num_of_reviews long")
    for max_km in (0.0, 0.3, 1.0, 5.0):
        rows = link_stores(spark, str(tmp_path), max_km).collect()
        want = linked(site, maps, max_km)
        assert sorted(r.business_id for r in rows) == sorted(s[0] for s in site)
        assert {r.business_id: r.gmap_id for r in rows if r.gmap_id} == {b: g for b, (g, _) in want.items()}
        assert all(r.distance_km == pytest.approx(want[r.business_id][1], abs=1e-6) for r in rows if r.gmap_id)
        best = {g: max((n is not None, n or 0, a is not None, a or 0, a) for o, _, _, _, a, n in maps if o == g)[4] for g in {m[0] for m in maps}}
        assert all(r.stars_g == best.get(r.gmap_id) for r in rows)
        assert all(r.gap == (None if r.stars_g is None else r.stars_g - r.stars_y) for r in rows)
        twins = {r.business_id: (r.gmap_id, r.stars_g) for r in rows if r.business_id.startswith("tie")}
        assert twins == {"tie1": ("t1", 4.5), "tie2": (None, None)}


def test_shops_on_shared_spots_equal_brute_force(spark, tmp_path):
    rng = random.Random(3)

    def at():
        return 40 + rng.randrange(6) * 0.004, -75 + rng.randrange(3) * 0.004
    site = [(f"b{k:02}", "Shine", *at(), 3.0) for k in range(25)]
    maps = [(f"g{rng.randrange(30):02}", "Shine", *at(), 4.0, 1) for _ in range(50)]
    write(spark, tmp_path, "y_business", site, "business_id string, name string, latitude double, longitude double, stars double")
    write(spark, tmp_path, "g_business", maps, "gmap_id string, name string, latitude double, longitude double, avg_rating double, num_of_reviews long")
    got = {r.business_id: r.gmap_id for r in link_stores(spark, str(tmp_path), 1.0).collect() if r.gmap_id}
    assert got == {b: g for b, (g, _) in linked(site, maps, 1.0).items()} != {}


def test_scrape_requests_follow_the_latest_successful_scrape(spark, tmp_path):
    write(spark, tmp_path, "g_business", [("p1", "Shop", "u2"), ("p1", "Shop", "u1"), ("p2", "Shop", "u3"), ("p3", "shop", "u4"), ("p4", "Shop", "u5")],
          "gmap_id string, name string, url string")
    write(spark, tmp_path, "y_business", [("s1", "Shop"), ("s2", "Shop"), ("s3", "Else")], "business_id string, name string")
    write(spark, tmp_path, "xwalk", [("p1", "c1"), ("p1", "c1"), ("p2", "Sin Valores")], "business_id string, place_id string")
    write(spark, tmp_path, "g_feed", [("c1", "2022-03-01T23:59:59.000Z"), ("c1", "2022-01-01T00:00:00.000Z"), ("c1", "later"), ("p4", "2023-01-01T00:00:00.000Z")],
          "placeId string, scrapedAt string")
    debug = "struct<requestId string, url string, retryCount long, statusCode long, finishedAt string>".replace(" ", ":").replace(",:", ",")
    calls = [("s1", False, "2022-05-05T10:00:00.000Z"), ("s1", True, "2022-06-06T10:00:00.000Z"), ("s1", False, None), ("s2", True, "2022-06-06T10:00:00.000Z")]
    rows = [(b, e, (None, None, None, None, at)) for b, e, at in calls]
    write(spark, tmp_path, "y_feed", rows, f"businessId string, error boolean, debug {debug}")
    out = plan_next_scrape(spark, str(tmp_path), "Shop", "site/", "?new", str(tmp_path / "requests"))
    day = datetime.date
    assert sorted(map(tuple, out.collect()), key=str) == [
        ("G", "p1", "u1", day(2022, 3, 1)), ("G", "p2", "u3", None), ("G", "p4", "u5", None),
        ("Y", "s1", "site/s1?new", day(2022, 5, 5)), ("Y", "s2", "site/s2?new", None)]
    assert spark.read.text(str(tmp_path / "requests")).filter(F.col("value").startswith("{")).count() == 5


def test_every_brand_store_has_one_request(spark, sf001):
    out = plan_next_scrape(spark, sf001)
    assert out.count() == out.select("source", "business_id").distinct().count() > 0
    assert out.filter("since is not null").count() > 0
