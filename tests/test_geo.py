"""Nearest gazetteer point against a brute-force search."""

import math
import random

from reviewkit.operators.geo import nearest_points


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(3)
    points = [(i, rnd.uniform(25, 49), rnd.uniform(-124, -67), f"S{i % 7}") for i in range(300)]
    points.append((1000, points[0][1], points[0][2], "TIE"))  # same place as point 0: ties go to 0
    queries = [(rnd.uniform(25, 49), rnd.uniform(-124, -67)) for _ in range(60)]
    queries += [(points[0][1], points[0][2]), (-40.0, 150.0), (89.9, 10.0)]  # far from every point
    pdf = spark.createDataFrame(points, "point_id long, latitude double, longitude double, state string")
    qdf = spark.createDataFrame(queries, "latitude double, longitude double")
    got = {(r.latitude, r.longitude): (r.point_id, r.distance_km) for r in nearest_points(qdf, pdf).collect()}
    for q in queries:
        best = min(points, key=lambda p: (haversine(q, (p[1], p[2])), p[0]))
        assert got[q][0] == best[0]
        assert abs(got[q][1] - haversine(q, (best[1], best[2]))) < 1e-6
    within = {(r.latitude, r.longitude): r.point_id for r in nearest_points(qdf, pdf, within_km=100).collect()}
    for q in queries:
        best = min(points, key=lambda p: (haversine(q, (p[1], p[2])), p[0]))
        expect = best[0] if haversine(q, (best[1], best[2])) <= 100 else None
        assert within[q] == expect
