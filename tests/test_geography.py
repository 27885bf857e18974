"""Clusters of nearby points and connected components against brute force, on made-up places."""

import math
import random

from platewatch.operators.components import components
from platewatch.plans.geography import nearby_clusters


def kilometres(a, b):
    (lat_a, long_a), (lat_b, long_b) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((long_b - long_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


def joined(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(1, 70)] + [(200, rng.randrange(201, 260)) for _ in range(90)] + [(300, 300), (90, 80), (90, 80)]
    found = dict(components(spark.createDataFrame(links, "a int, b int")).collect())
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert found == joined(ids, [p for p in links if p[0] != p[1]])
    assert components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_clusters_equal_brute_force(spark):
    """Chains, crowds on one spot, both sides of the date line and of a pole, and two kinds in one place."""
    rng = random.Random(7)
    places = [(36.1 + 0.004 * i, -115.2) for i in range(12)] + [(36.3, -115.0)] * 30
    places += [(10.0, 179.9995), (10.0, -179.9995), (89.9999, 0.0), (89.9999, 180.0)]
    places += [(36.1 + rng.gauss(0, 0.02), -115.1 + rng.gauss(0, 0.02)) for _ in range(220)]
    rows = [(f"b{i:03}", kind, *p) for i, p in enumerate(places) for kind in ((0, 1) if i % 5 == 0 else (i % 3,))]
    points = spark.createDataFrame(rows + [("none", 0, None, 1.0)], "id string, kind int, latitude double, longitude double")
    near = [((a[1], a[0]), (b[1], b[0])) for a in rows for b in rows if a[1] == b[1] and a[0] < b[0] and kilometres(a[2:], b[2:]) <= 0.5]
    want = joined([(r[1], r[0]) for r in rows], near)
    found = {(r.kind, r.id): r for r in nearby_clusters(points).collect()}
    assert {k: r.cluster_id for k, r in found.items()} == {k: v[1] for k, v in want.items()}
    sizes = list(want.values())
    assert all(r["size"] == sizes.count(want[k]) for k, r in found.items())
