"""Test connected components, PageRank and neighbour search against brute-force references."""

import math
import random
from itertools import pairwise

import pytest

from lakeworks.operators.components import connected_components
from lakeworks.operators.neighbours import neighbours_within
from lakeworks.operators.pagerank import pagerank
from lakeworks.session import setting
from tests.support.brute_force import exact_pagerank
from tests.support.builders import assert_rows, collect_rows, table


def test_connected_components_with_chains_and_hub_across_partitions(spark, many_tasks):
    nodes = random.Random(1).sample(range(-(2**61), 2**61), 900)
    long_chain, short_chain, (hub, *spokes) = nodes[:500], nodes[500:503], nodes[503:]
    edges = [
        *pairwise(long_chain),
        *pairwise(short_chain),
        *((hub, spoke) for spoke in spokes),
        (7, 7),
    ]
    components = (long_chain, short_chain, [hub, *spokes])
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_rows(
        connected_components(table(spark, "a bigint, b bigint", edges * 2)), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["broadcast", "salted"])
def test_pagerank_with_self_loop_and_dangling_node(spark, broadcast_limit):
    edges = [
        ("a", "😀", 3),
        ("a", "a", 1),
        ("a", None, 9),
        ("😀", "\uffee", 2),
        ("😀", "a", 2),
    ]
    edges += [("\uffee", None, 1), ("unreached", "a", 1)]
    edges_df = table(spark, "source string, target string, weight bigint", edges)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        ranks = dict(collect_rows(pagerank(edges_df, tolerance=1e-4)))
    assert ranks == pytest.approx(exact_pagerank(edges, 0.85), rel=1e-4)


def haversine_metres(a: tuple, b: tuple) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("sites_per_cube", [1_000, 12], ids=["sparse", "crowded"])
def test_neighbours_at_pole_antimeridian_and_dense_cluster(spark, sites_per_cube):
    uniform = random.Random(2).uniform
    coordinates = [
        (round(uniform(55, 55.2), 2), round(uniform(10, 10.3), 2)) for _ in range(300)
    ]
    coordinates += [(uniform(89.9, 90), uniform(-180, 180)) for _ in range(15)]
    coordinates += [
        (0, 179.99),
        (0, -179.99),
        (0, 180),
        (0, -180),
        (-40, 0),
        (20, 20),
        (20, 20),
    ]
    points = [(str(point_id), *lat_lon) for point_id, lat_lon in enumerate(coordinates)]
    expected = []
    for point in points:
        neighbours = sorted(
            (haversine_metres(point, other), other[0])
            for other in points
            if other is not point
        )
        neighbours = [neighbour for neighbour in neighbours if neighbour[0] <= 10_000]
        expected.append(
            (
                point[0],
                len(neighbours),
                *(neighbours[0][::-1] if neighbours else (None, None)),
            )
        )
    points_df = table(spark, "id string, lat double, lon double", points)
    assert_rows(neighbours_within(points_df, 10_000, sites_per_cube), expected)
