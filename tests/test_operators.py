"""Compare the distributed algorithms with brute-force results on skewed and degenerate inputs."""

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from lauter.operators.components import connected_components
from lauter.operators.nearest import find_nearest_other_site
from lauter.operators.ordering import lower_medians, sort_rows
from lauter.operators.similar import find_similar_texts
from lauter.queries.places import nearest_brewery
from lauter.reports.matching import similar_names
from tests.helpers import make_df, make_listing, collect_rows, run_sql, make_silver_df


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_sorts_by_code_point_with_nulls_first(spark):
    texts = [None, "", "Z", "a", "z", "é", "\uff21", "\U0001f37a"]
    df = make_df(spark, ({"text": text} for text in reversed(texts)), "text string")
    assert [row.text for row in sort_rows(df, ["text"]).collect()] == texts


def test_medians_of_groups_spanning_partitions(spark, many_tasks):
    rng = random.Random(1)
    sizes = {"hot": 3000, "one": 1, "two": 2, "odd": 7, None: 4}
    rows = [
        {"key": key, "x": rng.uniform(-9, 9), "y": float(rng.random() < 0.9)}
        for key, size in sizes.items()
        for _ in range(size)
    ]
    df = make_df(spark, rows, "key string, x double, y double")
    assert set(collect_rows(lower_medians(df, ["key"], ["x", "y"]))) == {
        (
            key,
            size,
            *(
                statistics.median_low(r[c] for r in rows if r["key"] == key)
                for c in "xy"
            ),
        )
        for key, size in sizes.items()
    }


def test_connected_components_of_chain_star_and_small_graphs(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr("lauter.operators.components._FEW_EDGES", 20)
    groups = [range(0, 3000), range(3000, 5000), range(5000, 5002), range(5002, 5003)]
    edges = [(node, node + 1) for node in groups[0][:-1]] + [
        (4000, node) for node in groups[1]
    ]
    edges += [(5000, 5001), (5001, 5000), (5000, 5001), (5002, 5002)]
    graph = make_df(
        spark,
        ({"source": a, "target": b} for a, b in edges),
        "source long, target long",
    )
    components = defaultdict(list)
    for node, component in connected_components(graph).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == [list(group) for group in groups]
    assert all(component in nodes for component, nodes in components.items())


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(min(previous[j] + (x != y), previous[j + 1] + 1, costs[j] + 1))
    return costs[-1]


@pytest.mark.parametrize(
    "max_edits, comparisons", [(2, 64), (2, 1), (1, 1), (3, 4), (0, 1)]
)
def test_similar_texts_finds_every_pair(spark, max_edits, comparisons):
    rng = random.Random(2)
    texts = set()
    for text in ["a", "abab🍺", "aaaaaaaaa", "mill brewing co"] * 45:
        for _ in range(rng.randint(0, 3)):
            offset = rng.randint(0, len(text))
            suffix = text[offset + rng.randint(0, 1) :]
            text = text[:offset] + rng.choice(["", "a", "b", "é", "🍺"]) + suffix
        texts.add(text)
    texts |= {f"the old mill brewery no. {rng.randrange(10**4)} ltd" for _ in range(40)}
    rows = [{"scope": "here", "text": text} for text in texts] + [
        {"scope": "there", "text": "ab"}
    ]
    pairs = find_similar_texts(
        make_df(spark, rows, "scope string, text string"), max_edits, comparisons
    )
    distances = (
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(texts), 2)
    )
    actual = sorted(
        (*sorted([row.text_a, row.text_b]), row.edits) for row in pairs.collect()
    )
    assert actual == [entry for entry in distances if entry[2] <= max_edits]


def test_high_frequency_name_yields_each_pair_once(spark):
    names = ["Mill Ales"] * 600 + ["Mill Ale"] * 3 + ["Other"]
    rows = [
        make_listing(f"id{n}", name=name, city="Lornby") for n, name in enumerate(names)
    ]
    pairs = similar_names(make_silver_df(spark, rows * 2))
    assert dict(pairs.groupBy("edits").count().collect()) == {
        0: math.comb(600, 2) + 3,
        1: 1800,
    }


def assert_nearest(result, sites):
    sites = sorted(set(sites))
    ids = np.array([site[0] for site in sites])
    lon, lat = np.radians([site[1:] for site in sites]).T
    actual = sorted(result.collect(), key=lambda row: row[:3])
    assert [row[:3] for row in actual] == sites
    for index, row in enumerate(actual):
        lon_term = (
            np.cos(lat) * np.cos(lat[index]) * np.sin((lon - lon[index]) / 2) ** 2
        )
        haversine = np.minimum(np.sin((lat - lat[index]) / 2) ** 2 + lon_term, 1)
        km = np.where(ids == row[0], math.inf, 2 * 6371 * np.arcsin(np.sqrt(haversine)))
        if km.min() > 25:
            assert (row.nearest_id, row.distance_km) == (None, None)
        else:
            assert row.distance_km == pytest.approx(
                km.min(), abs=1e-8 if km.min() else 0
            )
            assert km[ids == row.nearest_id].min() == pytest.approx(km.min(), abs=1e-8)


@pytest.mark.parametrize("cell_capacity", [128, 3])
def test_nearest_site_in_dense_clusters_at_poles_and_across_antimeridian(
    spark, cell_capacity
):
    rng = random.Random(4)

    def sample_near(longitude, latitude, stddev):
        wrapped_lon = (longitude + rng.gauss(0, stddev) + 180) % 360 - 180
        return wrapped_lon, min(latitude + rng.gauss(0, stddev), 90.0)

    centres = [(10, 50, 0.5), (10, 50, 0.001), (180, -17, 0.2), (60, 10, 30)]
    points = [sample_near(*centre) for centre in centres for _ in range(250)]
    points += [(rng.uniform(-180, 180), rng.uniform(89.7, 90)) for _ in range(60)]
    points += [(10.2, 50.2)] * 200 + [
        (180.0, 5.0),
        (-180.0, 5.0),
        (1.0, -90.0),
        (99.0, -90.0),
    ]
    points += [(-70.0, 1.0), (-70.0, 1.2248), (-80.0, 1.0), (-80.0, 1.2249)]
    sites = [(f"id{i}", *point) for i, point in enumerate(points)]
    sites += [("chain", *sample_near(10.4, 50.4, 0.01)) for _ in range(400)]
    sites += [("alone", *sample_near(-120, -60, 0.01)) for _ in range(20)]
    columns = ["id", "longitude", "latitude"]
    rows = [dict(zip(columns, site)) for site in sites + sites[::7]]
    df = make_df(spark, rows, "id string, longitude double, latitude double")
    assert_nearest(find_nearest_other_site(df, "id", 25, cell_capacity), sites)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_nearest_brewery(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = run_sql(
        data_dir, "SELECT id_brewery, longitude, latitude FROM silver_listings"
    )
    sites = [tuple(row.values()) for row in rows.to_pylist()]
    valid_sites = [
        site
        for site in sites
        if all(site) and abs(site[1]) <= 180 and abs(site[2]) <= 90
    ]
    assert_nearest(nearest_brewery(spark, data_dir), valid_sites)
