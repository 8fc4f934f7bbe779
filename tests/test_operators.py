"""Test the generic operators against brute-force implementations on edge-case inputs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from deedhouse.operators import neighbours
from deedhouse.operators.chains import resolve_chains
from deedhouse.operators.clipping import sigma_clip
from deedhouse.operators.components import connected_components, build_group_edges
from deedhouse.operators.least_squares import (
    fit_grouped_regression,
    solve_relative_levels,
)
from deedhouse.operators.neighbours import nearest_neighbours
from deedhouse.operators.numbering import number_rows
from deedhouse.operators.quantiles import Quantile, exact_quantiles
from deedhouse.storage import files
from tests import brute_force
from tests.compare import assert_same_rows, measure_shuffle_bytes


def test_row_numbers_follow_code_point_order_with_nulls_first(spark):
    rng = random.Random(1)
    words = [
        None,
        *(
            "".join(rng.choices("a B\0é\uff5e\U0001f3e0", k=rng.randrange(6)))
            for _ in range(300)
        ),
    ]
    rows = list({(rng.choice(words), rng.choice(words[:5])) for _ in range(1_500)})
    numbered_df = number_rows(
        spark.createDataFrame(rows, "a string, b string"), ["a", "b"], "key", after=10
    )
    rows.sort(key=lambda row: [(word is not None, word or "") for word in row])
    assert sorted(numbered_df.collect()) == [
        (key, *row) for key, row in enumerate(rows, 11)
    ]


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = random.Random(2)
    groups = {
        "single": [7.0],
        "pair": [-1.0, 1e12],
        "equal": [3.0] * 50,
        "one band": [1000 + rng.random() / 100 for _ in range(500)],
        "around zero": [
            rng.choice([-1, 0, 1]) * rng.random() / 1e4 for _ in range(301)
        ],
        None: [rng.choice([-1, 1]) * 10 ** rng.uniform(-20, 200) for _ in range(400)]
        + [5.0] * 300,
    }
    rows = [
        (name, value, -value) for name, values in groups.items() for value in values
    ] + [("pair", None, None)]
    quantiles = {
        name: Quantile("x", q)
        for name, q in {"least": 0.0, "q1": 0.25, "p90": 0.9, "most": 1.0}.items()
    }
    df = spark.createDataFrame(
        [*rows, ("no values", None, None)], "name string, x double, y double"
    )
    result_df = exact_quantiles(
        df, ["name"], quantiles | {"mirrored": Quantile("y", 0.5)}, "size"
    )
    expected = [
        (
            name,
            len(values),
            *np.quantile(values, [0, 0.25, 0.9, 1]).tolist(),
            -float(np.median(values)),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_chains_resolve_to_terminal_node_or_cycle_minimum(spark):
    rng = random.Random(3)
    edges = {node: node + 1 for node in range(1_000, 1_300)}
    edges |= {node: 2_001 + node % 100 % 37 for node in range(2_001, 2_038)}
    edges |= {5: 6, 6: 2_020, 10: 11, 11: 10, 12: 12}
    edges |= {node: rng.randrange(3_000, 3_205) for node in range(3_000, 3_200)}
    result_df = resolve_chains(
        spark.createDataFrame(list(edges.items()), "node int, successor int")
    )
    assert_same_rows(
        result_df.collect(),
        [(node, *brute_force.find_chain_end(edges, node)) for node in edges],
    )


def test_connected_components_of_long_paths_large_stars_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(f"path{i:04}", f"path{i + 1:04}") for i in range(2_000)]
    edges += [("hub", f"leaf{i}") for i in range(3_000)]
    edges += [
        (f"any{rng.randrange(900)}", f"any{rng.randrange(900, 1_800)}")
        for _ in range(900)
    ] * 2
    members = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == brute_force.find_components(edges)


def test_large_group_edges_form_a_tree_with_bounded_degree(spark):
    members_df = spark.range(30_000).selectExpr(
        "if(id < 3, 'small', 'huge') AS name", "string(id) AS member"
    )
    edges = build_group_edges(members_df, group="name", node="member").collect()
    assert len(edges) == 30_000 and sum(a == b for a, b in edges) == 2
    assert sorted(map(len, brute_force.find_components(edges))) == [3, 29_997]
    assert max(Counter(b for _, b in edges).values()) < 5_000


def test_sigma_clip_iterates_until_convergence(spark):
    rng = random.Random(5)
    groups = {
        "equal": [2**62] * 40,
        "ten": [1_234] * 9 + [10**9 + 7],
        "on the fence": [3_001] * 90 + [77_777] * 10,
        "eleven": [1_234] * 10 + [10**18],
        "ladder": [rng.randrange(2_000, 2_010) for _ in range(50)]
        + [10**power for power in range(4, 10)],
        "both tails": [
            round(10**6 + 10 * math.tan(rng.uniform(-1.55, 1.55))) for _ in range(300)
        ],
    }
    df = spark.createDataFrame(
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x long",
    )
    result_df = sigma_clip(df, ["name"], "x").select(
        "name", "total", "kept", "passes", "mean", "least", "greatest"
    )
    assert_same_rows(
        result_df.collect(),
        [(name, *brute_force.clip(values)) for name, values in groups.items()],
    )


def test_nearest_neighbours_are_exact_across_densities_and_coordinate_boundaries(spark):
    rng = random.Random(6)

    def make_cluster(longitude, latitude, stddev, size):
        return [
            (rng.gauss(longitude, stddev), rng.gauss(latitude, stddev))
            for _ in range(size)
        ]

    coords = [
        coord
        for stddev in (2e-2, 1e-3, 1e-5, 1e-7)
        for coord in make_cluster(2.3, 48.8, stddev, 200)
    ]
    coords += (
        [(2.3, 48.8)] * 30
        + [(2.31, 48.8)] * 3
        + make_cluster(0, 0, 1e-2, 100)
        + [(100.0, -30.0)]
    )
    coords += [
        ((longitude + 180) % 360 - 180, latitude)
        for longitude, latitude in make_cluster(180, -17, 5e-3, 100)
    ]
    coords += [(rng.uniform(-180, 180), 90 - rng.random() / 50) for _ in range(100)]
    points = [
        (key or None, rng.choice("ab"), *coord, rng.randrange(10**6))
        for key, coord in enumerate(coords)
    ]
    df = spark.createDataFrame(
        points, "key int, kind string, longitude double, latitude double, price long"
    )

    actual = {
        row.key: row.nearest
        for row in nearest_neighbours(df, ["key"], ["kind"], "price", 5, 1000).collect()
    }
    assert len(actual) == len(points)
    for point in points:
        expected = brute_force.nearest(point, points, k=5, radius_m=1000)
        assert [neighbour.value for neighbour in actual[point[0]]] == [
            price for _, price in expected
        ]
        distances = [distance for distance, _ in expected]
        assert [
            neighbour.distance_m for neighbour in actual[point[0]]
        ] == pytest.approx(distances, abs=1e-7)


def test_regression_matches_numpy_and_is_null_when_rank_deficient(spark):
    rng = np.random.default_rng(7)
    x, z = rng.normal(5, 1, (2, 200))
    y = 3 + 2 * x - z + rng.normal(0, 0.1, 200)
    groups = {
        "noisy": (x, z, y),
        "exact": (x, z, x + z),
        "constant": (x, z * 0 + 0.1, y),
        "collinear": (x, 0.3 * x + 1, y),
    }
    rows = [
        (name, *map(float, row))
        for name, columns in groups.items()
        for row in zip(*columns)
    ]
    df = spark.createDataFrame(rows, "name string, x double, z double, y double")
    result_df = fit_grouped_regression(
        df, ["name"], col("y"), {"bx": col("x"), "bz": col("z")}
    )
    fits = {row[0]: row[2:] for row in result_df.collect()}
    assert fits["noisy"] == pytest.approx(brute_force.fit_regression([x, z], y))
    assert fits["exact"] == pytest.approx((0, 1, 1, 0), abs=1e-6)
    assert fits["constant"] == fits["collinear"] == (None,) * 4


def test_relative_levels_cover_only_periods_connected_to_base():
    edges = {(0, 1): 2, (2, 3): 1}
    rhs = {0: -1.0, 1: 1.0, 2: -3.0, 3: 3.0}
    assert solve_relative_levels(edges, rhs, base=1) == {0: -0.5, 1: 0.0}
    assert solve_relative_levels(edges, rhs, base=None) == {}
    assert solve_relative_levels({}, {7: 0.0}, base=7) == {7: 0.0}


def test_relative_levels_scale_to_40k_periods_without_dense_matrix():
    rng = np.random.default_rng(8)
    levels, rhs = rng.normal(size=40_000), Counter()
    edges = {
        (int(rng.integers(min(end, 20))), end): rng.uniform(0.1, 9)
        for end in [*range(1, len(levels))] * 2
    }
    for (start, end), weight in edges.items():
        rhs.update(
            {
                end: weight * (levels[end] - levels[start]),
                start: weight * (levels[start] - levels[end]),
            }
        )
    assert np.allclose(
        list(solve_relative_levels(edges, rhs, base=0).values()),
        levels - levels[0],
        rtol=0,
        atol=1e-8,
    )


def test_close_pair_does_not_add_other_points_to_fine_grids(spark, monkeypatch):
    grid_dfs = []
    original = neighbours._enter_in_grids
    monkeypatch.setattr(
        neighbours,
        "_enter_in_grids",
        lambda *args: grid_dfs.append(original(*args)) or grid_dfs[-1],
    )
    lattice = [
        (2 + column / 1e3, 48 + row / 1e3) for row in range(20) for column in range(20)
    ]
    for coords in (
        lattice,
        [*lattice, (2.0055, 48.0055), (2.0055, 48.00550001), *[(2.0105, 48.0105)] * 5],
    ):
        points = [(key, "a", *coord) for key, coord in enumerate(coords)]
        df = spark.createDataFrame(
            points, "key int, kind string, longitude double, latitude double"
        )
        nearest_neighbours(df, ["key"], ["kind"], "key", 1, 1000)
    assert grid_dfs[1].filter("_grid < 10").count() == 2
    assert grid_dfs[1].count() < 1.1 * grid_dfs[0].count()


def test_neighbour_search_has_bounded_shuffle_bytes_per_point(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    coord_exprs = ("2 + rand(1) AS longitude", "48 + rand(2) AS latitude")
    points_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id AS key", "'a' AS kind", *coord_exprs
    )

    def run_search():
        nearest_neighbours(points_df, ["key"], ["kind"], "key", 5, 1000).write.format(
            "noop"
        ).mode("append").save()

    assert measure_shuffle_bytes(spark, run_search) < 600 * 20_000


def test_iterative_operators_clean_up_intermediate_scratch_data(
    spark, tmp_path, monkeypatch
):
    edges_df = spark.range(40).selectExpr(
        "string(id) AS a", "string(id + 1) AS b", "pow(2, id) AS x"
    )
    monkeypatch.setattr(
        "deedhouse.storage.scratch.scratch_root", lambda _: str(tmp_path)
    )
    resolve_chains(edges_df.selectExpr("a AS node", "b AS successor"))
    connected_components(edges_df)
    sigma_clip(edges_df.withColumn("a", lit("all")).filter("x < 1e5"), ["a"], "x")
    assert len(files.list_names(spark, str(tmp_path))) == 3
