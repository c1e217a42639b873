"""Tests for the skew-resistant operators against brute-force results on adversarial inputs."""

import math
import random
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedcensus.operators.components import connected_components
from bedcensus.operators.nearest import nearest_site
from bedcensus.operators.quantiles import exact_quantiles
from bedcensus.operators.salted import salted_join, with_group_aggregates
from bedcensus.operators.temporal import with_previous
from bedcensus.schema import DECIMAL
from bedcensus.session import create_literal_df
from tests.support import assert_rows, settings


@pytest.mark.parametrize("accuracy", [20, 200, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(0)
    groups = {
        f"size {size}": [rng.random() for _ in range(size)]
        for size in [*range(1, 40), 101, 1000, 12_000]
    }
    groups["ties"] = [float(rng.choice([0, 0, 0, 1, 2])) for _ in range(3001)]
    groups[None] = [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(500)]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    df = create_literal_df(
        spark, rows, {"name": "string", "figure": "double"}
    ).repartition(7)
    quantiles = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}
    assert_rows(
        exact_quantiles(df, ["name"], "figure", quantiles, accuracy),
        [
            (key, len(values), *np.quantile(values, list(quantiles.values())))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize(
    "in_one_task, batch_rows", [("true", 10_000), ("false", 10_000), ("true", 1)]
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, in_one_task, batch_rows
):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(600), 600))) + [
        (1999, leaf) for leaf in range(1000, 1500)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ] + [(7000, 7000)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": in_one_task,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, conf):
        roots = connected_components(
            create_literal_df(spark, edges, {"a": "int", "b": "int"}),
            "a",
            "b",
            near="b",
        )
    assert_rows(
        roots,
        [
            (node, min(component))
            for node, component in component_by_node.items()
            if node != min(component)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_joins_match_unsalted_joins(spark, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id div 5 END AS key", "id"
    )
    aggregates = [F.count("*").alias("size"), F.max("id").alias("last")]
    aggregated_df = df.groupBy("key").agg(*aggregates).filter("size > 1")
    expected = df.join(aggregated_df, "key", how)
    assert_rows(
        with_group_aggregates(
            df, ["key"], aggregates, "id", having="size > 1", how=how
        ),
        expected,
    )
    assert_rows(salted_join(df, aggregated_df, ["key"], "id", how), expected)


@pytest.mark.parametrize("slice_rows", [1, 3, 50, 4096])
def test_finds_previous_row_across_slices_and_files(spark, slice_rows):
    rng = random.Random(0)
    rows = sorted(
        (rng.randrange(3), n, rng.choice("aaaabc"), rng.choice([None, 1, 2, 3]))
        for n in range(-200, 200)
    )
    expected = []
    for key in "abc":
        key_rows = [row for row in rows if row[2] == key]
        expected += [
            (*row, prev_row[3], row is key_rows[-1])
            for prev_row, row in pairwise([(None,) * 4, *key_rows])
        ]
    df = create_literal_df(
        spark,
        rows,
        {"file_id": "bigint", "row_id": "bigint", "key": "string", "figure": "int"},
    )
    assert_rows(
        with_previous(df.repartition(5), ["key"], "figure", slice_rows), expected
    )


def great_circle_km(point1, point2):
    (lat1, long1), (lat2, long2) = (
        [math.radians(degrees) for degrees in point] for point in (point1, point2)
    )
    long_term = math.cos(lat1) * math.cos(lat2) * math.sin((long2 - long1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + long_term)))
    )


@pytest.mark.parametrize("capacity", [2, 64])
def test_nearest_site_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, capacity
):
    rng = random.Random(0)

    def generate_cluster(lat, long, stddev, count):
        samples = (
            (lat + rng.gauss(0, stddev), long + rng.gauss(0, stddev))
            for _ in range(count)
        )
        normalized = (
            (min(90, raw_lat), (raw_long + 180) % 360 - 180)
            for raw_lat, raw_long in samples
        )
        return [
            tuple(Decimal(f"{degrees:.6f}") for degrees in coords)
            for coords in normalized
        ]

    def generate_points():
        return [
            *generate_cluster(40, -80, 0.001, 150),
            *generate_cluster(40, -80, 3, 60),
            *generate_cluster(0, 180, 0.3, 40),
            *generate_cluster(90, 10, 0.4, 30),
        ]

    sites = list(
        enumerate(
            [
                *generate_points(),
                *generate_cluster(10, 10, 0.01, 100),
                (-30, 1),
                (-30, 0),
                (-30, 0),
            ]
        )
    )
    edge_cases = [(-30, Decimal("0.5")), (-30, 0), (-30, 0), (-60, 0)]
    points = list(
        enumerate(
            [*generate_points(), *generate_cluster(10.3, 10, 0.01, 40), *edge_cases]
        )
    )
    expected = []
    for point_id, point in points:
        distances = ((great_circle_km(point, site), site_id) for site_id, site in sites)
        km, site_id = min(distances, key=lambda pair: (round(pair[0], 6), pair[1]))
        expected.append(
            (point_id, site_id, km) if km <= 100 else (point_id, None, None)
        )

    def to_df(indexed_points, id_col):
        columns = {id_col: "int", "lat": DECIMAL, "long": DECIMAL}
        return create_literal_df(
            spark, [(point_id, *coords) for point_id, coords in indexed_points], columns
        )

    actual = nearest_site(
        to_df(points, "number"), to_df(sites, "site_id"), 100, capacity
    )
    assert_rows(actual.drop("lat", "long"), expected)
