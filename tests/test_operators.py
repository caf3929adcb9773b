import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, floor, randn, spark_partition_id

from hearthmart.operators.components import connected_components
from hearthmart.operators.frames import with_scalar_columns
from hearthmart.operators.lookup import LookupTable
from hearthmart.operators.ordered import value_band, with_previous, with_running_totals
from hearthmart.operators.quantiles import (
    find_quantile_bands,
    count_values,
    exact_quantiles,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows

NAN, INF = math.nan, math.inf
QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1.0}


def test_value_band_preserves_sort_order(spark):
    sorted_values = [
        -INF,
        -1e308,
        -250_000.0,
        -1.0,
        -1e-300,
        -0.0,
        0.0,
        1e-300,
        1.0,
        250_000.0,
        250_000.01,
        1e308,
        INF,
        NAN,
    ]
    bands = collect_rows(
        make_dataframe(spark, "x double", zip(sorted_values)).select(value_band("x"))
    )
    assert bands == sorted(bands)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.lognormvariate(12, 2) for _ in range(2001)],
        "narrow": [250_000 + rng.random() for _ in range(500)],
        "repeats": [float(rng.choice([0, 0, 0, -5, 7])) for _ in range(300)],
        "far apart": [-1e12, 1e-9],
        "single": [3.0],
        **{
            f"size {size}": [rng.gauss(0, 100) for _ in range(size)]
            for size in range(2, 12)
        },
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    expected = [
        (name, *np.quantile(values, list(QUANTILES.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(
            make_dataframe(spark, "k string, x double", rows), ["k"], "x", QUANTILES
        ),
        expected,
    )


def test_weighted_medians_rank_nan_highest(spark):
    rows = [
        ("a", 1.0, 3),
        ("a", NAN, 2),
        ("b", INF, 1),
        ("b", NAN, 2),
        ("c", INF, 2),
        ("c", None, 9),
        ("d", -INF, 1),
    ]
    values_df = make_dataframe(
        spark, "k string, x double, n bigint", [*rows, ("d", 4.0, 1)]
    )
    medians_df = exact_quantiles(values_df, ["k"], "x", {"median": 0.5}, weight="n")
    assert_same_rows(medians_df, [("a", 1.0), ("b", NAN), ("c", INF), ("d", -INF)])


def test_median_of_empty_input_is_one_null_row(spark):
    assert collect_rows(
        exact_quantiles(make_dataframe(spark, "x double", []), [], "x", {"median": 0.5})
    ) == [(None,)]


def test_quantile_bands_limit_rows_sorted_for_hot_group(spark):
    prices_df = spark.range(200_000).select(exp(12.5 + 0.5 * randn(1)).alias("x"))
    bands_df = find_quantile_bands(count_values(prices_df, [], "x"), [], [0.5])
    assert (
        sum(row_count for (row_count,) in collect_rows(bands_df, "weight_in_block"))
        < 1000
    )


def test_running_totals_and_previous_values_cross_block_boundaries(spark):
    rng = random.Random(2)
    groups = {
        key: [
            (position, rng.randrange(5))
            for position in sorted(rng.sample(range(300), 60))
        ]
        for key in "ab"
    }
    df = make_dataframe(
        spark,
        "k string, at int, n bigint",
        [(key, *row) for key, group in groups.items() for row in group],
    )
    block = floor(col("at") / 7)
    expected_totals, expected_previous = [], []
    for key, group in groups.items():
        amounts = [amount for _, amount in group]
        expected_totals += [
            (key, *row, running_total, sum(amounts))
            for row, running_total in zip(group, accumulate(amounts))
        ]
        expected_previous += [
            (key, *row, previous) for row, previous in zip(group, [None, *amounts])
        ]
    assert_same_rows(
        with_running_totals(df, ["k"], block, ["at"], ["n"]), expected_totals
    )
    assert_same_rows(
        with_previous(df, ["k"], [block], ["at"], "n", "before"), expected_previous
    )
    assert_same_rows(
        with_previous(df, ["k"], [block, floor(block / 5)], ["at"], "n", "before"),
        expected_previous,
    )


@pytest.mark.parametrize(
    "edges_per_task", [1000, 20], ids=["in memory", "contracted first"]
)
def test_connected_components_match_set_union_reference(spark, edges_per_task):
    rng = random.Random(3)
    path = rng.sample(range(150), 150)
    edges = [("path", a, b) for a, b in zip(path, path[1:])] + [
        ("star", 0, leaf) for leaf in range(60)
    ]
    edges += [("random", rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [
        ("loop", 1, 1)
    ]
    edges = [(graph, str(a), str(b)) for graph, a, b in edges]
    expected = set()
    for graph, *endpoints in edges:
        nodes = frozenset((graph, endpoint) for endpoint in endpoints)
        overlapping = {component for component in expected if component & nodes}
        expected = expected - overlapping | {nodes.union(*overlapping)}

    actual = defaultdict(set)
    components_df = connected_components(
        make_dataframe(spark, "graph string, source string, target string", edges),
        edges_per_task,
    )
    for graph, node, component in collect_rows(components_df):
        actual[graph, component].add((graph, node))
    assert set(map(frozenset, actual.values())) == expected
    assert all(label in nodes for label, nodes in actual.items())


def test_scalar_columns_from_empty_dataframe_are_null(spark):
    result_df = with_scalar_columns(
        spark.range(2), spark.sql("SELECT 7 AS a"), spark.range(0).selectExpr("id AS b")
    )
    assert collect_rows(result_df) == [(0, 7, None), (1, 7, None)]


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join(spark, threshold, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = session.range(0, 300, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS k", "id"
    )
    lookup_df = session.range(40).selectExpr("id AS k", "-id AS figure")
    assert_same_rows(
        LookupTable(lookup_df, ["k"]).attach_to(df, how),
        collect_rows(df.join(lookup_df, "k", how)),
    )


def test_lookup_too_large_to_broadcast_salts_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = session.range(0, 90_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS k"
    )
    joined_df = LookupTable(
        session.range(90_000).selectExpr("id AS k", "-id AS figure"), ["k"]
    ).attach_to(skewed_df)
    partition_sizes = [
        count
        for (count,) in collect_rows(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (16, 90_000)
    assert max(partition_sizes) < 12_000
