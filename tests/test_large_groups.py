"""Tests that operators return exact results on data with heavily skewed keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators.graphs import connected_components, shortest_paths
from airshed.operators.joins import join_skewed_lookup
from airshed.operators.large_groups import distributed_medians, number_rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import make_df


@pytest.fixture
def unmerged(spark):
    """Return a session with auto-broadcast joins and AQE partition coalescing disabled to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    facts_df = spark.range(0, 900, 1, 8).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 0 WHEN id > 30 THEN id % 50 END AS key"
    )
    lookup_df = make_df(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (999, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        join_skewed_lookup(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salting_distributes_duplicate_rows_across_partitions(
    unmerged, nothing_is_small
):
    facts_df = unmerged.range(0, 6000, 1, 16).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    joined_df = join_skewed_lookup(facts_df, unmerged.range(6000).toDF("key"), ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 1000


def test_distributed_medians_are_exact(unmerged):
    large_groups_df = unmerged.range(0, 9001, 1, 8).selectExpr(
        "id % 2 AS key", "IF(id % 3 = 0, 0.5, exp(randn(1))) AS value"
    )
    small_groups_df = unmerged.range(60).selectExpr(
        "2 + bigint(sqrt(2 * id)) AS key", "double(id * 7 % 5) AS value"
    )
    df = large_groups_df.union(small_groups_df)
    keys, values = (column.to_numpy() for column in df.toArrow().columns)
    expected = [
        (int(key), float(np.median(values[keys == key]))) for key in np.unique(keys)
    ]
    assert_same_rows(
        distributed_medians(df, ["key"], F.col("value"), "median"), expected
    )


def test_rows_are_numbered_across_partitions(unmerged, tiny_tasks):
    df = unmerged.range(500).selectExpr(
        "CASE WHEN id < 2 THEN 'a' WHEN id < 400 THEN 'b' ELSE 'c' END AS key", "id"
    )
    groups = {"a": range(2), "b": range(2, 400), "c": range(400, 500)}
    expected = [
        (key, row_id, row_number, len(ids))
        for key, ids in groups.items()
        for row_number, row_id in enumerate(ids, 1)
    ]
    assert_same_rows(number_rows(df, ["key"], ["id"]), expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = np.random.default_rng(3).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((399, leaf) for leaf in range(300, 399)),
    ]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    actual = dict(
        collect_tuples(
            connected_components(make_df(spark, edges, "source int, target int"))
        )
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(301, 400), 300
    ) | {501: 500, 502: 500}


def test_shortest_paths_follow_edge_direction(spark):
    edges = [(node, node + step) for node in range(11) for step in (0, 1)]
    paths_df = shortest_paths(make_df(spark, edges, "source int, target int"))
    assert_same_rows(
        paths_df,
        [(start, end, end - start) for start in range(11) for end in range(start, 12)],
    )
