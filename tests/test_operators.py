"""Test that skew-safe operators match their standard equivalents and keep partitions balanced."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from annalake.operators import components, slices
from annalake.operators.components import connected_components
from annalake.operators.joins import find_hot_keys, join_null_safe, salted_lookup
from annalake.operators.windows import (
    SlicedRows,
    following,
    key_count,
    key_min,
    preceding,
    row_number,
    running_max,
    with_windows,
)
from tests.compare import assert_same


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1000, 45, 7])
def test_sliced_windows_match_native_windows(spark, monkeypatch, key, slice_rows):
    monkeypatch.setattr(slices, "MAX_SLICE_ROWS", slice_rows)
    rng = random.Random(slice_rows)
    keys = [*["hot"] * 12, *[None] * 4, "", *"abcdefghijkl"]
    data = [
        (rng.choice(keys), step, rng.choice([*[None] * 9, rng.randrange(50)]))
        for step in range(300)
    ]
    df = spark.createDataFrame(data, "key string, step int, value int")
    value_col = F.col("value")

    sliced_df = with_windows(
        df,
        key,
        ["step"],
        number=row_number(),
        before=preceding(value_col),
        after=following(value_col),
        highest=running_max(value_col),
        lowest=key_min(value_col),
        odd=key_count(value_col % 2 == 1),
    )

    window = Window.partitionBy(*key).orderBy("step")
    expected_df = df.withColumns(
        {
            "number": F.row_number().over(window).cast("long"),
            "before": F.last(value_col, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": F.first(value_col, True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "highest": F.max(value_col).over(window),
            "lowest": F.min(value_col).over(Window.partitionBy(*key)),
            "odd": F.count_if(value_col % 2 == 1).over(Window.partitionBy(*key)),
        }
    )
    assert_same(sliced_df, expected_df)


def test_duplicate_rows_of_hot_key_are_balanced_across_partitions(spark):
    duplicates_df = spark.range(20_000).select(
        F.lit("hot").alias("key"), F.lit(1).alias("step")
    )
    numbered_df = with_windows(duplicates_df, ["key"], ["step"], number=row_number())
    assert largest_partition_fraction(numbered_df) < 0.35
    assert numbered_df.agg(
        F.min("number"), F.max("number"), F.count_distinct("number")
    ).first() == (1, 20_000, 20_000)


def test_small_groups_are_not_split_and_need_only_one_scan(spark, capsys):
    keys = [None, "", *"abcdef"]
    df = spark.createDataFrame(
        [(key, step) for key in keys for step in (None, 1, 1)], "key string, step int"
    )
    numbered_df = with_windows(
        df, ["key"], ["step"], number=row_number(), size=key_count()
    )
    numbered_df.collect()
    numbered_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "Join" not in final_plan
    assert numbered_df.dtypes[2:] == [("number", "bigint"), ("size", "bigint")]
    expected = [
        (key, step, row_no, 3)
        for key in keys
        for row_no, step in enumerate((None, 1, 1), 1)
    ]
    assert_same(numbered_df, spark.createDataFrame(expected, numbered_df.schema))
    assert largest_partition_fraction(numbered_df) == 0.25


def test_windows_after_filter_use_only_remaining_rows(spark):
    sorted_rows = SlicedRows.sorted_by(spark.range(100), ["id"]).over(
        [], number=row_number()
    )
    filtered_rows = sorted_rows.where("number IN (1, 2, 99)").over(
        [], kept_no=row_number(), after=following(F.col("number"))
    )
    assert sorted(filtered_rows.rows.collect()) == [
        (0, 1, 1, 2),
        (1, 2, 2, 99),
        (98, 99, 3, None),
    ]


def test_window_partition_key_must_be_prefix_of_sort_order(spark):
    sorted_rows = SlicedRows.sorted_by(
        spark.range(3).withColumn("other", F.lit(1)), ["id", "other"]
    )
    with pytest.raises(ValueError, match="prefix"):
        sorted_rows.over(["other"], number=row_number())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_unsalted_join_and_distributes_hot_keys(spark, how):
    id_col = F.col("id")
    skewed_df = spark.range(12_000).withColumn(
        "key", F.when(id_col < 6000, -1).when(id_col >= 9000, id_col)
    )
    lookup_df = (
        skewed_df.where(id_col % 2 == 0)
        .select("key", F.coalesce("key", F.lit(0)).alias("value"))
        .distinct()
    )
    assert {
        salt_count: len(keys)
        for salt_count, keys in find_hot_keys(skewed_df, ["key"]).items()
    } == {16: 1, 8: 1}

    salted_df = salted_lookup(skewed_df, lookup_df.hint("merge"), ["key"], "id", how)
    assert_same(salted_df, join_null_safe(skewed_df, lookup_df, ["key"], how))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert largest_partition_fraction(salted_df.where("value = -1")) < 0.5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("edges_per_task", [60, components.EDGES_PER_TASK])
def test_connected_components_match_union_find(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1000, 1000 + leaf) for leaf in range(1, 300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000), *chain_edges[:5]]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = (
        connected_components(spark.createDataFrame(edges))
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    assert {tuple(sorted(nodes)) for _, nodes in components_df.collect()} == {
        tuple(sorted(nodes)) for nodes in component_by_node.values()
    }
