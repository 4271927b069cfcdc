import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.joins import Lookup, find_hot_keys
from riskloom.operators.ordering import (
    RANGE_BUCKET_COLUMN,
    add_row_numbers,
    add_running_totals,
    bucket_by_range,
    top_k,
)
from riskloom.operators.quantiles import exact_quantiles
from riskloom.runtime import (
    MAX_BROADCAST_BYTES,
    get_range_bucket_count,
    create_small_dataframe,
)
from riskloom.schemas import BIGINT, DOUBLE, STRING, schema
from tests.support import (
    assert_same_rows,
    collect_by_key,
    compute_max_partition_fraction,
    get_physical_plan,
    settings,
)

VALUES_SCHEMA = schema(id=BIGINT, group=STRING, value=DOUBLE)


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    tied_values = [0.0, -0.0, 2.5, 2.5, 2.5]
    rows = [
        (n, rng.choice("aaab"), rng.choice([*tied_values, rng.gauss(0, 9)]))
        for n in range(400)
    ]
    return [*rows, (400, "single", 7.0)]


def test_running_totals_match_brute_force(spark, values, any_size):
    df = create_small_dataframe(spark, values, VALUES_SCHEMA)
    totals_df = add_running_totals(
        bucket_by_range(df, "id"), ["group"], "id", ["value"], descending=True
    )
    expected = [
        (
            *row,
            sum(v for n, g, v in values if g == row[1] and n >= row[0]),
            sum(v for _, g, v in values if g == row[1]),
        )
        for row in values
    ]
    actual = totals_df.select(
        *VALUES_SCHEMA.names, "running_value", "total_value"
    ).collect()
    assert_same_rows(actual, expected)


def test_exact_quantiles_match_numpy_with_ties(spark, values, any_size):
    probabilities = [
        Fraction(9, 10),
        Fraction(0),
        Fraction(1, 3),
        Fraction(1, 2),
        Fraction(1),
    ]
    df = create_small_dataframe(
        spark, [*values, (401, "a", None), (402, "empty", None)], VALUES_SCHEMA
    )
    result = collect_by_key(
        exact_quantiles(df, ["group"], "value", probabilities), "group"
    )
    assert set(result) == {"a", "b", "single"}
    for group, row in result.items():
        group_values = [value for _, name, value in values if name == group]
        assert row["n_values"] == len(group_values)
        assert row["quantiles"] == pytest.approx(
            np.quantile(group_values, [*map(float, probabilities)])
        )


def test_range_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(2_000_000).select(F.exp(F.col("id") / 40_000).alias("value"))
    bucket_sizes = (
        bucket_by_range(df, "value").groupBy(RANGE_BUCKET_COLUMN).count().collect()
    )
    assert max(
        row["count"] for row in bucket_sizes
    ) < 2 * 2_000_000 / get_range_bucket_count(spark)


def test_range_buckets_are_balanced_when_sample_exceeds_sketch_size(spark, as_if_huge):
    bucket_sizes = (
        bucket_by_range(spark.range(100_000), "id")
        .groupBy(RANGE_BUCKET_COLUMN)
        .count()
        .collect()
    )
    assert max(
        row["count"] for row in bucket_sizes
    ) < 2 * 100_000 / get_range_bucket_count(spark)


def test_row_numbers_follow_code_point_order_across_partitions(spark):
    names = ["".join(letters) for letters in itertools.product(" Zaé￮😀", repeat=3)]
    df = create_small_dataframe(
        spark, [(name,) for name in ["", *names]], schema(name=STRING)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_numbers = dict(add_row_numbers(df.repartition(5), ["name"], "no").collect())
    assert row_numbers == {
        name: number for number, name in enumerate(sorted(["", *names]))
    }


def test_top_k_returns_highest_ranked_rows_per_group(spark, values, any_size):
    top_df = top_k(
        create_small_dataframe(spark, values, VALUES_SCHEMA),
        ["group"],
        [F.desc("value"), "id"],
        30,
        "rank",
    )
    expected = []
    for group in ("a", "b", "single"):
        sorted_rows = sorted(
            (row for row in values if row[1] == group), key=lambda r: (-r[2], r[0])
        )
        expected += [(row[0], rank) for rank, row in enumerate(sorted_rows[:30], 1)]
    assert_same_rows(top_df.select("id", "rank").collect(), expected)


def test_top_k_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    plan = get_physical_plan(top_k(df, ["group"], ["id"], 3, "rank"))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, values, any_size, how):
    df = create_small_dataframe(
        spark, [*values, *[(0, None, 1.0)] * 50], VALUES_SCHEMA
    ).repartition(4)
    lookup_df = create_small_dataframe(
        spark, [("a", 1), ("single", 2), ("z", 3)], schema(group=STRING, n=BIGINT)
    )
    joined_df = Lookup.stored(lookup_df, ["group"]).join(df, how)
    expected_df = df.join(lookup_df, "group", how).select(*joined_df.columns)
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_lookup_join_strategy_depends_on_broadcast_limit(spark):
    df = spark.range(10)
    lookup = Lookup.stored(spark.range(1000), ["id"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, strategy in [
            (10**6, "BroadcastHash"),
            (10**4, "ShuffledHash"),
            (10, "SortMerge"),
        ]:
            with settings(spark, {MAX_BROADCAST_BYTES: str(limit)}):
                assert f"{strategy}Join" in get_physical_plan(lookup.join(df, "inner"))


def test_hot_key_is_detected_and_distributed_across_partitions(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(600_000, numPartitions=32).select(skewed_key)
    assert find_hot_keys(df.filter("key >= 0"), ["key"]) is None
    assert find_hot_keys(df, ["key"]).count() == 1
    lookup = Lookup.stored(
        spark.range(-1, 10).select(F.col("id").alias("key"), "id"), ["key"]
    )
    with settings(spark, {MAX_BROADCAST_BYTES: "-1"}):
        assert compute_max_partition_fraction(lookup.join(df)) < 0.25


def test_lookup_size_includes_binary_columns(spark):
    lookup_df = spark.range(10).selectExpr("id", "binary(repeat('x', 5000)) AS block")
    assert Lookup.stored(lookup_df, ["id"]).n_bytes > 50_000
