"""Tests comparing skew-safe operators with brute-force results, using low thresholds to cover every code path."""

import re
from collections import Counter
from itertools import accumulate, permutations
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from daybook.operators import cooccurrence
from daybook.operators.components import connected_components
from daybook.operators.cooccurrence import top_partners
from daybook.operators.ranking import middle_values, running_total
from daybook.operators.repeats import split_duplicates
from daybook.operators.sampling import sample_per_stratum
from daybook.operators.skew import salted_join, subtract_rows
from daybook.runtime import small_frame
from daybook.schemas import LONG, STRING, build_schema
from tests.rows import collect_multiset


@pytest.fixture
def unmerged_tasks(set_conf):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate plans for large data."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "16")


@pytest.fixture
def skewed(spark):
    """Return 1200 rows of ``id`` and ``key``, where half have the hot key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 101)
    return spark.range(0, 1200, numPartitions=12).withColumn("key", key)


def max_partition_share(df):
    partition_sizes = collect_multiset(df, spark_partition_id())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("unmerged_tasks")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(80).selectExpr("id % 60 AS key", "id AS value")
    joined_df = salted_join(skewed, lookup_df, ["key"], how, rows_per_lane=50)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("unmerged_tasks")
@pytest.mark.parametrize("counted_in", [None, "value"])
def test_salted_join_distributes_hot_key_across_partitions(skewed, counted_in):
    lookup_df = skewed.groupBy("key").agg(F.count("*").alias("value"))
    joined_df = salted_join(
        skewed, lookup_df, ["key"], rows_per_lane=50, counted_in=counted_in
    )
    assert max_partition_share(joined_df) < 0.25


@pytest.mark.usefixtures("unmerged_tasks")
def test_running_total_is_exact_and_distributes_hot_key(skewed):
    df = skewed.dropna()
    actual_df = running_total(df, ["key"], [desc("id")], col("id"))
    ids_by_key = {}
    for row in sorted(df.collect(), reverse=True):
        ids_by_key.setdefault(row.key, []).append(row.id)
    expected = Counter(
        (value, key, position, running_sum, sum(values))
        for key, values in ids_by_key.items()
        for position, (value, running_sum) in enumerate(
            zip(values, accumulate(values)), 1
        )
    )
    assert collect_multiset(actual_df) == expected
    assert max_partition_share(actual_df.filter("position > 0")) < 0.35


def test_middle_values_match_low_and_high_medians(spark):
    rng = Random(0)
    groups = {
        size: [rng.randrange(12) for _ in range(size)] for size in (1, 2, 3, 4, 10, 301)
    }
    records = [(size, value) for size, values in groups.items() for value in values]
    actual_df = middle_values(
        small_frame(spark, records, build_schema(size=LONG, value=LONG)),
        ["size"],
        "value",
    )
    assert collect_multiset(actual_df) == {
        (size, median_low(v), median_high(v)): 1 for size, v in groups.items()
    }


def test_subtract_rows_returns_multiset_difference(skewed):
    df = skewed.select("key")
    removed_df = skewed.filter("id < 300").select("key")
    assert collect_multiset(
        subtract_rows(df, removed_df, rows_per_lane=7)
    ) == collect_multiset(df) - collect_multiset(removed_df)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_split_duplicates_is_exact_with_and_without_broadcast(
    spark, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = spark.range(1060).selectExpr("id", "id % 1000 AS key")
    split = split_duplicates(df, ["key"], is_exempt=col("id") >= 1050)
    assert collect_multiset(split.keys) == {(key, 2): 1 for key in range(50)}
    assert collect_multiset(split.repeated, "key") == dict.fromkeys(range(50), 2)
    assert collect_multiset(split.unique, "key") == dict.fromkeys(range(50, 1000), 1)
    assert collect_multiset(split.exempt, "key") == dict.fromkeys(range(50, 60), 1)
    assert collect_multiset(split.rows) == collect_multiset(df)


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = small_frame(
        spark, [*chain, *star, (5000, 5000), (1, 0)], build_schema(a=LONG, b=LONG)
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(151)),
        list(range(1000, 1200)),
    ]


@pytest.mark.parametrize("has_favourites", [True, False])
def test_top_partners_are_exact_for_large_baskets(spark, monkeypatch, has_favourites):
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 7)
    rng = Random(0)
    names = [f"item {n:02}" for n in range(40)]
    weights = [rng.paretovariate(1) if has_favourites else 1 for _ in names]
    baskets = [
        set(rng.choices(names, weights, k=rng.choice([1, 3, 25]))) for _ in range(60)
    ]
    baskets += [{*names, "only here"}]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = Counter()
    for item in baskets[-1]:
        partners = sorted(
            (-count, partner)
            for (left_item, partner), count in pair_counts.items()
            if left_item == item
        )
        expected.update(
            (item, name, -count, rank)
            for rank, (count, name) in enumerate(partners[:3], 1)
        )

    records = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = small_frame(spark, records, build_schema(basket=LONG, item=STRING))
    actual_df = top_partners(items_df, ["basket"], count=3, longest_short=4)
    assert collect_multiset(actual_df, "item", "partner", "shared", "place") == expected


def test_top_partners_salts_joins_for_item_in_every_large_basket(spark, plans):
    records = [
        (basket_id, item)
        for basket_id in range(8)
        for item in ("bag", *(f"{basket_id}-{n}" for n in range(5)))
    ]
    actual_df = top_partners(
        small_frame(spark, records, build_schema(basket=LONG, item=STRING)),
        ["basket"],
        5,
        4,
    )
    assert actual_df.filter("partner = 'bag'").count() == 40
    (search_plan,) = (plan for plan in plans if "/seen_pairs_" in plan)
    shuffled_joins = re.findall(r"SortMergeJoin\nLeft keys.*", search_plan)
    assert any("partner" in keys for keys in shuffled_joins)
    assert all("_lane" in keys for keys in shuffled_joins)


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    df = spark.range(500).selectExpr(
        "if(id < 3, 'small', 'large') AS stratum", "id % 400 AS value"
    )
    sample = collect_multiset(sample_per_stratum(df, ["stratum"], 20, seed=1))
    assert Counter((stratum, size) for stratum, _, size in sample.elements()) == {
        ("small", 3): 3,
        ("large", 497): 20,
    }
    assert Counter(row[:2] for row in sample.elements()) <= collect_multiset(df)
    assert sample == collect_multiset(
        sample_per_stratum(df.repartition(5, "value"), ["stratum"], 20, seed=1)
    )
    assert sample != collect_multiset(sample_per_stratum(df, ["stratum"], 20, seed=2))


def test_stratified_sample_selects_duplicate_rows_proportionally(spark):
    df = spark.range(20_000).selectExpr(
        "id % 200 AS stratum", "if(id < 6000, -1, id) AS value"
    )
    duplicate_count = (
        sample_per_stratum(df, ["stratum"], 10, seed=0).filter("value = -1").count()
    )
    assert duplicate_count == pytest.approx(2000 * 0.3, abs=80)


@pytest.mark.parametrize(("words", "most_stored"), [(None, 1000), (1, 20_000)])
def test_split_duplicates_above_broadcast_limit_is_exact_and_bounds_rows_written(
    spark, set_conf, monkeypatch, words, most_stored
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    if words:
        monkeypatch.setattr("daybook.operators.repeats.MAX_FILTER_WORDS", words)
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 400 THEN id % 200 WHEN id < 19995 THEN id END AS key"
    )
    split = split_duplicates(df, ["key"], is_exempt=col("id") >= 19_990)
    assert collect_multiset(split.repeated, "id") == dict.fromkeys(range(400), 1)
    assert collect_multiset(split.unique, "id") == dict.fromkeys(range(400, 19_990), 1)
    assert collect_multiset(split.exempt, "id") == dict.fromkeys(
        range(19_990, 20_000), 1
    )
    assert split.rows.count() == 20_000
    assert spark.read.parquet(*split.repeated.inputFiles()).count() <= most_stored
