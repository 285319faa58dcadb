from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scanlake.operators import crosstab, graph
from scanlake.operators.as_of import as_of_join
from scanlake.operators.batches import build_batch_predicates
from scanlake.operators.frames import MissingColumnsError, require_columns
from scanlake.operators.joins import RepeatedJoin, lookup_join, tiled_join
from scanlake.operators.ranking import (
    sort_with_rank,
    top_k_per_group,
    with_row_number,
    with_exclusive_cumsum,
)
from scanlake.operators.similarity import find_candidate_pairs, find_similar_sets
from tests.builders import collect_multiset, collect_by_key, make_df, get_physical_plan


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic a large job."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed():
    """Return a skewed DataFrame in which about two thirds of the rows have the key 'hot'."""
    rng = random.Random(1)
    keys = ["hot"] * 60 + [f"k{i}" for i in range(29)] + [None]
    return make_df(
        "key string, value int, id int",
        [
            (rng.choice(keys), rng.choice([None, *range(40)]), row_id)
            for row_id in range(1500)
        ],
    )


def largest_task_share(df) -> float:
    partition_sizes = collect_multiset(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_require_columns_reports_all_missing_columns():
    with pytest.raises(MissingColumnsError, match="b, c"):
        require_columns(make_df("a int", []), ["c", "a", "b"])


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_df = top_k_per_group(skewed, ["key"], ["id"], 2)
    assert set(collect_multiset(top_df, "key").values()) == {2}
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_row_number_matches_window_function(skewed):
    order_by = [F.desc("value"), "id"]
    numbered_df = with_row_number(skewed, ["key"], order_by, "n")
    window_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(*order_by)
    )
    assert collect_multiset(numbered_df) == collect_multiset(
        skewed.withColumn("n", window_row_number)
    )
    assert largest_task_share(numbered_df) < 0.5


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rank_matches_window_function(skewed):
    window_rank = F.rank().over(Window.partitionBy("key").orderBy("value"))
    ranked_df = sort_with_rank(skewed, ["key"], ["value"], "n")
    assert collect_multiset(ranked_df) == collect_multiset(
        skewed.withColumn("n", window_rank)
    )
    sort_keys = [(row.key or "", row.n) for row in ranked_df.collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rank_spreads_identical_rows_across_partitions(spark):
    value = F.when(F.col("id").between(100, 3900), 100).otherwise(F.col("id"))
    df = spark.range(4000, numPartitions=40).select(
        F.lit("g").alias("g"), value.alias("value")
    )
    ranked_df = sort_with_rank(df, ["g"], ["value"], "n")
    assert collect_multiset(ranked_df.where("value between 99 and 3901"), "n") == {
        100: 1,
        101: 3801,
        3902: 1,
    }
    assert largest_task_share(ranked_df) < 0.5


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(skewed, how):
    lookup_df = make_df(
        "key string, note string", [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "")]
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.5


def test_lookup_join_broadcasts_small_table(skewed):
    plan = get_physical_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiled_join_matches_plain_join(skewed):
    right_df = skewed.where("id < 40").select("key", F.col("id").alias("other"))
    joined_df = tiled_join(skewed, right_df, ["key"], rows_per_tile=20)
    assert collect_multiset(joined_df) == collect_multiset(skewed.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.5


def test_as_of_join_matches_linear_search(skewed):
    rng = random.Random(5)
    keys = ["hot"] * 64 + ["k1", "k2", "k2", "k3", "k3", "k3"]
    versions = [
        (rng.randrange(40), n, key, rng.choice("abc")) for n, key in enumerate(keys)
    ]
    versions.sort()
    facts_df = skewed.toDF("key", "time", "id").dropna(subset="time")
    history_df = make_df(
        "since int, n int, key string, value string", reversed(versions)
    )
    joined_rows = as_of_join(
        facts_df, "time", history_df, "key", ["since", "n"]
    ).collect()
    assert len(joined_rows) == facts_df.count()
    for row in joined_rows:
        key_versions = [(-1, None)] + [
            (since, value) for since, _, key, value in versions if key == row.key
        ]
        assert (
            row.value_then
            == [value for since, value in key_versions if since <= row.time][-1]
        )
        assert row.value_now == key_versions[-1][1]


def test_batch_predicates_assign_each_row_to_exactly_one_batch(skewed):
    batches = [
        collect_multiset(skewed.where(predicate), "id")
        for predicate in build_batch_predicates(skewed, "value", 3)
    ]
    assert [batch.total() > 400 for batch in batches] == [True] * 3
    assert batches[0] + batches[1] + batches[2] == collect_multiset(skewed, "id")


def test_crosstab_adds_totals_fills_zeros_and_pivots():
    counts_df = make_df(
        "g int, row_label string, column_label string, n bigint",
        [(1, "a", "X", 1), (1, "a", "X", 2), (1, "b", "x", 4), (2, "a", "x", 8)],
    )
    cells_df = crosstab.crosstab(counts_df, "g", "all")
    assert collect_multiset(cells_df, "g") == {1: 9, 2: 4}
    pivoted_df = crosstab.pivot_cells(
        cells_df.where("g = 1"),
        "g",
        "name",
        crosstab.get_top_column_labels(cells_df, "g")[1],
    )
    assert pivoted_df.columns == ["g", "name", "X", "all", "x (2)"]
    assert collect_by_key(pivoted_df, *pivoted_df.columns[1:]) == {
        "a": (3, 3, 0),
        "b": (0, 4, 4),
        "all": (3, 7, 4),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_repeated_join_shuffles_facts_once_and_splits_hot_key(spark):
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    facts_df = spark.range(4000, numPartitions=8).select(skewed_key.alias("key"), "id")
    with RepeatedJoin(facts_df, "key") as repeated_join:
        joined_df = repeated_join.join(spark.range(4000).toDF("key"), size=10**9)
        assert len(joined_df.collect()) == 4000
        assert largest_task_share(joined_df) < 0.5
        assert (
            "Exchange"
            not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exclusive_cumsum_matches_window_function(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 50, null) AS g", "id", "id % 7 AS n"
    )
    window = Window.partitionBy("g").orderBy("id")
    expected_df = df.withColumn("before", F.sum("n").over(window) - F.col("n"))
    assert collect_multiset(
        with_exclusive_cumsum(df, ["g"], ["id"], "n", "before")
    ) == collect_multiset(expected_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_join_salts_rows_with_null_keys_and_map_columns(spark):
    facts_df = spark.range(2000).selectExpr(
        "if(id < 10, id, null) AS key", "map(1, id) AS m", "id"
    )
    joined_df = lookup_join(
        facts_df, spark.range(5).selectExpr("id AS key", "1 AS n"), ["key"], "left"
    )
    assert collect_multiset(joined_df, "n") == {1: 5, None: 1995}
    assert largest_task_share(joined_df) < 0.5


def test_rank_shuffles_input_once(spark):
    df = spark.range(20_000).selectExpr(
        "id % 3 AS g", "id % 1000 AS value", "id AS payload"
    )
    ranked_df = sort_with_rank(df, ["g"], ["value"], "n")
    assert (
        get_physical_plan(ranked_df).partition("BroadcastHashJoin")[0].count("Exchange")
        == 1
    )
    window_rank = F.rank().over(Window.partitionBy("g").orderBy("value"))
    assert collect_multiset(ranked_df) == collect_multiset(
        df.withColumn("n", window_rank)
    )


def test_connected_components_handles_long_chain_star_and_self_loop():
    chain = random.Random(2).sample(range(1000, 31_000), 30_000)
    edges = [*pairwise(chain), *((900, leaf) for leaf in range(800, 850))]
    edges += [(999, 999), (998, None)]
    components_df = graph.connected_components(make_df("source int, target int", edges))
    expected = dict.fromkeys(chain, 1000) | dict.fromkeys([900, *range(800, 850)], 800)
    assert collect_by_key(components_df, "node", "component") == expected


def test_nearest_origins_has_no_depth_limit_and_breaks_ties_by_smallest_origin():
    edges = [(node, node + 1) for node in range(10, 22)] + [
        (22, 10),
        (2, 10),
        (1, 10),
        (50, 51),
    ]
    origins_df = make_df("node int", [(1,), (2,), (2,), (7,)])
    reachable_df = graph.find_nearest_origins(
        make_df("source int, target int", edges), origins_df
    )
    expected = {node: (0, node) for node in (1, 2, 7)} | {
        n: (n - 9, 1) for n in range(10, 23)
    }
    assert collect_by_key(reachable_df, "node", "hops", "origin") == expected


def brute_force_similar_pairs(sets: dict[str, set[int]]) -> dict:
    return {
        (
            a,
            b,
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        ): 1
        for a, b in combinations(sorted(sets), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }


def make_sets_df(sets: dict[str, set[int]]):
    rows = [(name, [str(item) for item in items]) for name, items in sets.items()]
    return make_df("name string, items array<string>", rows)


def test_similar_sets_match_brute_force():
    rng = random.Random(3)
    templates = [rng.sample(range(200), 20) for _ in range(12)]
    sets = {}
    for i in range(120):
        base_items = rng.choice(templates)[rng.randrange(3) :]
        sets[f"s{i:03}"] = {
            *base_items,
            *rng.sample(range(9), rng.choice([0, 0, 1, 3])),
        }
    expected = brute_force_similar_pairs(sets)
    assert {0.8, 1.0} <= {similarity for *_, similarity in expected}
    assert collect_multiset(find_similar_sets(make_sets_df(sets), 0.8)) == expected


def test_candidate_pairs_are_pruned_for_sets_sharing_only_common_items():
    # All sets share 40 items. Pairs with up to five unique items each meet the Jaccard
    # threshold; pairs with seven do not.
    unique_item_counts = [7] * 1500 + [5] * 4 + [4] * 4
    sets = {
        f"s{i}": {*range(-40, 0), *range(10 * i, 10 * i + n_unique)}
        for i, n_unique in enumerate(unique_item_counts)
    }
    assert collect_multiset(
        find_similar_sets(make_sets_df(sets), 0.8)
    ) == brute_force_similar_pairs(sets)
    assert (
        find_candidate_pairs(
            make_sets_df(sets).toDF("set_id", "items"), 0.8, 26
        ).count()
        < 20_000
    )
