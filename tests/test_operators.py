"""Tests for the generic operators: correctness against brute force and behaviour under data skew."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations, groupby, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    lit,
    spark_partition_id,
    when,
)

from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from tests.samples import local
from tests.shuffles import measure_shuffle_bytes
from tunemart.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_pairs_and_triples,
)
from tunemart.operators.edit_distance import edit_distance_join
from tunemart.operators.joins import lookup_join, salted_lookup_join
from tunemart.operators.nearest import with_nearest
from tunemart.operators.ordered import (
    top_n_per_group,
    with_next,
    with_running_total,
    write_sorted,
)
from tunemart.operators.periods import build_validity_periods
from tunemart.operators.quantiles import exact_percentiles
from tunemart.operators.similarity import choose_lsh_bands, find_similar_sets


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_with_aggregated_lookup_table(spark, how):
    skewed_df = spark.range(0, 90_000, 1, 12).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(1000).groupBy(col("id").alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
        )


def test_salting_distributes_hot_key_and_preserves_results(spark):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 5000)
    skewed_df = spark.range(0, 60_000, 1, 6).withColumn("key", join_key)
    lookup_df = spark.range(2000).select(
        (col("id") % 1000).alias("key"), col("id").alias("match")
    )
    expected = collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
        .groupBy("key", "match")
        .agg(F.sum("id"))
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"], "id")
        assert (
            collect_sorted_rows(joined_df.groupBy("key", "match").agg(F.sum("id")))
            == expected
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_validity_periods_span_buckets(spark, draw, width):
    rows, expected = [], []
    for key, size in enumerate([1, 2, 15, 150]):
        series = [
            (key, ts, draw.choice("aaaab"), 1)
            for ts in sorted(draw.sample(range(-50, 150), size))
        ]
        runs = [list(run) for _, run in groupby(series, key=lambda row: row[2])]
        end_times = [*(run[0][1] for run in runs[1:]), None]
        rows += series
        expected += [
            (key, n + 1, run[0][2], run[0][1], end_times[n], len(run))
            for n, run in enumerate(runs)
        ]

    events_df = local(spark, "key at value amount", rows)
    assert (
        collect_sorted_rows(
            build_validity_periods(
                events_df, "key", "at", "value", "amount", floor(col("at") / width)
            )
        )
        == expected
    )


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("key", col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [desc("id")], 2, "rank")
    assert "Partial" in get_executed_plan(top_df)
    assert collect_sorted_rows(top_df, "key", "rank", "id") == [
        (0, 1, 998),
        (0, 2, 996),
        (1, 1, 999),
        (1, 2, 997),
    ]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_lead_and_running_total_span_buckets(spark, draw, width):
    series = {
        key: sorted(draw.sample(range(-50, 150), size))
        for key, size in enumerate([1, 2, 15, 120])
    }
    df = local(
        spark, "key at", [(key, ts) for key, times in series.items() for ts in times]
    )
    bucket = floor(col("at") / width)

    assert collect_sorted_rows(
        with_next(df, ["key"], ["at"], bucket, ["at"]), "key", "at", "next.at"
    ) == [
        (key, *pair)
        for key, times in series.items()
        for pair in zip(times, [*times[1:], None], strict=True)
    ]
    assert collect_sorted_rows(
        with_running_total(df, ["key"], ["at"], bucket, col("at"), "total")
    ) == [
        (key, *pair)
        for key, times in series.items()
        for pair in zip(times, accumulate(times), strict=True)
    ]


def test_write_sorted_orders_and_numbers_rows_across_files(spark, draw, tmp_path):
    values = [draw.choice([None, draw.randrange(300)]) for _ in range(2000)]
    sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
    df = local(spark, "value", [(value,) for value in values])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = write_sorted(df, ["value"], str(tmp_path / "out"), "place")

    files = sorted((tmp_path / "out").glob("*.parquet"))
    assert len(files) > 3
    assert [
        value for file in files for value in pq.read_table(file)["value"].to_pylist()
    ] == sorted_values
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted_values, start=1))


def test_percentiles_are_exact(spark, draw):
    sizes = [1, 2, 100, 101, 900]
    groups = {
        key: sorted(draw.randrange(-40, 400) for _ in range(size))
        for key, size in enumerate(sizes)
    }
    df = local(
        spark,
        "key value",
        [(key, value) for key, values in groups.items() for value in values],
    )
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    assert collect_sorted_rows(
        exact_percentiles(df, "key", "value", percentiles, cell_width=25)
    ) == [
        (
            key,
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]


def test_matches_nearest_candidate_and_breaks_ties_by_smallest_label(spark, draw):
    candidates = [
        (draw.randrange(3), draw.randrange(-20, 100) / 2, f"L{n:02}") for n in range(45)
    ]
    rows = [(key, quarter / 4) for key in range(4) for quarter in range(-60, 220)] + [
        (0, 1e300)
    ]

    def find_nearest_label(key, value):
        matches = [
            (abs(v - value), label)
            for k, v, label in candidates
            if k == key and abs(v - value) <= 2
        ]
        return min(matches)[1] if matches else None

    candidates_df = local(spark, "key value label", candidates)
    result_df = with_nearest(
        local(spark, "key value", rows), candidates_df, ["key"], "value", "label", 2.0
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(key, value, find_nearest_label(key, value)) for key, value in rows],
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, draw, max_edits):
    def generate_words():
        return {
            "".join(draw.choices("ab\U0001f3b5", k=draw.randrange(11)))
            for _ in range(200)
        }

    queries = generate_words()
    titles = generate_words()
    queries_df = local(spark, "typed", [(w,) for w in queries])
    candidates_df = local(spark, "title", [(w,) for w in titles])
    joined_df = edit_distance_join(
        queries_df, candidates_df, [], "typed", "title", max_edits
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in product(queries, titles))
    assert set(collect_sorted_rows(joined_df, "typed", "title", "distance")) == {
        pair for pair in distances if pair[2] <= max_edits
    }


def brute_force_itemsets(baskets, size, min_baskets):
    counts = Counter(
        items for basket in baskets for items in combinations(sorted(basket), size)
    )
    return sorted(
        (*items, count) for items, count in counts.items() if count >= min_baskets
    )


def make_basket_items_df(spark, baskets, column_names="basket item"):
    return local(
        spark,
        column_names,
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(1, 4), (3, 4), (3, 100), (6, 2)]
)
def test_pair_counts_are_exact_with_large_baskets(spark, draw, min_baskets, tile_size):
    baskets = [
        draw.sample(range(40), draw.choice([1, 2, 3, 4, 5, 9, 15])) for _ in range(60)
    ]
    baskets += [range(60), range(5, 50)]
    pairs_df = find_frequent_pairs(
        make_basket_items_df(spark, baskets), min_baskets, tile_size
    )
    assert collect_sorted_rows(pairs_df) == brute_force_itemsets(
        baskets, 2, min_baskets
    )


def test_triple_counts_are_exact_with_large_baskets(spark, draw):
    baskets = [draw.sample(range(16), draw.choice([2, 3, 4, 8])) for _ in range(70)] + [
        range(30)
    ]
    itemsets_df = find_frequent_pairs_and_triples(
        make_basket_items_df(spark, baskets), 4, tile_size=3
    )
    assert collect_sorted_rows(itemsets_df.dropna()) == brute_force_itemsets(
        baskets, 3, 4
    )
    assert collect_sorted_rows(
        itemsets_df.filter("item_c IS NULL").drop("item_c")
    ) == brute_force_itemsets(baskets, 2, 4)


def test_very_large_baskets_avoid_pair_explosion(spark):
    items_df = spark.range(100_000).select(col("id").alias("item"))
    basket_items_df = items_df.withColumn(
        "basket", explode(array(lit(-1), lit(-2), floor(col("item") / 2)))
    )
    assert collect_sorted_rows(
        find_frequent_pairs(basket_items_df, 3).groupBy("baskets").count()
    ) == [(3, 50_000)]


def test_long_item_names_are_not_shuffled_per_pair(spark, draw):
    names = [draw.randbytes(100).hex() for _ in range(600)]
    baskets = [draw.sample(names, 50) for _ in range(40)] + [names[:200]]
    basket_items_df = make_basket_items_df(spark, baskets)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(find_frequent_pairs(basket_items_df, 3))
    )
    assert actual == brute_force_itemsets(baskets, 2, 3)
    assert shuffle_bytes < 50 * 40 * math.comb(50, 2)


def test_similar_sets_have_exact_scores_and_high_recall(spark, draw):
    item_pools = [draw.sample(range(300), 24) for _ in range(25)]
    sets = [
        set(draw.sample(pool, draw.randrange(8, 20)))
        for pool in item_pools
        for _ in range(8)
    ]
    sets += [set(item_pools[0])] * 3 + [set(range(300))]
    expected = {}
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if (
            min(len(set_a), len(set_b)) >= 10
            and len(set_a & set_b) / len(set_a | set_b) >= 0.4
        ):
            expected[a, b] = (
                len(set_a & set_b),
                len(set_a & set_b) / len(set_a | set_b),
            )

    pairs_df = find_similar_sets(
        make_basket_items_df(spark, sets, "owner item"), 0.4, 10
    )
    actual = {
        (a, b): (overlap, jaccard) for a, b, overlap, jaccard in pairs_df.collect()
    }

    assert actual.items() <= expected.items()
    assert len(actual) >= 0.97 * len(expected) > 150


@pytest.mark.parametrize("sets", [0, 10**3, 10**8])
def test_lsh_bands_bound_false_negative_rate_at_any_scale(sets):
    rows_per_band, num_bands = choose_lsh_bands(sets, 0.4, 0.01)
    assert (1 - 0.4**rows_per_band) ** num_bands <= 0.01
    assert sets * 0.05**rows_per_band <= 1
