"""Compare the generic operators with plain Spark or brute-force results on skewed data."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    nullif,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from fleetmuster.model import Field
from fleetmuster.operators.constraints import (
    ConstraintError,
    validate_constraints,
    validate_unique_keys,
)
from fleetmuster.operators.graphs import find_ancestors, connected_components
from fleetmuster.operators.joins import as_of_join, lookup_join, salted_outer_join
from fleetmuster.operators.running import rank_within, running_max, running_totals
from fleetmuster.operators.typos import find_one_edit_pairs
from fleetmuster.sources.scratch import ScratchSpace
from tests.support import assert_same_rows, settings, to_sorted_tuples


@pytest.fixture
def no_shortcuts(spark):
    """Disable auto-broadcast joins and AQE partition coalescing so small inputs shuffle as they would at scale."""
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        adaptive_enabled="false",
        shuffle_partitions="16",
    ):
        yield


def create_skewed_df(spark, num_rows):
    """Create a DataFrame whose keys are about 50% `hot`, 10% null, and otherwise spread over a few hundred values."""
    bucket = pmod(F.hash("id"), lit(1000))
    key = when(bucket < 500, "hot").when(bucket >= 600, bucket.cast("string"))
    return spark.range(num_rows).select(
        "id", key.alias("key"), nullif(pmod(xxhash64("id"), 9), lit(0)).alias("v")
    )


def max_partition_share(df):
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    counts = [count for _, count, _ in partition_stats_df.collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_and_running_totals_match_window_functions(
    spark, no_shortcuts, descending
):
    df = create_skewed_df(spark, 20_000)
    order = struct("v", "id")
    window = Window.partitionBy("key").orderBy(order.desc() if descending else order)
    ranked_df = rank_within(df, ["key"], order, "rank", descending)
    assert_same_rows(ranked_df, df.withColumn("rank", row_number().over(window)))
    totals_df = running_totals(df, ["key"], order, {"total": col("v")}, descending)
    assert_same_rows(totals_df, df.withColumn("total", F.sum("v").over(window)))
    assert max_partition_share(ranked_df) < 0.2


def test_running_max_propagates_sparse_values_across_slices(spark, no_shortcuts):
    df = create_skewed_df(spark, 20_000)
    sparse_value = when(col("id").between(5_000, 5_010), struct("v", "id"))
    expected_df = df.withColumn(
        "best", F.max(sparse_value).over(Window.partitionBy("key").orderBy("id"))
    )
    actual_df = running_max(df, ["key"], col("id"), {"best": sparse_value})
    assert to_sorted_tuples(
        actual_df.select("id", to_json("best"))
    ) == to_sorted_tuples(expected_df.select("id", to_json("best")))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join_and_reduces_skew(spark, no_shortcuts, how):
    df = create_skewed_df(spark, 20_000)
    lookup_df = (
        df.select("key")
        .distinct()
        .filter("key IS NULL OR key > '7'")
        .withColumn("size", F.length("key"))
    )
    joined_df = lookup_join(df, lookup_df, "key", how, rows_per_salt=100)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert max_partition_share(joined_df) < 0.25


def test_lookup_join_preserves_rows_with_inaccurate_key_counts(spark, no_shortcuts):
    df = create_skewed_df(spark, 5_000)
    join_keys = ["key", "v"]
    lookup_df = (
        df.select(*join_keys)
        .distinct()
        .withColumn("count", pmod(F.hash(*join_keys), lit(50_000)))
    )
    assert_same_rows(
        lookup_join(df, lookup_df, join_keys, counts=lookup_df),
        df.join(lookup_df, join_keys, "left"),
    )


@pytest.mark.parametrize(
    ("m", "n"), [(300, 300), (9_000, 1), (2, 4_000), (9_000, 0), (0, 9_000)]
)
def test_salted_outer_join_matches_full_join_and_reduces_skew(
    spark, no_shortcuts, m, n
):
    def create_join_input(hot_key_count, other_keys):
        keys = (
            ["hot"] * hot_key_count
            + [None] * 500
            + [str(key) for key in other_keys] * 2
        )
        return spark.createDataFrame(list(enumerate(keys)), "id long, key string")

    left_df = create_join_input(m, range(100))
    right_df = create_join_input(n, range(50, 150))
    joined_df = salted_outer_join(left_df, right_df, ["key"], rows_per_salt=3)
    struct_dfs = [
        df.select("key", struct("id").alias(name))
        for name, df in (("left", left_df), ("right", right_df))
    ]
    assert to_sorted_tuples(
        joined_df.select("key", "left.id", col("right.id").alias("other"))
    ) == to_sorted_tuples(
        struct_dfs[0]
        .join(struct_dfs[1], "key", "full")
        .select("key", "left.id", col("right.id").alias("other"))
    )
    assert max_partition_share(joined_df) < 0.3


def test_as_of_join_returns_latest_change_at_or_before_event(spark, no_shortcuts):
    rng = Random(0)
    keys = ["hot"] * 6 + ["a", "b", None]
    events = [
        (n, rng.choice([*keys, "no changes"]), rng.randrange(300)) for n in range(2_000)
    ]
    changes = [
        (rng.choice(keys), rng.randrange(20, 300), rng.randrange(5)) for _ in range(400)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(events, "n int, key string, at int"),
        spark.createDataFrame(changes, "key string, since int, state int"),
        "key",
        at="at",
        since="since",
        name="held",
    )
    expected = [
        (
            n,
            *max(
                (c[1:] for c in changes if key and c[0] == key and c[1] <= event_time),
                default=(None, None),
            ),
        )
        for n, key, event_time in events
    ]
    assert to_sorted_tuples(joined_df.select("n", "held.*")) == expected


@pytest.mark.parametrize("finishing_edges", [0, 60, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, finishing_edges):
    rng = Random(0)
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(1000, leaf) for leaf in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    groups = []
    for a, b in edges:
        overlapping = [group for group in groups if a in group or b in group]
        groups = [group for group in groups if group not in overlapping] + [
            {a, b}.union(*overlapping)
        ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labelled_df = connected_components(
        edges_df, ScratchSpace(spark, "components"), finishing_edges
    )
    components_df = labelled_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert to_sorted_tuples(components_df, "nodes") == sorted(
        (sorted(group),) for group in groups if len(group) > 1
    )


def test_find_ancestors_handles_long_chains_cycles_and_unknown_parents(spark):
    parents = {
        1: None,
        2: 2,
        3: 4,
        4: 5,
        5: 3,
        6: 3,
        7: 99,
        **{n: n + 1 for n in range(100, 170)},
        170: 150,
    }
    expected = set()
    for start in parents:
        node = start
        while node in parents and (start, node) not in expected:
            expected.add((start, node))
            node = parents[node]
    hierarchy_df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert to_sorted_tuples(find_ancestors(hierarchy_df, "id", "parent")) == sorted(
        expected
    )


def test_find_one_edit_pairs_returns_each_pair_once(spark):
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("ab😀", repeat=length)
    ]

    def get_deletion_variants(text):
        return {text[:i] + text[i + 1 :] for i in range(len(text))}

    def classify_edit(a, b):
        if len(a) == len(b):
            return (
                "substituted"
                if sum(x != y for x, y in zip(a, b, strict=True)) == 1
                else None
            )
        return (
            "inserted"
            if a in get_deletion_variants(b)
            else "deleted" if b in get_deletion_variants(a) else None
        )

    texts_df = spark.createDataFrame([(text,) for text in texts], "a string")
    expected = sorted(
        (a, b, classify_edit(a, b))
        for a, b in product(texts, repeat=2)
        if classify_edit(a, b)
    )
    assert (
        to_sorted_tuples(find_one_edit_pairs(texts_df, texts_df.toDF("b"))) == expected
    )


def test_constraint_errors_report_violation_names_and_counts(spark):
    df = spark.createDataFrame(
        [(1, None), (1, "abc  "), (None, "ab😀"), (3, " abc")], "key int, name string"
    )
    with pytest.raises(
        ConstraintError, match=r"name not_null \(1\), name too_long \(1\)"
    ):
        validate_constraints(df, [Field("name", width=3, required=True)])
    with pytest.raises(ConstraintError) as exc_info:
        validate_unique_keys(df, "key", "name")
    assert exc_info.value.broken == {("key", "unique"): 2, ("name", "unique"): 1}
    validate_unique_keys(df.dropna(), "key", "name")
