"""Test the generic operators against NumPy and brute-force reference implementations."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, expr, lit

from farelens.operators import graphs, joins, ordered, quantiles
from tests import brute_force
from tests.builders import collect_multiset, make_df, values

KEY_VALUE_SCHEMA = {"key": "string", "value": "double"}
EDGE_SCHEMA = {"source": "bigint", "target": "bigint"}


@pytest.mark.parametrize("rank", [quantiles.rank_values, quantiles.rank_few_values])
def test_quantiles_are_exact(spark, rank):
    rng = np.random.default_rng(1)
    groups = {
        "single": [7.5],
        "pair": [1.0, 2.0],
        "tied": [3.0] * 400 + [9.0] * 3,
        "signed": [*rng.normal(0, 1e4, 501), 0.0, -0.0],
        "one band": list(1e9 + rng.random(300)),
        None: list(rng.lognormal(0, 8, 200)),
    }
    df = make_df(
        spark,
        [(key, value) for key, group in groups.items() for value in group],
        KEY_VALUE_SCHEMA,
    )
    probabilities = (0, 0.25, 0.5, 0.99, 1)
    agg_exprs = [
        quantiles.group_size(),
        quantiles.lower_median(),
        *map(quantiles.quantile, probabilities),
    ]
    ranked_df = rank(quantiles.count_values(df, ["key"]), ["key"])
    results = values(
        ranked_df.groupBy("key").agg(quantiles.standard_deviation(), *agg_exprs)
    )
    assert len(results) == len(groups)
    for key, stddev, size, median, *actual_quantiles in results:
        group = groups[key]
        assert (size, median) == (len(group), np.quantile(group, 0.5, method="lower"))
        assert actual_quantiles == pytest.approx(
            np.quantile(group, probabilities), rel=1e-13
        )
        assert stddev == pytest.approx(np.std(group), rel=1e-9)


def test_running_totals_carry_across_buckets(spark):
    amounts = [random.Random(position).randint(-5, 9) for position in range(60)]
    df = make_df(
        spark,
        enumerate(amounts),
        {"position": "int", "amount": "bigint", "key": "string"},
    )
    totals_df = ordered.with_running_totals(
        df, ["key"], "position", expr("position DIV 7"), ["amount"]
    )
    expected = [(running_total, sum(amounts)) for running_total in accumulate(amounts)]
    assert (
        values(totals_df.orderBy("position"), "running_amount", "total_amount")
        == expected
    )


def test_next_value_spans_single_row_and_empty_buckets(spark):
    series = {"a": [1, 2, 3, 4, 15, 41, 42], "b": [3]}
    df = make_df(
        spark,
        [(key, value) for key, group in series.items() for value in group],
        KEY_VALUE_SCHEMA,
    )
    with_next_df = ordered.with_next_value(
        df, ["key"], "value", expr("floor(value / 10)"), "next"
    )
    assert sorted(values(with_next_df)) == [
        (key, value, next_value)
        for key, group in series.items()
        for value, next_value in zip(group, [*group[1:], None])
    ]


def test_group_totals_span_all_salts_and_null_keys(spark):
    df = make_df(
        spark, [("a", 1), ("a", 2), ("a", 3), (None, 4), (None, 5)], KEY_VALUE_SCHEMA
    )
    totals_df = joins.with_group_totals(
        df, ["key"], col("value"), low=(F.min, col("value")), size=(F.sum, lit(1))
    )
    assert collect_multiset(totals_df, "key", "low", "size") == {
        ("a", 1, 3): 3,
        (None, 4, 2): 2,
    }


def test_bloom_prefilter_has_no_false_negatives(spark):
    df = make_df(
        spark, [("a", None), ("a", None), ("b", 2), ("c", -0.0)], KEY_VALUE_SCHEMA
    )
    keys_df = make_df(spark, [("a", None), ("c", 0.0), ("c", 0.0)], KEY_VALUE_SCHEMA)
    assert collect_multiset(joins.bloom_prefilter(df, keys_df)) == {
        ("a", None): 2,
        ("c", 0): 1,
    }


def test_only_small_tables_get_broadcast_hint(spark):
    lookup_df = spark.range(5)
    assert joins.broadcast_if_small(lookup_df, max_rows=4) is lookup_df
    assert joins.broadcast_if_small(lookup_df, max_rows=5).sameSemantics(
        broadcast(lookup_df)
    )


def test_connected_components_of_long_chain_and_sparse_graph(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(1000, 1400)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [
        (900, 900)
    ]
    labels_df = graphs.connected_components(make_df(spark, edges, EDGE_SCHEMA))
    components = values(
        labels_df.groupBy("component").agg(collect_list("node").alias("nodes")), "nodes"
    )
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_shortest_paths_prefer_fewer_hops_on_ties_and_follow_long_chains(spark):
    rng = random.Random(3)
    costs = {
        (rng.randrange(25), rng.randrange(25)): rng.randrange(4) for _ in range(70)
    }
    costs |= {(node, node + 1): 1 for node in range(100, 120)} | {
        (100, 120): 21,
        (101, 104): 3,
    }
    edges = [(*endpoints, cost) for endpoints, cost in costs.items()]
    paths = values(
        graphs.shortest_paths(make_df(spark, edges, {**EDGE_SCHEMA, "cost": "bigint"}))
    )
    assert sorted(paths) == sorted(
        endpoints + cost_and_hops
        for endpoints, cost_and_hops in brute_force.shortest_paths(edges).items()
    )


def test_page_rank_handles_dangling_nodes_self_loops_and_disconnected_components(spark):
    edges = [
        (1, 2, 5),
        (2, 1, 1),
        (2, 3, 1),
        (3, 3, 2),
        (3, 4, 1),
        (7, 8, 1),
        (7, 9, 3),
    ]
    scores_df = graphs.page_rank(
        make_df(spark, edges, {**EDGE_SCHEMA, "weight": "bigint"}),
        damping=0.85,
        tolerance=1e-9,
    )
    assert dict(values(scores_df)) == pytest.approx(
        brute_force.page_rank(edges, 0.85), abs=1e-9
    )
