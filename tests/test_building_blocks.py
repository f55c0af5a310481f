"""Tests for operators that mitigate data skew by keeping large groups out of a single task."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from ledgertrail import Limits, TransferGraph
from ledgertrail.analytics.health import compute_account_link_load
from ledgertrail.functions.transfer import prefixed_transfer_columns, unpack_transfer
from ledgertrail.operators.chains import transfer_chains
from ledgertrail.operators.degrees import link_degrees
from ledgertrail.operators.running import (
    OrderedGroups,
    collect_bounded_sets,
    number_rows,
)
from ledgertrail.operators.skew import SkewConfig, join_evenly, reusable_join
from ledgertrail.operators.walk import ROUTE_COUNT_AGG, walk
from ledgertrail.operators.window_join import join_within_window
from ledgertrail.scratch import save
from tests.support import brute_force
from tests.support.ledgers import (
    HOUR,
    frame,
    build_transfer_graph,
    generate_dense_transfers,
)
from tests.support.results import sort_nulls_first, get_explain_output, rows

SENSITIVE_SKEW_CONFIG = SkewConfig(
    sample_fraction=1.0, pairs_per_key=50, rows_per_salt=4
)


def join_transfer_pairs(spark, transfers, window, skew_config):
    graph = build_transfer_graph(spark, transfers)
    return join_within_window(
        graph.packed("transfer"), graph.packed("next"), window, crowding=skew_config
    )


@pytest.mark.parametrize(
    "crowding", [SkewConfig(), SENSITIVE_SKEW_CONFIG], ids=["quiet", "crowded"]
)
def test_window_join_returns_each_pair_once(spark, crowding):
    rng = random.Random(5)
    hub_transfers = [
        (*rng.sample([account, 999], 2), 600 * rng.randrange(-80, 80), 5.0)
        for account in range(1000, 1400)
    ]
    transfers = generate_dense_transfers(5) + hub_transfers
    window = 7 * HOUR
    expected = [
        (*a, *b)
        for a in transfers
        for b in transfers
        if a[1] == b[0] and 0 < b[2] - a[2] < window
    ]
    columns = [*unpack_transfer("transfer"), *prefixed_transfer_columns("next", "next")]
    assert rows(
        join_transfer_pairs(spark, transfers, window, crowding).selectExpr(*columns)
    ) == sort_nulls_first(expected)


@pytest.mark.usefixtures("many_partitions")
def test_window_join_distributes_hot_key_with_identical_timestamps(spark):
    transfers = [(payer, 0, 0, 5.0) for payer in range(1, 101)] + [
        (0, payee, 1, 5.0) for payee in range(101, 201)
    ]
    partition_sizes = Counter(
        rows(
            join_transfer_pairs(
                spark, transfers, HOUR, SENSITIVE_SKEW_CONFIG
            ).selectExpr("spark_partition_id()")
        )
    )
    assert partition_sizes.total() == 10_000
    assert max(partition_sizes.values()) < 2_500


@pytest.mark.usefixtures("many_partitions", "nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    left_df = spark.range(900).selectExpr(
        "if(id < 600, id DIV 300, nullif(id % 50, 7)) AS k", "id AS a"
    )
    right_df = spark.range(40).selectExpr("if(id < 10, 0, id) AS k", "id AS b")
    joined_df = join_evenly(
        left_df, save(right_df), "k", how=how, crowding=SENSITIVE_SKEW_CONFIG
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "k", how))
    partition_sizes = Counter(rows(joined_df.selectExpr("spark_partition_id()")))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.usefixtures("many_partitions", "nothing_is_small")
def test_chains_through_one_sweep_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setitem(join_evenly.__kwdefaults__, "crowding", SENSITIVE_SKEW_CONFIG)
    inflows = [(src, 1, 0, 50.0) for src in range(100, 400)]
    payouts = [(2, dst, 9, 4000.0) for dst in range(3, 8)]
    chains_df = transfer_chains(
        build_transfer_graph(spark, [*inflows, (1, 2, 5, 20000.0), *payouts])
    )
    chain_partitions = rows(
        chains_df.selectExpr("chain_length", "spark_partition_id()")
    )
    partition_sizes = Counter(
        partition_id for length, partition_id in chain_partitions if length == 3
    )
    assert partition_sizes.total() == 1500
    assert max(partition_sizes.values()) < 500


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("broadcast", [False, True])
def test_subgraph_around_all_transfers_contains_each_link_once(
    request, spark, backwards, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    graph = build_transfer_graph(spark, generate_dense_transfers(5))
    subgraph = graph.around(graph.transfers, backwards=backwards, any_depth=True)
    assert rows(subgraph.near_links.frame) == rows(graph.near_links.frame)


@pytest.mark.usefixtures("nothing_is_small")
def test_reusable_join_shuffles_large_side_once(spark):
    edges_df = spark.range(900).selectExpr("if(id < 600, 0, id % 50) AS k", "id")
    scores_df = spark.range(40).toDF("k")
    with reusable_join(
        save(edges_df), "k", others_like=save(scores_df), crowding=SENSITIVE_SKEW_CONFIG
    ) as join:
        assert rows(join(scores_df)) == rows(edges_df.join(scores_df, "k"))
        plan_above_cache, cache_scan, _ = get_explain_output(join(scores_df)).partition(
            "InMemoryTableScan"
        )
    path_to_cache = [
        line
        for line in plan_above_cache.splitlines()
        if not line.lstrip().startswith(":")
    ]
    assert cache_scan and not any(
        "Exchange" in line or "Sort [" in line for line in path_to_cache
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_are_correct_across_partitions(spark):
    rng = random.Random(6)
    values = {
        group: [rng.randrange(-50, 50) for _ in range(size)]
        for group, size in enumerate([3, 900, 1, 40])
    }
    records = [
        (group, position, value)
        for group in values
        for position, value in enumerate(values[group])
    ]
    unsorted_df = frame(
        spark, "g INT, place INT, value BIGINT", rng.sample(records, len(records))
    )
    totals = OrderedGroups(unsorted_df, ["g"], ["place"]).running(
        total=("sum", "value"), top=("max", "value")
    )
    expected = []
    for group, series in values.items():
        running_aggs = zip(
            series,
            accumulate(series),
            accumulate(series, max),
            accumulate(accumulate(series), min),
        )
        expected += [
            (group, position, *row) for position, row in enumerate(running_aggs)
        ]
    assert rows(totals.running(low=("min", "total")).rows()) == expected
    assert all(
        position == row_number
        for _, position, _, row_number in rows(
            number_rows(unsorted_df, ["g"], ["place"], "number")
        )
    )


def test_link_degrees_at_hub_accounts_match_brute_force(spark):
    rng = random.Random(14)
    timestamps = [
        rng.randrange(-3, 3) + rng.choice((1, 6 * HOUR)) * rng.randrange(-1, 2)
        for _ in range(150)
    ]
    timestamps += [rng.randrange(-12 * HOUR, 12 * HOUR) for _ in range(150)]
    hub_transfers = [
        (*rng.sample([999, 1000], 2), ts, rng.choice((-5.0, 2e3, 4e3, 8e3)))
        for ts in timestamps
    ]
    transfers = generate_dense_transfers(14) + hub_transfers
    limits = Limits(single_scale=0.5)
    expected_degrees = Counter()
    for transfer, successors in brute_force.find_successors(transfers, limits).items():
        expected_degrees.update(
            key
            for successor in successors
            for key in ((*transfer, True), (*successor, False))
        )
    degrees_df = link_degrees(
        build_transfer_graph(spark, transfers, limits), SENSITIVE_SKEW_CONFIG
    )
    expected = sort_nulls_first(
        (*key, degree) for key, degree in expected_degrees.items()
    )
    assert (
        rows(degrees_df.selectExpr(*unpack_transfer("leg"), "incoming", "degree"))
        == expected
    )


def test_counts_billions_of_links_without_materializing_them(spark):
    inflows_df = spark.range(50_000).selectExpr(
        "id + 1", "0L", "timestamp_seconds(id % 100)", "5000D"
    )
    outflows_df = spark.range(50_000).selectExpr(
        "0L", "-id - 1", "timestamp_seconds(100 + id % 100)", "5000D"
    )
    link_load_df = compute_account_link_load(
        TransferGraph.from_ledger(inflows_df.union(outflows_df))
    )
    assert rows(link_load_df) == [(0, 50_000, 50_000, 2_500_000_000, 50_000, 50_000)]


def test_collect_bounded_sets_returns_null_for_oversized_groups(spark):
    df = frame(
        spark,
        "g INT, item INT",
        [(1, 5), (1, 2), (1, 5), *((2, item) for item in range(4))],
    )
    sets_df = collect_bounded_sets(df, ["g"], "item", "items", most=3)
    assert rows(sets_df) == [(1, (2, 5)), (2, None)]
    assert "row_number(), 4, Partial" in get_explain_output(sets_df)


def test_walk_counts_routes_without_enumerating_them(spark):
    transfers = [
        (step, step + 1, 10 * step + offset, 5000)
        for step in range(36)
        for offset in range(2)
    ]
    graph = build_transfer_graph(spark, transfers)
    roots_df = (
        graph.packed("leg").where("leg.src_id = 0").selectExpr("leg", "1L AS routes")
    )
    reached_df = walk(roots_df, graph.links, carry=ROUTE_COUNT_AGG).select(
        "hops", "routes"
    )
    assert rows(reached_df) == [(hops, 2**hops) for hops in range(36) for _ in range(2)]
