"""Tests for tracing rules: worked examples, brute-force comparisons on dense ledgers, and each execution strategy."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ledgertrail import Limits, TooManyScenarios, TraceSettings, trace_scenarios
from ledgertrail.functions.transfer import TRANSFER_COLUMNS
from ledgertrail.operators.arrivals import terminal_arrivals, unexplained_arrivals
from tests.support import brute_force
from tests.support.ledgers import build_transfer_graph, generate_dense_transfers
from tests.support.results import sort_nulls_first, get_explain_output, rows

DEFAULT, NO_FLOOR = Limits(), Limits(min_money=0)

# Each case is (limits, transfers, expected scenarios for the first transfer). Transfers are formatted as
# "sender>receiver@second=amount" and scenario legs as "level:sender>receiver@second".
EXAMPLES = {
    "same second": (DEFAULT, "1>2@0=10000 2>3@0=10000", ["0:1>2@0"]),
    "first second of the window": (
        DEFAULT,
        "1>2@0=10000 2>3@1=10000",
        ["0:1>2@0 1:2>3@1"],
    ),
    "last second of the window": (
        DEFAULT,
        "1>2@0=10000 2>3@21599=10000",
        ["0:1>2@0 1:2>3@21599"],
    ),
    "exactly six hours": (DEFAULT, "1>2@0=10000 2>3@21600=10000", ["0:1>2@0"]),
    "exactly the floor": (DEFAULT, "1>2@0=1000 2>3@10=1000", ["0:1>2@0"]),
    "a root under the floor": (DEFAULT, "1>2@0=900 2>3@10=1001", ["0:1>2@0 1:2>3@10"]),
    "exactly 80 percent": (DEFAULT, "1>2@0=10000 2>3@10=8000", ["0:1>2@0"]),
    "just over 80 percent": (DEFAULT, "1>2@0=10000 2>3@10=8001", ["0:1>2@0 1:2>3@10"]),
    "exactly 120 percent": (DEFAULT, "1>2@0=10000 2>3@10=12000", ["0:1>2@0 1:2>3@10"]),
    "just over 120 percent": (DEFAULT, "1>2@0=10000 2>3@10=12001", ["0:1>2@0"]),
    "a match is not extended": (
        DEFAULT,
        "1>2@0=10000 2>3@10=9000 2>4@20=2000",
        ["0:1>2@0 1:2>3@10"],
    ),
    "a small first member is": (
        DEFAULT,
        "1>2@0=10000 2>4@10=2000 2>3@20=9000",
        ["0:1>2@0 1:2>4@10 1:2>3@20", "0:1>2@0 1:2>3@20"],
    ),
    "stopped funds are carried": (
        DEFAULT,
        "1>2@0=10000 2>4@10=4000 2>3@20=6000 3>4@21000=6000 4>5@30000=10000",
        ["0:1>2@0 1:2>4@10 1:2>3@20 2:3>4@21000 3:4>5@30000"],
    ),
    "stopped funds are never used up": (
        DEFAULT,
        "1>2@0=30000 2>9@10=10000 2>3@20=20000 3>9@30=10000 3>4@40=10000 4>9@21000=10000 9>8@30000=40000",
        ["0:1>2@0 1:2>9@10 1:2>3@20 2:3>9@30 2:3>4@40 3:4>9@21000 4:9>8@30000"],
    ),
    "unmatched funds are not carried": (
        DEFAULT,
        "1>2@0=10000 2>4@10=4000 2>3@20=6000 3>4@30=6000 4>5@40=10000",
        ["0:1>2@0 1:2>4@10 1:2>3@20 2:3>4@30"],
    ),
    "a leg joins a pending arrival at its level": (
        DEFAULT,
        "1>2@0=10000 2>3@10=6000 2>4@20=4000 3>4@30=6000 4>5@40=10000",
        ["0:1>2@0 1:2>3@10 1:2>4@20 1:3>4@30 2:4>5@40"],
    ),
    "the window starts at the first leg": (
        DEFAULT,
        "1>2@0=10000 2>3@10=6000 2>4@20=4000 3>4@30=6000 4>5@25=10000",
        ["0:1>2@0 1:2>3@10 1:2>4@20 1:3>4@30 2:4>5@25"],
    ),
    "a leg is not used again": (
        DEFAULT,
        "1>2@0=10000 2>4@10=5000 2>3@20=5000 3>4@30=5000 4>5@40=5000",
        ["0:1>2@0 1:2>4@10 1:2>3@20 2:4>5@40 2:3>4@30"],
    ),
    "replays ignore the receiver, and equal scenarios stay": (
        DEFAULT,
        "1>2@0=10000 2>4@10=5000 2>3@20=5000 3>4@30=5000 4>5@40=5000 4>6@40=5000",
        2 * ["0:1>2@0 1:2>4@10 1:2>3@20 2:4>5@40 2:3>4@30"]
        + 2 * ["0:1>2@0 1:2>4@10 1:2>3@20 2:4>6@40 2:3>4@30"],
    ),
    "a dropped leg still counts in the total": (
        DEFAULT,
        "1>2@0=15000 2>4@10=5000 2>3@20=10000 3>4@30=5000 3>6@31=5000 4>5@40=5000 6>5@50=5000 5>7@60=10000",
        ["0:1>2@0 1:2>4@10 1:2>3@20 2:4>5@40 2:3>4@30 2:3>6@31 3:6>5@50 4:5>7@60"],
    ),
    "the depth limit counts the root": (
        DEFAULT,
        "1>2@0=9000 2>3@10=9000 3>4@20=9000 4>5@30=9000 5>6@40=9000 6>7@50=9000",
        ["0:1>2@0 1:2>3@10 2:3>4@20 3:4>5@30 4:5>6@40"],
    ),
    "a shortcut lets a scenario pass the depth limit": (
        Limits(max_depth=3),
        "1>2@0=10000 2>3@10=10000 2>4@15=2000 3>4@20=10000 4>5@30=10000",
        ["0:1>2@0 1:2>3@10 2:3>4@20 3:4>5@30"],
    ),
    "forks are independent": (
        DEFAULT,
        "1>2@0=30000 2>3@10=20000 2>4@20=10000 2>3@30=10000",
        ["0:1>2@0 1:2>3@10 1:2>4@20", "0:1>2@0 1:2>3@10 1:2>3@30"],
    ),
    "equal rows are one transfer": (
        DEFAULT,
        "1>2@0=10000 2>3@10=5000 2>3@10=5000",
        ["0:1>2@0"],
    ),
    "a same-second candidate in reach": (
        DEFAULT,
        "1>2@0=10000 2>3@10=2000 2>3@20=10000 3>4@20=10000",
        ["0:1>2@0 1:2>3@10 1:2>3@20 2:3>4@20", "0:1>2@0 1:2>3@20 2:3>4@20"],
    ),
    "a self-transfer": (
        DEFAULT,
        "1>2@0=10000 2>2@10=5000 2>3@20=5000",
        ["0:1>2@0 1:2>2@10 1:2>3@20", "0:1>2@0 1:2>2@10 1:2>3@20 1:2>3@20"],
    ),
    "funds return to the sender": (
        DEFAULT,
        "1>2@0=10000 2>1@10=10000 1>2@20=10000",
        ["0:1>2@0 1:2>1@10 2:1>2@20"],
    ),
    "a window of 600 hours": (
        Limits(hours=600),
        "1>2@0=10000 2>3@2000000=10000",
        ["0:1>2@0 1:2>3@2000000"],
    ),
    "only the first three combinations are followed": (
        NO_FLOOR,
        "1>2@1=300 2>3@3=200 2>4@4=100 2>5@5=100 3>6@6=200 3>7@7=200 2>7@8=100",
        [
            "0:1>2@1 1:2>3@3 1:2>4@4 2:3>6@6",
            "0:1>2@1 1:2>3@3 1:2>4@4 2:3>7@7",
            "0:1>2@1 1:2>3@3 1:2>5@5 2:3>6@6",
            "0:1>2@1 1:2>3@3 1:2>5@5 2:3>7@7",
            "0:1>2@1 1:2>3@3 1:2>7@8 2:3>6@6",
            "0:1>2@1 1:2>3@3 1:2>7@8 1:3>7@7",
        ],
    ),
}


def example_transfers(name):
    """Parse an example's transfers, offsetting account IDs into a unique range of ten so examples can share a ledger."""
    id_offset = 10 * list(EXAMPLES).index(name)
    parsed_rows = [
        map(int, token.translate(str.maketrans(">@=", "   ")).split())
        for token in EXAMPLES[name][1].split()
    ]
    return [
        (id_offset + src, id_offset + dst, event_ts, amount)
        for src, dst, event_ts, amount in parsed_rows
    ]


def example_transfers_for_limits(limits):
    return [
        transfer
        for name in EXAMPLES
        if EXAMPLES[name][0] == limits
        for transfer in example_transfers(name)
    ]


def collect_scenario_legs(scenarios_df):
    return rows(scenarios_df.select(*TRANSFER_COLUMNS, "scenario_no", "legs"))


@pytest.fixture(scope="module")
def traced_examples(spark):
    scenarios_by_root = defaultdict(list)
    for limits in {example[0] for example in EXAMPLES.values()}:
        for *root, _, legs in collect_scenario_legs(
            trace_scenarios(
                build_transfer_graph(
                    spark, example_transfers_for_limits(limits), limits
                )
            )
        ):
            scenarios_by_root[tuple(root)].append(
                " ".join(
                    f"{leg[0]}:{leg[1] % 10}>{leg[2] % 10}@{leg[3]:.0f}" for leg in legs
                )
            )
    return scenarios_by_root


@pytest.mark.parametrize("name", EXAMPLES)
def test_example_produces_expected_scenarios(traced_examples, name):
    assert traced_examples[example_transfers(name)[0]] == EXAMPLES[name][2]


@pytest.mark.parametrize(
    "limits",
    [
        DEFAULT,
        Limits(0.5, 1.5, 0, 0, 4, 2, 3, 12),
        Limits(0, 2, 0, 0.5, 1, 2, 8, 4),
        Limits(max_depth=1),
        Limits(combine_num=100),
    ],
    ids=["default", "wide", "no lower bound", "no reach", "many members"],
)
def test_scenarios_match_brute_force(spark, limits):
    transfers = generate_dense_transfers(3)
    shuffled_with_duplicates = random.Random(0).sample(
        2 * transfers, 2 * len(transfers)
    )
    scenarios_df = trace_scenarios(
        build_transfer_graph(spark, shuffled_with_duplicates, limits)
    )
    assert collect_scenario_legs(scenarios_df) == sort_nulls_first(
        brute_force.scenario_rows(transfers, limits)
    )


@pytest.mark.parametrize(
    "settings",
    [TraceSettings(short_list=2), TraceSettings(turns_per_pass=8, scenarios_per_row=1)],
    ids=["joins", "passes"],
)
def test_execution_strategies_produce_same_result(spark, settings):
    graph = build_transfer_graph(spark, example_transfers_for_limits(DEFAULT))
    assert rows(trace_scenarios(graph, audit=True, settings=settings)) == rows(
        trace_scenarios(graph, audit=True)
    )


def test_falls_back_to_joins_for_combinations_too_large_for_one_row(spark):
    limits = Limits(single_scale=0, combine_num=50)
    transfers = [
        (1, 2, 0, 34000),
        *((2, 3, event_ts, 2000) for event_ts in range(1, 15)),
    ]
    assert collect_scenario_legs(
        trace_scenarios(build_transfer_graph(spark, transfers, limits))
    ) == sort_nulls_first(brute_force.scenario_rows(transfers, limits))


def test_traces_high_fan_out_without_collecting_all_candidates(spark):
    salaries = [(2, 10 + employee, 60, 2000) for employee in range(20_000)]
    scenarios_df = trace_scenarios(
        build_transfer_graph(spark, [(1, 2, 0, 4000), *salaries])
    ).where("depth > 0")
    receivers = rows(scenarios_df.select("scenario_no", "legs.dst_id"))
    assert receivers == [(0, (2, 10, 11)), (1, (2, 10, 12)), (2, (2, 10, 13))]


def test_fan_in_then_fan_out_skips_reachability_expansion(spark):
    """Materializing all transfers reachable from each inflow would produce 900 million rows."""
    inflows = [(10 + payer, 1, payer % 3600, 2000) for payer in range(30_000)]
    salaries = [(2, -employee, 7200, 600_000) for employee in range(30_000)]
    scenarios_df = trace_scenarios(
        build_transfer_graph(spark, [*inflows, (1, 2, 3600, 5_000_000), *salaries])
    )
    assert rows(scenarios_df.selectExpr("count(*)", "max(depth)")) == [(60_001, 0)]


@pytest.mark.parametrize("per_row", [5, 500])
def test_exceeding_scenario_limit_raises_instead_of_truncating(spark, per_row):
    transfers = [(0, 1, 0, 5000)] + [
        (hop, hop + 1, 10 * hop + branch, 5000)
        for hop in range(1, 5)
        for branch in range(3)
    ]
    with pytest.raises(TooManyScenarios, match="more than 80"):
        trace_scenarios(
            build_transfer_graph(spark, transfers),
            settings=TraceSettings(scenarios_per_row=per_row, most_scenarios=80),
        )


def test_all_roots_are_terminal_when_no_transfers_are_reachable(spark):
    transfers = [(1, 2, 0, 5000), (2, 3, 5, 5000)]
    scenarios_df = trace_scenarios(
        build_transfer_graph(spark, transfers, Limits(max_depth=1)), audit=True
    )
    assert [row[:4] for row in rows(terminal_arrivals(scenarios_df))] == transfers
    assert rows(unexplained_arrivals(scenarios_df)) == []


def test_posexplode_does_not_copy_scenario_array_to_each_row(spark):
    transfers = [(0, 1, 0, 5000)] + [
        (hop, hop + 1, 10 * hop + branch, 5000)
        for hop in range(1, 8)
        for branch in range(3)
    ]
    graph = build_transfer_graph(spark, transfers, Limits(max_depth=8))
    scenarios_df = trace_scenarios(graph, graph.transfers.where("src_id = 0"))
    (passthrough_columns,) = re.findall(
        r"Generate posexplode\(.*?\), \[(.*?)\]", get_explain_output(scenarios_df)
    )
    assert "family" not in passthrough_columns
    assert rows(scenarios_df.select("scenario_no", "scenario_count", "depth")) == [
        (i, 3**7, 7) for i in range(3**7)
    ]
