"""Test URL rules on hand-written cases, and trust propagation against its exact solution. All hosts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgertrail.llm.plans import URL_RULES
from ledgertrail.llm.url_filter import (
    RULE_SCHEMA,
    PropagationConfig,
    classify_urls,
    propagate_trust,
)
from tests.llm.corpora import documents, collect_in_input_order

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/A?x=/#y",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/10", "example.org", "/en/10", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://a.org", "a.org", "", None, "allow"),
    ("http://b.com?/de/", "b.com", "", None, "allow"),
    (
        "x://É.com/de/\n/http://c.org/",
        "É.com",
        "/de/\n/http://c.org/",
        "com/de/",
        "block",
    ),
    ("ftp://d.com:21/de/", "d.com:21", "/de/", None, "allow"),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    ("http://tie.test/", "tie.test", "/", "tie.test", "block"),
    ("example.org/es/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, rows, rules):
    pages_df = documents(spark, rows, PAGE_SCHEMA)
    return collect_in_input_order(
        classify_urls(pages_df, documents(spark, rules, RULE_SCHEMA))
    )


def test_longest_matching_rule_takes_precedence(spark, either_join):
    rules = [
        *URL_RULES,
        URL_RULES[0],
        ("Tie.test", None, "block"),
        ("tie.test", "", "allow"),
        (None, "/", "block"),
    ]
    actual = run_url_filter(
        spark, [(i // 2 or None, case[0]) for i, case in enumerate(CASES)], rules
    )
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ] == CASES


def test_falls_back_to_link_scores_when_no_rule_matches(spark):
    def build_page(host, *targets):
        anchors = "".join(
            f'<A class="x" HREF="https://{target}.test/a">' for target in targets
        )
        return f"http://{host}.test/", f"{'<p>text ' * 50_000}<a href='/own'>{anchors}"

    pages = [
        build_page("good", "vouched"),
        build_page("bad", "victim"),
        build_page("promoter", "BAD", "bad"),
        build_page("feeder", "promoter"),
        build_page("vouched", "bad"),
        build_page("victim"),
        build_page("alone", "alone"),
    ]
    rules = [("good.test", "", "allow"), ("bad.test", "", "block")]
    actual = run_url_filter(spark, [(i, *row) for i, row in enumerate(pages)], rules)
    assert [row.verdict for row in actual] == [
        "allow",
        "block",
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert (actual[2].distrust, actual[4].trust) == pytest.approx((0.85 / 2, 0.85))


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    link_farm = [(f"http://farm{i}.test/", '<a href="//bad.test/">') for i in range(50)]
    linked_pages = [
        *link_farm,
        ("http://bad.test/", "".join(f'<a href="{url}">' for url, _ in link_farm)),
    ]
    unrelated_pages = [
        (f"http://host{i}.good.test/", '<a href="/own">') for i in range(10_000)
    ]
    rules = [("good.test", "", "allow"), ("bad.test", "", "block")]
    actual = run_url_filter(
        spark,
        [(i, *page) for i, page in enumerate(linked_pages + unrelated_pages)],
        rules,
    )
    assert [row.url for row in actual if row.verdict == "block"] == [
        url for url, _ in linked_pages
    ]
    expected_distrust = 0.85 / 50 / (1 - 0.85**2)
    assert [row.distrust for row in actual[:50]] == pytest.approx(
        [expected_distrust] * 50, abs=1e-6
    )


def test_scores_below_tolerance_propagate_until_paths_merge(spark):
    paths = [
        ["seed", *(f"{path}-{hop}" for hop in range(10)), "end"] for path in range(200)
    ]
    scores_df = propagate_trust(
        spark.createDataFrame([("seed", 1.0, 0.0)], ["host", "trust", "distrust"]),
        spark.createDataFrame(
            [link for path in paths for link in zip(path, path[1:])],
            ["source", "target"],
        ),
        PropagationConfig(tolerance=0.01),
    )
    assert scores_df.where("host = 'end'").first().trust == pytest.approx(0.85**11)


def test_scores_match_linear_system_solution(spark, either_join):
    rng, num_hosts = random.Random(1), 30
    links = {
        (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(60)
    } | {(i, 0) for i in range(1, 20)}
    seeds = np.zeros((num_hosts, 2))
    adjacency = np.zeros((num_hosts, num_hosts))
    seeds[[1, 2, 3]], seeds[0] = (1, 0), (0.25, 0.5)
    adjacency[tuple(zip(*links))] = 1
    scores_df = propagate_trust(
        spark.createDataFrame(
            [(i, *row) for i, row in enumerate(seeds.tolist())],
            ["host", "trust", "distrust"],
        ),
        spark.createDataFrame(sorted(links), ["source", "target"]),
        PropagationConfig(damping=0.5),
    )
    actual = np.zeros((num_hosts, 2))
    for host, *host_scores in scores_df.collect():
        actual[host] = host_scores
    for column, edges in enumerate([adjacency, adjacency.T]):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition_matrix.T, seeds[:, column]
        )
        assert actual[:, column] == pytest.approx(expected, abs=1e-3)


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert [
        row.verdict for row in run_url_filter(spark, [(1, "http://a.test/")], [])
    ] == ["allow"]
