"""Allow or block pages using URL rules, and propagate those rules to unlisted hosts through the link graph.

Good hosts rarely link to bad ones, so trust propagates forward along links from allowed hosts
(Gyöngyi, Garcia-Molina and Pedersen, 2004), and distrust propagates backward from blocked hosts
(Krishnan and Raj, 2006). Both are personalised PageRank on the host-level link graph.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.corpus import KEY_COLUMNS, Corpus
from ledgertrail.llm.storage import store
from ledgertrail.llm.words import sql_literal
from ledgertrail.operators.skew import join_evenly, reusable_join

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"

_URL_PATTERN = sql_literal("://([^/?#]*)([^?#]*)")
# Match anchors with an absolute or scheme-relative URL. All other links point to the page's own host.
_LINK_HOST_PATTERN = sql_literal(
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)"""
)
_HOPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, and the thresholds for blocking a host.

    A host's initial trust is the fraction of its pages allowed by rules, and its initial distrust is
    the fraction blocked. Scores are not normalised to sum to one, so the thresholds apply to any
    number of hosts.

    Attributes:
        damping: the fraction of a host's score that is propagated, split among its neighbours.
        tolerance: iteration stops once all remaining hops could add at most this much to the total
            score. This also bounds each host's error, regardless of the number of hosts.
        least_distrust, distrust_ratio: a host is blocked if its distrust is at least `least_distrust`
            and greater than `distrust_ratio` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-6
    least_distrust: float = 0.05
    distrust_ratio: float = 2.0

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "damping must be at least 0 and below 1, and the tolerance positive"
            )


def classify_urls(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Annotate pages (`page_id`, `url`, `html`) with an allow or block verdict for each URL.

    Rules follow `RULE_SCHEMA` and match their host and all its subdomains by path prefix. The longest
    rule takes precedence, and 'block' wins ties. A null rule path is treated as empty. Rules without
    a host, or with a verdict other than 'allow' or 'block', are ignored.

    A URL that is null or lacks `://` gets an empty host and path. It is excluded from the graph and
    allowed, like any unknown host. Null HTML has no links, and long HTML is not truncated. Duplicate
    rows each get a verdict, links are deduplicated, and empty input returns no rows. Other columns
    pass through unless their name collides with an output column.

    Returns:
        The input columns, plus
        - `host`, ASCII-lowercased, and `path`, without the query and fragment;
        - `rule`: the host and path of the best matching rule, or null;
        - `trust` and `distrust`: the host's scores;
        - `verdict`: the rule's verdict, falling back to the host's.
    """
    corpus = Corpus(pages, "page_id")
    host_expr, path_expr = (
        f"regexp_extract(coalesce(row.url, ''), {_URL_PATTERN}, {group})"
        for group in (1, 2)
    )
    parsed = corpus.rows.selectExpr(
        *KEY_COLUMNS,
        f"{_ascii_lower(host_expr)} AS host",
        f"{path_expr} AS path",
        "row.html",
    )
    with_rules = store(_match_rules(store(parsed.drop("html")).frame, rules)).frame
    seeds = aggregate(
        with_rules,
        ["host"],
        trust="avg(int(ruling <=> 'allow'))",
        distrust="avg(int(ruling <=> 'block'))",
    )
    scores = store(propagate_trust(seeds, _extract_host_links(parsed), config))
    should_block = f"distrust >= {config.least_distrust}D AND distrust > {config.distrust_ratio}D * trust"
    verdicts = (
        join_evenly(with_rules, scores, "host", how="left")
        .fillna(0, ["trust", "distrust"])
        .selectExpr(
            "* EXCEPT (ruling)",
            f"coalesce(ruling, if({should_block}, 'block', 'allow')) AS verdict",
        )
    )
    return corpus.annotated(store(verdicts))


def propagate_trust(
    seeds: DataFrame, links: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate seed scores over the link graph and return each `host` with nonzero `trust` or `distrust`.

    `seeds` has the same columns as the result. `links` holds distinct edges from a `source` host to a
    `target` host. The scores of dangling nodes are not redistributed.
    """
    edges = store(
        links.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (trusted, host, onward)"
        )
    )
    weights = store(
        aggregate(
            edges.frame, ["trusted", "host"], share=f"{config.damping}D / count(*)"
        )
    )
    transitions = store(join_evenly(edges.frame, weights, "trusted", "host"))
    unpivoted_seeds = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (trusted, score)",
    )
    # `gain` is the score increase from the most recent hop.
    scores = store(
        unpivoted_seeds.where("score > 0").selectExpr("*", "score AS gain"),
        gain="coalesce(sum(gain), 0)",
    )
    restarts = scores.frame.selectExpr("* EXCEPT (gain)", "0D AS gain")
    reachable = transitions.frame.selectExpr(
        "onward AS host", "trusted", "0D AS score", "0D AS gain"
    ).distinct()
    worst_case_ranks = store(restarts.unionByName(reachable))
    with reusable_join(
        transitions, "trusted", "host", others_like=worst_case_ranks
    ) as join_transitions:
        # Each hop adds at most `damping` times the previous gain, so a geometric series bounds the remaining error.
        while (
            scores.figures["gain"] * config.damping / (1 - config.damping)
            > config.tolerance
        ):
            ranks = scores.frame
            for _ in range(_HOPS_PER_CHECKPOINT):
                contributions = join_transitions(ranks).selectExpr(
                    "onward AS host",
                    "trusted",
                    "score * share AS score",
                    "gain * share AS gain",
                )
                ranks = aggregate(
                    contributions.unionByName(restarts),
                    ["host", "trusted"],
                    score="sum(score)",
                    gain="sum(gain)",
                )
            scores = store(ranks, gain="sum(gain)")
    return aggregate(
        scores.frame,
        ["host"],
        trust="sum(if(trusted, score, 0))",
        distrust="sum(if(trusted, 0, score))",
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Annotate each URL with its best matching `rule` and that rule's verdict as `ruling`."""
    valid_rules = store(
        rules.where("host != '' AND verdict IN ('allow', 'block')")
        .selectExpr(
            f"{_ascii_lower('host')} AS domain",
            "coalesce(path, '') AS prefix",
            "verdict AS ruling",
        )
        .distinct(),
        labels="coalesce(max(size(split(domain, '[.]'))), 1)",
    )
    label_counts = (
        f"sequence(1, least(size(split(host, '[.]')), {valid_rules.figures['labels']}))"
    )
    domains = urls.selectExpr("*", f"explode({label_counts}) AS labels").selectExpr(
        *KEY_COLUMNS, "path", "substring_index(host, '.', -labels) AS domain"
    )
    matches = join_evenly(domains, valid_rules, "domain").where(
        "startswith(path, prefix)"
    )
    best_matches = aggregate(
        matches,
        KEY_COLUMNS,
        winner="max(struct(length(domain || prefix), ruling, domain || prefix AS rule))",
    )
    return urls.join(
        best_matches.select(*KEY_COLUMNS, "winner.rule", "winner.ruling"),
        KEY_COLUMNS,
        "left",
    )


def _extract_host_links(pages: DataFrame) -> DataFrame:
    links = pages.selectExpr(
        "host AS source",
        f"explode(regexp_extract_all(html, {_LINK_HOST_PATTERN}, 1)) AS target",
    )
    return (
        links.selectExpr("source", f"{_ascii_lower('target')} AS target")
        .where("source NOT IN ('', target)")
        .distinct()
    )


def _ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
