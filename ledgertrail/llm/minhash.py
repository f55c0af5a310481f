"""Cluster near-duplicate short texts with MinHash on character shingles (Broder, 1997), using built-in Spark expressions.

Texts whose signatures match in a band share an LSH bucket, and its smallest vertex is the *pivot*.
All buckets with the same pivot form a candidate *group*. The result is equivalent to verifying
every pair in every group, without generating all of those pairs:

1. Compare each member with the pivot, which links a large near-duplicate cluster at one comparison per member.
2. Compare only the members still outside the group's largest connected component with the others.
   Their exact similarity is computed from the few shingles in which each differs from the pivot.
3. If there are many such members, as with templated lines, use a prefix filter to prune pairs
   that cannot reach the threshold (Chaudhuri, Ganti and Kaushik, 2006).
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.storage import store
from ledgertrail.operators.components import connected_components
from ledgertrail.operators.skew import SkewConfig, join_evenly
from ledgertrail.scratch import SavedResult, repartition_across_cores

# Exact comparisons hash one shingle per column, this many per row. Higher-order functions over an array
# are interpreted and ten times slower.
_HASH_COLUMNS = [f"hash_{i}" for i in range(32)]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_chars: shingle length in UTF-16 code units. A shorter text is a single shingle.
        threshold: minimum Jaccard similarity of two shingle sets. Shingles are compared by 64-bit hash.
        bands, band_rows: the false negative rate at similarity `s` is `(1 - s ** band_rows) ** bands`.
            With the defaults, that is about 1% at 0.8, 0.15% at 0.85 and 0.01% at 0.9.
        most_outsiders: groups with more than this many members outside their largest component use the prefix filter.
        crowding: skew settings for spreading a large group across tasks.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 9
    band_rows: int = 4
    most_outsiders: int = 128
    crowding: SkewConfig = SkewConfig(pairs_per_key=1_000_000, rows_per_salt=500)

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def is_similar(self, intersection_size: str, union_size: str) -> str:
        """Return a SQL predicate for the Jaccard threshold, in decimal arithmetic so that the exact threshold passes."""
        return f"({intersection_size}) >= {self.threshold}BD * ({union_size})"


def compute_signatures(
    texts: DataFrame,
    key_columns: Sequence[str],
    config: MinHashConfig,
    **aggregates: str,
) -> DataFrame:
    """Return `copies`, LSH `buckets` and any extra SQL aggregates for each distinct `text`, identified by `key_columns`.

    Uses one permutation hashing (Li, Owen and Zhang, 2012). Half of a shingle's hash selects a bin
    and the other half is its rank in that bin, so each shingle contributes to only one minimum.
    """
    num_bins = config.bands * config.band_rows
    hashed = _explode_shingle_starts(texts, config, every=1).selectExpr(
        "*", f"{_shingle_hash('first_byte', config)} AS hash"
    )
    ranked = hashed.selectExpr(
        "*",
        f"shiftright((hash & {2**32 - 1}) * {num_bins}, 32) AS bin",
        "shiftrightunsigned(hash, 32) AS rank",
    )
    min_exprs = {
        f"least_{i}": f"min(rank) FILTER (WHERE bin = {i})" for i in range(num_bins)
    }
    signature = _densify_bins(list(min_exprs))
    band_exprs = (
        f"array({', '.join(signature[band :: config.bands])})"
        for band in range(config.bands)
    )
    # Without the lambda, codegen would emit a single method that is too large for the JVM to compile.
    buckets_expr = f"transform(array({', '.join(band_exprs)}), (ranks, band) -> xxhash64(band, ranks)) AS buckets"
    signatures = aggregate(
        ranked,
        key_columns,
        copies="count_if(first_byte = 1)",
        **min_exprs,
        **aggregates,
    )
    return signatures.selectExpr(*key_columns, "copies", buckets_expr, *aggregates)


def build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return distinct pairs of each `pivot` and every other `vertex` in its `buckets`."""
    members = signatures.selectExpr("vertex", "explode(buckets) AS bucket")
    bucket_stats = aggregate(
        members, ["bucket"], pivot="min(vertex)", last="max(vertex)", size="count(*)"
    )
    shared_buckets = store(bucket_stats.where("size > 1")).frame
    # Most buckets have two members, already captured by min and max, so only larger buckets need the join.
    joined = join_evenly(
        members,
        store(shared_buckets.where("size > 2").select("bucket", "pivot")),
        "bucket",
    )
    return (
        joined.where("vertex != pivot")
        .select("pivot", "vertex")
        .union(shared_buckets.select("pivot", "last"))
        .distinct()
    )


def find_similar_components(
    groups: SavedResult, texts: SavedResult, config: MinHashConfig
) -> SavedResult:
    """Return the `component` of each `vertex` that is similar to another in its group. `texts` maps `vertex` to `text`."""
    pivot_diffs = store(_diff_against_pivots(groups, texts, config))
    similar_to_pivot = config.is_similar("shingles - n_lacks", "shingles + n_adds")
    pivot_edges = pivot_diffs.frame.where(similar_to_pivot).selectExpr(
        "pivot AS source", "vertex AS target"
    )
    components = store(connected_components(pivot_edges))
    unresolved = store(
        _find_multi_component_groups(pivot_diffs.frame, components, config),
        filtered="count_if(filtered)",
    )
    pivot_diffs.release()
    component_edges = store(_find_component_edges(unresolved, config))
    unresolved.release()
    if component_edges.rows == 0:
        return components
    return store(
        connected_components(
            components.frame.toDF("source", "target").union(component_edges.frame)
        )
    )


def _densify_bins(bin_columns: Sequence[str]) -> list[str]:
    """Return SQL for each bin's minimum, filling empty bins from the others in a per-bin order (Shrivastava, 2017).

    The probability that two texts match in a bin then equals their similarity, even for short texts.
    """
    rng = random.Random(0)
    fallback_orders = (
        [
            other
            for other in rng.sample(bin_columns, len(bin_columns))
            if other != column
        ]
        for column in bin_columns
    )
    return [
        f"coalesce({', '.join([column, *fallbacks])})"
        for column, fallbacks in zip(bin_columns, fallback_orders, strict=True)
    ]


def _explode_shingle_starts(
    texts: DataFrame, config: MinHashConfig, every: int
) -> DataFrame:
    """Emit one row per `every` shingles, with its offset `first_byte` (up to `last_byte`) in the UTF-16 `units` of `text`."""
    # Indexing into a string requires a scan from the start; a fixed-width encoding allows random access.
    return (
        texts.selectExpr("*", "encode(text, 'UTF-16BE') AS units")
        .selectExpr(
            "*",
            f"greatest(length(units) - {2 * config.shingle_chars - 1}, 1) AS last_byte",
        )
        .selectExpr("*", f"explode(sequence(1, last_byte, {2 * every})) AS first_byte")
    )


def _shingle_hash(start: str, config: MinHashConfig) -> str:
    return f"xxhash64(substring(units, {start}, {2 * config.shingle_chars}))"


def _hash_shingles(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Hash all shingles of each `text` into rows of `_HASH_COLUMNS`, padding the last row with the last shingle."""
    start_exprs = {
        name: f"least(first_byte + {2 * i}, last_byte)"
        for i, name in enumerate(_HASH_COLUMNS)
    }
    hash_exprs = (
        f"{_shingle_hash(start, config)} AS {name}"
        for name, start in start_exprs.items()
    )
    return _explode_shingle_starts(texts, config, every=len(_HASH_COLUMNS)).selectExpr(
        "*", *hash_exprs
    )


def _diff_against_pivots(
    groups: SavedResult, texts: SavedResult, config: MinHashConfig
) -> DataFrame:
    """Per `pivot` and `vertex`, return the pivot's number of `shingles` and the set differences `lacks` and `adds`."""
    pair_sides = groups.frame.selectExpr(
        "pivot", "vertex AS member", "explode(array(pivot, vertex)) AS vertex"
    )
    # Co-locate both texts of a pair before generating shingles, so the shingles are never shuffled.
    colocated = repartition_across_cores(
        join_evenly(pair_sides, texts, "vertex"), 2 * groups.rows, "pivot", "member"
    )
    hashed = _hash_shingles(colocated, config).selectExpr(
        "*", f"array({', '.join(_HASH_COLUMNS)}) AS hashes"
    )
    shingle_sets = aggregate(
        hashed,
        ["pivot", "member"],
        of_pivot="flatten(collect_list(hashes) FILTER (WHERE vertex = pivot))",
        of_member="flatten(collect_list(hashes) FILTER (WHERE vertex = member))",
    )
    return shingle_sets.selectExpr(
        "pivot",
        "member AS vertex",
        "size(array_distinct(of_pivot)) AS shingles",
        "array_except(of_pivot, of_member) AS lacks",
        "array_except(of_member, of_pivot) AS adds",
    ).selectExpr("*", "size(lacks) AS n_lacks", "size(adds) AS n_adds")


def _find_multi_component_groups(
    pivot_diffs: DataFrame, components: SavedResult, config: MinHashConfig
) -> DataFrame:
    """Return members of multi-component groups, flagged `outside` (the largest component) and `filtered` (by prefix)."""
    labelled = join_evenly(pivot_diffs, components, "vertex", how="left").selectExpr(
        "pivot",
        "vertex",
        "coalesce(component, vertex) AS component",
        "shingles",
        "lacks",
        "adds",
    )
    component_sizes = aggregate(labelled, ["pivot", "component"], size="count(*)")
    group_stats = aggregate(
        component_sizes,
        ["pivot"],
        largest="max_by(component, size)",
        outsiders="sum(size) - max(size)",
    )
    return join_evenly(
        labelled, store(group_stats.where("outsiders > 0")), "pivot"
    ).selectExpr(
        *labelled.columns,
        "component != largest AS outside",
        f"outsiders > {config.most_outsiders} AS filtered",
    )


def _find_component_edges(members: SavedResult, config: MinHashConfig) -> DataFrame:
    """Return distinct (`source`, `target`) edges between components that have similar members in the same group."""
    source_exprs = [
        "pivot",
        "component AS source",
        "lacks AS source_lacks",
        "adds AS source_adds",
    ]
    outside_members = members.frame.where("outside AND NOT filtered").selectExpr(
        *source_exprs
    )
    probes = repartition_across_cores(
        outside_members, members.rows, "source", "source_adds"
    )
    pairs = join_evenly(
        probes, members.where("NOT filtered"), "pivot", crowding=config.crowding
    )
    pairs = pairs.where("NOT outside OR component < source")
    if members.figures["filtered"]:
        filtered = members.where("filtered")
        candidates = store(_prefix_filter_pairs(filtered.frame, config))
        sources = join_evenly(filtered.frame, candidates, "pivot", "vertex").selectExpr(
            *source_exprs, "partner AS vertex"
        )
        pairs = pairs.unionByName(join_evenly(sources, filtered, "pivot", "vertex"))
    common_missing, common_added = (
        f"size(array_intersect({name}, source_{name}))" for name in ("lacks", "adds")
    )
    max_common_missing, max_common_added = (
        f"least(size({name}), size(source_{name}))" for name in ("lacks", "adds")
    )

    def is_similar(num_missing: str, num_added: str) -> str:
        intersection_size = (
            f"shingles - size(lacks) - size(source_lacks) + {num_missing} + {num_added}"
        )
        return config.is_similar(
            intersection_size,
            f"shingles + size(adds) + size(source_adds) - {num_missing} - {num_added}",
        )

    return (
        pairs.where(is_similar(max_common_missing, max_common_added))
        .where(is_similar(common_missing, common_added))
        .selectExpr("source", "component AS target")
        .distinct()
    )


def _prefix_filter_pairs(members: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return candidates (`pivot`, `vertex`, `partner`): a superset of the similar pairs in different components.

    Two members are similar if and only if their differences from the pivot overlap by at least the
    sum of their `excess` values. With differences ranked by descending frequency (`behind`), the rarest
    shared one then has a rank of at least that sum in both members. A difference common to most of
    a group falls outside this prefix, so it produces no join matches.
    """
    tolerance_expr = f"{(1 - config.threshold) / (1 + config.threshold)}D * (shingles - size(lacks) + size(adds))"
    # Subtract an epsilon so that floating-point rounding cannot drop a valid pair.
    excess_expr = f"(size(lacks) + size(adds) - {tolerance_expr}) / 2 - 0.001D"
    differences = members.selectExpr(
        "pivot",
        "vertex",
        "component",
        "outside",
        f"{excess_expr} AS excess",
        "explode(concat(lacks, adds)) AS shingle",
    )
    shingle_stats = aggregate(
        differences,
        ["pivot", "shingle"],
        holders="count(*)",
        least_excess="min(excess)",
        connects="min(component) < max(component)",
    )
    rank_expr = "row_number() OVER (PARTITION BY pivot, vertex ORDER BY holders DESC, shingle) AS behind"
    ranked = join_evenly(
        differences, store(shingle_stats.where("connects")), "pivot", "shingle"
    ).selectExpr("*", rank_expr)
    prefixes = store(
        ranked.where("behind >= excess + least_excess").select(
            *differences.columns, "behind"
        )
    )
    # The partner is the member with the smaller excess. Members of the largest component only probe those outside it.
    partners = prefixes.frame.where("behind >= 2 * excess").selectExpr(
        "pivot",
        "shingle",
        "outside AS side",
        "struct(vertex, component, excess, behind) AS other",
    )
    probes = prefixes.frame.selectExpr(
        "*", "explode(if(outside, array(true, false), array(true))) AS side"
    )
    return (
        join_evenly(
            probes,
            SavedResult(partners, prefixes.figures),
            "pivot",
            "shingle",
            "side",
            crowding=config.crowding,
        )
        .where("component != other.component AND other.excess <= excess")
        .where("least(behind, other.behind) >= excess + other.excess")
        .selectExpr("pivot", "vertex", "other.vertex AS partner")
        .distinct()
    )
