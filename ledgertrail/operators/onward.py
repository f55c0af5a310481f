"""Find the first combinations for each arrival without materializing links or per-root reachable sets.

The search is optimistic: it first assumes that every outflow of the account is reachable from the
root. That can only add combinations, so the result is correct if the few transfers in it are
reachable. Nearly always they follow a known entry (a reachable transfer into the account), which
verifies them. Entries are searched for only for the remaining arrivals, whose combinations are
then recomputed from the verified candidates.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys, union_all
from ledgertrail.functions.clock import add_seconds
from ledgertrail.functions.rules import (
    band_upper_bound,
    band_lower_bound,
    can_be_candidate,
    can_reach_band,
    is_link_between,
    is_candidate,
    number,
    is_below_upper_bound,
)
from ledgertrail.functions.subset_sum import first_combinations_in_band
from ledgertrail.operators.cells import CELL_KEY, with_outflow_cells, cell_key_exprs
from ledgertrail.operators.combinations import CombinationSearch
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.link_plan import LinkPlan, prefilter_followers
from ledgertrail.operators.outflow_index import (
    OutflowIndex,
    amount_bucket_bounds,
    number_outflows,
)
from ledgertrail.operators.outflow_pages import OutflowPages
from ledgertrail.operators.reach import EntrySearch
from ledgertrail.operators.skew import join_evenly, look_up
from ledgertrail.scratch import SavedResult, checkpoint, save, repartition_across_cores

# Outflows up to the `settled` time are reachable only if `entries` verify it. Later ones may be reachable regardless.
_REQUEST_COLUMNS = ["request", "arrival", "entries", "settled"]
_NEEDS_REACH_CHECK = "(opens <= unix_seconds(settled))"


def funds_key_expr(root: str, arrival: str) -> str:
    """Return a SQL struct of all the fields that determine an arrival's combinations."""
    fields = ", ".join(
        f"{arrival}.{name} AS {name}" for name in ("account_id", "anchor_time", "total")
    )
    return f"struct({root} AS root, {fields})"


class OnwardSearch:
    """Searches a plan's graph for outflow combinations. Pages and the index for busy cells are built lazily."""

    def __init__(self, plan: LinkPlan):
        self._plan, self._limits = plan, plan.limits

    def joint_reach(self, roots: DataFrame) -> TransferGraph:
        """Return a subgraph with every transfer that can be a candidate in the trace of any packed `root`.

        The originating root isn't tracked, so there is at most one row per transfer.
        """
        plan = self._plan
        frontier = save(roots.selectExpr("root AS transfer"))
        layers = [frontier.frame.where("transfer.src_id = transfer.dst_id")]
        while frontier.rows and len(layers) <= self._limits.reach_hops:
            successors = look_up(
                plan.links, frontier, "transfer", how="semi"
            ).selectExpr("next AS transfer")
            if plan.hubs is not None:
                hub_inflows = plan.marking_hubs(frontier.frame, "transfer").where(
                    "into_hub"
                )
                outflows = self._busy_outflows.withColumnRenamed("outflow", "transfer")
                successors = successors.union(
                    prefilter_followers(hub_inflows, outflows, self._limits)
                )
            frontier = save(successors.distinct())
            layers.append(frontier.frame)
        return TransferGraph(
            checkpoint(union_all(layers).select("transfer.*").distinct()), self._limits
        )

    def first(
        self, arrivals: DataFrame, subgraph: TransferGraph | None = None
    ) -> DataFrame:
        """Return each `arrival` that has candidates, with its first `combinations`, which may be empty.

        `arrivals` has distinct `funds_key_expr` structs as `arrival`, each with the known `entries` of its account.
        For repeated calls, pass the `joint_reach` of the roots as `subgraph` to avoid scanning the
        full ledger in every search.
        """
        graph = subgraph or self._plan.graph
        anchor = "arrival.anchor_time"
        window = self._limits.window_seconds
        used_outflows = (
            "if(size(combinations) > 0, flatten(combinations), array(first_candidate))"
        )
        first_unverified = f"array_min(filter({used_outflows}, member -> NOT {self._is_proven('member')}).deal_time) AS doubted"
        requests, results = self._unsettled(arrivals), []
        while True:
            matches = save(
                self._search(requests, graph).selectExpr("*", first_unverified),
                doubts="count(doubted)",
            )
            results.append(
                matches.frame.where("doubted IS NULL").select("arrival", "combinations")
            )
            if matches.figures["doubts"] == 0:
                return union_all(results)
            # An outflow in the same second as the anchor needs only earlier entries, which avoids traversing a hub.
            cutoff = f"if(doubted = {anchor}, doubted, {add_seconds(anchor, window)}) AS before"
            queries = matches.frame.where("doubted IS NOT NULL").selectExpr(
                "request AS question",
                "arrival",
                "arrival.*",
                "entries AS known",
                cutoff,
            )
            requests = join_on_keys(
                queries, EntrySearch(graph).entries(queries), "question", how="left"
            ).selectExpr(
                "arrival",
                "concat(known, coalesce(entries, array())) AS entries",
                "before AS settled",
            )

    def first_for_roots(self, roots: DataFrame) -> DataFrame:
        """Run `first` for the first step of each distinct packed `root`, which is returned as the `arrival`."""
        return self.first(self._as_arrivals(roots)).selectExpr(
            "arrival.root AS arrival", "combinations"
        )

    def promising(self, roots: DataFrame, *, any_candidate: bool = False) -> DataFrame:
        """Prefilter materialized roots into busy cells, keeping each `root` that may have a combination.

        With `any_candidate`, keep each one that may have a candidate. False positives are possible: the check
        uses only the bounds of the cell's amount buckets, one of which must hold a combination's largest member.
        """
        windows = self._windows(self._unsettled(self._as_arrivals(roots)))
        limits = self._limits
        may_have_candidate = (
            "first_second <= closes AND last_second >= opens AND largest >= least"
        )
        below_upper_bound = is_below_upper_bound("smallest", "arrival.total", limits)
        reaches_band = can_reach_band(
            f"{limits.most_members} * largest", "arrival.total", limits
        )
        condition = f"{may_have_candidate} AND ({any_candidate} OR {below_upper_bound} AND {reaches_band})"
        return join_evenly(
            windows, self._grades, *CELL_KEY, how="semi", where=condition
        ).select("arrival.root")

    def _outflows(self, graph: TransferGraph) -> DataFrame:
        eligible = graph.packed("outflow").where(
            can_be_candidate("outflow", self._limits)
        )
        return with_outflow_cells(eligible, "outflow", self._limits.window_seconds)

    @cached_property
    def _busy_outflows(self) -> DataFrame:
        return checkpoint(
            join_evenly(
                self._outflows(self._plan.graph),
                self._plan.load.busy,
                *CELL_KEY,
                how="semi",
            )
        )

    @cached_property
    def _ordered(self) -> DataFrame:
        return number_outflows(self._busy_outflows)

    @cached_property
    def _grades(self) -> SavedResult:
        return save(amount_bucket_bounds(self._busy_outflows))

    @cached_property
    def _pages(self) -> OutflowPages:
        return OutflowPages(self._ordered, self._grades, self._plan.budget.page_size)

    @cached_property
    def _index(self) -> OutflowIndex:
        return OutflowIndex(self._ordered, self._plan.block_size)

    def _as_arrivals(self, roots: DataFrame) -> DataFrame:
        arrival = "struct(root.dst_id AS account_id, root.deal_time AS anchor_time, root.deal_money AS total)"
        entries = f"slice(array(root), 1, {self._limits.reach_hops})"
        return roots.selectExpr(
            f"{funds_key_expr('root', arrival)} AS arrival", f"{entries} AS entries"
        )

    def _unsettled(self, arrivals: DataFrame) -> DataFrame:
        """Build the initial requests: no other transfer up to the root's time is reachable, and with zero hops none is."""
        window_end = add_seconds("arrival.anchor_time", self._limits.window_seconds)
        verified_until = (
            "arrival.root.deal_time" if self._limits.reach_hops else window_end
        )
        return arrivals.selectExpr("arrival", "entries", f"{verified_until} AS settled")

    def _is_proven(self, outflow: str) -> str:
        return f"(exists(entries, entry -> {is_link_between('entry', outflow, self._limits)}) OR {outflow} = arrival.root)"

    def _admits(self, outflow: str) -> str:
        may_be_reachable = (
            f"{outflow}.deal_time > settled OR {self._is_proven(outflow)}"
        )
        return f"({is_candidate(outflow, 'arrival', self._limits)} AND ({may_be_reachable}))"

    def _windows(self, requests: DataFrame) -> DataFrame:
        """Add each request's cell key and the time and amount bounds of its eligible outflows."""
        window = self._limits.window_seconds
        anchor = "unix_seconds(arrival.anchor_time)"
        root_is_candidate = is_candidate("arrival.root", "arrival", self._limits)
        first_possible = f"if({root_is_candidate}, NULL, unix_seconds(least(settled, array_min(entries.deal_time))) + 1)"
        last_verified = f"greatest({anchor}, unix_seconds(array_max(entries.deal_time)) + {window - 1}L)"
        window_end = f"{anchor} + {window}L"
        return requests.selectExpr(
            "*",
            *cell_key_exprs("arrival.account_id", "arrival.anchor_time", window),
            f"greatest({anchor}, {first_possible}) AS opens",
            f"least({window_end}, if(unix_seconds(settled) < {window_end}, NULL, {last_verified})) AS closes",
            f"arrival.total * {number(self._limits.single_scale)} AS least",
        )

    def _search(self, requests: DataFrame, graph: TransferGraph) -> DataFrame:
        """Return the requests that have an eligible outflow, with their `first_candidate` and first `combinations`."""
        busy_cells = self._plan.load.busy
        busy_flags = SavedResult(
            busy_cells.frame.selectExpr("*", "true AS busy"), busy_cells.figures
        )
        flagged_windows = join_evenly(
            self._windows(requests), busy_flags, *CELL_KEY, how="left"
        )
        saved_requests = save(
            flagged_windows.selectExpr("*", "monotonically_increasing_id() AS request"),
            busy="count(busy)",
            proving=f"count_if(busy AND {_NEEDS_REACH_CHECK})",
        )
        results = []
        if saved_requests.figures["busy"]:
            results.append(self._in_busy_cells(saved_requests.where("busy")))
        if saved_requests.figures["busy"] < saved_requests.rows or not results:
            results.append(self._in_rows(saved_requests.where("busy IS NULL"), graph))
        return union_all(results)

    def _in_rows(self, requests: SavedResult, graph: TransferGraph) -> DataFrame:
        cells = SavedResult(requests.frame.select(CELL_KEY), requests.figures)
        cells = cells if cells.is_small else save(cells.frame.distinct())
        cell_outflows = join_evenly(self._outflows(graph), cells, *CELL_KEY, how="semi")
        outflow_arrays = save(
            aggregate(
                cell_outflows, CELL_KEY, outflows="sort_array(collect_list(outflow))"
            )
        )
        eligible = f"filter(outflows, outflow -> {self._admits('outflow')})"
        combinations = first_combinations_in_band(
            "candidates", "arrival.total", self._limits
        )
        return (
            join_evenly(
                repartition_across_cores(requests.frame, requests.rows, "request"),
                outflow_arrays,
                *CELL_KEY,
                keys_like=requests.frame,
            )
            .selectExpr(
                "*",
                f"explode(filter(array({eligible}), found -> size(found) > 0)) AS candidates",
            )
            .selectExpr(
                *_REQUEST_COLUMNS,
                "candidates[0] AS first_candidate",
                f"{combinations} AS combinations",
            )
        )

    def _in_busy_cells(self, requests: SavedResult) -> DataFrame:
        """Resolve most requests from the pages. Undecided ones, and those needing an entry check, fall back to the index."""
        limits = self._limits
        band = [
            f"{band_lower_bound('arrival.total', limits)} AS low",
            f"{band_upper_bound('arrival.total', limits)} AS high",
        ]
        windows = requests.frame.where(f"NOT {_NEEDS_REACH_CHECK}").selectExpr(
            "*", *band
        )
        page_results = save(
            self._pages.search(windows, limits.most_members, limits.combine_count),
            open="count_if(undecided)",
        )
        resolved = page_results.frame.where("NOT undecided").select(
            *_REQUEST_COLUMNS, "first_candidate", "combinations"
        )
        if page_results.figures["open"] + requests.figures["proving"] == 0:
            return resolved
        undecided = page_results.frame.where("undecided").select(requests.frame.columns)
        return resolved.unionByName(
            self._in_index(
                checkpoint(requests.frame.where(_NEEDS_REACH_CHECK).union(undecided))
            )
        )

    def _in_index(self, requests: DataFrame) -> DataFrame:
        """Run two index searches per request: one for its combinations and one that matches any single candidate."""
        limits = self._limits
        bands = f"""stack(2,
            true, {band_lower_bound("arrival.total", limits)}, {band_upper_bound("arrival.total", limits)}, {limits.combine_count},
            false, -1D, double('infinity'), 1
        ) AS (combines, low, high, wanted)"""
        searches = self._index.supplies(requests).selectExpr(
            *_REQUEST_COLUMNS, *CELL_KEY, "first_no", "last_no", "supply", bands
        )
        matches = self._index.first_matches(
            searches.selectExpr("*", "2 * request + int(combines) AS search"),
            limits.most_members,
            self._admits,
        )
        results = aggregate(
            matches.found,
            ["request"],
            **{name: f"any_value({name})" for name in _REQUEST_COLUMNS[1:]},
            first_candidate="min(members[0])",
            combinations="sort_array(collect_list(struct(positions, members)) FILTER (WHERE combines)).members",
        )
        if matches.unfinished is None:
            return results
        unfinished = save(
            matches.unfinished.frame.select(
                *_REQUEST_COLUMNS, *CELL_KEY
            ).dropDuplicates(["request"])
        )
        return join_on_keys(
            results, unfinished.for_join(), "request", how="anti"
        ).unionByName(self._by_pairs(unfinished))

    def _by_pairs(self, requests: SavedResult) -> DataFrame:
        """Search all request-outflow pairs exhaustively, as a fallback for requests the index couldn't finish."""
        pairs = join_evenly(self._busy_outflows, requests, *CELL_KEY).where(
            self._admits("outflow")
        )
        candidates = pairs.selectExpr(
            "request AS arrival", "arrival.total AS target", "outflow AS candidate"
        )
        below_upper_bound = candidates.where(
            is_below_upper_bound("candidate.deal_money", "target", self._limits)
        )
        first_candidates = aggregate(
            candidates, ["arrival"], first_candidate="min(candidate)"
        )
        results = join_on_keys(
            first_candidates,
            CombinationSearch(self._limits).first(below_upper_bound),
            "arrival",
            how="left",
        )
        return join_on_keys(
            results.withColumnRenamed("arrival", "request"),
            requests.for_join(),
            "request",
        ).selectExpr(
            *_REQUEST_COLUMNS,
            "first_candidate",
            "coalesce(combinations, array()) AS combinations",
        )
