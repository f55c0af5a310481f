"""The transfer graph: distinct transfers, and the links along which funds may have moved.

A pair of transfers is always two struct columns: the earlier `transfer` and the later `next`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys, union_all
from ledgertrail.functions.rules import (
    is_above_floor,
    is_in_band,
    is_relevant_amount,
    is_link,
    is_near_link,
)
from ledgertrail.functions.transfer import TRANSFER_STRUCT, TRANSFER_COLUMNS
from ledgertrail.limits import DEFAULT_LIMITS, Limits
from ledgertrail.operators.cells import prefilter_adjacent
from ledgertrail.operators.skew import SkewConfig, join_evenly
from ledgertrail.operators.window_join import join_within_window
from ledgertrail.scratch import SavedResult, checkpoint, save, save_table
from ledgertrail.sources.ledger import select_valid_rows


class TransferGraph:
    """Distinct transfers under one set of limits. Links are computed lazily and then reused.

    Args:
        transfers: deduplicated, typed transfers that are materialized or cheap to recompute.
        near_links: their precomputed near links, if available.
    """

    def __init__(
        self,
        transfers: DataFrame,
        limits: Limits = DEFAULT_LIMITS,
        near_links: SavedResult | None = None,
    ):
        self.transfers = transfers.selectExpr(*TRANSFER_COLUMNS)
        self.limits = limits
        self._near_links = near_links

    @classmethod
    def from_ledger(
        cls, ledger: DataFrame, limits: Limits = DEFAULT_LIMITS
    ) -> TransferGraph:
        """Build a graph from the valid rows of any table whose first four columns describe a transfer."""
        return cls(checkpoint(select_valid_rows(ledger).distinct()), limits)

    def narrowed(self, limits: Limits) -> TransferGraph:
        """Return a graph of the same transfers under stricter limits, without repeating the self-join."""
        if not self.limits.links_all_of(limits):
            raise ValueError(f"{limits} allows links that {self.limits} doesn't")
        return TransferGraph(
            self.transfers, limits, self.near_links.where(is_near_link(limits))
        )

    def around(
        self, seeds: DataFrame, *, backwards: bool = False, any_depth: bool = False
    ) -> TransferGraph:
        """Return a graph with at least the links on chains that start at `seeds`, or end there if `backwards`.

        `seeds` must be distinct transfers. The traversal is breadth-first, so unreachable hubs cost
        nothing. A graph whose links are already materialized is returned unchanged. `any_depth`
        continues past `max_depth`.
        """
        if self._near_links is not None:
            return self
        from_col, to_col = ("next", "transfer") if backwards else ("transfer", "next")
        hops = [
            self._near_links_of(
                save(seeds.selectExpr(f"{TRANSFER_STRUCT} AS {from_col}")), backwards
            )
        ]
        while hops[-1].rows and (any_depth or len(hops) < self.limits.reach_hops):
            endpoints = (
                hops[-1]
                .frame.where(is_link(self.limits))
                .selectExpr(f"{to_col} AS {from_col}")
                .distinct()
            )
            visited = union_all(_ends(hop, from_col) for hop in hops)
            unvisited = join_on_keys(endpoints, visited, from_col, how="anti")
            frontier = (
                SavedResult(unvisited, hops[-1].figures)
                if _is_small_table(hops[-1])
                else save(unvisited)
            )
            hops.append(self._near_links_of(frontier, backwards))
        metrics = {
            name: sum(hop.figures[name] for hop in hops) for name in ("rows", "bytes")
        }
        return TransferGraph(
            self.transfers,
            self.limits,
            SavedResult(union_all(hop.frame for hop in hops), metrics),
        )

    @cached_property
    def large_only(self) -> TransferGraph:
        """The subgraph of transfers large enough to be in a flow. They are a minority, so linking them is cheaper."""
        amount_filter = is_relevant_amount("deal_money", self.limits)
        links = self._near_links and self._near_links.where(
            is_relevant_amount("transfer.deal_money", self.limits)
        )
        return TransferGraph(self.transfers.where(amount_filter), self.limits, links)

    def packed(self, alias: str) -> DataFrame:
        """Return the transfers as a single struct column named `alias`."""
        return self.transfers.selectExpr(f"{TRANSFER_STRUCT} AS {alias}")

    def sent_by(self, accounts: DataFrame) -> DataFrame:
        """Return the transfers sent by any `account_id` in `accounts`. Duplicate accounts are ignored."""
        return self._with_listed("src_id", accounts)

    def received_by(self, accounts: DataFrame) -> DataFrame:
        """Return the transfers received by any `account_id` in `accounts`. Duplicate accounts are ignored."""
        return self._with_listed("dst_id", accounts)

    @cached_property
    def size(self) -> int:
        """The number of transfers."""
        return self.transfers.count()

    @property
    def has_links(self) -> bool:
        """Whether `near_links` is already materialized."""
        return self._near_links is not None

    @property
    def near_links(self) -> SavedResult:
        """The materialized links, plus the boundary pairs that narrowly fail to be links. See `rules.is_near_link`."""
        return self._near_links if self.has_links else self.store_near_links()

    def store_near_links(
        self,
        skewed_cells: SavedResult | None = None,
        skipped: SavedResult | None = None,
    ) -> SavedResult:
        """Self-join the transfers and materialize their near links.

        Both sets of cells are passed to `join_within_window`. The graph caches the result only if `skipped` is None.
        """
        incoming = self.packed("transfer")
        outgoing = self.packed("next")
        result = save(
            find_near_links(
                incoming, outgoing, self.limits, crowded=skewed_cells, skipped=skipped
            )
        )
        if skipped is None:
            self._near_links = result
        return result

    @property
    def links(self) -> DataFrame:
        """The materialized pairs in which `next` is a successor of `transfer`. See `rules.is_link`."""
        return self.near_links.frame.where(is_link(self.limits))

    def find_links(self) -> DataFrame:
        """Return the links without materializing them, for one-time use.

        A downstream aggregation can then reduce a hub's pairs as the join produces them.
        """
        return find_near_links(
            self.packed("transfer"), self.packed("next"), self.limits
        ).where(is_link(self.limits))

    def find_relays(self) -> DataFrame:
        """Return the pairs in which `next` is above the floor, within the window, and forwards about the full amount."""
        outgoing = self.packed("next").where(
            is_above_floor("next.deal_money", self.limits)
        )
        band = (self.limits.min_scale, self.limits.max_scale)
        pairs = join_within_window(
            self.large_only.packed("transfer"),
            outgoing,
            self.limits.window_seconds,
            shares=band,
        )
        return pairs.where(
            is_in_band("next.deal_money", "transfer.deal_money", self.limits)
        )

    def _near_links_of(self, frontier: SavedResult, backwards: bool) -> SavedResult:
        """Return the near links from each distinct `transfer` struct, or to each `next` struct if `backwards`."""
        from_col, to_col = ("next", "transfer") if backwards else ("transfer", "next")
        if _is_small_table(frontier):
            # A broadcast join takes one scan and no shuffle. Deduplicated transfers are partitioned
            # on all columns, so a hub's pairs are evenly distributed too.
            join_condition = (
                "next.src_id = transfer.dst_id AND next.deal_time > transfer.deal_time"
            )
            pairs = join_on_keys(
                self.packed(to_col),
                frontier.for_join(),
                where=f"{join_condition} AND {is_near_link(self.limits)}",
            )
            return save_table(pairs.select("transfer", "next"))
        flat_frontier = SavedResult(
            frontier.frame.select(f"{from_col}.*"), frontier.figures
        )
        eligible = (
            self.transfers
            if backwards
            else self.transfers.where(is_above_floor("deal_money", self.limits))
        )
        adjacent = prefilter_adjacent(
            eligible, flat_frontier, self.limits.window_seconds, backwards=backwards
        )
        candidates = checkpoint(adjacent.selectExpr(f"{TRANSFER_STRUCT} AS {to_col}"))
        join_sides = (
            (candidates, frontier.frame) if backwards else (frontier.frame, candidates)
        )
        return save_table(find_near_links(*join_sides, self.limits))

    def _with_listed(self, join_key: str, accounts: DataFrame) -> DataFrame:
        account_ids = save(accounts.selectExpr(f"account_id AS {join_key}").distinct())
        return join_evenly(self.transfers, account_ids, join_key, how="semi")


def find_near_links(
    incoming: DataFrame,
    outgoing: DataFrame,
    limits: Limits,
    **cell_kwargs: SavedResult | None,
) -> DataFrame:
    """Return the near links from rows with a `transfer` struct to rows with a `next` struct, keeping other columns."""
    eligible = outgoing.where(is_above_floor("next.deal_money", limits))
    pairs = join_within_window(
        incoming, eligible, limits.window_seconds, inclusive=True, **cell_kwargs
    )
    return pairs.where(is_near_link(limits))


def explode_account_sides(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a sender row and a receiver row, adding `account_id`, `other_id` and `sent`."""
    return transfers.selectExpr(
        "*",
        "stack(2, src_id, dst_id, true, dst_id, src_id, false) AS (account_id, other_id, sent)",
    )


def accounts(transfers: DataFrame) -> DataFrame:
    """Aggregate distinct `transfers` into vertices: each account's sent and received counts, and first and last time."""
    return aggregate(
        explode_account_sides(transfers),
        ["account_id"],
        sent_count="count_if(sent)",
        received_count="count_if(NOT sent)",
        first_time="min(deal_time)",
        last_time="max(deal_time)",
    )


def _is_small_table(table: SavedResult) -> bool:
    """Check that the table can be broadcast and would fit in one salt bucket even if all rows shared an account."""
    return table.is_small and table.rows <= SkewConfig().rows_per_salt


def _ends(links: SavedResult, endpoint_col: str) -> DataFrame:
    """Select one endpoint of each link. Deduplication is only worth the shuffle for large tables."""
    return (
        links.frame.select(endpoint_col)
        if _is_small_table(links)
        else links.frame.select(endpoint_col).distinct()
    )
