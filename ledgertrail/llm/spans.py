"""Document spans, represented as half-open intervals [`start`, `stop`)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.corpus import KEY_COLUMNS

# Converts a `merge_spans` row to an array of structs. The array is empty for unmatched rows of an outer join.
SPANS_EXPR = "cast(coalesce(arrays_zip(starts, stops), array()) AS ARRAY<STRUCT<start: INT, stop: INT>>)"


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document into sorted `starts` and `stops`, with the length `covered`.

    Two numeric arrays take a quarter of the space of one array of structs.
    """
    window_spec = "PARTITION BY id, twin ORDER BY start, stop"
    prev_max_stop_expr = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    run_starts_df = spans_df.selectExpr(
        *KEY_COLUMNS,
        "start",
        "stop",
        f"if(start <= {prev_max_stop_expr}, NULL, start) AS opening",
    )
    runs_df = run_starts_df.selectExpr(
        *KEY_COLUMNS,
        f"max(opening) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS opening",
        "stop",
    )
    merged_df = aggregate(runs_df, [*KEY_COLUMNS, "opening AS start"], stop="max(stop)")
    bound_aggs = {
        f"{bound}s": f"sort_array(collect_list({bound}))" for bound in ("start", "stop")
    }
    return aggregate(merged_df, KEY_COLUMNS, **bound_aggs, covered="sum(stop - start)")
