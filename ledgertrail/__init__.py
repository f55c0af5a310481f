"""Multi-hop fund flow tracing on Spark."""

from ledgertrail.limits import Limits
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.link_plan import Budget
from ledgertrail.operators.report import trace_account, trace_report
from ledgertrail.operators.tracing import (
    TooManyScenarios,
    TraceSettings,
    trace_scenarios,
)

__all__ = [
    "Budget",
    "Limits",
    "TooManyScenarios",
    "TraceSettings",
    "TransferGraph",
    "trace_scenarios",
]
