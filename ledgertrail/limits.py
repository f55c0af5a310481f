"""The eight thresholds that control fund flow tracing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, fields
from numbers import Integral, Real

import numpy as np

_RATIO_FIELDS = ("min_scale", "max_scale", "single_scale")
_COUNT_FIELDS = ("combine_num", "combine_count", "max_depth", "hours")
_MAX_COUNT = 2**31 - 1
_MAX_RATIO = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class Limits:
    """Tracing thresholds, in command-line argument order.

    The three ratios are rounded to 32-bit floats, so a profile produces the same report whether it
    was entered manually or read from a FLOAT column. As a result, with the defaults, a sum of
    exactly 120% is within range, while a sum of exactly 80% and a share of exactly 10% are not.

    Attributes:
        min_scale: exclusive lower bound on a combination's total, as a fraction of the incoming amount.
        max_scale: exclusive upper bound on a combination's total, as a fraction of the incoming amount.
        min_money: minimum amount of an outgoing transfer. Does not apply to root transfers.
        single_scale: minimum size of one outgoing transfer, as a fraction of the incoming amount.
        combine_num: maximum number of transfers in one combination.
        combine_count: maximum number of combinations traced per incoming transfer.
        max_depth: maximum number of transfers in a chain, including the root.
        hours: maximum delay per hop.
    """

    min_scale: float = 0.8
    max_scale: float = 1.2
    min_money: float = 1000
    single_scale: float = 0.1
    combine_num: int = 3
    combine_count: int = 3
    max_depth: int = 5
    hours: int = 6

    def __post_init__(self) -> None:
        for name in (*_RATIO_FIELDS, "min_money"):
            value = getattr(self, name)
            if not isinstance(value, Real) or not 0 <= value <= _MAX_RATIO:
                raise ValueError(
                    f"{name} must be a finite number of 0 or more, not {value!r}"
                )
        for name in _COUNT_FIELDS:
            value = getattr(self, name)
            if not isinstance(value, Integral) or not 1 <= value <= _MAX_COUNT:
                raise ValueError(
                    f"{name} must be a whole number from 1 to {_MAX_COUNT}, not {value!r}"
                )
        for name in _RATIO_FIELDS:
            object.__setattr__(self, name, float(np.float32(getattr(self, name))))
        if self.min_scale >= self.max_scale:
            raise ValueError(
                f"min_scale ({self.min_scale:g}) must be below max_scale ({self.max_scale:g})"
            )

    @classmethod
    def names(cls) -> list[str]:
        """Return the threshold names in argument order."""
        return [field.name for field in fields(cls)]

    @classmethod
    def from_arguments(cls, arguments: Sequence[str]) -> Limits:
        """Parse all eight thresholds, or return the defaults if no arguments are given."""
        names = cls.names()
        if len(arguments) not in (0, len(names)):
            raise ValueError(
                f"expected none or all of the thresholds {' '.join(names)}, got {len(arguments)}"
            )
        values = {}
        for name, raw_value in zip(names, arguments):
            try:
                values[name] = (
                    int(raw_value) if name in _COUNT_FIELDS else float(raw_value)
                )
            except ValueError:
                raise ValueError(f"{name} can't be read from {raw_value!r}") from None
        return cls(**values)

    def links_all_of(self, other: Limits) -> bool:
        """Return whether every link allowed by `other` is also allowed by these limits."""
        return (
            self.hours >= other.hours
            and self.min_money <= other.min_money
            and self.single_scale <= other.single_scale
        )

    def reaches_all_of(self, other: Limits) -> bool:
        """Return whether these limits cover the links, ratio range and depth of `other`.

        If so, they also cover all of its roots and every transfer reachable from them.
        """
        covers_ratio_range = (
            self.min_scale <= other.min_scale and self.max_scale >= other.max_scale
        )
        return (
            self.links_all_of(other)
            and covers_ratio_range
            and self.max_depth >= other.max_depth
        )

    @property
    def window_seconds(self) -> int:
        """The maximum delay per hop, in seconds."""
        return int(self.hours) * 3600

    @property
    def reach_hops(self) -> int:
        """The maximum number of hops between a root and a traced transfer."""
        return self.max_depth - 1

    @property
    def most_members(self) -> int:
        """The effective combination size limit.

        This is `combine_num`, or less if that many minimum-size transfers would exceed `max_scale`.
        """
        if self.single_scale == 0:
            return self.combine_num
        return min(self.combine_num, math.floor(self.max_scale / self.single_scale) + 1)


DEFAULT_LIMITS = Limits()
