from __future__ import annotations

import pytest

from ledgertrail import Limits


def test_ratios_are_rounded_to_float32():
    limits = Limits()
    assert (limits.min_scale, limits.max_scale) == (
        0.800000011920929,
        1.2000000476837158,
    )
    assert limits.single_scale == 0.10000000149011612


def test_empty_arguments_match_explicit_defaults():
    assert (
        Limits.from_arguments([])
        == Limits.from_arguments("0.8 1.2 1000 0.1 3 3 5 6".split())
        == Limits()
    )


@pytest.mark.parametrize("count", [1, 7, 9])
def test_invalid_argument_count_is_rejected(count):
    with pytest.raises(ValueError, match="none or all"):
        Limits.from_arguments(["1"] * count)


def test_parse_error_includes_argument_name():
    with pytest.raises(ValueError, match="max_depth"):
        Limits.from_arguments("0.8 1.2 1000 0.1 3 3 4.5 6".split())


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("min_scale", 1.2),
        ("min_scale", -0.1),
        ("max_scale", float("inf")),
        ("max_scale", 1e39),
        ("single_scale", float("nan")),
        ("single_scale", None),
        ("min_money", -1),
        ("combine_num", 0),
        ("combine_count", 0),
        ("max_depth", 0),
        ("hours", 0),
        ("hours", 1.5),
    ],
)
def test_validation_error_includes_threshold_name(name, value):
    with pytest.raises(ValueError, match=name):
        Limits(**{name: value})


def test_minimum_member_ratio_caps_combination_size():
    assert Limits(combine_num=100).most_members == 13
    assert Limits(combine_num=100, single_scale=0).most_members == 100
