"""Tests for scratch directory resolution and broadcast eligibility."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ledgertrail.scratch import new_scratch_path, save
from tests.support.results import get_explain_output


def make_stub_session(master, conf):
    """Create a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_path(spark, "links").startswith("hdfs:///shared/links-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session(master, {}), "links")


@pytest.mark.parametrize(
    ("count", "column", "broadcast"),
    [
        (10, "id", True),
        (500_000, "id", False),
        (10, "'x'", True),
        (10, "repeat('x', 1000000)", False),
        (1, "array(id)", True),
        (10, "sequence(id, 110000)", False),
        (1, "array(string(id))", False),
    ],
)
def test_broadcasts_only_when_size_is_known_to_be_small(
    spark, count, column, broadcast
):
    join_df = save(spark.range(count).selectExpr(f"{column} AS value")).for_join()
    assert (
        "strategy=broadcast" in get_explain_output(join_df, "extended")
    ) == broadcast
