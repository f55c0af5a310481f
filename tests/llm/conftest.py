from __future__ import annotations

import os

import pytest

from ledgertrail.llm.plans import TOKENIZER_FILE


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test twice: once with broadcast joins, and once with the shuffle joins used for large tables."""
    if request.param == "shuffle":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def no_python_tasks(spark, monkeypatch):
    """Fail on any attempt to run Python on the executors."""
    df = spark.range(0)
    for name in ("mapInArrow", "mapInPandas", "rdd"):
        monkeypatch.setattr(type(df), name, None)
    for name in ("applyInArrow", "applyInPandas"):
        monkeypatch.setattr(type(df.groupBy()), name, None)
    monkeypatch.setattr("pyspark.sql.udf.UserDefinedFunction.__call__", None)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
