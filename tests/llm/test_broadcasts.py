"""Which stored tables are sent whole to every executor, and the filters that are sent instead of others."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortlake.llm.common import MemberFilter, broadcast_if_small


@pytest.mark.parametrize("limit, sent", [(5, True), (4, False)])
def test_items_of_arrays_count_towards_the_limit(spark, limit, sent):
    df = spark.createDataFrame([(1, [1, 2, 3]), (2, [4, 5])], "doc long, places array<int>")
    plan = broadcast_if_small(df, limit, "places")._jdf.queryExecution().logical().toString()
    assert ("broadcast" in plan.lower()) == sent


def test_filter_passes_all_members_and_few_others(spark):
    rng = np.random.default_rng(5)
    members, others = rng.integers(-(1 << 63), 1 << 63, (2, 20_000), np.int64)
    few = MemberFilter(spark.createDataFrame(pd.DataFrame({"hash": members})))
    assert few.holds(members).all()
    assert few.holds(others).mean() < 0.08
    assert not MemberFilter(spark.createDataFrame([], "hash long")).holds(others).any()
