"""Edit distance for fuzzy search: optimal string alignment (adjacent swaps cost one edit).

Spark's built-in ``levenshtein`` counts a swap of neighbours as two edits. The
search first keeps candidates with ``levenshtein <= 2k`` (any value within k
swap-aware edits passes that bound), then an Arrow-batched pandas UDF computes
the exact distance on the distinct candidate values only.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def osa_distance(a: str, b: str) -> int:
    """Optimal string alignment distance over Unicode characters."""
    n, m = len(a), len(b)
    prev2 = None
    prev = list(range(m + 1))
    for i in range(1, n + 1):
        cur = [i] + [0] * m
        for j in range(1, m + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        prev2, prev = prev, cur
    return prev[m]


def auto_edits(query: str) -> int:
    """Edits allowed for a query: 0 for 1-2 characters, 1 for 3-5, 2 for 6 or more."""
    n = len(query)
    return 0 if n <= 2 else 1 if n <= 5 else 2


def osa_to(query: str):
    """A pandas UDF giving each value's distance to ``query``."""

    @F.pandas_udf("int")
    def dist(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else osa_distance(v, query)).astype("Int32")

    return dist


def within_edits(c: Column, query: str, max_edits: int) -> Column:
    """Cheap built-in pre-filter: values that could be within ``max_edits`` swap-aware edits."""
    return F.levenshtein(c, F.lit(query), 2 * max_edits) >= 0
