"""Search operators against brute-force answers on invented values."""

from __future__ import annotations

import itertools

from cohortlake.functions.distance import auto_edits, osa_distance
from cohortlake.operators import search
from cohortlake.plans.document_jobs import token_search


def brute_osa(a: str, b: str) -> int:
    """Optimal string alignment by exhaustive recursion, for short strings."""
    from functools import lru_cache

    @lru_cache(None)
    def d(i, j):
        if i == 0:
            return j
        if j == 0:
            return i
        best = min(d(i - 1, j) + 1, d(i, j - 1) + 1, d(i - 1, j - 1) + (a[i - 1] != b[j - 1]))
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            best = min(best, d(i - 2, j - 2) + 1)
        return best

    return d(len(a), len(b))


def test_osa_distance_against_recursion():
    words = ["", "a", "ab", "ba", "abc", "acb", "ca", "abc", "lipid", "lpiid", "lipdi", "ÅÄö", "Äåö"]
    for a, b in itertools.product(words, repeat=2):
        assert osa_distance(a, b) == brute_osa(a, b)
    assert osa_distance("ca", "abc") == 3


def test_fuzzy_filter_equals_brute_force(spark):
    q = "cardiac-3-lipidate"
    names = [q, "cardaic-3-lipidate", "cardiac-3-lipidtae", "cardiac-3-lipid", "xardiac-3-lipidatf", "cardiac-33-lipidate",
             "acrdiac-3-lpiidate", "Cardiac-3-Lipidate", "other", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "k int, name string")
    got = {r["k"]: r["distance"] for r in search.fuzzy_filter(df, "name", q).collect()}
    k = auto_edits(q)
    want = {i: brute_osa(n, q) for i, n in enumerate(names) if n is not None and brute_osa(n, q) <= k}
    assert got == want and auto_edits("ab") == 0 and auto_edits("abc") == 1


def test_prefix_and_wildcard_are_literal(spark):
    df = spark.createDataFrame([("/lake/1_bronze/x1/a",), ("/lake/1xbronze/x1/b",), ("/lake/1_bronze/x10/c",)], "f string")
    assert [r["f"] for r in search.prefix_filter(df, "f", "/lake/1_bronze/x1/").collect()] == ["/lake/1_bronze/x1/a"]
    assert sorted(r["f"] for r in search.wildcard_filter(df, "f", "/lake/1_bronze/*").collect()) == ["/lake/1_bronze/x1/a", "/lake/1_bronze/x10/c"]


def test_token_search_counts_distinct_query_tokens(spark):
    texts = spark.createDataFrame([("a", "CARDIAC risk, cardiac"), ("a", "lipid_x lipid"), ("b", "cardiacs"), ("c", None)], "path string, text string")
    got = {r["path"]: r["n_hits"] for r in token_search(texts, "Cardiac LIPID").collect()}
    assert got == {"a": 2}


def test_term_filter_exact_and_on_lists(spark):
    df = spark.createDataFrame([("health,sample", ["a", "b"]), ("sample", ["b"]), (None, None)], "t string, l array<string>")
    assert search.term_filter(df, "t", "sample").count() == 1
    assert search.term_filter(df, "l", "b").count() == 2


def test_token_match_or_and(spark):
    df = spark.createDataFrame([(1, "Cardiac risk"), (2, "lipid cardiac"), (3, "cardiacs"), (4, None)], "k int, t string")
    assert sorted(r["k"] for r in search.token_match(df, "t", "CARDIAC lipid").collect()) == [1, 2]
    assert [r["k"] for r in search.token_match(df, "t", "cardiac LIPID", op="and").collect()] == [2]
    lists = spark.createDataFrame([(1, ["Health,sample"]), (2, ["questionnaire"])], "k int, l array<string>")
    assert [r["k"] for r in search.token_match(lists, "l", "sample").collect()] == [1]
