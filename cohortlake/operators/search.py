"""Search over documents and tables: exact terms, prefixes, fuzzy names, paged hits.

These replace the search server's queries with plain DataFrame filters, so a
search is one scan with the predicate pushed to Parquet where it can be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import qcol
from cohortlake.functions.distance import auto_edits, osa_to, within_edits


def term_filter(df: DataFrame, field: str, value) -> DataFrame:
    """Exact, case-sensitive match; rows without the field never match; a list field matches by element."""
    dtype = dict(df.dtypes).get(field, "")
    if dtype.startswith("array"):
        return df.filter(F.array_contains(qcol(field), value))
    return df.filter(qcol(field) == F.lit(value))


def prefix_filter(df: DataFrame, field: str, prefix: str) -> DataFrame:
    """Values starting with a literal prefix; every character is literal, ``_`` and ``%`` included."""
    return df.filter(qcol(field).startswith(F.lit(prefix)))


def wildcard_filter(df: DataFrame, field: str, pattern: str) -> DataFrame:
    """Glob match on the whole value: ``*`` any run, ``?`` one character; all else literal."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    like = escaped.replace("*", "%").replace("?", "_")
    return df.filter(qcol(field).like(like))


def fuzzy_filter(df: DataFrame, field: str, value: str, max_edits: int | str = "auto", name: str = "distance") -> DataFrame:
    """Rows whose whole value is within ``max_edits`` optimal-string-alignment edits of ``value``.

    A built-in Levenshtein bound removes most rows on the JVM; the exact
    distance is computed once per distinct surviving value and joined back.
    """
    k = auto_edits(value) if max_edits == "auto" else int(max_edits)
    cand = df.filter(qcol(field).isNotNull() & within_edits(qcol(field), value, k))
    values = cand.select(qcol(field).alias("_v")).distinct()
    scored = values.withColumn(name, osa_to(value)(F.col("_v"))).filter(F.col(name) <= k)
    return cand.join(scored, qcol(field) == F.col("_v"), "inner").drop("_v")


def search_hits(df: DataFrame, where: Column, order: list[Column], size: int = 10) -> tuple[DataFrame, int]:
    """First page of matches in ``order`` with their hit number, and the total number of matches.

    The page is a top-k (``TakeOrderedAndProject``); the total is a count.
    """
    matches = df.filter(where)
    total = search_total(matches)
    page = matches.orderBy(*order).limit(size)
    numbered = page.withColumn("hit", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered, total


def search_total(matches: DataFrame) -> int:
    """The number of matches alone: one count, no document leaves the executors."""
    return matches.count()


def search_ids(matches: DataFrame) -> DataFrame:
    """The ids of all matches, ``(_index, _id, total)``, without their documents and without a cap."""
    return matches.select("_index", "_id", F.lit(search_total(matches)).cast("long").alias("total"))


def token_match(df: DataFrame, field: str, text: str, op: str = "or") -> DataFrame:
    """Rows whose field shares a token with ``text`` (``op='or'``) or holds all its tokens (``op='and'``).

    Tokens are maximal runs of Unicode letters, digits and underscore after
    lower-casing, on both sides; list fields are matched element by element.
    """
    import re

    wanted = sorted(set(re.findall(r"[^\W]+", text.lower())))
    q = F.array(*[F.lit(t) for t in wanted]) if wanted else F.array().cast("array<string>")
    col = qcol(field)
    dtype = dict(df.dtypes).get(field, "")
    if dtype.startswith("array"):
        toks = F.flatten(F.transform(col, lambda x: F.regexp_extract_all(F.lower(x), F.lit(r"[\p{L}\p{N}_]+"), 0)))
    else:
        toks = F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{N}_]+"), 0)
    if op == "and":
        return df.filter(col.isNotNull() & (F.size(F.array_except(q, toks)) == 0) & (F.size(q) > 0))
    return df.filter(col.isNotNull() & F.arrays_overlap(toks, q))
