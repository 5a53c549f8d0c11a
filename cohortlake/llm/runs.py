"""Runs: stretches of a text in which the same words come round and round.

A run has a period: each word equals the one so many places before it. Repeats of
at least ``EXPONENT`` periods show stuck generators, menus and padding.

The words are grouped as in the first phase of a suffix sorter: from the greatest
group to the smallest, each word that is followed by members of the group takes
them in and moves to a group of its own above its old one. What a word has taken in
when its own group comes up is the longest Lyndon word that starts there. The root
of every run is such a word under the order of the words or under the reverse
one, and equal neighbours of one group are its repeats. They are extended to both
sides as far as words agree a period apart.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Least length of a run in periods and in words.
EXPONENT = 4
LEAST_WORDS = 6

#: Any three words in a row within a run occur at least this often there.
REPEATED_TRIPLES = 3

Run = tuple[int, int, int]


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """For each place, the length of the longest Lyndon word from there and a number that equal ones share.

    ranks holds each word's place in the order, from 0 without gaps.
    """
    n, n_groups = len(ranks), max(ranks, default=-1) + 1
    group, length = list(ranks), [1] * n
    previous = list(range(-1, n))  # the nearest place to the left that isn't taken in yet
    members: list[list[int]] = [[] for _ in range(n_groups)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    below, above = list(range(-1, n_groups - 1)), list(range(1, n_groups + 1))
    current = n_groups - 1
    while current >= 0:
        taken_in: dict[int, int] = {}  # place -> how many members follow it
        size = 0
        for place in members[current]:
            if group[place] == current:
                size = length[place]
                before = previous[place + size] = previous[place]
                if before >= 0:
                    taken_in[before] = taken_in.get(before, 0) + 1
        moved = defaultdict(list)
        for place, times in taken_in.items():
            length[place] += times * size
            moved[group[place], times].append(place)
        # whatever takes in more comes later in the order, so it is put above the old group first
        for old, times in sorted(moved, reverse=True):
            new, higher = len(members), above[old]
            members.append(moved[old, times])
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return length, group


def _runs_by_order(words: list[int], ranks: list[int]) -> Iterator[Run]:
    """The runs whose roots are Lyndon words under one order."""
    length, group = lyndon_groups(ranks)
    n, seen = len(words), bytearray(len(words))
    for first in range(n):
        period = length[first]
        last = first
        while not seen[last] and last + period < n and group[last + period] == group[first]:
            seen[last] = 1
            last += period
        if last - first < (EXPONENT - 2) * period:
            continue  # a run of so many periods holds at least one whole root less
        start, end = first, last + period
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while end < n and words[end] == words[end - period]:
            end += 1
        if end - start >= max(LEAST_WORDS, EXPONENT * period):
            yield start, end - start, period


def _repeating(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches outside which no run can be: those where any three words in a row are repeated often enough."""
    triples = list(zip(words, words[1:], words[2:]))
    times = Counter(triples)
    if len(times) + REPEATED_TRIPLES > len(triples) + 1:
        return  # so many different ones leave none repeated often enough
    start = end = -1
    for place in compress(range(len(triples)), [times[t] >= REPEATED_TRIPLES for t in triples]):
        if place >= end:
            if end > 0:
                yield start, end
            start = place
        end = place + 3
    if end > 0:
        yield start, end


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text's words as (start, length, period), by start and then period."""
    runs: set[Run] = set()
    for start, end in _repeating(words):
        if end - start < LEAST_WORDS:
            continue
        order = {w: i for i, w in enumerate(sorted(set(words[start:end])))}
        ranks = [order[w] for w in words[start:end]]
        for by in (ranks, [len(order) - 1 - r for r in ranks]):
            runs.update((start + at, length, period) for at, length, period in _runs_by_order(ranks, by))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run repeats: what comes after its first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period:start + length] = bytes(length - period)
    return list(compress(words, kept))


def periodic_runs(text: Column) -> Column:
    """struct(runs, collapsed): the runs of a text, and its words without their repeats, joined by blanks.

    Words are parted by ASCII white space and counted from 0. A null or empty text
    has no runs and collapses to an empty one.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found, collapsed = [], []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            runs = find_runs(words)
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            collapsed.append(b" ".join(collapse(words, runs) if runs else words).decode())
        return pd.DataFrame({"runs": pd.Series(found, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    return find(text)
