"""Removing passages that occur more than once in a corpus.

A passage is repeated if so many words in a row are found in a second place. Each
run of that many words is filed under the smallest hash of its k-grams, so equal
runs are filed together. What is filed alone can't be repeated: only the keys of all
places are counted, and no more is stored of places whose key is not found again.
Texts are moved only if words are cut out of them. Around k-grams found in several places, the words of all places make up a
reference shard: a suffix automaton is built of them, and each place is streamed
through it to see how far its words match another place.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.common import MemberFilter, shuffle_partitions, stored, text_of

WINDOW = 35
GRAM = 18
#: Shards of more places are divided further, run by run, so that none outgrows a task.
SHARD_PLACES = 1000
#: Texts whose places are found before they are passed on.
TEXTS_AT_ONCE = 500

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(max(n, 1) - 1, np.uint64(base))]).cumprod(dtype=np.uint64)


class _Runs:
    """Hashes of any run of words of one text."""

    def __init__(self, words: list[bytes]):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([[np.uint64(0)], (hashes * _powers(_BASE, len(words))[: len(words)]).cumsum(dtype=np.uint64)])
        self.back = _powers(_UNBASE, len(words) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def places_of(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Where the runs of WINDOW words are filed: (key, hash of the words, first word, number of words) of each place."""
    n = len(words) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    runs = _Runs(words)
    grams = np.arange(len(words) - GRAM + 1)
    keys = runs(grams, grams + GRAM)
    filed = np.lib.stride_tricks.sliding_window_view(keys, WINDOW - GRAM + 1).argmin(axis=1) + np.arange(n)
    first = np.flatnonzero(np.append(True, filed[1:] != filed[:-1]))
    end = np.append(first[1:], n) + WINDOW - 1
    return keys[filed[first]].view(np.int64), runs(first, end).view(np.int64), first, end - first


class SuffixAutomaton:
    """All runs of words of several places; knows which of them occur in more than one place."""

    def __init__(self, places: list[list]):
        self.next: list[dict] = [{}]
        self.link, self.length, self.owner = [-1], [0], [-1]
        for place, words in enumerate(places):
            last = 0
            for word in words:
                last = self._add(last, word)
                self._own(last, place)

    def _new(self, length: int, link: int, follow: dict, owner: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.next) - 1

    def _split(self, state: int, word, target: int) -> int:
        """Part the shorter runs of a state from the longer ones."""
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]), self.owner[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._new(self.length[last] + 1, 0, {}, -1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def _own(self, state: int, place: int) -> None:
        """Note that a place ends here; -2 stands for several places."""
        while state > 0 and self.owner[state] not in (place, -2):
            self.owner[state] = place if self.owner[state] == -1 else -2
            state = self.link[state]

    def shared_ends(self, words: list, window: int) -> list[int]:
        """Where in a place runs of ``window`` words end that another place has too."""
        ends, state, matched = [], 0, 0
        for end, word in enumerate(words, 1):
            state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if matched >= window and self.owner[state] == -2:
                ends.append(end)
        return ends


def _spans(ends: list[int], window: int) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for end in ends:
        if spans and end - window <= spans[-1][1]:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((end - window, end))
    return spans


def _places(texts: pd.Series):
    """The places of some texts at a time: the number of the first text, how many places each has, and all places."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        found = [places_of(t.encode("utf-8", "replace").split()) for t in texts.iloc[start : start + TEXTS_AT_ONCE]]
        yield start, [len(f[0]) for f in found], [np.concatenate(c) for c in zip(*found)]


def _repeated_keys(texts: DataFrame) -> DataFrame:
    """The keys that more than one place is filed under."""
    def count(batches):
        for batch in batches:
            for _, _, (key, *_) in _places(batch["text"]):
                keys, n = np.unique(key, return_counts=True)
                yield pd.DataFrame({"key": keys, "n": n})

    return texts.select("text").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")


def _file_places(texts: DataFrame, wanted: MemberFilter) -> DataFrame:
    """The places whose key is wanted, and a few others."""
    def file(batches):
        for batch in batches:
            for start, sizes, (key, run, first, n) in _places(batch["text"]):
                doc = np.repeat(batch["doc"].to_numpy()[start : start + len(sizes)], sizes)
                own = wanted.holds(key)
                yield pd.DataFrame({"doc": doc[own], "key": key[own], "run": run[own], "first": first[own].astype(np.int32), "n": n[own].astype(np.int32)})

    return texts.mapInPandas(file, "doc long, key long, run long, first int, n int")


def _words_of_places(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cut the words of the wanted places (doc, places) out of their texts."""
    def cut(batches):
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"], batch["places"]):
                words = text.encode("utf-8", "replace").split()
                rows += [(p["key"], p["run"], p["large"], b" ".join(words[p["first"] : p["first"] + p["n"]])) for p in places]
            yield pd.DataFrame(rows, columns=["key", "run", "large", "words"])

    texts = texts.where(MemberFilter(wanted.select("doc")).column("doc"))
    return texts.join(wanted, "doc").select("text", "places").mapInPandas(cut, "key long, run long, large boolean, words binary").dropDuplicates(["key", "run"])


def _match_shards(shards: DataFrame) -> DataFrame:
    """(key, run, start, end): spans of each place that another place of its shard has too."""
    def match(batches):
        def rows():
            for batch in batches:
                yield from zip(batch["key"], batch["run"], batch["words"])

        out = []
        for key, places in groupby(rows(), lambda r: r[0]):
            places = [(run, words.split()) for _, run, words in places]
            automaton = SuffixAutomaton([words for _, words in places])
            out += [(key, run, a, b) for run, words in places for a, b in _spans(automaton.shared_ends(words, WINDOW), WINDOW)]
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["key", "run", "start", "end"])
                out = []
        yield pd.DataFrame(out, columns=["key", "run", "start", "end"])

    spread = shards.repartition(shuffle_partitions(shards), "key").sortWithinPartitions("key")
    return spread.mapInPandas(match, "key long, run long, start int, end int")


def _match_large(places: DataFrame) -> DataFrame:
    """The same for shards of very many places: each run of words is counted by its hash, wherever it is."""
    def take_apart(batches):
        for batch in batches:
            for key, run, words in zip(batch["key"], batch["run"], batch["words"]):
                words = words.split()
                start = np.arange(len(words) - WINDOW + 1)
                yield pd.DataFrame({"key": key, "run": run, "start": start.astype(np.int32), "part": _Runs(words)(start, start + WINDOW).view(np.int64)})

    parts = places.mapInPandas(take_apart, "key long, run long, start int, part long")
    shared = parts.groupBy("key", "part").count().where("count > 1").select("key", "part")
    return parts.join(shared, ["key", "part"]).select("key", "run", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc, spans) for texts (doc, text) with passages that occur again; texts that repeat have the same doc."""
    places = stored(_file_places(texts, MemberFilter(stored(_repeated_keys(texts), "repeat_keys"))), "repeat_places")
    runs = places.groupBy("key", "run").agg(F.count("*").alias("times"), F.min(F.struct("doc", "first", "n")).alias("place"))
    runs = stored(runs, "repeat_runs")
    kinds = stored(runs.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1"), "repeat_shards")
    wanted = runs.join(kinds, "key").groupBy(F.col("place.doc").alias("doc")).agg(
        F.collect_list(F.struct("key", "run", (F.col("kinds") > SHARD_PLACES).alias("large"), "place.first", "place.n")).alias("places"))
    words = stored(_words_of_places(texts, stored(wanted, "repeat_wanted")), "repeat_words")
    whole = runs.where("times > 1").select("key", "run", F.lit(0).alias("start"), F.col("place.n").alias("end"))
    spans = whole.union(_match_shards(words.where("NOT large"))).union(_match_large(words.where("large")))
    found = places.join(stored(spans, "repeat_spans"), ["key", "run"]).select("doc", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
    return found.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of docs (doc_id, text).

    Words in any run of ``WINDOW`` words that also starts elsewhere, be it in the
    same text, are removed from all places; the words kept are joined by spaces.
    Runs are judged on the texts as they came. Repeated rows repeat each other;
    null and empty texts have no words.
    """
    texts = docs.select("doc_id", text_of().alias("text")).withColumn("doc", F.xxhash64("text"))
    spans = stored(repeated_spans(texts.select("doc", "text")), "repeats")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            words = text.encode("utf-8", "replace").split()
            kept, done = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in (own if own is not None else ())):
                kept += words[done:start]
                done = max(done, end)
            kept += words[done:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    repeating = MemberFilter(spans.select("doc")).column("doc")
    others = texts.where(~repeating).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    found = texts.where(repeating).join(spans, "doc", "left").unionByName(others)
    return found.select("doc_id", remove("text", "spans").alias("r")).select("doc_id", "r.*")
