"""Runs of repeated words and quality rules against plain versions. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cohortlake.llm import divergence, queries, runs


def plain_runs(words):
    """Tries every period at every place."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            run = words[start:i + period]
            shorter = any(all(run[k] == run[k + q] for k in range(len(run) - q)) for q in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.add((start, len(run), period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def lyndon_lengths(ranks):
    def is_lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))
    return [max(e - i for e in range(i + 1, len(ranks) + 1) if is_lyndon(ranks[i:e])) for i in range(len(ranks))]


def test_lyndon_groups():
    rng = random.Random(3)
    for _ in range(500):
        values = [rng.randrange(3) for _ in range(rng.randint(0, 12))]
        ranks = [sorted(set(values)).index(v) for v in values]
        lengths, groups = runs.lyndon_groups(ranks)
        assert lengths == lyndon_lengths(ranks)
        same = {}
        assert all(same.setdefault(g, ranks[i:i + n]) == ranks[i:i + n] for i, (n, g) in enumerate(zip(lengths, groups)))


def test_runs_of_random_words():
    rng = random.Random(5)
    for _ in range(2000):
        words = []
        for _ in range(rng.randint(0, 4)):
            root = rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 5))
            words += (root * 7)[:rng.randint(1, 30)] + rng.choices([b"a", b"d", b"e"], k=rng.randint(0, 3))
        assert runs.find_runs(words) == plain_runs(words), words
    assert runs.find_runs([b"x"] * 100_000) == [(0, 100_000, 1)]


def test_runs_in_a_table(spark):
    texts = [None, "", " \n", "a b a b a b a b c", "x " * 6, "x " * 5, "p q r", "s t s t s t s t s u u u u u u"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x " * 6, 1)] * 2, "doc_id long, text string, runs int")
    found = docs.select("doc_id", runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    by_id = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found if r.doc_id is not None}
    assert by_id == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 8, 2)], "a b c"), 4: ([(0, 6, 1)], "x"), 5: ([], "x x x x x"), 6: ([], "p q r"),
                     7: ([(0, 9, 2), (9, 6, 1)], "s t u")}
    assert len(found) == len(texts) + 2
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert tuple(digests[7])[:6] == (7, 2, 0, 9, 2, 4500) and tuple(digests[0])[:6] == (0, 0, None, None, None, None)
    assert len(digests[0].runs_sha256) == len(digests[0].collapsed_sha256) == 64
    assert queries.run_digests(docs.limit(0)).count() == 0


ENGLISH = "the of and a to in is it was that for on with as by at from river lamp stone wall cloud paper seven under green fish".split()


def prose(rng, n):
    return " ".join(rng.choices(ENGLISH, weights=range(len(ENGLISH), 0, -1), k=n)).capitalize() + "."


def test_rules(spark):
    rng = random.Random(9)
    good = [prose(rng, rng.randint(60, 400)) for _ in range(60)]
    bad = ["$$$ ".join(rng.choices(ENGLISH, k=90)), prose(rng, 90).upper(), " | ".join(f"{a}{b}" for a, b in zip(rng.choices(ENGLISH, k=90), rng.choices(ENGLISH, k=90)))]
    failed = [None, "", "too short", " ".join(["fish river lamp"] * 40)]
    rows = [(i, t, "en" if i % 9 else None, 1) for i, t in enumerate(good + bad + failed)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, n_words int").repartition(3)
    found = {r.doc_id: r for r in divergence.apply_rules(docs).collect()}
    assert [i for i in found if found[i].kept] and all(found[i].kept for i in range(60))
    assert not any(found[i].kept or found[i].base_failed for i in range(60, 63))
    assert all(found[i].base_failed and not found[i].kept for i in range(63, 67))
    assert divergence.apply_rules(docs.limit(0)).count() == 0
    assert divergence.apply_rules(docs.where("text IS NULL")).where("base_failed").count() == 1


def test_counts():
    line = b"a b c d e f g h i".split()
    assert divergence.repeated_words(line) == 0 and divergence.repeated_words(line + [b"x"] + line) == 18
    counts = divergence.measure("One $5 line\n\nOne $5 line\n \nx", [])
    assert counts[:5] == (7, 19, 2, 1, 0) and counts[6:] == (-1, 0.0)


def test_distance():
    reference = np.array([0.5, 0.25, 0.25])
    same, other = divergence.distance(np.array([[500, 250, 250], [0, 0, 1000]]), reference)
    assert same == 0 and 0.5 < other < 1
    assert divergence.distance(np.array([10_000, 0]), np.array([0.0, 1.0])) > 0.99
