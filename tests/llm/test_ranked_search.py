"""Full-text search against scoring every document."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from cohortlake.llm import ngram_model
from cohortlake.llm import search as s


def test_pruned_search_equals_scoring_everything():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(60)], k=rng.randint(0, 40))) for _ in range(700)]
    words = np.sort(next(s.hashed_blocks([" ".join(vocabulary)]))[0][:-1])
    idf = np.linspace(0.1, 3, len(words))
    index = s.Index(texts, words, idf, 20.0)
    for _ in range(60):
        query = rng.sample(range(60), rng.randint(1, 12))
        scores = Counter()
        for w in query:
            for doc, score in zip(*index.lists.get(w, ([], []))[:2]):
                scores[doc] += score
        want = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:10]
        got = sorted(((-place, score) for score, place in index.search(query)), key=lambda x: (-round(x[1], 9), x[0]))
        assert [d for d, _ in got] == [d for d, _ in want]
        assert np.allclose([x for _, x in got], [x for _, x in want])


def test_queries_answered_together_find_the_best_of_all_shares(monkeypatch):
    """Frequent words in the matrix and rare ones in lists; what one share finds spares the next one blocks."""
    monkeypatch.setattr(s, "MOST_FREQUENT", 20)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=rng.randint(0, 60))) for _ in range(2000)]
    texts[1500:1520] = texts[:20]
    words = np.sort(next(s.hashed_blocks([" ".join(vocabulary)]))[0][:-1])
    idf = np.linspace(0.1, 3, len(words))
    queries = [np.array(rng.sample(range(300), rng.randint(1, 80))) for _ in range(150)]
    least, found, scores = np.zeros(len(queries)), [[] for _ in queries], np.zeros((len(queries), len(texts)))
    for start in (0, 1000):
        index = s.Index(texts[start : start + 1000], words, idf, 30.0)
        lists = index.lists
        for q, query in enumerate(queries):
            for w in query:
                docs, own = lists.get(int(w), (np.zeros(0, int), np.zeros(0)))
                scores[q, docs + start] += own
        for q, place, score in zip(*index.search_all(queries, least)):
            found[q].append((-score, place + start))
    second = sum(d >= 1000 for own in found for _, d in own)
    assert second < sum(map(len, found)) - second
    for q, own in enumerate(scores):
        best = np.argsort(-own, kind="stable")[:10]
        assert sorted(found[q])[:10] == [(-own[d], d) for d in best if own[d] > 0]


def test_search_with_odd_rows(spark):
    rows = [(1, "red fox jumps"), (2, "red fox"), (2, "red fox"), (None, "red deer"), (3, None), (4, ""), (5, "blue whale " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    queries = spark.createDataFrame([(7, "red fox"), (8, None), (9, "unknown"), (None, "red")], "query_id long, text string")
    got = [(r.query_id, r["rank"], r.doc_id) for r in s.search(docs, queries).orderBy("query_id", "rank").collect()]
    assert got == [(7, 1, 2), (7, 2, 2), (7, 3, 1), (7, 4, None)]
    lengths = [3, 2, 2, 2, 0, 0, 100]
    idf = math.log1p((7 - 3 + 0.5) / 3.5) + math.log1p((7 - 4 + 0.5) / 4.5)
    best = s.search(docs, queries).where("rank = 1").first().score
    assert abs(best - idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / (sum(lengths) / 7)))) < 1e-9
    assert s.search(docs.limit(0), queries).count() == 0 and s.search(docs, queries.limit(0)).count() == 0


def test_a_long_query_is_searched_with_all_its_words(spark, monkeypatch):
    """The rarest words of the query lead to one document, the many others to another."""
    rare, others = [f"rare{i}" for i in range(12)], [f"word{i}" for i in range(60)]
    texts = [" ".join(rare), *[" ".join(others)] * 2, *["filler text"] * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    queries = spark.createDataFrame([(i, " ".join(rare + others)) for i in (7, 8, 9)], "query_id long, text string")
    want = [(q, rank, doc) for q in (7, 8, 9) for rank, doc in ((1, 1), (2, 2), (3, 0))]
    for size in (s.QUERY_BLOCK_WORDS, 50):
        monkeypatch.setattr(s, "QUERY_BLOCK_WORDS", size)
        assert [(r.query_id, r["rank"], r.doc_id) for r in s.search(docs, queries).orderBy("query_id", "rank").collect()] == want


def test_each_different_word_is_hashed_once(monkeypatch):
    """Space of all kinds, blank and missing texts give the same tokens as taking each text apart alone."""
    texts = ["", None, " \t", " Aa  aa\x0bÉ\x1c ", "aa\x85b\xa0c\r\n", "aa " * 50]
    tokens = [ngram_model.tokens_of(t or "") for t in texts]
    want, hashed, plain = ngram_model._hashes(sum(tokens, [])), [], ngram_model._hashes
    monkeypatch.setattr(ngram_model, "_hashes", lambda words: hashed.extend(words) or plain(words))
    ((hashes, lengths),) = ngram_model.hashed_blocks(texts)
    assert (hashes == want).all() and lengths.tolist() == [len(t) for t in tokens]
    assert sorted(hashed) == sorted(set(sum(tokens, [])))
