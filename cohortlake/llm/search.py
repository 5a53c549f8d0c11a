"""Exact top-k full-text search by BM25.

Statistics over all documents are gathered first. Then every task indexes its own
share of the documents and answers all queries on it by block-max pruning. The scores
of rare words are added up from posting lists. Those of frequent words, which are most
of the work, are a matrix cut into blocks of documents that know each word's best score;
a block is only added for the queries whose k-th best score so far it can reach. Since
all shares score by the same statistics, the best of their answers are the best of the whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.common import broadcast_if_small, stored, text_of
from cohortlake.llm.ngram_model import hashed_blocks, word_blocks

__all__ = ["Index", "hashed_blocks", "query_words", "search", "word_statistics"]

K1, B = 1.2, 0.75
TOP = 10
#: A block holds so many documents in a row.
BLOCK_DOCUMENTS = 64
#: Frequent words are in at least one of so many documents of a share; only the most frequent are taken.
FREQUENT, MOST_FREQUENT = 32, 384
#: Queries that are answered together, and after how many blocks their k-th best scores are found anew.
QUERIES_AT_ONCE, BLOCKS_AT_ONCE = 128, 16
#: Scores are multiples of one part in so many, so that they add up to the same sum in any order.
SCORE_STEPS = 2.0**32
#: Words of queries, counted in each query, that are sent to the executors at once.
QUERY_BLOCK_WORDS = 4_000_000


def _postings(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hash, document, count) of every distinct word of each text, and the length of each text."""
    words, places, counts, sizes, done = [], [], [], [], 0
    for distinct, place, lengths in word_blocks(texts):
        # the end of each text is no word
        keys = place * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
        keys = np.sort(np.delete(keys, np.cumsum(lengths) - 1))
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        word, text = np.divmod(keys[at], len(lengths))
        words.append(distinct[word])
        places.append((text + done).astype(np.int32))
        counts.append(np.diff(np.append(at, len(keys))).astype(np.int32))
        sizes.append(lengths - 1)
        done += len(lengths)
    empty = [np.zeros(0, np.int32)]
    return (np.concatenate(words or [np.zeros(0, np.uint64)]), *(np.concatenate(x or empty) for x in (places, counts, sizes)))


def word_statistics(docs: DataFrame) -> tuple[DataFrame, int, float]:
    """(word, n_docs) for every word hash of docs (text), the number of documents and their mean length in words."""
    def count(batches):
        for batch in batches:
            words, _, _, sizes = _postings(batch["text"])
            distinct, n = np.unique(words, return_counts=True)
            # word 0, which no text has, carries the total length
            yield pd.DataFrame({"word": np.append(distinct, np.uint64(0)).view(np.int64), "n_docs": np.append(n, sizes.sum())})

    found = stored(docs.select("text").mapInPandas(count, "word long, n_docs long").groupBy("word").agg(F.sum("n_docs").alias("n_docs")), "search_words")
    length = found.where("word = 0").first()
    n_docs = docs.count()
    return found.where("word <> 0"), n_docs, (length.n_docs if length else 0) / max(n_docs, 1)


def query_words(queries: DataFrame, words: DataFrame, n_docs: int, n_words: int | None = None) -> DataFrame:
    """(query_id, word, idf): the distinct words of each query text (query_id, text) that documents hold.

    With ``n_words``, only so many of each query, those with the highest tf-idf.
    """
    def take_apart(batches):
        for batch in batches:
            hashes, place, counts, _ = _postings(batch["text"])
            yield pd.DataFrame({"query_id": batch["query_id"].to_numpy()[place], "word": hashes.view(np.int64), "n": counts})

    each = queries.where("query_id IS NOT NULL").mapInPandas(take_apart, "query_id long, word long, n long").groupBy("query_id", "word").agg(F.max("n").alias("n"))
    idf = F.log1p((n_docs - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
    found = each.join(words, "word").withColumn("idf", idf)
    if n_words is not None:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.col("n") * F.col("idf")), "word"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= n_words)
    return found.select("query_id", "word", "idf")


def _scored(texts, wanted: np.ndarray, idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(wanted word, document, score) of all postings by word, then document, and the number of documents."""
    hashes, place, counts, sizes = _postings(texts)
    at = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
    hit = wanted[at] == hashes if len(wanted) else np.zeros(len(hashes), bool)
    word, place, counts = at[hit], place[hit], counts[hit]
    order = np.argsort(word * max(len(sizes), 1) + place)
    word, place, counts = word[order], place[order], counts[order]
    scores = idf[word] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[place] / max(mean_length, 1e-9)))
    return word.astype(np.int32), place, np.rint(scores * SCORE_STEPS) / SCORE_STEPS, len(sizes)


class Index:
    """Posting lists of one share of the documents, for the words that queries ask for."""

    def __init__(self, texts, wanted: np.ndarray, idf: np.ndarray, mean_length: float):
        word, self.place, self.scores, n_docs = _scored(texts, wanted, idf, mean_length)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        self.words, self.starts = word[starts], np.append(starts, len(word))
        #: For each wanted word its number in this share, -1 if no document has it.
        self.numbers = np.full(len(wanted), -1, np.int32)
        self.numbers[self.words] = np.arange(len(self.words))
        self._hold_frequent(-(-n_docs // BLOCK_DOCUMENTS))

    def _hold_frequent(self, n_blocks: int) -> None:
        """The scores of frequent words as a matrix for each block, and the best of each."""
        n_docs = np.diff(self.starts)
        frequent = np.argsort(-n_docs, kind="stable")[:MOST_FREQUENT]
        frequent = frequent[n_docs[frequent] * FREQUENT >= n_blocks * BLOCK_DOCUMENTS]
        self.columns = np.full(len(n_docs), -1, np.int32)
        self.columns[frequent] = np.arange(len(frequent))
        self.blocks = np.zeros((n_blocks, len(frequent), BLOCK_DOCUMENTS))
        for column, word in enumerate(frequent):
            own = slice(self.starts[word], self.starts[word + 1])
            block, place = np.divmod(self.place[own], BLOCK_DOCUMENTS)
            self.blocks[block, column, place] = self.scores[own]
        self.best = self.blocks.max(2, initial=0).T

    @property
    def lists(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """word: its documents and its scores in them."""
        return {int(w): (self.place[a:b], self.scores[a:b]) for w, a, b in zip(self.words, self.starts, self.starts[1:])}

    def search(self, words: list[int], top: int = TOP) -> list[tuple[float, int]]:
        """The best documents for a query: (score, -place); of equal scores the earlier documents."""
        _, places, scores = self.search_all([np.array(words, np.int64)], np.zeros(1), top)
        return list(zip(scores.tolist(), (-places).tolist()))

    def search_all(self, queries: list[np.ndarray], least: np.ndarray, top: int = TOP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, place, score) of the best documents for each query, given as its distinct words.

        Documents that score below ``least`` of the query are left out; it is raised to the ``top``-th best score found.
        """
        found = [self._search_some(queries[i : i + QUERIES_AT_ONCE], least[i : i + QUERIES_AT_ONCE], top) for i in range(0, len(queries), QUERIES_AT_ONCE)]
        query = [q + i * QUERIES_AT_ONCE for i, (q, _, _) in enumerate(found)]
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *query]), np.concatenate([empty, *(p for _, p, _ in found)]), np.concatenate([np.zeros(0), *(s for _, _, s in found)])

    def _search_some(self, queries: list[np.ndarray], least: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_blocks, n_frequent, _ = self.blocks.shape
        scores, asked = np.zeros((len(queries), n_blocks, BLOCK_DOCUMENTS)), np.zeros((len(queries), n_frequent))
        for i, words in enumerate(queries):
            words = self.numbers[words]
            words = words[words >= 0]
            columns = self.columns[words]
            asked[i, columns[columns >= 0]] = 1
            scores[i] = self._rare(words[columns < 0]).reshape(n_blocks, -1)
        # the best scores of different blocks are those of different documents
        best = scores.max(2)
        reach = best + asked @ self.best
        for block in range(n_blocks):
            if block % BLOCKS_AT_ONCE == 0:
                _raise(least, best, top)
            # rounding can't matter, as all scores and their sums are multiples of the same step
            open_ = np.flatnonzero(reach[:, block] >= least)
            scores[open_, block] += asked[open_] @ self.blocks[block]
            best[open_, block] = scores[open_, block].max(1)
        _raise(least, best, top)
        scores = scores.reshape(len(queries), -1)
        query, place = np.nonzero((scores >= least[:, None]) & (scores > 0))
        score = scores[query, place]
        order = np.lexsort((place, -score, query))
        query, place, score = query[order], place[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == top - 1
        least[query[last]] = score[last]
        return query[rank < top], place[rank < top], score[rank < top]

    def _rare(self, words: np.ndarray) -> np.ndarray:
        """The sum of each document's scores for some words, from their posting lists."""
        starts, sizes = self.starts[words], self.starts[words + 1] - self.starts[words]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.place[at], self.scores[at], minlength=len(self.blocks) * BLOCK_DOCUMENTS)


def _raise(least: np.ndarray, best: np.ndarray, top: int) -> None:
    """Raise each query's least score to the ``top``-th of its best ones."""
    if best.shape[1] >= top:
        np.maximum(least, np.partition(best, -top)[:, -top], out=least)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, n_words: int | None = None) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``top`` documents of docs (doc_id, text) for each query (query_id, text).

    Equal scores are ranked by doc_id, nulls last. Documents that share no word
    with a query aren't found; a query without words finds nothing. Queries that
    repeat an id are one query; documents that repeat are found as often. Each
    query is searched with all its words, or with the ``n_words`` of highest tf-idf.
    """
    docs = docs.select("doc_id", text_of().alias("text"))
    words, n_docs, mean_length = word_statistics(docs)
    asked = stored(query_words(queries.select("query_id", text_of().alias("text")), broadcast_if_small(words), n_docs, n_words), "search_queries")
    n_blocks = 1 + asked.count() // QUERY_BLOCK_WORDS
    found = None
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == block).orderBy("query_id", "word").toArrow().to_pandas()
        own = _answers(docs, rows, mean_length, top)
        found = own if found is None else found.union(own)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")


def _answers(docs: DataFrame, asked: pd.DataFrame, mean_length: float, top: int) -> DataFrame:
    """The best documents of each share for each query."""
    wanted, first, word = np.unique(asked["word"].to_numpy(np.int64).view(np.uint64), return_index=True, return_inverse=True)
    ids, starts = np.unique(asked["query_id"].to_numpy(np.int64), return_index=True)
    shared = docs.sparkSession.sparkContext.broadcast((wanted, asked["idf"].to_numpy(np.float64)[first], ids, np.split(word, starts[1:]) if len(ids) else []))

    def answer(batches):
        wanted, idf, ids, queries = shared.value
        # what one batch finds spares work in the next
        least = np.zeros(len(ids))
        for batch in batches:
            batch = batch.sort_values("doc_id", kind="stable")
            query, place, score = Index(batch["text"], wanted, idf, mean_length).search_all(queries, least, top)
            yield pd.DataFrame({"query_id": ids[query], "doc_id": batch["doc_id"].astype("Int64").array[place], "score": score})

    return docs.mapInPandas(answer, "query_id long, doc_id long, score double")
