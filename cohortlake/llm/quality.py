"""Document quality by nearest-neighbour voting in a latent space of words.

A text is described by its words, weighted by tf-idf and hashed to a fixed width. How
often kinds of characters follow each other, and how many words and lines come back
soon, are further terms. Projected on the leading singular vectors of labelled
examples, texts written alike lie close together. Every document is compared with all
examples, in blocks, and the labels of the nearest ones vote, weighted by cosine
similarity.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.common import text_of

#: Labelled documents that the model is fitted on and that vote; this bounds what is broadcast.
MAX_EXAMPLES = 4000
DIMENSIONS = 64
NEIGHBOURS = 15
#: Similarities are raised to this power before they weigh a vote.
SHARPNESS = 8
#: Texts compared with all examples at once. Each takes 16 bytes an example, and a Python process keeps much of what it once took.
BLOCK = 128

#: Characters of one kind; all others, letters with accents included, are of kind 0.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", " \t\r\v\f", ".,;:", "!?", "|/\\_", "\"'()-", "<>{}[]=", "#$%&*@^~`+")
N_KINDS = len(KINDS) + 1
N_PAIRS = N_KINDS * N_KINDS
#: A word counts as repeated if it is the same as one so many places before it.
REPEAT_DISTANCES = (1, 2, 3, 4)
N_REPEATS = len(REPEAT_DISTANCES) + 2
N_WORDS = 1 << 14
N_TERMS = N_PAIRS + N_REPEATS + N_WORDS
#: Where each part of the terms ends, and how much it weighs against the others.
PARTS = ((0, N_PAIRS, 0.7), (N_PAIRS, N_PAIRS + N_REPEATS, 1.0), (N_PAIRS + N_REPEATS, N_TERMS, 1.0))


def _kind_table() -> bytes:
    table = bytearray(256)
    for kind, characters in enumerate(KINDS, 1):
        for c in characters:
            table[ord(c)] = kind
    return bytes(table)


_KIND_OF_BYTE = _kind_table()


def terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the terms in a text and how much there is of each: root shares within each part."""
    kinds = np.frombuffer(text.encode("utf-8", "replace").translate(_KIND_OF_BYTE), np.uint8)
    pairs = np.bincount(kinds[:-1] * np.uint8(N_KINDS) + kinds[1:], minlength=N_PAIRS) if len(kinds) > 1 else np.zeros(N_PAIRS)
    words = text.lower().split()
    lines = [line for line in text.split("\n") if line]
    repeats = [sum(map(eq, words, words[d:])) / max(1, len(words)) for d in REPEAT_DISTANCES] + [1 - len(set(lines)) / max(1, len(lines))]
    hashed = Counter([zlib.crc32(w.encode("utf-8", "replace")) % N_WORDS for w in words])
    found = np.flatnonzero(pairs)
    numbers = np.concatenate([found, np.arange(N_PAIRS, N_PAIRS + N_REPEATS), np.fromiter(hashed, np.int64, len(hashed)) + N_PAIRS + N_REPEATS])
    shares = np.concatenate([pairs[found] / max(1, pairs.sum()), repeats, [max(0.0, 1 - sum(repeats))], np.fromiter(hashed.values(), float, len(hashed)) / max(1, len(words))])
    return numbers.astype(np.int32), np.sqrt(shares).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


@dataclass
class NeighbourModel:
    """Labelled examples in the latent space, and how to get there."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def weighted(self, numbers: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The terms of a text weighted by inverse document frequency, each part scaled to its weight."""
        values = shares * self.idf[numbers]
        for start, end, weight in PARTS:
            own = (numbers >= start) & (numbers < end)
            values[own] *= weight / max(1e-9, float(np.linalg.norm(values[own])))
        return values

    def project(self, texts_terms: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        rows = [self.weighted(numbers, shares) @ self.basis[numbers] for numbers, shares in texts_terms]
        return _unit(np.array(rows, np.float32).reshape(-1, self.basis.shape[1]))

    def score(self, texts_terms: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Share of label 1 among the nearest examples; over all examples if a text resembles none."""
        if not len(self.labels):
            return np.ones(len(texts_terms))
        k = min(NEIGHBOURS, len(self.labels))
        scores = np.full(len(texts_terms), self.labels.mean(), np.float64)
        for start in range(0, len(texts_terms), BLOCK):
            cosines = self.project(texts_terms[start : start + BLOCK]) @ self.vectors.T
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.take_along_axis(cosines, nearest, 1).clip(0, 1).astype(np.float64) ** SHARPNESS
            total = votes.sum(axis=1)
            share = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12)
            block = scores[start : start + BLOCK]
            block[total > 1e-12] = share[total > 1e-12]
        return scores.clip(0, 1)


def _leading_directions(rows: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """The leading right singular vectors of sparse rows, by subspace iteration from a fixed start."""
    starts = np.cumsum([0, *(len(numbers) for numbers, _ in rows)])[:-1]
    numbers, values = (np.concatenate(x) for x in zip(*rows))
    sizes = np.diff(np.append(starts, len(numbers)))
    basis = np.random.default_rng(0).standard_normal((N_TERMS, n)).astype(np.float32)
    for _ in range(4):
        image = np.stack([values[a:a + m] @ basis[numbers[a:a + m]] for a, m in zip(starts, sizes)])
        image, _ = np.linalg.qr(image)
        basis = np.zeros((N_TERMS, image.shape[1]), np.float32)
        for (own, shares), row in zip(rows, image):
            basis[own] += shares[:, None] * row
        basis, _ = np.linalg.qr(basis)
    return np.ascontiguousarray(basis, np.float32)


def fit_neighbours(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> NeighbourModel:
    """A model from the terms and 0/1 labels of the examples."""
    n_with = np.zeros(N_TERMS)
    for numbers, shares in examples:
        n_with[numbers[shares > 0]] += 1
    idf = (np.log((1 + len(examples)) / (1 + n_with)) + 1).astype(np.float32)
    model = NeighbourModel(idf, np.zeros((N_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.asarray(labels, np.float32))
    if len(examples):
        model.basis = _leading_directions([(numbers, model.weighted(numbers, shares)) for numbers, shares in examples], min(DIMENSIONS, len(examples)))
        model.vectors = model.project(examples)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> NeighbourModel:
    """Fit on at most ``max_examples`` labelled documents, chosen by a hash of their id.

    docs has doc_id and text, labels has doc_id and quality (0 or 1); labels that are null are left out.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_examples))
    sample = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def describe(batches):
        for batch in batches:
            found = [terms(t) for t in batch["text"]]
            yield pd.DataFrame({"numbers": [n.tobytes() for n, _ in found], "shares": [s.tobytes() for _, s in found], "quality": batch["quality"]})

    table = sample.mapInPandas(describe, "numbers binary, shares binary, quality int").limit(max_examples).toArrow().to_pylist()
    table.sort(key=lambda r: (r["quality"], r["numbers"], r["shares"]))
    return fit_neighbours([(np.frombuffer(r["numbers"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in table], np.array([r["quality"] for r in table]))


def quality_score(model: NeighbourModel, text: Column, spark) -> Column:
    """Quality of a text from 0 to 1. A null or empty text resembles only other short ones; without any examples all get 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.score([terms(t or "") for t in texts[i:i + BLOCK]]) for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text)
