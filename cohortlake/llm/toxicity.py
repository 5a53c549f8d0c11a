"""Severity of toxic language by cumulative-link ordinal regression.

A text is the set of its words and word beginnings. One weight for each of them
serves all grades; the grades differ only in where their thresholds lie on the
weighted sum. The expected grade is reported as the severity.

Labels say only whether a text is toxic. Its grade follows from how many of the
features that toxic texts alone have it holds.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.common import text_of

#: Labelled documents of each label that the model is fitted on.
MAX_EXAMPLES = 4000
#: A feature is used if it is in so many examples and so many times likelier in toxic or in clean ones.
LEAST_EXAMPLES, LEAST_RATIO = 8, 6.0
#: Grade 0 is clean; a toxic text reaches grade 2 and 3 with so many marked features.
GRADE_STEPS = (4, 9)
BEGINNINGS = (4, 5)
WORDS = regex.compile(r"\p{L}+")


def features_of(text: str) -> set[str]:
    """Distinct lower-case words, and the beginnings of longer ones followed by a star."""
    words = set(WORDS.findall(text.lower()))
    return words.union(*[{w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS])


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def sums(self, texts) -> np.ndarray:
        get = self.weights.get
        return np.array([sum(w for w in map(get, features_of(t or "")) if w) for t in texts], np.float64)

    def above(self, sums: np.ndarray) -> np.ndarray:
        """Probability that a text's grade is above each threshold."""
        return _logistic(sums[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_severity(texts: list[str], toxic: np.ndarray, steps: int = 400) -> SeverityModel:
    """Fit on texts with 0/1 labels. Without examples of both labels every text is clean."""
    sets = [features_of(t or "") for t in texts]
    toxic = np.asarray(toxic, bool)
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return SeverityModel({}, np.full(len(GRADE_STEPS) + 1, 40.0))
    bad, good = Counter(), Counter()
    for features, label in zip(sets, toxic):
        (bad if label else good).update(features)
    chosen, marked = [], set()
    for f in sorted(bad.keys() | good.keys()):
        a, b = (bad[f] + 0.5) / (n_toxic + 1), (good[f] + 0.5) / (n_clean + 1)
        if bad[f] + good[f] >= LEAST_EXAMPLES and max(a / b, b / a) >= LEAST_RATIO:
            chosen.append(f)
            if a > b:
                marked.add(f)
    grades = np.array([0 if not label else 1 + int(np.searchsorted(GRADE_STEPS, len(features & marked), "right")) for features, label in zip(sets, toxic)])
    place = {f: i for i, f in enumerate(chosen)}
    rows = np.repeat(np.arange(len(sets)), [len(features & place.keys()) for features in sets])
    columns = np.array([place[f] for features in sets for f in sorted(features & place.keys())], np.int64)

    weights, cuts = np.zeros(len(chosen)), np.array([1.0, *np.log(np.diff([0.0, *map(float, GRADE_STEPS)]))])
    over = grades[:, None] > np.arange(len(cuts))
    moments = [np.zeros(len(chosen) + len(cuts)) for _ in range(2)]
    for step in range(1, steps + 1):
        # the first threshold is free, the others lie exp(cut) above the one before
        thresholds = np.cumsum([cuts[0], *np.exp(cuts[1:])])
        sums = np.bincount(rows, weights[columns], minlength=len(sets))
        upper = np.column_stack([np.ones(len(sets)), _logistic(sums[:, None] - thresholds), np.zeros(len(sets))])
        own = np.maximum(upper[np.arange(len(sets)), grades] - upper[np.arange(len(sets)), grades + 1], 1e-9)
        slope = upper * (1 - upper)
        by_sum = (slope[np.arange(len(sets)), grades] - slope[np.arange(len(sets)), grades + 1]) / own
        by_threshold = np.zeros((len(sets), len(cuts)))
        inner = grades > 0
        by_threshold[inner, grades[inner] - 1] -= (slope[np.arange(len(sets)), grades] / own)[inner]
        inner = grades < len(cuts)
        by_threshold[inner, grades[inner]] += (slope[np.arange(len(sets)), grades + 1] / own)[inner]
        moved = by_threshold.mean(axis=0)[::-1].cumsum()[::-1]
        moved[1:] *= np.exp(cuts[1:])
        gradient = -np.concatenate([np.bincount(columns, by_sum[rows], minlength=len(chosen)) / len(sets) - 1e-4 * weights, moved])
        for m, value, keep in zip(moments, (gradient, gradient**2), (0.9, 0.999)):
            m *= keep
            m += (1 - keep) * value
        change = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights -= change[: len(chosen)]
        cuts -= change[len(chosen) :]
    return SeverityModel({f: float(w) for f, w in zip(chosen, weights)}, np.cumsum([cuts[0], *np.exp(cuts[1:])]))


def train_severity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> SeverityModel:
    """Fit on at most ``max_examples`` labelled documents of each label, chosen by a hash of their id."""
    rows = []
    for label in (0, 1):
        chosen = labels.where((F.col("toxic") == label) & F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        texts = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id").limit(max_examples)

        def describe(batches):
            for batch in batches:
                yield pd.DataFrame({"features": [" ".join(sorted(set(WORDS.findall(t.lower())))) for t in batch["text"]]})

        rows += [(r.features, label) for r in texts.mapInPandas(describe, "features string").collect()]
    rows.sort()
    return fit_severity([r[0] for r in rows], np.array([r[1] for r in rows]))


def severity(model: SeverityModel, text: Column, spark) -> Column:
    """struct(severity, grade, toxic) of a text: expected grade, likeliest grade, and whether it is likelier toxic than not.

    A null or empty text is judged on no features.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        above = shared.value.above(shared.value.sums(texts))
        each = np.column_stack([np.ones(len(above)), above]) - np.column_stack([above, np.zeros(len(above))])
        return pd.DataFrame({"severity": above.sum(axis=1), "grade": each.argmax(axis=1).astype("int32"), "toxic": above[:, 0] >= 0.5})

    return judged(text)
