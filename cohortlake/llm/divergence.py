"""Quality rules: counts that mark broken texts, and how far a text is from the language it is written in.

Each language has two references, taken from all of its documents: how often each
class of character occurs, and each of its most common words. A text is compared
with the language whose common words it is nearest to, by Jensen-Shannon distance,
which is 0 for equal shares and 1 if nothing is shared. Symbols, capitals and lists
are far in characters; repeated or listed words are far in common words.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.common import stored, text_of

COMMON_WORDS = 30
#: Languages with a smaller share of all words get no reference, so there are a hundred at most.
LEAST_SHARE = 0.01
#: Texts with larger distances are rejected.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.15
#: In fewer words, the common ones are too few to judge by.
LEAST_WORDS_TO_COMPARE = 50

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Characters of one class; letters beyond ASCII are a class of their own, the last.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:", "!?", "'\"()-", "#$%&*+/<=>@[\\]^_`{|}~")
LETTERS = regex.compile(r"\p{L}+")

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, classes array<long>, language int, word_distance double"


def _class_table() -> bytes:
    table = bytearray([len(CLASSES)]) * 256
    for number, characters in enumerate(CLASSES):
        for c in characters:
            table[ord(c)] = number
    return bytes(table)


_CLASS_OF_BYTE = _class_table()
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of characters that take several


def class_counts(text: str) -> list[int]:
    """How many characters of each class a text has."""
    classes = text.encode("utf-8", "replace").translate(_CLASS_OF_BYTE, _LATER_BYTES)
    return np.bincount(np.frombuffer(classes, np.uint8), minlength=len(CLASSES) + 1).tolist()


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts from a row of shares, less what chance can make of so few counts."""
    n = np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    shares = counts / n
    middle = (shares + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(p > 0, middle, 1)), 0).sum(axis=-1)

    # the divergence of a sample is near a chi-squared value over 8 n ln 2; two deviations above its mean leave few out
    free = counts.shape[-1] - 1
    by_chance = (free + 2 * np.sqrt(2 * free)) / (8 * np.log(2) * n[..., 0])
    return np.sqrt(np.clip((divergence(shares) + divergence(np.broadcast_to(reference, shares.shape))) / 2 - by_chance, 0, 1))


@dataclass
class Language:
    """The most common words of a language and their shares; the last share is that of all other words."""

    name: str
    words: list[str]
    shares: np.ndarray


def language_references(docs: DataFrame) -> list[Language]:
    """References from docs(text, lang), of which those without a language are left out."""
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
    counts = stored(words.where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")), "word_counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    everything = counts.agg(F.sum("n")).first()[0] or 0
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = counts.withColumn("place", F.row_number().over(first)).where(F.col("place") <= COMMON_WORDS)
    rows = common.join(totals.where(F.col("total") >= LEAST_SHARE * everything), "lang").orderBy("lang", "place").collect()
    languages = []
    for name in dict.fromkeys(r.lang for r in rows):
        own = [r for r in rows if r.lang == name]
        shares = np.array([r.n for r in own]) / own[0].total
        languages.append(Language(name, [r.word for r in own], np.append(shares, max(0.0, 1 - shares.sum()))))
    return languages


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in windows of so many words that occur again in the text, first occurrences included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = bytearray(len(words))
    for start, w in enumerate(windows):
        if times[w] > 1:
            covered[start:start + window] = b"\1" * window
    return sum(covered)


def measure(text: str, languages: list[Language]) -> tuple:
    """The columns of ``COUNTS`` for one text. language is the nearest one's number, -1 if there is none."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    found = Counter(LETTERS.findall(text.lower()))
    n_found = sum(found.values())
    nearest = (0.0, -1)
    if languages:
        counts = [[found[w] for w in language.words] for language in languages]
        nearest = min((float(distance(np.array([*c, n_found - sum(c)]), language.shares)), i) for i, (c, language) in enumerate(zip(counts, languages)))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), class_counts(text), nearest[1], nearest[0])


def _measured(text: Column, languages: list[Language], spark) -> Column:
    shared = spark.sparkContext.broadcast(languages)

    @F.pandas_udf(COUNTS)
    def all_counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, shared.value) for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])

    return all_counts(text)


def _character_distance(references: dict[int, np.ndarray], classes: Column, language: Column) -> Column:
    @F.pandas_udf("double")
    def from_reference(counts: pd.Series, languages: pd.Series) -> pd.Series:
        out = np.zeros(len(counts))
        for number, reference in references.items():
            own = (languages == number).to_numpy()
            if own.any():
                out[own] = distance(np.stack(counts[own]), reference)
        return pd.Series(out)

    return from_reference(classes, language)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for each row of docs(doc_id, text, lang).

    base_failed marks texts of under 20 words or with over 30 % of their words in
    repeated windows. kept is false for these and for texts too far from their
    language. A null text is an empty one and fails; equal rows and null ids give a
    row each. If no row names its language, texts are only compared in characters,
    with all others. Other columns are left out.
    """
    docs = docs.select("doc_id", text_of().alias("text"), F.col("lang").cast("string").alias("lang"))
    languages = language_references(docs)
    measured = stored(docs.select("doc_id", _measured(F.col("text"), languages, docs.sparkSession).alias("m")).select("doc_id", "m.*"), "quality_counts")

    # characters are compared with all sound texts that are nearest to the same language
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    sums = measured.where(~failed).groupBy("language").agg(*(F.sum(F.col("classes")[i]).alias(f"c{i}") for i in range(len(CLASSES) + 1))).collect()
    references = {r.language: np.array(r[1:]) / max(1, sum(r[1:])) for r in sums}
    compared = measured.withColumn("character_distance", _character_distance(references, F.col("classes"), F.col("language")))
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | ((F.col("n_words") >= LEAST_WORDS_TO_COMPARE) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    return compared.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance",
                           failed.alias("base_failed"), (~failed & ~far).alias("kept"))
