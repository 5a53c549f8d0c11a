"""Alignment of the tokens that two tokenizers make of one text.

Both tokenizers cut the whole text first: a byte-level one, and one with pieces in
which a mark stands for a blank. Where tokens of both end at the same byte and the
next ones of both begin with a blank, the text is cut into windows of token ids, a
word or so each. How the tokens of a window overlap depends on its ids alone, so
equal windows of a block of texts are found by their ids and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlake.llm.bpe import PIECES, VOCABULARY_FILE, _byte_characters
from cohortlake.llm.common import BROADCAST_ROWS, stored, text_of

PIECE_FILE = "piece_bpe_32k.model"
BLANK_MARK = "▁"
#: Words whose tokens a task keeps, besides those of the texts at hand.
CACHED_WORDS = 500_000
#: Neither tokenizer joins what is before a single blank to what follows it; elsewhere blanks may join.
JOINED_BLANKS = re.compile(r"  |\s \s")
#: The faster encoder runs out of stack in very long runs of blanks, so longer texts than this go to the other one.
LONG_TEXT = 100_000
#: Characters whose windows are aligned together.
BLOCK_CHARACTERS = 1_000_000

ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
NO_TOKENS = (0, 0, 0, 0, "", (), ())


def interleaved(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> np.ndarray:
    """Both lists in one: segment by segment, what a has of it and then what b has. Cuts hold 0 and all segments' ends."""
    out = np.empty(len(a) + len(b), a.dtype)
    out[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a
    out[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = b
    return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class Windows:
    """Alignments of distinct windows: groups in each, their text, and where its links are in a list of all."""

    n_groups: np.ndarray
    texts: list[str]
    first_link: np.ndarray
    n_links: np.ndarray
    links: np.ndarray


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        spec = json.loads(byte_vocabulary)
        characters, special = _byte_characters(), {t["content"] for t in spec["added_tokens"]}
        ids = {bytes(characters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bytes_a = [b""] * (1 + max(ids.values()))
        for token, i in ids.items():
            self.bytes_a[i] = token
        self.encoder = tiktoken.Encoding("bytes", pat_str=PIECES.pattern, mergeable_ranks=ids, special_tokens={})
        self.long_encoder = Tokenizer.from_str(byte_vocabulary)
        self.long_encoder.encode_special_tokens = True

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = [self._piece_bytes(i) for i in range(len(self.pieces))]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.spaced_a, self.spaced_b = (np.array([t.startswith(b" ") for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # each id as text with what follows it: ids of A and then of B, before another one of the group and at its end
        self.written = [f"{i}{mark}" for tokens, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for mark in marks for i in range(len(tokens))]
        self.written_sizes = np.array([len(w) for w in self.written])
        self.ends_at_blanks = not any(b" " in t.lstrip(b" ") for t in self.bytes_b)
        self.words: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(i) else piece.replace(BLANK_MARK, " ").encode()

    def encode(self, texts: Collection[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Packed token ids of both tokenizers for each text after a blank; None if the tokens don't spell the text.

        The names of special tokens are plain text.
        """
        spell_a, spell_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        for text, b in zip(texts, self.pieces.encode(list(texts), num_threads=1)):
            written = b" " + text.encode("utf-8", "replace")
            a = (self.encoder.encode_ordinary(" " + text) if len(text) <= LONG_TEXT
                 else self.long_encoder.encode(" " + text, add_special_tokens=False).ids)
            yield (array("i", a).tobytes(), array("i", b).tobytes()) if b"".join(map(spell_a, a)) == written == b"".join(map(spell_b, b)) else None

    def encode_by_words(self, texts: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """The same as ``encode``, with each different word encoded once as long as it is kept."""
        texts_words = [None if not self.ends_at_blanks or JOINED_BLANKS.search(f" {t} ") else t.split(" ") for t in texts]
        found = set().union(*filter(None, texts_words))
        if len(self.words) + len(found) > CACHED_WORDS:
            self.words.clear()
        new = found - self.words.keys()
        self.words.update(zip(new, self.encode(new)))
        for text, words in zip(texts, texts_words):
            if words is None:
                yield from self.encode([text])
            else:
                tokens = [self.words[w] for w in words]
                yield None if None in tokens else (b"".join([t[0] for t in tokens]), b"".join([t[1] for t in tokens]))

    def align(self, texts: list[str]) -> list[tuple]:
        """Align whole texts: a tuple with the columns of ``ALIGNMENT`` for each.

        A text that is empty or changed by a tokenizer has no tokens.
        """
        out, rows, all_a, all_b = [NO_TOKENS] * len(texts), [], [], []
        for i, tokens in enumerate(self.encode_by_words(texts)):
            if texts[i] and tokens:
                rows.append(i)
                all_a.append(np.frombuffer(tokens[0], np.int32))
                all_b.append(np.frombuffer(tokens[1], np.int32))
        if not rows:
            return out
        a, b = np.concatenate(all_a), np.concatenate(all_b)
        cuts_a, cuts_b = self._anchors(a, b)
        numbers, windows = self._aligned_windows(interleaved(a, ~b, cuts_a, cuts_b), cuts_a + cuts_b)

        # every text begins with a blank, so windows end where texts do
        sizes_a, sizes_b = [len(x) for x in all_a], [len(x) for x in all_b]
        ends = np.searchsorted(cuts_a, np.cumsum(sizes_a))
        starts = np.concatenate([[0], ends[:-1]])
        n_groups = np.add.reduceat(windows.n_groups[numbers], starts)
        pairs, times, first_pair = self._pairs(windows, numbers, np.repeat(np.arange(len(rows)), ends - starts))
        named = numbers.tolist()
        for k, i in enumerate(rows):
            mine = slice(first_pair[k], first_pair[k + 1])
            groups = "".join([windows.texts[w] for w in named[starts[k]:ends[k]]])[:-1]
            out[i] = (sizes_a[k], sizes_b[k], int(n_groups[k]), int(times[mine].sum()), groups, pairs[mine], times[mine])
        return out

    def _anchors(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin in both lists of tokens, and the ends of the lists."""
        starts_a, starts_b = np.cumsum(self.sizes_a[a]) - self.sizes_a[a], np.cumsum(self.sizes_b[b]) - self.sizes_b[b]
        at_a, at_b = np.flatnonzero(self.spaced_a[a]), np.flatnonzero(self.spaced_b[b])
        _, shared_a, shared_b = np.intersect1d(starts_a[at_a], starts_b[at_b], assume_unique=True, return_indices=True)
        return np.append(at_a[shared_a], len(a)), np.append(at_b[shared_b], len(b))

    def _aligned_windows(self, ids: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, Windows]:
        """The number of each window's alignment, and the alignments. ids holds A's ids as they are and the complements of B's."""
        packed, places = ids.tobytes(), (cuts * ids.itemsize).tolist()
        known: dict[bytes, int] = {}
        numbers = np.array([known.setdefault(packed[i:j], len(known)) for i, j in zip(places, places[1:])])
        ids = np.frombuffer(b"".join(known), ids.dtype)
        of_a = ids >= 0
        ends = np.cumsum([len(k) for k in known]) // ids.itemsize
        return numbers, self._overlaps(ids[of_a], ~ids[~of_a], np.cumsum(of_a)[ends - 1])

    def _overlaps(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> Windows:
        """Groups and links of windows that stand one after the other. ends: where each one's tokens of A end."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        both = np.zeros(ends_a[-1] + 1, np.int64)
        both[ends_a] = 1
        both[ends_b] += 2
        stops = np.flatnonzero(both)  # between two stops, one token of A lies over one of B
        kind = both[stops]
        done_a, done_b = np.cumsum(kind & 1), np.cumsum(kind >> 1)
        links = a[done_a - (kind & 1)].astype(np.int64) << 32 | b[done_b - (kind >> 1)]

        shared = np.flatnonzero(kind == 3)
        cuts_a, cuts_b = np.append(0, done_a[shared]), np.append(0, done_b[shared])
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts_a[1:] - 1] = last_b[cuts_b[1:] - 1] = 1
        written = interleaved(a + last_a * len(self.bytes_a), b + last_b * len(self.bytes_b) + 2 * len(self.bytes_a), cuts_a, cuts_b)

        window_groups = np.searchsorted(cuts_a, ends)  # groups up to the end of each window
        window_links = shared[window_groups - 1] + 1
        text = "".join(map(self.written.__getitem__, written.tolist()))
        places = np.append(0, np.cumsum(self.written_sizes[written])[(cuts_a + cuts_b)[window_groups] - 1]).tolist()
        first_link = np.append(0, window_links[:-1])
        return Windows(np.diff(window_groups, prepend=0), [text[i:j] for i, j in zip(places, places[1:])], first_link, window_links - first_link, links)

    @staticmethod
    def _pairs(windows: Windows, numbers: np.ndarray, text_of_window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different pairs of each text, how often each is linked there, and where each text's begin."""
        codes, ranks = np.unique(windows.links, return_inverse=True)
        n_links = windows.n_links[numbers]
        found = np.repeat(text_of_window, n_links) * len(codes) + ranks[_ranges(windows.first_link[numbers], n_links)]
        found, times = np.unique(found, return_counts=True)
        return codes[found % len(codes)], times.astype(np.int32), np.searchsorted(found, np.arange(text_of_window[-1] + 2) * len(codes))


class SharedAligner:
    """Both tokenizer files sent once to every executor; each Python process builds its aligner when it first needs it."""

    _built: dict[str, Aligner] = {}

    def __init__(self, context: SparkContext, folder: str | None = None):
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, VOCABULARY_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
            vocabulary, model = a.read(), b.read()
        self.key = hashlib.sha256(vocabulary.encode() + model).hexdigest()
        self.files = context.broadcast((vocabulary, model))

    def get(self) -> Aligner:
        if self.key not in self._built:
            self._built[self.key] = Aligner(*self.files.value)
        return self._built[self.key]


def _slices(texts: pd.Series) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about so many characters that their alignments fit in memory."""
    start = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= BLOCK_CHARACTERS:
            yield start, i
            start, held = i, 0
    if start < len(texts):
        yield start, len(texts)


def align_tokens(docs: DataFrame, aligner: SharedAligner) -> DataFrame:
    """Token groups and overlapping token pairs of each text of docs(doc_id, text), with the columns of ``ALIGNMENT``.

    pairs holds each different pair of token ids that overlap, as one number, and
    times how often it does. A text that is null, empty or changed by a tokenizer
    has zeros and no groups. Equal rows and null ids give a row each; other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches):
        own = aligner.get()
        for batch in batches:
            for start, end in _slices(batch["text"]):
                rows = pd.DataFrame(own.align(batch["text"].iloc[start:end].tolist()), columns=[c.split()[0] for c in ALIGNMENT.split(", ")])
                rows.insert(0, "doc_id", batch["doc_id"].iloc[start:end].to_numpy())
                yield rows

    return docs.select("doc_id", text_of().alias("text")).mapInPandas(align, f"doc_id {id_type}, {ALIGNMENT}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each token pair overlaps: pair, n_docs, and whether no other pair of its A token is in more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")), "token_pairs")
    a = F.shiftright("pair", 32)
    highest = counts.groupBy(a.alias("a")).agg(F.max("n_docs").alias("highest"))
    return stored(counts.join(highest, a == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("is_best")), "token_pair_counts")


def link_strength(aligned: DataFrame, key: str) -> DataFrame:
    """How well the links of each stored text are supported by all texts: key, n_best, count_sum.

    n_best counts the links whose pair is the most frequent one of its A token,
    count_sum adds up the texts that hold each link's pair. Pairs with more than a
    millionth of all occurrences, a million at most, are broadcast; the others are
    joined by shuffling, where none can be too frequent for one task.
    """
    counts = pair_counts(aligned)
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    frequent = F.col("n_docs") * BROADCAST_ROWS > total
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    common = F.broadcast(counts.where(frequent))
    rare = links.join(common.select("pair"), "pair", "left_anti").join(counts.where(~frequent), "pair")
    return links.join(common, "pair").unionByName(rare).groupBy(key).agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
