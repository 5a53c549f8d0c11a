"""Byte-pair encoding and decoding with a public vocabulary.

A text is cut into pieces as the vocabulary's tokenizer does. A piece is covered
from left to right with the longest tokens that an Aho-Corasick automaton finds in
it. A token may follow another only if merging the bytes of both, in the order of
the vocabulary, leaves the border between them; else a shorter token is tried, or
the last one taken back. Places that led nowhere are remembered, so the time
grows with the length of the piece, and the tokens are those of repeated merging.

Decoding copies each token's bytes out of one block by a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces of a text that are encoded by themselves.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded pieces that a task keeps, and the longest that it keeps.
CACHED_PIECES = 400_000
CACHED_CHARACTERS = 64
#: Pairs of tokens whose compatibility a task keeps.
CACHED_PAIRS = 400_000
#: Texts whose tokens are held before they are passed on.
TEXTS_AT_ONCE = 256


def _byte_characters() -> dict[str, int]:
    """The visible characters that stand for bytes in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        characters = _byte_characters()
        ids = spec["model"]["vocab"]
        size = 1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])])
        tokens = [b""] * size
        for text, i in ids.items():
            tokens[i] = bytes(characters[c] for c in text)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in self.special.items():
            tokens[i] = text.encode()
        self.block = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.sizes = np.diff(self.offsets).tolist()

        # token -> the two tokens it is merged from; single bytes are their own halves
        self.halves = [(i, i) for i in range(size)]
        self.merged: dict[tuple[int, int], int] = {}
        self.rank = [0] * size
        for rank, merge in enumerate(spec["model"]["merges"], 1):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merged[pair] = whole
            self.halves[whole] = pair
            self.rank[whole] = rank
        self.by_bytes = {tokens[i].decode("latin-1"): i for i in ids.values()}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.by_bytes.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = _Pieces(self)
        self.pairs = _Pairs(self)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens in order leaves a border between them.

        Goes back through the merges that made the two sides, latest first, and
        looks for a merge across the border that would have come before them.
        """
        halves, rank, merged = self.halves, self.rank, self.merged
        before = len(rank) + len(merged)
        while True:
            whole = merged.get((left, right))
            if whole is not None and rank[whole] < before:
                return False
            if not rank[left] and not rank[right]:
                return True
            # of two equal merges the left one is made first
            if rank[left] > rank[right]:
                before = rank[left]
                left = halves[left][1]
            else:
                before = rank[right] + 1
                right = halves[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        text = piece.encode("utf-8", "replace").decode("latin-1")
        whole = self.by_bytes.get(text)
        if whole is not None:
            return [whole]
        # the tokens that start at each place, shortest first
        starting: list[list[int]] = [[] for _ in text]
        sizes, compatible = self.sizes, self.pairs
        for last, token in self.automaton.iter(text):
            starting[last + 1 - sizes[token]].append(token)
        taken: list[int] = []
        choices: list[int] = []  # how many shorter tokens are left to try where each was taken
        dead = bytearray(len(text) + 1)
        at, left = 0, len(starting[0])
        while at < len(text):
            here = starting[at]
            while left:
                left -= 1
                token = here[left]
                if not dead[at + sizes[token]] and (not taken or compatible[taken[-1], token]):
                    taken.append(token)
                    choices.append(left)
                    at += sizes[token]
                    left = len(starting[at]) if at < len(text) else 0
                    break
            else:
                dead[at] = 1
                left = choices.pop()
                at -= sizes[taken.pop()]
        return taken

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the vocabulary's special tokens are recognised in it."""
        parts = self.specials.split(text) if self.specials else [text]
        packed = []
        for part in parts:
            if part in self.special:
                packed.append(np.uint32(self.special[part]).astype("<u4").tobytes())
            elif part:
                packed += map(self.pieces.__getitem__, PIECES.findall(part))
        return np.frombuffer(b"".join(packed), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't valid UTF-8 become replacement characters."""
        starts, sizes = self.offsets[ids], self.offsets[ids.astype(np.int64) + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return ""
        source = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.block[source].tobytes().decode("utf-8", "replace")


class _Pieces(dict):
    """Piece to its packed token ids, encoded when first asked for."""

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = self.codec.encode_piece(piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHED_CHARACTERS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class _Pairs(dict):
    """The pair-compatibility table, filled as pairs turn up: (left, right) to whether the two may stand side by side."""

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        self[pair] = fits = self.codec.compatible(*pair)
        return fits


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


class SharedCodec:
    """A vocabulary sent once to every executor; each Python process builds its codec when it first needs it."""

    _built: dict[str, BytePairCodec] = {}

    def __init__(self, context: SparkContext, vocabulary: str):
        self.key = hashlib.sha256(vocabulary.encode()).hexdigest()
        self.vocabulary = context.broadcast(vocabulary)

    def build(self) -> BytePairCodec:
        """A codec that isn't kept for later tasks."""
        return BytePairCodec(self.vocabulary.value)

    def get(self) -> BytePairCodec:
        if self.key not in self._built:
            self._built[self.key] = self.build()
        return self._built[self.key]


def encoded(text: Column, codec: SharedCodec) -> Column:
    """Token ids of a text as packed little-endian unsigned 32-bit integers. A null text has none."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encode = codec.get().encode
        return pd.Series([encode(t or "").tobytes() for t in texts], dtype=object)

    return encode(text)


def with_token_ids(docs: DataFrame, codec: SharedCodec, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """docs with the packed token ids of each text in place of the text; a null text has none.

    Texts are encoded and passed on a few at a time, so that a task never holds the
    tokens of a whole batch. The codec and all that it remembers go when the task
    ends, as the same Python process may serve other steps for long. An earlier
    column named ``ids`` is replaced.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != ids.lower()]).withColumn(text, F.col(text).cast("string"))
    place = docs.columns.index(text)
    schema = StructType([StructField(ids, BinaryType()) if i == place else f for i, f in enumerate(docs.schema.fields)])

    def encode(batches):
        own = codec.build()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                packed = pa.array([own.encode(t.as_py() or "").tobytes() for t in part.column(place)], pa.binary())
                yield pa.RecordBatch.from_arrays([packed if i == place else c for i, c in enumerate(part.columns)], schema.names)

    return docs.mapInArrow(encode, schema)


def decoded(ids: Column, codec: SharedCodec) -> Column:
    """The text of packed token ids; null gives an empty text."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        decode = codec.get().decode
        return pd.Series([decode(np.frombuffer(p or b"", "<u4")) for p in packed], dtype=object)

    return decode(ids)


def round_trip(text: Column, codec: SharedCodec) -> Column:
    """struct(ids, decoded): packed token ids of a text, and the text decoded from them.

    As two columns, Spark would encode each text twice: once for its tokens and
    once more to decode them.
    """

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        own = codec.get()
        ids = [own.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": pd.Series([i.tobytes() for i in ids], dtype=object), "decoded": pd.Series([own.decode(i) for i in ids], dtype=object)})

    return both(text)
