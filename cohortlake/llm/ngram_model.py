"""Scoring texts with an n-gram language model held in memory-mapped files.

The model is a trie of three levels. The first holds every word of the training
texts with its count; the second holds the words that follow each word, and the
third those that follow each pair of words, with their smoothed probabilities as
16-bit codes. Each word and each pair points to where its followers begin. These
pointers only grow, so they are kept as an Elias-Fano sequence of little more than
two bits each. To score a word, the followers of the two words before it are
searched for it; if it isn't among them, the pair's backoff and the word's
probability after one word are used, and so on down to its own probability.

Words are spread over shards by their hash, followers by what they follow. Each task that builds a shard writes
its files to the shared folder, and the tasks that score texts map them from there.
"""

from __future__ import annotations

import io
import os
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.common import stored
from cohortlake.session import run_folder

#: Added to the count of every word, seen or not.
ADDED = 0.1
#: Taken off the count of every follower and given to the backoff.
DISCOUNT = 0.75
#: Probability codes are steps of log10, rounded down.
CODES_PER_TEN = 4096
WORDS_PER_SHARD = 500_000
#: A shard of followers comes from about so many tokens.
TOKENS_PER_SHARD = 3_000_000
#: Texts are taken apart in blocks of about so many bytes.
BLOCK_BYTES = 2_000_000
#: Counted keys that a task holds before it adds them up and passes them on.
SUMMED_KEYS = 1_000_000
#: Contexts that come so often in a block have all their words looked up together.
OFTEN = 32
#: Followers whose probabilities are worked out at once.
WEIGHED_KEYS = 500_000

#: What is stored of each shard of followers.
FOLLOWER_FILES = ("low", "bits", "ones", "n_low", "followers", "backoffs", "codes")

#: Stands before the first word of a text; the end of a text is the empty word.
START = np.uint64(0)


def tokens_of(text: str) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text."""
    return [*text.encode("utf-8", "replace").lower().split(), b""]


def word_blocks(texts):
    """For texts in blocks: the hashes of their different tokens in order, each token's place among them, and how many tokens each text has.

    Tokens are those of ``tokens_of``; each different one of a block is hashed once.
    """
    sizes = np.cumsum([len(text or "") for text in texts], dtype=np.int64)
    starts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES, prepend=-1))
    space = pa.scalar(" ", pa.large_string())
    for start, stop in zip(starts, [*starts[1:], len(sizes)]):
        # what follows the added space is the end; other empty words come from space before the first word
        lower = pc.ascii_lower(pa.array(texts[start:stop], pa.large_string(), from_pandas=True).fill_null(""))
        parts = pc.ascii_split_whitespace(pc.binary_join_element_wise(lower, pa.scalar("", pa.large_string()), space))
        found, ends = pc.dictionary_encode(parts.flatten()), parts.offsets.to_numpy()
        words, place = found.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        kept = place != words.index(b"")
        kept[ends[1:] - 1] = True
        hashes = _hashes(words)
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        yield hashes[order], rank[place[kept]], np.add.reduceat(kept, ends[:-1], dtype=np.int64)


def hashed_blocks(texts):
    """For texts in blocks: the hashes of all tokens, and how many tokens each text has."""
    return ((hashes[place], lengths) for hashes, place, lengths in word_blocks(texts))


def _hashes(words: list[bytes]) -> np.ndarray:
    # 0 is the start of a text
    return np.maximum(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), np.uint64(1))


#: For each byte and n: where its n-th one is, counted from the lowest bit.
ONES_IN_BYTE = np.array([([i for i in range(8) if byte >> i & 1] + [0] * 8)[:8] for byte in range(256)], np.int64)
#: A one in each byte of 64 bits, and the highest bit of each.
EACH_BYTE, HIGHEST_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def _place_of_one(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where the one with ``rank`` ones below it is in each 64-bit word."""
    # the ones in each byte and all lower bytes, in that byte
    upto = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * EACH_BYTE
    rank = rank.astype(np.uint64)
    lower = np.bitwise_count(((rank * EACH_BYTE | HIGHEST_BITS) - upto) & HIGHEST_BITS).astype(np.uint64) * np.uint64(8)
    rank -= (upto << np.uint64(8)) >> lower & np.uint64(255)
    return ONES_IN_BYTE[words >> lower & np.uint64(255), rank] + lower.astype(np.int64)


class GrowingPointers:
    """An Elias-Fano sequence: low bits as they are, high bits as the gaps between ones in a bit vector."""

    def __init__(self, low: np.ndarray, bits: np.ndarray, ones: np.ndarray, n_low: int):
        self.low, self.bits, self.ones, self.n_low = low, bits, ones, n_low

    @classmethod
    def build(cls, values: np.ndarray) -> GrowingPointers:
        n, top = len(values), int(values[-1]) if len(values) else 0
        n_low = max(0, (top // max(n, 1)).bit_length() - 1)
        values = values.astype(np.int64)
        places = (values >> n_low) + np.arange(n)
        bits = np.zeros((int(places[-1]) // 64 + 1 if n else 1) * 64, np.uint8)
        bits[places] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]
        low = (values & ((1 << n_low) - 1)).astype(np.min_scalar_type((1 << n_low) - 1))
        return cls(low if n_low else low[:0], words, ones, n_low)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The values at places i."""
        word = np.searchsorted(self.ones, i, "right") - 1
        high = word * 64 + _place_of_one(self.bits[word], i - self.ones[word]) - i
        return (high << self.n_low) | self.low[i].astype(np.int64) if self.n_low else high


def _code(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.ceil(-log10 * CODES_PER_TEN), 0, 65_535).astype(np.uint16)


@dataclass
class Followers:
    """A level of the trie: shards of the words that follow each of ``width`` contexts in a row.

    A follower's number is its place in the whole level; the next level knows it as a context.
    """

    name: str
    width: int
    sizes: np.ndarray

    def __post_init__(self):
        self.firsts = np.arange(len(self.sizes)) * self.width
        self.starts = np.cumsum(self.sizes) - self.sizes


@dataclass
class NgramModel:
    """Where the files of a model are, and what holds for all of them. Files are opened when first needed."""

    folder: str
    first_ids: np.ndarray
    first_hashes: np.ndarray
    n_tokens: int
    n_words: int
    pairs: Followers = field(default_factory=lambda: Followers("pairs", 1, np.zeros(0, np.int64)))
    triples: Followers = field(default_factory=lambda: Followers("triples", 1, np.zeros(0, np.int64)))
    files: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"files": {}}

    def file(self, shard: int, name: str) -> np.ndarray:
        if (shard, name) not in self.files:
            self.files[shard, name] = _load(f"{self.folder}/{shard}-{name}.npy")
        return self.files[shard, name]

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of words; -1 and 0 for words not seen in training. hashes: sorted."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for shard, part in self._by_shard(self.first_hashes, hashes):
            known = self.file(shard, "hashes")
            at = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
            seen = known[at] == hashes[part]
            ids[part] = np.where(seen, at + self.first_ids[shard], -1)
            counts[part] = np.where(seen, self.file(shard, "counts")[at], 0)
        return ids, counts

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Counts of words by their sorted ids."""
        return np.concatenate([self.file(shard, "counts")[ids[part] - self.first_ids[shard]] for shard, part in self._by_shard(self.first_ids, ids)])

    def _by_shard(self, firsts: np.ndarray, keys: np.ndarray):
        """The part of sorted keys that each shard holds."""
        ends = [*np.searchsorted(keys, firsts[1:]), len(keys)] if len(firsts) else []
        start = 0
        for shard, end in enumerate(ends):
            if end > start:
                yield shard, slice(start, end)
            start = end

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words by their counts alone."""
        return np.log10((counts + ADDED) / (self.n_tokens + ADDED * (self.n_words + 1)))

    def after(self, contexts: np.ndarray, words: np.ndarray, base: np.ndarray) -> np.ndarray:
        """log10 probability of each word after the word before it. contexts: sorted ids, -1 if not seen."""
        return self.following(self.pairs, contexts, words, base)[0]

    def following(self, level: Followers, contexts: np.ndarray, words: np.ndarray, lower: np.ndarray | None) -> tuple[np.ndarray | None, np.ndarray]:
        """log10 probability of each word after its context, and its number among the followers, -1 if it isn't one.

        contexts: sorted, -1 if not seen. lower: log10 probability after the shorter context; without it only the numbers are found.
        """
        out, numbers = None if lower is None else lower.copy(), np.full(len(words), -1, np.int64)
        for shard, part in self._by_shard(level.firsts, contexts):
            seen = np.flatnonzero(contexts[part] >= 0) + part.start
            if not len(seen) or not level.sizes[shard]:
                continue
            low_bits, bits, ones, n_low, followers, backoffs, codes = (self.file(shard, f"{level.name}-{n}") for n in FOLLOWER_FILES)
            pointers = GrowingPointers(low_bits, bits, ones, int(n_low[0]))
            own = contexts[seen] - level.firsts[shard]
            # equal contexts stand together, so each is looked up once
            first = np.flatnonzero(np.diff(own, prepend=-1))
            repeats = np.diff(np.append(first, len(own)))
            low, end = np.repeat(pointers[own[first]], repeats), np.repeat(pointers[own[first] + 1], repeats)
            high, wanted = end.copy(), words[seen]
            # the last follower that isn't greater: for contexts that come often all their words at once, for the others
            # step by step; where there is only one follower, nothing is left to search
            for a in np.flatnonzero((repeats >= OFTEN) & (end[first] - low[first] > 1)):
                part_of = slice(first[a], first[a] + repeats[a])
                start, stop = low[first[a]], end[first[a]]
                place = np.searchsorted(followers[start:stop], wanted[part_of].astype(followers.dtype), "right")
                low[part_of] = start + np.maximum(place - 1, 0)
                high[part_of] = start
            active = np.flatnonzero(high - low > 1)
            while len(active):
                below, above = low[active], high[active]
                middle = (below + above) // 2
                up = followers[middle] <= wanted[active]
                low[active] = below = np.where(up, middle, below)
                high[active] = above = np.where(up, above, middle)
                active = active[above - below > 1]
            found = low < end
            found[found] = followers[low[found]] == wanted[found]
            if out is not None:
                out[seen] -= backoffs[own] / CODES_PER_TEN
                out[seen[found]] = -codes[low[found]].astype(np.float64) / CODES_PER_TEN
            numbers[seen[found]] = low[found] + level.starts[shard]
        return out, numbers

    def words_of(self, pairs: np.ndarray) -> np.ndarray:
        """The second word of each pair. pairs: sorted numbers."""
        found = [self.file(shard, "pairs-followers")[pairs[part] - self.pairs.starts[shard]] for shard, part in self._by_shard(self.pairs.starts, pairs)]
        return np.concatenate(found).astype(np.int64)

    def after_one(self, ids: np.ndarray, lengths: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token of some texts after the one before it, and the number of that pair."""
        return self._in_order(self.pairs, _before(ids, lengths, self.start_id()), ids, base)

    def pairs_of(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of the pair that each token of some texts makes with the one before it."""
        return self._in_order(self.pairs, _before(ids, lengths, self.start_id()), ids, None)[1]

    def after_two(self, ids: np.ndarray, lengths: np.ndarray, pairs: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """log10 probability of each token of some texts after the pair before it; the first has none."""
        return self._in_order(self.triples, _before(pairs, lengths, -1), ids, lower)[0]

    def _in_order(self, level: Followers, contexts: np.ndarray, words: np.ndarray, lower: np.ndarray | None) -> tuple[np.ndarray | None, np.ndarray]:
        """As ``following``, for contexts in any order; a word that comes again after the same context is looked up once."""
        out, numbers = None if lower is None else lower.copy(), np.full(len(words), -1, np.int64)
        seen = np.flatnonzero(contexts >= 0)
        keys = (contexts[seen] << (self.n_words + 1).bit_length()) + words[seen] + 1
        order = np.argsort(keys)
        keys, seen = keys[order], seen[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        repeats, first = np.diff(np.append(starts, len(keys))), seen[starts]
        values, found = self.following(level, contexts[first], words[first], None if lower is None else lower[first])
        numbers[seen] = np.repeat(found, repeats)
        if out is not None:
            out[seen] = np.repeat(values, repeats)
        return out, numbers

    def score(self, hashes: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
        """Token counts and scores of texts given as token hashes."""
        return self.score_block(*np.unique(hashes, return_inverse=True), lengths)

    def score_block(self, distinct: np.ndarray, place: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
        """The same for a block of ``word_blocks``."""
        ids, counts = self.words(distinct)
        of_token, own, ids = self.base(counts)[place], counts[place] > 0, ids[place]
        after_one, pairs = self.after_one(ids, lengths, of_token)
        scores = self.after_two(ids, lengths, pairs, after_one)
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({"n_tokens": lengths, "n_known": np.add.reduceat(own.astype(np.int64), starts),
                             "base_score": np.add.reduceat(of_token, starts), "score": np.add.reduceat(scores, starts)})

    def start_id(self) -> int:
        """The start of a text has the smallest hash, and so the first id."""
        return 0 if len(self.first_ids) else -1


def _before(values: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """The value of the token before each one; ``start`` for the first of a text."""
    before = np.concatenate([[start], values[:-1]])
    before[np.cumsum(lengths) - lengths] = start
    return before


def _open(path: str):
    return fs.FileSystem.from_uri(path)


def _save(path: str, values: np.ndarray) -> None:
    """Write under another name first, so that a repeated task never leaves half a file."""
    system, name = _open(path)
    system.create_dir(os.path.dirname(name))
    with system.open_output_stream(part := f"{name}.{uuid.uuid4().hex}") as out:
        data = io.BytesIO()
        np.save(data, values)
        out.write(data.getbuffer())
    system.move(part, name)


def _load(path: str) -> np.ndarray:
    system, name = _open(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.load(name, mmap_mode="r"))
    with system.open_input_file(name) as f:
        return np.load(io.BytesIO(f.read()))


def _summed(batches):
    """Counts of equal keys in one task, added up in memory now and then."""
    keys, counts, size = [], [], 0
    for key, count in batches:
        keys.append(key)
        counts.append(count)
        size += len(key)
        if size > SUMMED_KEYS:
            yield _merged(keys, counts)
            keys, counts, size = [], [], 0
    if size:
        yield _merged(keys, counts)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of each one's counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _merged_once(parts) -> tuple[np.ndarray, np.ndarray]:
    """The same for all parts together; equal keys are added up whenever many have come, however often they come."""
    keys, counts, size, distinct = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, 0
    for key, count in parts:
        keys.append(key)
        counts.append(count)
        size += len(key)
        if size > 2 * distinct + 4 * SUMMED_KEYS:
            key, count = _merged(keys, counts)
            keys, counts, size, distinct = [key], [count], len(key), len(key)
    return _merged(keys, counts)


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers with their first bytes side by side, then their second ones, and so on, which Spark compresses well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _count_words(texts: DataFrame) -> DataFrame:
    """(hash, n) of every word, the start of a text included; hashes in an order that suits signed numbers."""
    def count(batches):
        def each():
            for batch in batches:
                for distinct, place, lengths in word_blocks(batch["text"]):
                    yield np.append(distinct, START), np.append(np.bincount(place, minlength=len(distinct)), len(lengths))

        for hashes, n in _summed(each()):
            for i in range(0, len(hashes), 500_000):
                yield pd.DataFrame({"hash": hashes[i : i + 500_000].view(np.int64), "n": n[i : i + 500_000]})

    return texts.mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _unsigned(hashes) -> np.ndarray:
    return np.asarray(hashes, np.int64).view(np.uint64)


def _write_words(words: DataFrame, folder: str) -> list:
    """Write the first level, a shard in each task; returns the shards' numbers, sizes and first hashes."""
    n_bits = (words.count() // WORDS_PER_SHARD).bit_length()
    shard = F.shiftrightunsigned("hash", 64 - n_bits).cast("int") if n_bits else F.lit(0)

    def write(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = _unsigned(rows["hash"])
        order = np.argsort(hashes)
        _save(f"{folder}/{key[0]}-hashes.npy", hashes[order])
        _save(f"{folder}/{key[0]}-counts.npy", rows["n"].to_numpy()[order])
        return pd.DataFrame({"shard": [key[0]], "size": [len(rows)], "first": [int(hashes[order[0]].view(np.int64))]})

    return sorted(words.withColumn("shard", shard).groupBy("shard").applyInPandas(write, "shard int, size long, first long").collect())


def _count_followers(texts: DataFrame, model: NgramModel, name: str, word_bits: int, width: int) -> DataFrame:
    """(shard, gaps, n): how often each word follows each word ("pairs") or pair ("triples") in parts of the texts.

    A key holds the context, then the word. The keys of a part and shard, ``width`` contexts
    in a row, are one row: packed, they take half the room of a row for each.
    """
    def count(batches):
        def each():
            for batch in batches:
                for distinct, place, lengths in word_blocks(batch["text"]):
                    ids = model.words(distinct)[0][place]
                    if name == "pairs":
                        context = _before(ids, lengths, model.start_id())
                    else:
                        context = _before(model.pairs_of(ids, lengths), lengths, -1)
                    seen = context >= 0
                    yield np.unique((context[seen] << word_bits) | ids[seen], return_counts=True)

        for keys, n in _summed(each()):
            shards = (keys >> word_bits) // width
            starts = np.flatnonzero(np.diff(shards, prepend=-1))
            parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
            yield pd.DataFrame({"shard": shards[starts].astype(np.int32), "gaps": [_packed(np.diff(keys[p], prepend=0)) for p in parts], "n": [_packed(n[p]) for p in parts]})

    return texts.mapInPandas(count, "shard int, gaps binary, n binary")


def _write_followers(texts: DataFrame, model: NgramModel, name: str, n_contexts: int) -> Followers:
    """Count and write the followers of all contexts and the pointers to them, a shard in each task."""
    n_shards = model.n_tokens // TOKENS_PER_SHARD + 1
    width = -(-n_contexts // n_shards)
    word_bits = (model.n_words + 1).bit_length()

    def write(batches):
        shards = set()

        def parts():
            for rows in batches:
                shards.update(rows["shard"])
                yield from ((_unpacked(gaps).cumsum(), _unpacked(n)) for gaps, n in zip(rows["gaps"], rows["n"]))

        keys, n = _merged_once(parts())
        if not shards:
            return
        (s,) = shards
        context = (keys >> word_bits) - s * width
        kinds, total = np.bincount(context, minlength=width), np.bincount(context, n, minlength=width)
        del context
        backoff = np.where(kinds > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        followers, codes = np.empty(len(keys), np.uint32), np.empty(len(keys), np.uint16)
        for at in range(0, len(keys), WEIGHED_KEYS):
            part = slice(at, at + WEIGHED_KEYS)
            context, word = keys[part] >> word_bits, keys[part] & ((1 << word_bits) - 1)
            distinct, place = np.unique(word, return_inverse=True)
            lower = model.base(model.counts_of(distinct))[place]
            if name == "triples":
                lower = model._in_order(model.pairs, model.words_of(context), word, lower)[0]
            context -= s * width
            followers[part] = word
            codes[part] = _code(np.log10((n[part] - DISCOUNT) / total[context] + backoff[context] * 10**lower))
        pointers = GrowingPointers.build(np.concatenate([[0], np.cumsum(kinds)]))
        values = (pointers.low, pointers.bits, pointers.ones, np.array([pointers.n_low]), followers, _code(np.log10(backoff)), codes)
        for file, value in zip(FOLLOWER_FILES, values):
            _save(f"{model.folder}/{s}-{name}-{file}.npy", value)
        yield pd.DataFrame({"shard": [s], "size": [len(keys)]})

    sizes = np.zeros(n_shards, np.int64)
    # dealt by their numbers, no two shards meet in one task
    counted = _count_followers(texts, model, name, word_bits, width).repartitionById(n_shards, "shard")
    for row in counted.mapInPandas(write, "shard int, size long").collect():
        sizes[row["shard"]] = row["size"]
    return Followers(name, width, sizes)


def train_ngrams(docs: DataFrame) -> NgramModel:
    """Count the words, word pairs and triples of all texts of docs (text) and write the model to the shared folder.

    Without any text every word gets the same probability.
    """
    texts = docs.select("text")
    folder = run_folder(docs.sparkSession, "ngrams")
    words = stored(_count_words(texts), "ngram_words")
    shards = _write_words(words, folder)
    total = words.where("hash <> 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sizes = np.array([s["size"] for s in shards], np.int64)
    model = NgramModel(folder, np.cumsum(sizes) - sizes, _unsigned([s["first"] for s in shards]), total[0], total[1])
    if shards:
        model.pairs = _write_followers(texts, model, "pairs", int(sizes.sum()))
        model.triples = _write_followers(texts, model, "triples", int(model.pairs.sizes.sum()))
    return model


def ngram_score(model: NgramModel, text: Column, spark) -> Column:
    """struct(n_tokens, n_known, base_score, score) of a text; a null or empty one is the end token alone.

    base_score is the log10 probability by word counts, score that by the model.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        parts = [shared.value.score_block(*block) for block in word_blocks(texts)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"n_tokens": [], "n_known": [], "base_score": [], "score": []})

    return scored(text)
