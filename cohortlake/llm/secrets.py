"""Secrets in texts: fixed forms, and what a small network takes for one.

Passwords and tokens that are assigned, access keys and long hexadecimal strings
are found by their form and always reported. Every finding, and every other long
mix of letters and digits, is also read together with the characters around it by
a character-level convolutional network. It is trained on the findings by form,
with and without what stands before them, against ordinary words, numbers and
addresses of the same texts. Other candidates may be secrets of a form not known
here, so they are never taken as examples. Its probabilities are calibrated on examples kept
apart, and its threshold keeps a given share of the secrets among them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds found by form, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Other candidates: so many characters without a blank, with letters and digits among them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CANDIDATE_CHARACTERS = 16

BEFORE, INSIDE, AFTER = 24, 32, 8
WINDOW = BEFORE + INSIDE + AFTER
FILTER_WIDTH, FILTERS = 5, 24
WORD = re.compile("[A-Za-z]+|[0-9]+")
#: Ordinary words, numbers and addresses that are taken from a text.
ORDINARY = 3
#: Examples of each label that the network is trained on.
MAX_EXAMPLES = 3000
#: Share of the secrets kept apart that the threshold must let through.
RECALL = 0.98
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789 =:\"'_-+/.@"


def _codes() -> np.ndarray:
    """Code of each byte: 0 for others, capitals as small letters; a last channel marks capitals."""
    table = np.zeros(256, np.int64)
    for code, c in enumerate(ALPHABET, 1):
        table[ord(c)] = table[ord(c.upper())] = code
    return table


_CODE = _codes()
CHANNELS = len(ALPHABET) + 3


def find_candidates(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything the network reads: findings by form, then other candidates as kind ''."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    taken = sorted((a, b) for _, a, b in found)
    at, n = 0, 0
    for word in text.split():
        if len(word) < CANDIDATE_CHARACTERS:
            continue
        at = text.index(word, at)
        for m in CANDIDATE.finditer(word):
            start, end = at + m.start(), at + m.end()
            while n < len(taken) and taken[n][1] <= start:
                n += 1
            free = n == len(taken) or taken[n][0] >= end
            if free and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
                found.append(("", start, end))
        at += len(word)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]) if s[0] else len(KINDS)))


def window_of(text: str, start: int, end: int) -> str:
    """A candidate's first characters between those before and after it, padded with blanks to a fixed length."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE) + text[start : min(end, start + INSIDE)].ljust(INSIDE) + text[end : end + AFTER].ljust(AFTER)


def windows_of(text: str, start: int, end: int) -> list[str]:
    """Windows that together hold all characters of a candidate; the last one ends with it."""
    starts = [*range(start, end - INSIDE, INSIDE), max(start, end - INSIDE)]
    return [window_of(text, a, min(end, a + INSIDE)) for a in starts]


def examples_of(text: str) -> list[tuple[str, int]]:
    """(window, label): 1 for findings by form, 0 for some ordinary words, numbers, addresses and joined words."""
    out = []
    for kind, start, end in find_candidates(text):
        if kind:
            out += [(w, 1) for w in windows_of(text, start, end)]
            value = ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
            if re.search("[0-9]", value) and re.search("[A-Za-z]", value):
                out += [(w, 1) for w in windows_of(value, 0, len(value))]
    words = text.split()
    spread = range(0, len(words), len(words) // ORDINARY + 1)
    numbers = [i for i, w in enumerate(words) if not w.isalpha() and re.search("[0-9]", w)][:ORDINARY]
    addresses = [i for i, w in enumerate(words) if "@" in w or "://" in w][:ORDINARY]
    for i in [*spread, *numbers, *addresses]:
        before, after = " ".join(words[max(0, i - 4) : i]), " ".join(words[i + 1 : i + 3])
        around = f"{before} {words[i]} {after}"
        if not find_candidates(around):
            start = len(before) + 1
            out += [(w, 0) for w in windows_of(around, start, start + len(words[i]))]
            # names of files and pages are ordinary words and numbers, joined
            joined = "-_/"[i % 3].join([*WORD.findall(around)[:5], str(i)])
            out += [(w, 0) for w in windows_of(joined, 0, len(joined))]
    return out


def _encode(windows: list[str]) -> np.ndarray:
    """One-hot characters, a channel for capitals and one for the candidate itself."""
    raw = np.frombuffer("".join(windows).encode("latin-1", "replace"), np.uint8).reshape(-1, WINDOW)
    x = np.zeros((*raw.shape, CHANNELS), np.float32)
    np.put_along_axis(x, _CODE[raw][..., None], 1, 2)
    x[..., -2] = (raw >= 65) & (raw <= 90)
    x[:, BEFORE : BEFORE + INSIDE, -1] = 1
    return x


def _patches(x: np.ndarray) -> np.ndarray:
    view = np.lib.stride_tricks.sliding_window_view(x, FILTER_WIDTH, axis=1)
    return np.ascontiguousarray(view.transpose(0, 1, 3, 2)).reshape(len(x), -1, FILTER_WIDTH * CHANNELS)


@dataclass
class SecretNetwork:
    """Convolution, maximum over places, one output; with its calibration and threshold."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    def logits(self, windows: list[str]) -> np.ndarray:
        out = [np.maximum(_patches(_encode(windows[i : i + 512])) @ self.filters + self.bias, 0).max(axis=1) @ self.output[:-1] + self.output[-1]
               for i in range(0, len(windows), 512)]
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def probability(self, windows: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(windows) + self.shift, -30, 30)))


def train_network(windows: list[str], secret: np.ndarray, epochs: int = 6, seed: int = 7) -> SecretNetwork:
    """Train on four fifths of the examples, calibrate and set the threshold on the others.

    Without examples of both labels the threshold lets nothing through.
    """
    rng = np.random.default_rng(seed)
    net = SecretNetwork(rng.normal(0, 0.1, (FILTER_WIDTH * CHANNELS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, FILTERS + 1).astype(np.float32))
    secret = np.asarray(secret, np.float32)
    apart = np.arange(len(secret)) % 5 == 4
    if len(set(secret[apart])) < 2 or len(set(secret[~apart])) < 2:
        return net
    train = np.flatnonzero(~apart)
    weights = np.where(secret == 1, 0.5 / secret[train].mean(), 0.5 / (1 - secret[train].mean())).astype(np.float32)
    parameters = [net.filters, net.bias, net.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(train)
        for batch in np.array_split(order, max(1, len(order) // 64)):
            patches = _patches(_encode([windows[i] for i in batch]))
            active = np.maximum(patches @ net.filters + net.bias, 0)
            best = active.argmax(axis=1)
            pooled = np.take_along_axis(active, best[:, None], 1)[:, 0]
            p = 1 / (1 + np.exp(-np.clip(pooled @ net.output[:-1] + net.output[-1], -30, 30)))
            error = (p - secret[batch]) * weights[batch] / len(batch)
            back = error[:, None] * net.output[:-1] * (pooled > 0)
            chosen = np.take_along_axis(patches, best.reshape(len(batch), -1, 1), 1)
            gradients = [np.einsum("nfc,nf->cf", chosen, back), back.sum(axis=0), np.append(error @ pooled, error.sum())]
            step += 1
            for value, grad, (m, v) in zip(parameters, gradients, moments):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    _calibrate(net, [windows[i] for i in np.flatnonzero(apart)], secret[apart])
    return net


def _calibrate(net: SecretNetwork, windows: list[str], secret: np.ndarray) -> None:
    """Fit slope and shift of the logits by gradient steps, then the highest threshold with enough recall."""
    logits = net.logits(windows).astype(np.float64)
    scale = max(1.0, np.abs(logits).max())
    slope, shift = scale, 0.0
    target = (secret * secret.sum() + 1) / (secret.sum() + 2) * secret + (1 - secret) / ((1 - secret).sum() + 2)
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(slope * logits / scale + shift, -30, 30))) - target
        slope -= 2 * (error * logits / scale).mean()
        shift -= 2 * error.mean()
    net.slope, net.shift = slope / scale, shift
    found = np.sort(net.probability(windows)[secret == 1])
    net.threshold = float(found[int((1 - RECALL) * len(found))])


CANDIDATES = "array<struct<kind:string,start:int,end:int,windows:array<string>>>"


def candidates(text: Column) -> Column:
    """Everything in a text that may be a secret, with the characters that the network reads."""

    @F.pandas_udf(CANDIDATES)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b, "windows": windows_of(t, a, b)} for k, a, b in find_candidates(t or "")] for t in texts], dtype=object)

    return found(text)


def train_secrets(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SecretNetwork:
    """Train on at most ``max_examples`` distinct examples of each label from docs (text), chosen by hash."""
    def examples(batches):
        for batch in batches:
            yield pd.DataFrame(sorted({e for t in batch["text"] for e in examples_of(t or "")}), columns=["characters", "secret"])

    each = docs.select("text").mapInPandas(examples, "characters string, secret int").distinct()
    rows = []
    for label in (0, 1):
        rows += each.where(F.col("secret") == label).orderBy(F.xxhash64("characters"), "characters").limit(max_examples).collect()
    rows.sort(key=lambda r: (hash_order(r.characters), r.secret))
    return train_network([r.characters for r in rows], np.array([r.secret for r in rows]))


def hash_order(text: str) -> int:
    """A fixed order that has nothing to do with the label."""
    return int.from_bytes(text.encode("utf-8", "replace")[-9:], "little") * 2654435761 % (1 << 32)


def secret_spans(found: DataFrame, network: SecretNetwork) -> Column:
    """Spans (kind, start, end, probability): all by form, and those of kind 'model' that only the network finds."""
    shared = found.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("array<double>")
    def probabilities(lists: pd.Series) -> pd.Series:
        each = [windows for found in lists for windows in found]
        scored = shared.value.probability([w for windows in each for w in windows]).astype(float)
        # a candidate is as suspicious as its most suspicious window
        starts = np.cumsum([0, *map(len, each)])[:-1]
        scored = np.maximum.reduceat(scored, starts) if len(each) else scored
        ends = np.cumsum([len(found) for found in lists])
        return pd.Series([scored[end - len(found) : end] for end, found in zip(ends, lists)], dtype=object)

    scored = F.arrays_zip("candidates", probabilities(F.col("candidates.windows")).alias("probability"))
    spans = F.transform(scored, lambda s: F.struct(
        F.when(s["candidates"]["kind"] == "", "model").otherwise(s["candidates"]["kind"]).alias("kind"),
        s["candidates"]["start"].alias("start"), s["candidates"]["end"].alias("end"), s["probability"].alias("probability")))
    return F.filter(spans, lambda s: (s["kind"] != "model") | (s["probability"] >= network.threshold))
