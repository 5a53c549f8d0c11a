"""Personal data in texts, found from anchors.

One Aho-Corasick automaton finds what gives personal data away: at-signs, address
schemes, account words and the first characters of numbers. From each anchor a
small parser looks left and right for the boundaries of the value and checks it.
Work grows with the length of a text, however long its runs of letters or digits.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What follows a scheme: an optional user, a host with a dot, and the rest up to a blank or quote.
ADDRESS = re.compile(r"(?:[^\s/@\"'<>]++@)?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+(?::[0-9]+)?(?:[/?#][^\s\"'<>]*(?<![.,;:!?)]))?")
ACCOUNT = re.compile(r"(?: ?(?:no|nr|number)\b\.?)?[ \t]?[:=#]?[ \t]?([A-Za-z]{0,4}[0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])", re.IGNORECASE)

SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
ACCOUNT_WORDS = ("account", "acct", "iban", "passport", "patient id", "social security", "ssn", "konto", "compte", "cuenta")

DIGITS = "0123456789"


def _anchors() -> ahocorasick.Automaton:
    """Anchor text in lower case to (parser, length). Numbers start with two digits, which a card or an ip may have separated."""
    found = {"@": "email"}
    found |= {f"+{d}": "phone" for d in DIGITS}
    found |= {f"{a}.{b}": "ip" for a in DIGITS for b in DIGITS}
    found |= {f"{a}{sep}{b}": "card" for a in DIGITS for b in DIGITS for sep in ("", " ", "-")}
    found |= dict.fromkeys(SCHEMES, "address")
    found |= dict.fromkeys(ACCOUNT_WORDS, "account")
    automaton = ahocorasick.Automaton()
    for text, kind in found.items():
        automaton.add_word(text, (kind, len(text)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban(value: str) -> bool:
    """The check digit rule of international bank accounts."""
    moved = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _lower(text: str) -> str:
    """The text with A-Z in lower case; every character keeps its place."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def _email(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    start = at
    while start > floor and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    start = at + 1
    while start > floor and text[start - 1] in DIGITS:
        start -= 1
    found = IP.match(text, start) if start <= at else None
    return (start, found.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split("."))) if found else None


def _card(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    found = CARD.match(text, at)
    digits = _digits(found[0]) if len(found[0]) < 40 else ""
    return at, found.end(), 13 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return (at, found.end(), 9 <= len(_digits(found[0])) <= 15) if found else None


def _address(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    found = ADDRESS.match(text, text.index("://", at) + 3)
    return (at, found.end(), True) if found else None


def _account(text: str, after: int, floor: int) -> tuple[int, int, bool] | None:
    found = ACCOUNT.match(text, after)
    if not found:
        return None
    value = re.sub("[ -]", "", found[1]).upper()
    bank = re.match("[A-Z]{2}[0-9]{2}", value)
    return found.start(1), found.end(1), iban(value) if bank else sum(c in DIGITS for c in value) >= 6


PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "address": _address, "account": _account}


def find_personal_data(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start. Spans of one kind don't overlap; what a parser rejects is passed over whole."""
    floors = dict.fromkeys(KINDS, 0)
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    for last, (kind, length) in anchors.iter(_lower(text)):
        at = last + 1 if kind == "account" else last + 1 - length
        if at < floors[kind] and kind != "ip":
            continue
        value = PARSERS[kind](text, at, floors[kind])
        if value:
            start, end, valid = value
            floors[kind] = end
            if valid:
                found[kind].append((kind, start, end))
    return [span for kind in KINDS for span in found[kind]]


_AUTOMATON: list[ahocorasick.Automaton] = []


def _automaton() -> ahocorasick.Automaton:
    """One automaton for each Python process."""
    if not _AUTOMATON:
        _AUTOMATON.append(_anchors())
    return _AUTOMATON[0]


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text: array of (kind, start, end), in code points, end exclusive. None in null or empty texts."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        automaton = _automaton()
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(t or "", automaton)] for t in texts], dtype=object)

    return spans(text)


def redacted(text: Column) -> Column:
    """The text with every piece of personal data replaced by its kind, as in <email>; null stays null."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        automaton = _automaton()
        return pd.Series([None if t is None else _replace(t, find_personal_data(t, automaton)) for t in texts], dtype=object)

    return cleaned(text)


def _replace(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Overlapping spans become one, named by the kind that starts first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
