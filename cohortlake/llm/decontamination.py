"""Finding benchmark passages in training documents by winnowing.

Of every few consecutive word k-grams a text keeps the one with the smallest
hash. Two texts that share a passage of ``SPAN_WORDS`` words keep the same k-gram
in it, so an equality join of the kept hashes finds every such passage. Around a
common k-gram the words themselves are then compared, span by span.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.common import broadcast_if_small, stored, text_of

#: A document word is hit if it lies in a span of so many words that also occurs in a benchmark item.
SPAN_WORDS = 10
GRAM_WORDS = 5
#: Kept hashes carry the place of their k-gram in so many low bits.
PLACE_BITS = 6

#: Everything below U+0080 but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text with A-Z, and no other letters, in lower case."""
    def lower(word: Column) -> Column:
        return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))

    return F.transform(F.array_remove(F.split(text, SEPARATORS), ""), lower)


def _first(values: Column, n: Column) -> Column:
    """The first n values, none if n is negative."""
    return F.slice(values, F.lit(1), F.greatest(n, F.lit(0)))


def _gram_hashes(words: Column, gram: int) -> Column:
    """Hash of each k-gram, its place in the low bits."""
    place = (1 << PLACE_BITS) - 1

    def hashed(word: Column, i: Column) -> Column:
        h = F.xxhash64(word, *[F.get(words, i + j) for j in range(1, gram)])
        return h.bitwiseAND(F.lit(~place).cast("long")).bitwiseOR(i.bitwiseAND(F.lit(place)).cast("long"))

    return _first(F.transform(words, hashed), F.size(words) - (gram - 1))


def _least_of(values: Column, window: int, use: Callable[[Column], Column], width: int = 1) -> Column:
    """``use`` the least of each value and the ``window - 1`` after it, doubling the width step by step."""
    if width >= window:
        return use(values)
    step = min(width, window - width)
    return _bound(F.transform(values, lambda v, i: F.least(v, F.get(values, i + step))), lambda wider: _least_of(wider, window, use, width + step))


def _anchors(words: Column, span: int) -> Column:
    """The k-grams kept so that every run of ``span`` words holds one.

    An anchor has the hash of its k-gram, the place of the first span around it
    and the words of all spans around it, joined by spaces.
    """
    gram = min(GRAM_WORDS, span)
    window = span - gram + 1
    place = F.lit((1 << PLACE_BITS) - 1).cast("long")

    def first_span(h: Column, i: Column) -> Column:
        at = i + (h.bitwiseAND(place) - i).bitwiseAND(place).cast("int")
        return F.greatest(at - (window - 1), F.lit(0))

    def marks(kept: Column) -> Column:
        # a window whose smallest hash, place included, is that of the window before it adds nothing
        return F.array_compact(F.transform(kept, lambda h, i: F.when(
            (i == 0) | (h != F.get(kept, i - 1)), F.struct(h.alias("hash"), first_span(h, i).alias("first")))))

    def anchor(mark: Column) -> Column:
        # single words are fetched because slice() copies the whole array each time
        around = F.concat_ws(" ", *[F.get(words, mark["first"] + j) for j in range(span + window - 1)])
        return F.struct(
            F.lit(span).alias("span"), mark["hash"].bitwiseAND(F.lit(-(1 << PLACE_BITS)).cast("long")).alias("gram"),
            mark["first"].alias("first"), around.alias("around"))

    found = _bound(_gram_hashes(words, gram), lambda hashes: _least_of(
        hashes, window, lambda kept: _bound(_first(kept, F.size(words) - (span - 1)), marks)))
    return F.transform(found, anchor)


def _spans(words: Column, span: Column) -> Column:
    """All runs of ``span`` words, joined, with their places."""
    n = F.size(words) - span
    return F.when(n >= 0, F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), lambda i: F.struct(
        i.alias("at"), F.array_join(F.slice(words, i + 1, span), " ").alias("passage"))))


def _benchmark_index(items: DataFrame) -> tuple[DataFrame, DataFrame, list[int]]:
    """Kept hashes of the items, their spans with the items that hold each, and the span lengths in use."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(text_of()).alias("words")).where(F.size("words") > 0)
    items = stored(items.withColumn("span", F.least(F.size("words"), F.lit(SPAN_WORDS))), "benchmark_words")
    lengths = sorted(r.span for r in items.select("span").distinct().collect())
    grams = None
    for span in lengths:
        found = items.where(F.col("span") == span).select(F.explode(_anchors(F.col("words"), span)).alias("anchor")).select("anchor.span", "anchor.gram")
        grams = found if grams is None else grams.union(found)
    passages = (items.select("item_id", "span", F.explode(_spans(F.col("words"), F.col("span"))).alias("s"))
                .groupBy("span", F.col("s.passage").alias("passage")).agg(F.collect_set("item_id").alias("item_ids")))
    if grams is None:
        grams = items.select("span", F.lit(0).cast("long").alias("gram"))
    return stored(grams.distinct(), "benchmark_grams"), stored(passages, "benchmark_passages"), lengths


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every row of docs (doc_id, text), given items (item_id, text).

    n_hit counts the words inside any span shared with an item; item_ids are the
    items with such spans, as sorted strings. An item of fewer than
    ``SPAN_WORDS`` words is one span; items without words match nothing. A null or
    empty text has no words. Rows that repeat are judged one by one; items that
    repeat count once.
    """
    grams, passages, lengths = _benchmark_index(items)
    anchor = "struct<span:int,gram:bigint,first:int,around:string>"

    def described(words: Column) -> Column:
        itself = F.struct(F.lit(None), F.lit(None), F.size(words), F.lit(None)).cast(anchor)
        return F.concat(F.array(itself), *[_anchors(words, span) for span in lengths])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _bound(words_of(text_of()), described).alias("anchors"))
    rows = rows.select("row", "doc_id", F.explode("anchors").alias("anchor")).select("row", "doc_id", "anchor.*")

    # the row without a span stands for the document itself, with its number of words, and is kept
    known = broadcast_if_small(grams.withColumn("known", F.lit(True)))
    rows = rows.join(known, ["span", "gram"], "left").where("span IS NULL OR known")
    rows = rows.withColumn("n_words", F.when(F.col("span").isNull(), F.col("first")))
    spans = rows.select("row", "doc_id", "n_words", "span", "first", F.explode_outer(_spans(F.split("around", " "), F.col("span"))).alias("s"))
    spans = spans.select("row", "doc_id", "n_words", "span", (F.col("first") + F.col("s.at")).alias("at"), F.col("s.passage").alias("passage"))
    found = spans.join(broadcast_if_small(passages), ["span", "passage"], "left")
    found = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("item_ids").isNotNull(), F.struct("at", "span"))).alias("hits"),
        F.collect_set("item_ids").alias("item_ids"))
    hit_words = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["span"] - 1)))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(F.array_distinct(hit_words)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"))
