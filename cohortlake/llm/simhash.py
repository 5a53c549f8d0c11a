"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints that differ in few bits are found by equality joins alone: the
bits are cut into so few segments that in one of them the two differ by at most
one bit, and every segment is indexed once for each of its bits left out. What
shares such a variant is verified on all 64 bits.

Groups of copies may hold thousands of fingerprints close to each other. They
are first tied together through fingerprints one bit away, of which each has at
most 64, so that later only fingerprints of different groups are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.common import broadcast_if_small, shuffle_partitions, stored
from cohortlake.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number: the majority of each bit over its shingles' hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    last = ends[width - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start : start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of a text column. Null and empty texts have fingerprint 0."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def _differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _dense_groups(prints: DataFrame) -> DataFrame:
    """(fp, centre): fingerprints tied to the smallest one that shares a point one bit away from, or equal to, both."""
    masks = F.array(*[F.lit(_signed(1 << i)).cast("long") for i in range(64)], F.lit(0).cast("long"))
    around = prints.select("fp", F.explode(masks).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"))
    shared = around.groupBy("point").agg(F.min("fp").alias("centre"), F.max("fp").alias("other")).where("centre < other")
    shared = broadcast_if_small(stored(shared.select("point", "centre"), "simhash_points"))
    return around.join(shared, "point").where("fp <> centre").select("fp", "centre").distinct()


def _segment_variants(prints: DataFrame, max_distance: int) -> DataFrame:
    """One row for each fingerprint, segment and bit left out of it; the variant holds all three."""
    n_segments = max_distance // 2 + 1
    cuts = [64 * i // n_segments for i in range(n_segments + 1)]
    variants = []
    for low, high in zip(cuts, cuts[1:]):
        for bit in range(low, high):
            mask = (1 << high) - (1 << low) - (1 << bit)
            variants.append(F.struct(F.lit(bit).cast("byte").alias("bit"), F.lit(_signed(mask)).cast("long").alias("mask")))
    return (prints.select("*", F.explode(F.array(*variants)).alias("cut"))
            .select("fp", "cluster", F.col("cut.bit").alias("bit"), F.col("fp").bitwiseAND(F.col("cut.mask")).alias("rest")))


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fp, component) for every fingerprint; links join those at most ``max_distance`` bits apart.

    prints: one column fp without repeats. Chains count: a component is what can
    be reached over links, and is named by one of its fingerprints.
    """
    if not 2 <= max_distance < 64:
        raise ValueError("max_distance must be from 2 to 63")
    prints = prints.repartition(shuffle_partitions(prints), "fp")
    dense = connected_components(_dense_groups(prints).toDF("a", "b"))
    dense = stored(dense.toDF("fp", "cluster"), "simhash_groups")
    clustered = stored(prints.join(dense, "fp", "left").select("fp", F.coalesce("cluster", "fp").alias("cluster")), "simhash_prints")
    clustered = clustered.repartition(shuffle_partitions(prints), "fp")

    variants = _segment_variants(clustered, max_distance)
    contested = variants.groupBy("bit", "rest").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high")
    contested = broadcast_if_small(stored(contested.select("bit", "rest", "low"), "simhash_variants"))
    members = stored(variants.join(contested, ["bit", "rest"]), "simhash_members")
    left = members.where("cluster > low").select("bit", "rest", F.col("fp").alias("fp_a"), F.col("cluster").alias("a"))
    right = members.select("bit", "rest", F.col("fp").alias("fp_b"), F.col("cluster").alias("b"))
    links = left.join(right, ["bit", "rest"]).where((F.col("a") > F.col("b")) & (_differing_bits("fp_a", "fp_b") <= max_distance))
    joined = connected_components(links.select("a", "b")).toDF("cluster", "component")
    return clustered.join(joined, "cluster", "left").select("fp", F.coalesce("component", "cluster").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for every row of docs (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of at most
    ``max_distance`` bits, the document's own included. Texts without words share
    fingerprint 0. Repeated rows give repeated results; a null doc_id never names
    a component unless nothing else is in it.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "simhash")
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash_firsts")
    components = linked_fingerprints(firsts.select("fp"), max_distance)
    members = stored(firsts.join(components, "fp"), "simhash_components")
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = members.join(named, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")
