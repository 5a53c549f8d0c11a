"""Turning raw documents into a training corpus, stage by stage.

Each stage takes what the one before it kept and returns documents with the same
columns; the last one adds their tokens. ``run`` applies all of them to the
documents of a folder of tables and stores the result of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import bpe, decontamination, pii, quality, simhash
from cohortlake.llm.common import broadcast_if_small, stored
from cohortlake.llm.queries import QUALITY_THRESHOLD, quality_model
from cohortlake.sources.lake_tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble labelled documents of low quality."""
    model = quality_model(spark, docs, tables_dir)
    return docs.where(quality.quality_score(model, F.col("text"), spark) >= QUALITY_THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id, one without an id last."""
    row = _row_name(docs)
    docs_by_row = _numbered(docs, row, "unique_rows")
    groups = simhash.near_duplicates(_by_row(docs_by_row, row)).toDF(row, "fp", "group")
    copies = stored(groups.where(F.col(row) != F.col("group")).select(row, "group"), "near_duplicates")
    members = copies.union(copies.select("group", "group").distinct()).join(docs_by_row.select(row, "doc_id"), row)
    members = stored(members, "near_duplicate_ids")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias("first")
    firsts = stored(members.groupBy("group").agg(first), "near_duplicate_firsts")
    dropped = members.join(broadcast_if_small(firsts), "group").where(F.col(row) != F.col("first")).select(row)
    return _without(docs_by_row, stored(dropped, "near_duplicate_rows"), row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    row = _row_name(docs)
    docs_by_row = _numbered(docs, row, "benchmark_rows")
    hits = decontamination.benchmark_hits(_by_row(docs_by_row, row), read_table(spark, tables_dir, "benchmark"))
    return _without(docs_by_row, stored(hits.where("n_hit > 0").select(F.col("doc_id").alias(row)), "contaminated"), row)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    cleaned = docs.withColumn("text", pii.redacted(F.col("text")))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def add_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, as packed little-endian unsigned 32-bit integers, in place of the text."""
    tokens = bpe.with_token_ids(docs, bpe.SharedCodec(spark.sparkContext, bpe.read_vocabulary()))
    return tokens.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def _row_name(docs: DataFrame) -> str:
    """A name for the number of a row that no column of the documents has."""
    name = "row_number_"
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame, row: str, name: str) -> DataFrame:
    """The documents stored with a number for each row, as ids may be missing or repeat."""
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), name)


def _by_row(docs: DataFrame, row: str) -> DataFrame:
    """The texts of numbered documents under their row numbers."""
    return docs.select(F.col(row).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """Numbered documents whose row isn't in a stored list, without the numbers."""
    return docs.join(broadcast_if_small(dropped), row, "left_anti").drop(row)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
