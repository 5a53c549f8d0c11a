"""Metadata document jobs: decoding YAML, flat dataset documents, records of descriptions, platform queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import documents as docs_ops
from cohortlake.operators.cohorts import event_tally, events_for_datasets
from cohortlake.plans.silver_metadata import silver_descriptions
from cohortlake.session import run_folder
from cohortlake.sources.bulk import write_bulk_ndjson
from cohortlake.sources.documents import scan_yaml_documents as decode_yaml_files
from cohortlake.sources.documents import write_yaml_documents
from cohortlake.sources.lake_tables import Lake, write_table


def decoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, kind, doc, top_keys)`` of every metadata file."""
    return decode_yaml_files(Lake(spark, tables_dir).meta_files)


def descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded dataset descriptions (``meta_dataset_*`` files)."""
    return docs_ops.descriptions_only(decoded_documents(spark, tables_dir))


def scan_yaml_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metadata YAML file as one nested JSON document, scalars kept as text; decoded on executors."""
    return decoded_documents(spark, tables_dir)


def curate_dataset_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat ``datasets`` search document per described dataset, stamped with its bronze path.

    Also writes each description at its silver path, with the real filename, and the
    documents as bulk NDJSON for the ``datasets`` index.
    """
    lake = Lake(spark, tables_dir)
    out = run_folder(spark, "dataset_documents")
    decoded = write_table(decoded_documents(spark, tables_dir).select("path", "doc"), f"{out}/decoded")
    flat = write_table(docs_ops.dataset_documents(decoded, lake.lake_datasets), f"{out}/flat")
    write_yaml_documents(silver_descriptions(decoded, lake.lake_datasets), f"{out}/files")
    write_bulk_ndjson(flat.select(F.lit("datasets").alias("_index"), "doc"), f"{out}/gold")
    return flat.select("project", "dataset", "doc", "analytics_platform", "n_fields")


def investigator_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal investigators named in each dataset description, in both shapes of the PI field."""
    return docs_ops.investigators(descriptions(spark, tables_dir))


def ethics_approvals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ethics approval of every dataset description."""
    return docs_ops.ethics_approvals(descriptions(spark, tables_dir))


def publications_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every publication cited by dataset descriptions, with the number of words of its abstract."""
    return docs_ops.publications(descriptions(spark, tables_dir))


def subject_term_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subject term used in dataset descriptions, lower-cased, with the number of descriptions using it."""
    terms = docs_ops.subject_terms(descriptions(spark, tables_dir))
    return terms.groupBy("term").agg(F.count_distinct("path").alias("n_docs"))


def token_search(texts: DataFrame, query: str) -> DataFrame:
    """``(path, n_hits)``: documents sharing any token with ``query``; hits are distinct query tokens found."""
    import re

    q = sorted(set(re.findall(r"[^\W]+", query.lower())))
    qarr = F.array(*[F.lit(t) for t in q])
    hits = texts.select("path", F.explode(F.array_intersect(F.array_distinct(docs_ops.tokens(F.col("text"))), qarr)).alias("tok"))
    return hits.groupBy("path").agg(F.count_distinct("tok").cast("int").alias("n_hits"))


def token_search_datasets(spark: SparkSession, tables_dir: str, query: str = "Cardiac LIPID") -> DataFrame:
    """Dataset descriptions whose abstracts or subject terms share a word with a free-text query."""
    return token_search(docs_ops.searchable_texts(descriptions(spark, tables_dir)), query)


def platform_files(spark: SparkSession, tables_dir: str, platform: str = "Metabolon") -> DataFrame:
    """Bronze paths of datasets whose description names the platform exactly (a term filter)."""
    flat = docs_ops.dataset_documents(decoded_documents(spark, tables_dir).select("path", "doc"), Lake(spark, tables_dir).lake_datasets)
    return flat.select(F.col("filename").alias("dataset_filename"), "analytics_platform").filter(F.col("analytics_platform") == platform)


def platform_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sample events of datasets whose description names the Metabolon platform."""
    events = Lake(spark, tables_dir).sample_events
    hits = events_for_datasets(events, platform_files(spark, tables_dir))
    return hits.select("subject_id", "event_date", "sample_setting", "data_id", "dataset_filename")


def platform_event_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per event (individual, date, setting) of individuals sampled on the Metabolon platform."""
    return event_tally(platform_samples(spark, tables_dir), setting_col="sample_setting")
