"""Bulk NDJSON files: an action line naming the index, then the document, for every document.

Writing produces one folder per index (``<root>/_folder=<name>/part-*``) so that
an index with most of the documents is still written by many tasks. Files are read
by records instead of lines: the start of an action line, with the line break before
it, parts one record from the next. So an action and its document stay together,
wherever Spark splits a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortlake.functions.columns import qcol

ACTION_START = '{"index":{"_index":"'
#: A field's number with nothing behind its point. Within text, the quote before the colon has a backslash.
WHOLE_DOUBLE = r'(?<!\\)(":-?\d+)\.0(?=[,}E])'
#: Parts one pair of action and document from the next. JSON text holds no line breaks, so no document has this inside.
RECORD_SEPARATOR = "\n" + ACTION_START


def action_line(index: str | Column) -> Column:
    """``{"index":{"_index":"<name>"}}``"""
    idx = F.lit(index) if isinstance(index, str) else index
    return F.to_json(F.struct(F.struct(idx.alias("_index")).alias("index")))


def encode_document(df: DataFrame, columns: list[str] | None = None, digits: int | None = 2,
                    rename: dict[str, str] | None = None) -> Column:
    """One row as a JSON object: literal (dotted) keys, ISO dates, explicit nulls, doubles rounded to ``digits``.

    Whole doubles are written without a fraction: 3, not 3.0.
    """
    document = F.to_json(_fields(df, columns, digits, rename), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    doubles = any(isinstance(f.dataType, (DoubleType, FloatType)) for f in df.schema.fields if columns is None or f.name in columns)
    return F.regexp_replace(document, WHOLE_DOUBLE, "$1") if doubles else document


def variant_document(df: DataFrame, columns: list[str] | None = None, digits: int | None = 2, rename: dict[str, str] | None = None) -> Column:
    """The same object as a variant, whose fields keep their types and are read without parsing text."""
    return F.to_variant_object(_fields(df, columns, digits, rename))


def _fields(df: DataFrame, columns: list[str] | None, digits: int | None, rename: dict[str, str] | None) -> Column:
    rename = rename or {}
    fields = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        c = qcol(f.name)
        if digits is not None and isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.round(c, digits)
        fields.append(c.alias(rename.get(f.name, f.name)))
    return F.struct(*fields)


def bulk_lines(docs: DataFrame, index_col: str = "_index", doc_col: str = "doc", folder_col: str | None = None) -> DataFrame:
    """``(_folder, value)`` where value is the action line, a newline, then the document."""
    folder = qcol(folder_col or index_col)
    return docs.select(folder.alias("_folder"), F.concat_ws("\n", action_line(qcol(index_col)), qcol(doc_col)).alias("value"))


def write_bulk_ndjson(docs: DataFrame, root: str, index_col: str = "_index", doc_col: str = "doc", mode: str = "append",
                      folder_col: str | None = None) -> None:
    """Write documents as bulk NDJSON, one folder per index (or per ``folder_col`` value); no ids, nulls explicit.

    An index of normal size is one file; Spark divides very large ones.
    """
    lines = bulk_lines(docs, index_col, doc_col, folder_col)
    lines.hint("rebalance", F.col("_folder")).write.mode(mode).partitionBy("_folder").text(root)


def bulk_documents(records: DataFrame) -> DataFrame:
    """``(_index, doc, source_file)`` from ``(value, source_file)``, read with ``RECORD_SEPARATOR`` between records.

    The first record of a file still has the start of its action line. Actions without a document are left out.
    """
    value = F.col("value")
    rest = F.when(value.startswith(ACTION_START), F.expr(f"substring(value, {len(ACTION_START) + 1})")).otherwise(value)
    action = F.substring_index("rest", "\n", 1)
    doc = F.rtrim(F.expr("substring(rest, length(action) + 2)"), F.lit("\r\n "))
    pairs = records.select(rest.alias("rest"), "source_file").withColumn("action", action).select("action", doc.alias("doc"), "source_file")
    index = F.get_json_object(F.concat(F.lit(ACTION_START), "action"), "$.index._index")
    return pairs.where("doc != ''").select(index.alias("_index"), "doc", "source_file")


def bulk_records(reader, path: str) -> DataFrame:
    """The records of all bulk files below a path, by ``spark.read`` or ``spark.readStream``."""
    records = reader.format("text").option("lineSep", RECORD_SEPARATOR).option("recursiveFileLookup", True).load(path)
    return records.select("value", F.col("_metadata.file_path").alias("source_file"))


def scan_bulk_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """``(_index, doc, source_file)`` from bulk files."""
    return bulk_documents(bulk_records(spark.read, path))
