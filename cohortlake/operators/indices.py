"""Index tables: settings resolution, loading documents, field typing, deletes and refreshes.

Instead of a search server, each index is a set of rows ``(_id, doc, source_file)``
in one Parquet table with a partition for each index and file loaded into it. Loading
a file again replaces its own partition, so nothing is loaded twice; refreshes and
deletes replace only the partitions that they change. A partition without documents
holds one row without an id: it keeps an emptied index in place. Documents are
stored as variants, whose fields are read without parsing text.
"""

from __future__ import annotations

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import ISO_DATE_PATTERN, parse_lake_path
from cohortlake.operators.documents import children, shape
from cohortlake.session import run_folder
from cohortlake.sources.lake_tables import brought_together, replace_partitions, write_table

log = logging.getLogger(__name__)

# Field-typing rules of the mapping templates: (path regex or None, JSON type, search type); first match wins.
TEMPLATE_RULES = {
    "mapping_datasets.json": [(r"publicaitons.*abstract", "string", "text"), (None, "string", "keyword")],
    "mapping_events.json": [(None, "string", "keyword")],
}


def resolve_settings(files: DataFrame, settings: DataFrame, path_col: str = "gold_path") -> DataFrame:
    """Settings of each gold file from its lake path: project, dataset (null-safe) and index file name."""
    parts = parse_lake_path(path_col)
    keyed = files.select(
        path_col, parts["project"].alias("project"), parts["dataset"].alias("dataset"), parts["file_name"].alias("_file")
    )
    s = settings.select(
        F.col("project").alias("_sp"), F.col("dataset").alias("_sd"), F.col("index_file").alias("_sf"),
        "index_id", "index_mapping_template",
    ).dropDuplicates(["_sp", "_sd", "_sf"])
    cond = (keyed["project"] == s["_sp"]) & keyed["dataset"].eqNullSafe(s["_sd"]) & (keyed["_file"] == s["_sf"])
    return keyed.join(s, cond, "left").select(path_col, "project", "dataset", "index_id", "index_mapping_template")


def unmapped_indices(settings: DataFrame) -> DataFrame:
    """Indices with at least one settings row lacking a mapping template."""
    t = F.col("index_mapping_template")
    return (
        settings.groupBy("index_id")
        .agg(F.count_if(t.isNull()).alias("n_files"), F.count_if(t.isNotNull()).alias("n_mapped"))
        .filter(F.col("n_files") > 0)
    )


def index_catalog(settings: DataFrame) -> DataFrame:
    """Each configured index with its smallest kind, distinct projects and settings rows."""
    return settings.groupBy("index_id").agg(
        F.min("kind").alias("kind"), F.count_distinct("project").alias("n_projects"), F.count(F.lit(1)).alias("n_rows")
    )


def configured_indices(settings: DataFrame) -> DataFrame:
    """``(index_id, n_files, mapped)`` for every configured index."""
    return settings.groupBy("index_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.max(F.col("index_mapping_template").isNotNull()).alias("mapped"),
        F.min("index_mapping_template").alias("template"),
    )


PARTITION = ["_index", "_batch"]
INDEX_COLUMNS = "_id string, doc variant, source_file string, _index string, _batch string"


def _table(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the index table, also those that only keep a partition; none if nothing was written yet."""
    try:
        return spark.read.schema(INDEX_COLUMNS).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INDEX_COLUMNS)


def read_indices(spark: SparkSession, root: str) -> DataFrame:
    """The documents of all indices at ``root``: ``_id, doc, source_file, _index, _batch``."""
    return _table(spark, root).where("_id IS NOT NULL")


def field(name: str, type_name: str = "string") -> Column:
    """One field of the stored documents."""
    return F.try_variant_get("doc", f'$["{name}"]', type_name)


def _documents_by_file(docs: DataFrame) -> DataFrame:
    """Rows for the index table; ids are unique as they name the file and the row's number in the scan."""
    file = F.substring(F.sha2(F.coalesce("source_file", F.lit("")), 256), 1, 16)
    return docs.select(F.concat_ws("-", file, F.monotonically_increasing_id()).alias("_id"), F.parse_json("doc").alias("doc"),
                       "source_file", "_index", file.alias("_batch"))


def _without_documents(partitions: DataFrame) -> DataFrame:
    """A row for each ``(_index, _batch)`` that keeps it in place."""
    return partitions.selectExpr("CAST(NULL AS string) AS _id", "CAST(NULL AS variant) AS doc", "CAST(NULL AS string) AS source_file", *PARTITION)


def _configured(settings: DataFrame) -> DataFrame:
    return settings.select(F.col("index_id").alias("_index")).distinct()


def _warn_unmapped(settings: DataFrame) -> None:
    missing = settings.groupBy("index_id").agg(F.max("index_mapping_template").alias("template")).where("template IS NULL")
    names = [r["index_id"] for r in missing.orderBy("index_id").limit(20).collect()]
    if names:
        log.warning("indices without a mapping template use default field typing: %s%s", ", ".join(names), " ..." if len(names) == 20 else "")


def _replace(docs: DataFrame, emptied: DataFrame, root: str, settings: DataFrame) -> DataFrame:
    """Write documents and empty other partitions, listed as ``(_index, _batch)``, in one step."""
    replace_partitions(_documents_by_file(docs).unionByName(_without_documents(emptied)), root, PARTITION)
    _warn_unmapped(settings)
    return read_indices(docs.sparkSession, root)


def load_documents(docs: DataFrame, root: str, settings: DataFrame) -> DataFrame:
    """Load ``(_index, doc, source_file)`` documents into the index table at ``root``; returns all its documents.

    What an index already holds of a file is replaced, so a file counts once
    however often it is loaded. Every configured index exists afterwards, empty or
    not; indices without a template are logged.
    """
    return _replace(docs, _configured(settings).withColumn("_batch", F.lit("created")), root, settings)


def index_counts(stored: DataFrame, settings: DataFrame) -> DataFrame:
    """``(index_id, n_docs, n_files, mapped)`` for every configured index; empty indices give 0."""
    counts = stored.groupBy(F.col("_index").alias("index_id")).agg(F.count(F.lit(1)).alias("n_docs"))
    return configured_indices(settings).join(counts, "index_id", "left").select(
        "index_id", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"), F.col("n_files").cast("long"), "mapped"
    )


def refresh_documents(docs: DataFrame, root: str, settings: DataFrame) -> DataFrame:
    """Fully reload the indices named in ``settings``: their old documents go and the new ones come in one step.

    Other indices are neither read nor written.
    """
    spark = docs.sparkSession
    old = _table(spark, root).select(*PARTITION).distinct().join(_configured(settings), "_index", "left_semi")
    old = write_table(old, run_folder(spark, "refreshed_partitions"))
    return _replace(docs, old.unionByName(_configured(settings).withColumn("_batch", F.lit("created"))), root, settings)


def delete_by_query(spark: SparkSession, root: str, where: Column | DataFrame | None, indices: DataFrame | None = None) -> DataFrame:
    """Remove documents matching ``where`` (in ``indices`` if given) and keep the indices themselves.

    ``where`` is a condition on the stored rows (see ``field``), or a table of the
    ``_id`` to remove; null counts as no match; no condition removes every document
    of the chosen indices. Only partitions that hold matches are written: what stays
    of them goes to a new folder first and then takes their place, so a run that was
    stopped can be repeated. Returns ``(index_id, n_before, n_deleted, n_after)``.
    """
    docs = read_indices(spark, root)
    if indices is not None:
        docs = docs.join(indices.select(F.col("index_id").alias("_index")).distinct(), "_index", "left_semi")
    if isinstance(where, DataFrame):
        docs = docs.join(where.select("_id", F.lit(True).alias("_named")).distinct(), "_id", "left")
        where = F.col("_named")
    docs = docs.withColumn("_hit", F.lit(True) if where is None else F.coalesce(where, F.lit(False)))
    counts = docs.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("n"), F.count_if("_hit").alias("n_hit"))
    counts = write_table(counts, run_folder(spark, "deletion_counts"))

    changed = counts.where("n_hit > 0 AND _index IS NOT NULL").select(*PARTITION)
    kept = docs.join(changed, PARTITION, "left_semi").where("NOT _hit").select("_id", "doc", "source_file", *PARTITION)
    kept = write_table(kept.unionByName(_without_documents(changed)), run_folder(spark, "kept_documents"))
    replace_partitions(kept, root, PARTITION)
    return counts.groupBy(F.col("_index").alias("index_id")).agg(F.sum("n").alias("n_before"), F.sum("n_hit").alias("n_deleted")).withColumn(
        "n_after", F.col("n_before") - F.col("n_deleted"))


def nesting_depth(docs: DataFrame) -> int:
    """How deep records and lists are nested in any of the documents, from their common schema."""
    schema = docs.select(F.schema_of_variant_agg("doc")).first()[0] or ""
    depth = deepest = 0
    for opened, _ in re.findall(r"((?:OBJECT|ARRAY)?<)|(>)", schema):
        depth += 1 if opened else -1
        deepest = max(deepest, depth)
    return deepest


def leaf_fields(docs: DataFrame) -> DataFrame:
    """``(_index, path, value)`` for every leaf of every document; list items keep their field's path.

    One chain of generators, one level per step: a list becomes one row per
    item, a record one row per child (its path extended); anything else passes
    through. There are as many steps as the deepest document has levels.
    """
    cur = docs.select("_index", F.explode(children("doc")).alias("path", "value"))
    for _ in range(nesting_depth(docs)):
        items = F.when(shape("value") == "array", F.try_variant_get("value", "$", "array<variant>")).otherwise(F.array("value"))
        cur = cur.select("_index", "path", F.explode_outer(items).alias("value"))
        cur = cur.select("_index", "path", "value", F.explode_outer(children("value")).alias("_k", "_v"))
        cur = cur.select(
            "_index",
            F.when(F.col("_k").isNull(), F.col("path")).otherwise(F.concat_ws(".", "path", "_k")).alias("path"),
            F.when(F.col("_k").isNull(), F.col("value")).otherwise(F.col("_v")).alias("value"),
        )
    return cur.filter(F.col("value").isNotNull() & (shape("value") != "object"))


def json_type(v: Column) -> Column:
    """``string``, ``date``, ``long``, ``double``, ``boolean`` or ``null`` for a leaf value."""
    s = F.schema_of_variant(v)
    txt = F.try_variant_get(v, "$", "string")
    return (
        F.when(F.is_variant_null(v), "null")
        .when((s == "DATE") | (s == "STRING") & txt.rlike(ISO_DATE_PATTERN), "date")
        .when(s == "STRING", "string")
        .when(s.startswith("BIGINT") | s.startswith("INT") | s.startswith("SMALLINT") | s.startswith("TINYINT"), "long")
        .when(s.startswith("DECIMAL") | s.startswith("DOUBLE") | s.startswith("FLOAT"), "double")
        .when(s == "BOOLEAN", "boolean")
        .otherwise("string")
    )


def infer_field_mapping(docs: DataFrame, templates: DataFrame, rules: dict | None = None) -> DataFrame:
    """Profile stored documents ``(_index, doc)`` into ``(_index, path, type)`` under the index's template rules.

    ISO dates become ``date`` and numbers ``long`` or ``double``. Strings
    follow the first matching rule of the index's template; without a
    template a string is ``text`` with a ``.keyword`` sub-field. A path seen
    with several JSON types is widened to text and flagged ``conflict``.
    ``templates``: ``(_index, template)``.
    """
    rules = rules or TEMPLATE_RULES
    # stored documents are small for the work that they take, so few files would mean few tasks
    docs = brought_together(docs.select("_index", "doc"))
    leaves = leaf_fields(docs).select("_index", "path", json_type(F.col("value")).alias("jt")).filter(F.col("jt") != "null")
    # counted by type first: each task sends one row for a path and type, however many documents it has read
    by_type = leaves.groupBy("_index", "path", "jt").agg(F.count(F.lit(1)).alias("n"))
    prof = by_type.groupBy("_index", "path").agg(F.array_sort(F.collect_list("jt")).alias("types"), F.sum("n").alias("n_values"))
    prof = prof.join(templates, "_index", "left")
    jt = F.when(F.size("types") == 1, F.element_at("types", 1)).otherwise("string")
    string_type = F.lit("text+keyword")
    for name, rs in rules.items():
        chosen = None
        for pattern, _json, target in reversed(rs):
            cond = F.lit(True) if pattern is None else F.col("path").rlike(pattern)
            chosen = F.when(cond, F.lit(target)) if chosen is None else F.when(cond, F.lit(target)).otherwise(chosen)
        string_type = F.when(F.col("template") == name, chosen).otherwise(string_type)
    search_type = F.when(jt == "string", string_type).otherwise(jt)
    return prof.select(
        "_index", "path", search_type.alias("type"), (F.size("types") > 1).alias("conflict"), "n_values"
    )
