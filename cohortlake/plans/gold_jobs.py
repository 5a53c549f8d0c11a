"""The whole lake, bronze to gold, and the index tables loaded from it.

``gold_documents`` builds every search document of every configured index
file as one plan (one branch per record kind, not a loop over datasets).
``build_gold_indices`` writes them as bulk NDJSON below ``3_gold`` with a
manifest; ``load_indices`` reads those files back, resolves each file's index
settings from its path and appends the documents to the index tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import bronze_path, parse_lake_path
from cohortlake.operators import documents as docs_ops
from cohortlake.operators import indices as idx
from cohortlake.operators.assays import distinct_analytes, olink_lines
from cohortlake.operators.events import (
    HEALTH_COLUMNS,
    QUESTIONNAIRE_COLUMNS,
    REGISTER_FILENAME,
    SAMPLE_EVENT_COLUMNS,
    health_events,
    questionnaire_events,
)
from cohortlake.operators.register import current_register
from cohortlake.operators.tables import cast_to_text
from cohortlake.plans.document_jobs import decoded_documents
from cohortlake.session import run_folder
from cohortlake.sources.bulk import encode_document, scan_bulk_ndjson, variant_document, write_bulk_ndjson
from cohortlake.sources.lake_tables import Lake, write_table

DOTTED = {"dataset_filename": "dataset.filename", "dataset_datatype": "dataset.datatype"}
VARDICT_ATTRIBUTES = ("class", "derivation", "embargo", "label", "method", "note", "unit", "validation", "verfified")


def gold_path(project: str = "project", dataset: str = "dataset", index_file: str = "index_file") -> F.Column:
    """``/lake/3_gold/<project>[/<dataset>]/<index_file>``."""
    p, d, f = F.col(project), F.col(dataset), F.col(index_file)
    return F.when(d.isNull(), F.concat_ws("/", F.lit("/lake/3_gold"), p, f)).otherwise(F.concat_ws("/", F.lit("/lake/3_gold"), p, d, f))


def _event_docs(lake: Lake, encode: Callable[..., Column] = encode_document) -> DataFrame:
    """``(project, dataset, doc)`` of sample events, keyed by the project and dataset of their file."""
    ev = cast_to_text(lake.sample_events, ("sample_freezethaw", "sample_fasting")).select(*SAMPLE_EVENT_COLUMNS)
    parts = parse_lake_path("dataset_filename")
    return ev.select(parts["project"].alias("project"), parts["dataset"].alias("dataset"), encode(ev, rename=DOTTED).alias("doc"))


def _analyte_docs(lake: Lake) -> DataFrame:
    """``(project, dataset, doc)``: the analyte catalog of each dataset, by its platform."""
    ds = lake.lake_datasets.select("project", "dataset", "data_type", bronze_path("project", "dataset", "filename").alias("dataset.filename"))
    ann = lake.analyte_annotations.dropDuplicates(["source_file", "CHEM_ID"])
    ann_cols = [c for c in ann.columns if c != "source_file"]
    met = ann.join(ds.filter(F.col("data_type") == "metabolon"), ann["source_file"] == ds["`dataset.filename`"], "inner")
    met_body = met.select(*ann_cols, "`dataset.filename`")
    met_docs = met.select("project", "dataset", encode_document(met_body).alias("doc"))
    prot = distinct_analytes(olink_lines(lake.olink_rows))
    ol = prot.join(ds.filter(F.col("data_type") == "olink"), prot["source_file"] == ds["`dataset.filename`"], "inner")
    ol_body = ol.select("OlinkID", "UniProt", "Assay", "Panel", "`dataset.filename`")
    ol_docs = ol.select("project", "dataset", encode_document(ol_body).alias("doc"))
    return met_docs.unionByName(ol_docs)


def _vardict_docs(decoded: DataFrame, register_file: str = REGISTER_FILENAME) -> DataFrame:
    """``(project, kind, doc)``: one document per variable and alias, attributes null in the whole file left out."""
    dicts = decoded.filter(F.col("kind") == "vardict")
    rows = docs_ops.drop_null_attributes(docs_ops.vardict_rows(dicts, VARDICT_ATTRIBUTES), "path", VARDICT_ATTRIBUTES)
    body = F.map_concat(
        F.create_map(F.lit("id"), F.col("id"), F.lit("aliases"), F.col("alias")),
        F.col("attributes"),
        F.create_map(F.lit("dataset.filename"), F.lit(register_file)),
    )
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    project = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    kind = F.concat(F.lit("index_"), F.regexp_replace(F.regexp_replace(name, r"^meta_", ""), r"\.yaml$", ""))
    return rows.select(project.alias("project"), kind.alias("kind"),
                                                     F.to_json(body, {"ignoreNullFields": "false"}).alias("doc"))


def gold_documents(spark: SparkSession, tables_dir: str, settings: DataFrame | None = None, as_variant: bool = False) -> DataFrame:
    """Every gold document with the settings row that places it: ``project, dataset, kind, index_file, index_id, doc``.

    ``settings`` (default: all index settings) limits the documents to those
    rows; record kinds no row asks for are not built at all. ``doc`` is JSON text, or
    a variant, which events are made into without writing any text.
    """
    encode = variant_document if as_variant else encode_document
    from_text = F.parse_json("doc").alias("doc") if as_variant else F.col("doc")
    lake = Lake(spark, tables_dir)
    settings = (settings if settings is not None else lake.index_settings).dropDuplicates()
    kinds = {r["kind"] for r in settings.select("kind").distinct().collect()}
    s = settings.select("project", "dataset", "kind", "index_file", "index_id")
    parts = []
    dataset_kinds = []
    if "index_events" in kinds:
        dataset_kinds.append(_event_docs(lake, encode).withColumn("kind", F.lit("index_events")))
    if "index_analytes" in kinds:
        dataset_kinds.append(_analyte_docs(lake).select("project", "dataset", from_text).withColumn("kind", F.lit("index_analytes")))
    needs_yaml = "index_dataset" in kinds or any(k.endswith("_vardict") for k in kinds)
    decoded = decoded_documents(spark, tables_dir) if needs_yaml else None
    if "index_dataset" in kinds:
        flat = docs_ops.dataset_documents(decoded.select("path", "doc"), lake.lake_datasets)
        dataset_kinds.append(flat.select("project", "dataset", from_text).withColumn("kind", F.lit("index_dataset")))
    if dataset_kinds:
        by_dataset = dataset_kinds[0]
        for more in dataset_kinds[1:]:
            by_dataset = by_dataset.unionByName(more)
        # dataset-level documents join on project, dataset (null-safe) and kind
        a = by_dataset.alias("a")
        parts.append(s.alias("s").join(
            a, (F.col("s.project") == F.col("a.project")) & F.col("s.dataset").eqNullSafe(F.col("a.dataset")) & (F.col("s.kind") == F.col("a.kind"))
        ).select("s.project", "s.dataset", "s.kind", "s.index_file", "s.index_id", "a.doc"))
    register_kinds = []
    if {"index_health_events", "index_questionnaire_events"} & kinds:
        reg = current_register(lake.register_rows)
        if "index_health_events" in kinds:
            health = health_events(reg).select(*HEALTH_COLUMNS)
            register_kinds.append(health.select(F.lit("index_health_events").alias("kind"), encode(health, rename=DOTTED).alias("doc")))
        if "index_questionnaire_events" in kinds:
            quest = questionnaire_events(reg).select(*QUESTIONNAIRE_COLUMNS)
            register_kinds.append(quest.select(F.lit("index_questionnaire_events").alias("kind"), encode(quest, rename=DOTTED).alias("doc")))
    for docs in register_kinds:
        parts.append(s.filter(F.col("project") == "register").join(docs, "kind").select(
            "project", "dataset", "kind", "index_file", "index_id", "doc"))
    if any(k.endswith("_vardict") for k in kinds):
        vd = _vardict_docs(decoded).select("project", "kind", from_text)
        parts.append(s.join(vd, ["project", "kind"]).select("project", "dataset", "kind", "index_file", "index_id", "doc"))
    if not parts:
        return spark.createDataFrame([], "project string, dataset string, kind string, index_file string, index_id string, doc " + ("variant" if as_variant else "string"))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def build_gold_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lake from bronze to gold: bulk NDJSON per index file and a manifest of indices and counts.

    Returns the manifest ``(gold_path, index_id, n_docs)``, also written beside the gold files.
    """
    root = run_folder(spark, "gold")
    docs = gold_documents(spark, tables_dir).withColumn("gold_path", gold_path())
    stored = write_table(docs.select("gold_path", "index_id", "doc"), f"{root}/_documents")
    write_bulk_ndjson(stored, f"{root}/bulk", index_col="index_id", mode="overwrite", folder_col="gold_path")
    manifest = stored.groupBy("gold_path", "index_id").agg(F.count(F.lit(1)).alias("n_docs"))
    return write_table(manifest, f"{root}/_manifest")


def _bulk_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Gold documents written as bulk NDJSON and read back: ``(_index, doc, source_file)``, and the settings."""
    root = run_folder(spark, "gold")
    docs = gold_documents(spark, tables_dir).withColumn("gold_path", gold_path())
    write_bulk_ndjson(docs, f"{root}/bulk", index_col="index_id", mode="overwrite", folder_col="gold_path")
    return scan_bulk_ndjson(spark, f"{root}/bulk"), Lake(spark, tables_dir).index_settings.dropDuplicates()


def load_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all gold documents into index tables, creating missing indices; documents per index.

    Documents get generated ids; field typing is recorded per index; indices
    without a template are logged; a rerun loads no file twice.
    """
    bulk, settings = _bulk_files(spark, tables_dir)
    root = run_folder(spark, "indices")
    stored = idx.load_documents(bulk, f"{root}/documents", settings)
    templates = idx.configured_indices(settings).select(F.col("index_id").alias("_index"), "template")
    write_table(idx.infer_field_mapping(stored, templates), f"{root}/mappings")
    return idx.index_counts(stored, settings)


def refresh_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully reload the configured indices: their documents are replaced, other indices keep theirs."""
    bulk, settings = _bulk_files(spark, tables_dir)
    stored = idx.refresh_documents(bulk, run_folder(spark, "indices"), settings)
    return idx.index_counts(stored, settings)


def delete_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove control events from the event indices, keeping the indices; counts before and after."""
    lake = Lake(spark, tables_dir)
    settings = lake.index_settings.dropDuplicates()
    events = settings.filter(F.col("kind") == "index_events")
    docs = _event_docs(lake).join(
        events.select(F.col("project").alias("p"), F.col("dataset").alias("d"), "index_id"),
        (F.col("project") == F.col("p")) & F.col("dataset").eqNullSafe(F.col("d")),
    ).select(F.col("index_id").alias("_index"), "doc", F.lit("sample_events").alias("source_file"))
    root = run_folder(spark, "indices")
    idx.load_documents(docs.hint("rebalance", F.col("_index")), root, events)
    report = idx.delete_by_query(spark, root, idx.field("case_control") == "control", events.select("index_id"))
    cat = events.select("index_id").distinct()
    return cat.join(report, "index_id", "left").select(
        "index_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_before", "n_deleted", "n_after")]
    )


def resolve_index_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index settings of each dataset's gold events file, found from the file's lake path."""
    lake = Lake(spark, tables_dir)
    parts = parse_lake_path("dataset_filename")
    files = lake.sample_events.select(parts["project"].alias("p"), parts["dataset"].alias("d")).distinct().select(
        F.when(F.col("d").isNull(), F.concat_ws("/", F.lit("/lake/3_gold"), "p", F.lit("index_events.ndjson")))
        .otherwise(F.concat_ws("/", F.lit("/lake/3_gold"), "p", "d", F.lit("index_events.ndjson"))).alias("gold_path")
    )
    return idx.resolve_settings(files, lake.index_settings)


def unmapped_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indices configured without a mapping template, which fall back to default field typing."""
    return idx.unmapped_indices(Lake(spark, tables_dir).index_settings)


def index_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All configured indices with their kind, projects and settings rows."""
    return idx.index_catalog(Lake(spark, tables_dir).index_settings)


def infer_field_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths and search types of every index's documents under the template rules."""
    docs = gold_documents(spark, tables_dir, as_variant=True).select(F.col("index_id").alias("_index"), "doc")
    docs = write_table(docs, run_folder(spark, "profiled_documents"))
    templates = idx.configured_indices(Lake(spark, tables_dir).index_settings).select(F.col("index_id").alias("_index"), "template")
    return idx.infer_field_mapping(docs, templates)


def data_view(indices: DataFrame, pattern: str, view_name: str | None = None) -> DataFrame:
    """Documents of every index whose name matches a wildcard (``*`` any run), tagged by ``_index``.

    With ``view_name`` the result is also registered as a temporary view, for SQL.
    """
    like = pattern.replace("%", "\\%").replace("_", "\\_").replace("*", "%")
    out = indices.filter(F.col("_index").like(like))
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def data_view_events(spark: SparkSession, tables_dir: str, pattern: str = "*--sample--events") -> DataFrame:
    """All sample-event indices as one table: ``_index, subject_id, event_date, dataset_filename``."""
    settings = Lake(spark, tables_dir).index_settings
    wanted = data_view(settings.withColumn("_index", F.col("index_id")), pattern).drop("_index")
    docs = gold_documents(spark, tables_dir, wanted, as_variant=True).select(F.col("index_id").alias("_index"), "doc")
    return data_view(docs, pattern).select(
        "_index", idx.field("subject_id").alias("subject_id"), idx.field("event_date", "date").alias("event_date"),
        idx.field("dataset.filename").alias("dataset_filename"))


RESOLVE_INDEX_SETTINGS_SQL = """
WITH p AS (SELECT DISTINCT string_split(substr(dataset_filename, 2), '/') AS parts FROM sample_events),
g AS (SELECT CASE WHEN len(parts) = 5 THEN '/lake/3_gold/' || parts[3] || '/' || parts[4] || '/index_events.ndjson'
                  ELSE '/lake/3_gold/' || parts[3] || '/index_events.ndjson' END AS gold_path,
             parts[3] AS project, CASE WHEN len(parts) = 5 THEN parts[4] END AS dataset FROM p)
SELECT g.gold_path, g.project, g.dataset, s.index_id, s.index_mapping_template
FROM g LEFT JOIN (SELECT DISTINCT * FROM index_settings) s
  ON s.project = g.project AND s.dataset IS NOT DISTINCT FROM g.dataset AND s.index_file = 'index_events.ndjson'"""

UNMAPPED_INDICES_SQL = """
SELECT index_id, count(*) FILTER (WHERE index_mapping_template IS NULL) AS n_files,
       count(*) FILTER (WHERE index_mapping_template IS NOT NULL) AS n_mapped
FROM index_settings GROUP BY 1 HAVING count(*) FILTER (WHERE index_mapping_template IS NULL) > 0"""

INDEX_CATALOG_SQL = """
SELECT index_id, min(kind) AS kind, count(DISTINCT project) AS n_projects, count(*) AS n_rows
FROM index_settings GROUP BY 1"""

DELETE_BY_QUERY_SQL = """
WITH s AS (SELECT DISTINCT project, dataset, index_id FROM index_settings WHERE kind = 'index_events'),
e AS (SELECT string_split(substr(dataset_filename, 2), '/') AS parts, case_control FROM sample_events)
SELECT s.index_id, count(e.parts) AS n_before,
       count(e.parts) FILTER (WHERE e.case_control = 'control') AS n_deleted,
       count(e.parts) FILTER (WHERE e.case_control IS NULL OR e.case_control <> 'control') AS n_after
FROM s LEFT JOIN e ON len(e.parts) = 5 AND e.parts[3] = s.project AND e.parts[4] IS NOT DISTINCT FROM s.dataset
GROUP BY 1"""


def curate_analyte_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytes per dataset by platform: the metabolite annotation rows, or the distinct proteins of the panel file.

    Returns ``(project, dataset, doc)``, one search document per analyte with its ``dataset.filename``.
    """
    return _analyte_docs(Lake(spark, tables_dir))


def curate_vardict_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable dictionaries as documents: one per variable and alias, attributes null in the whole file left out.

    Returns ``(project, kind, doc)`` where kind names the index kind the dictionary feeds.
    """
    return _vardict_docs(decoded_documents(spark, tables_dir))
