"""Lake-wide table jobs: ids, visits, lookups, paths, file listings, sample events, event documents, searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import format_subject_id, parse_lake_path, subject_number
from cohortlake.operators import search
from cohortlake.operators.assays import is_control
from cohortlake.operators.events import SAMPLE_EVENT_COLUMNS
from cohortlake.operators.ordinal import cycle_labels, ordinal, zip_by_position
from cohortlake.operators.tables import cast_to_text, lookup_reference as lookup, pick_visit, unpivot_visits as unpivot
from cohortlake.session import run_folder
from cohortlake.sources.bulk import action_line, encode_document, write_bulk_ndjson
from cohortlake.sources.delimited import write_tsv
from cohortlake.sources.lake_tables import Lake, write_table


def format_subject_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject ids rebuilt from their numbers: ``p`` and seven zero-padded digits, longer numbers whole."""
    ind = Lake(spark, tables_dir).individuals
    n = subject_number("subject_id")
    return ind.select("subject_id", n.alias("n"), format_subject_id(n).alias("formatted"))


def pick_visit_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit columns named by a per-row visit label (the label cycles 40yrs, 50yrs, 60yrs by subject number)."""
    ind = Lake(spark, tables_dir).individuals
    label = F.element_at(F.array(F.lit("40yrs"), F.lit("50yrs"), F.lit("60yrs")), (subject_number("subject_id") % 3 + 1).cast("int"))
    lab = ind.withColumn("vip_age", label)
    return lab.select(
        "subject_id", "vip_age",
        pick_visit(F.col("vip_age"), "date").alias("visit_date"),
        pick_visit(F.col("vip_age"), "freezethaw").alias("freezethaw"),
        pick_visit(F.col("vip_age"), "weight").alias("weight"),
    )


def unpivot_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reference individual and visit age, with that visit's date, freeze-thaw count and weight."""
    out = unpivot(Lake(spark, tables_dir).individuals, ["subject_id", "height", "sex"])
    return out.select("subject_id", "VIP_yr", "date", "freezethaw", "weight", "height", "sex")


def lookup_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex and age-40 freeze-thaw count, as text, for every individual named in sample events."""
    lake = Lake(spark, tables_dir)
    return lookup(lake.sample_events, lake.individuals, ["sex", "vip40_freezethaw"])


def cast_codes_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample events with their code columns as text, ready for indexing."""
    ev = Lake(spark, tables_dir).sample_events
    return cast_to_text(ev, ("sample_freezethaw", "sample_fasting", "icd_o", "data_id", "event_type")).select(*SAMPLE_EVENT_COLUMNS)


def lake_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lake paths named by the event, assay and register tables."""
    lake = Lake(spark, tables_dir)
    return (
        lake.sample_events.select(F.col("dataset_filename").alias("path"))
        .unionByName(lake.olink_rows.select(F.col("source_file").alias("path")))
        .unionByName(lake.metabolon_samples.select(F.col("source_file").alias("path")))
        .unionByName(lake.register_rows.select(F.col("source_file").alias("path")))
        .filter(F.col("path").isNotNull())
        .distinct()
    )


def parse_lake_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lake path split into layer, project, dataset, file name, stem and index file name."""
    parts = parse_lake_path("path")
    return lake_paths(spark, tables_dir).select("path", *[c.alias(k) for k, c in parts.items()])


def list_lake_files(spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = ("meta_", "delivery")) -> DataFrame:
    """Lake files whose name contains a pattern, with the number of rows carrying each.

    Rows are counted per path in each table first (combined on the map side),
    so the name test runs once per distinct path, not once per row.
    """
    lake = Lake(spark, tables_dir)
    sources = [
        (lake.register_rows, "source_file"), (lake.olink_rows, "source_file"), (lake.metabolon_samples, "source_file"),
        (lake.metabolon_cells, "source_file"), (lake.analyte_annotations, "source_file"), (lake.meta_files, "path"),
    ]
    counted = None
    for df, col in sources:
        per = df.groupBy(F.col(col).alias("path")).agg(F.count(F.lit(1)).alias("n"))
        counted = per if counted is None else counted.unionByName(per)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    cond = None
    for p in patterns:
        c = name.contains(p)
        cond = c if cond is None else cond | c
    return counted.filter(cond).groupBy("path").agg(F.sum("n").cast("long").alias("n_rows"))


def smallest_file(files: DataFrame, col: str = "source_file") -> DataFrame:
    """The one-row table holding the smallest file name (byte order)."""
    return files.agg(F.min(col).alias(col))


def curate_sample_events(spark: SparkSession, tables_dir: str,
                         sample_sets: tuple[tuple[str, int], ...] = (("40yrs", 0), ("50yrs", 1))) -> DataFrame:
    """Sample events for a dataset's sample sets, from reference individuals and the assay's study ids.

    Members are all reference individuals in subject order; the assay file is
    the smallest protein file. Each member gets one event per sample set: the
    set's visit date, freeze-thaw count plus the set's increment, a case or
    control label alternating within the set, and the k-th study id of the
    file, numbering events across sets in order. Written as silver per dataset.
    """
    lake = Lake(spark, tables_dir)
    rows = lake.olink_rows
    assay_file = smallest_file(rows).first()["source_file"]
    file_rows = rows.filter(F.col("source_file") == F.lit(assay_file))
    firsts = file_rows.filter(~is_control("SampleID")).groupBy("source_file", "SampleID").agg(F.min("line_no").alias("first_line"))
    sets = F.array(*[
        F.struct(F.lit(i + 1).alias("set_no"), F.lit(age).alias("age"), F.lit(add).alias("add"))
        for i, (age, add) in enumerate(sample_sets)
    ])
    members = lake.individuals.select(
        "subject_id", *[c for c in lake.individuals.columns if c.startswith("vip")], F.explode(sets).alias("s")
    ).select("*", "s.set_no", "s.age", "s.add").drop("s")
    members = ordinal(members, ("set_no",), ("subject_id",), "pos")
    members = cycle_labels(members, ["case", "control"], "pos", "case_control")
    ids = firsts.select(F.col("SampleID").alias("data_id"), "first_line")
    events = zip_by_position(members, ids, ["set_no", "subject_id"], ["first_line", "data_id"])
    out = events.select(
        "subject_id",
        F.lit("sample").alias("event_type"),
        pick_visit(F.col("age"), "date").alias("event_date"),
        F.lit("plasma").alias("sample_type"),
        F.lit("EDTA").alias("sample_anti_coagulant"),
        F.lit("VIP").alias("sample_setting"),
        (pick_visit(F.col("age"), "freezethaw") + F.col("add")).cast("int").alias("sample_freezethaw"),
        F.lit(3).alias("sample_fasting"),
        "case_control",
        F.when(F.col("case_control") == "case", F.lit("9440")).alias("icd_o"),
        "data_id",
        F.lit(assay_file).cast("string").alias("dataset_filename"),
        F.lit("olink").alias("dataset_datatype"),
        F.col("set_no").cast("int").alias("set_no"),
    )
    folder = run_folder(spark, "silver_sample_events")
    stored = write_table(out, f"{folder}/typed")
    write_tsv(stored.withColumnsRenamed({"dataset_filename": "dataset.filename", "dataset_datatype": "dataset.datatype"}),
              f"{folder}/meta_event_sample.tsv")
    return stored


def encode_event_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample events as bulk search documents (action line naming the index, then the event as JSON).

    Writes one NDJSON folder per index and returns ``(_index, action, doc)``.
    """
    lake = Lake(spark, tables_dir)
    ev = lake.sample_events
    parts = parse_lake_path("dataset_filename")
    settings = lake.index_settings.filter(F.col("kind") == "index_events").select(
        F.col("project").alias("_p"), F.col("dataset").alias("_d"), F.col("index_id").alias("_index")
    ).dropDuplicates(["_p", "_d"])
    keyed = ev.withColumn("_p", parts["project"]).withColumn("_d", parts["dataset"])
    joined = keyed.join(settings, (keyed["_p"] == settings["_p"]) & keyed["_d"].eqNullSafe(settings["_d"]), "left").drop("_p", "_d")
    typed = cast_to_text(joined, ("sample_freezethaw", "sample_fasting"))
    body = typed.select(*SAMPLE_EVENT_COLUMNS)
    doc = encode_document(body, rename={"dataset_filename": "dataset.filename", "dataset_datatype": "dataset.datatype"})
    out = typed.select("_index", action_line(F.col("_index")).alias("action"), doc.alias("doc"))
    stored = write_table(out, f"{run_folder(spark, 'event_documents')}/encoded")
    write_bulk_ndjson(stored.filter(F.col("_index").isNotNull()), f"{run_folder(spark, 'event_documents')}/gold")
    return stored


def term_filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact term filter: all sample events of one dataset file (the smallest file name)."""
    ev = Lake(spark, tables_dir).sample_events
    f = smallest_file(ev, "dataset_filename")
    return ev.join(f, "dataset_filename", "left_semi").select("subject_id", "event_date", "data_id", "case_control")


def wildcard_filename_search(spark: SparkSession, tables_dir: str, prefix: str = "/lake/1_bronze/x1/") -> DataFrame:
    """Dataset files below a lake folder (a literal prefix), with their event counts."""
    ev = Lake(spark, tables_dir).sample_events
    return search.prefix_filter(ev, "dataset_filename", prefix).groupBy("dataset_filename").agg(F.count(F.lit(1)).alias("n_events"))


def fuzzy_analyte_search(spark: SparkSession, tables_dir: str, query: str = "cardiac-3-lipidate") -> DataFrame:
    """Analytes whose whole name is within the allowed edits of a typed name (typos and swaps allowed)."""
    ann = Lake(spark, tables_dir).analyte_annotations.select("source_file", "CHEM_ID", "CHEMICAL_NAME").dropDuplicates(["source_file", "CHEM_ID"])
    return search.fuzzy_filter(ann, "CHEMICAL_NAME", query).select("source_file", "CHEM_ID", "CHEMICAL_NAME", "distance")


def search_hits_page(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """The first page of ten case events in file, subject and data-id order, with the total number of matches."""
    ev = Lake(spark, tables_dir).sample_events
    order = [F.asc_nulls_last("dataset_filename"), F.asc_nulls_last("subject_id"), F.asc_nulls_last("data_id")]
    page, total = search.search_hits(ev, F.col("case_control") == "case", order, size)
    return page.select("hit", F.lit(total).cast("long").alias("total"), "dataset_filename", "subject_id", "data_id")


FORMAT_SUBJECT_IDS_SQL = """
SELECT subject_id, CAST(regexp_extract(subject_id, '^p(\\d+)$', 1) AS BIGINT) AS n,
       'p' || lpad(CAST(CAST(regexp_extract(subject_id, '^p(\\d+)$', 1) AS BIGINT) AS VARCHAR),
                   CAST(greatest(7, length(CAST(CAST(regexp_extract(subject_id, '^p(\\d+)$', 1) AS BIGINT) AS VARCHAR))) AS INTEGER), '0') AS formatted
FROM individuals"""

PICK_VISIT_DATES_SQL = """
SELECT subject_id, vip_age,
       CASE vip_age WHEN '40yrs' THEN vip40_date WHEN '50yrs' THEN vip50_date WHEN '60yrs' THEN vip60_date END AS visit_date,
       CASE vip_age WHEN '40yrs' THEN vip40_freezethaw WHEN '50yrs' THEN vip50_freezethaw WHEN '60yrs' THEN vip60_freezethaw END AS freezethaw,
       CASE vip_age WHEN '40yrs' THEN vip40_weight WHEN '50yrs' THEN vip50_weight WHEN '60yrs' THEN vip60_weight END AS weight
FROM (SELECT *, CASE CAST(regexp_extract(subject_id, '^p(\\d+)$', 1) AS BIGINT) % 3
                  WHEN 0 THEN '40yrs' WHEN 1 THEN '50yrs' WHEN 2 THEN '60yrs' END AS vip_age FROM individuals)"""

UNPIVOT_VISITS_SQL = """
SELECT subject_id, '40' AS VIP_yr, vip40_date AS date, vip40_freezethaw AS freezethaw, vip40_weight AS weight, height, sex FROM individuals
UNION ALL SELECT subject_id, '50', vip50_date, vip50_freezethaw, vip50_weight, height, sex FROM individuals
UNION ALL SELECT subject_id, '60', vip60_date, vip60_freezethaw, vip60_weight, height, sex FROM individuals"""

LOOKUP_REFERENCE_SQL = """
SELECT e.subject_id, i.sex, CAST(i.vip40_freezethaw AS VARCHAR) AS vip40_freezethaw
FROM (SELECT DISTINCT subject_id FROM sample_events) e LEFT JOIN individuals i ON i.subject_id = e.subject_id"""

CAST_CODES_TO_TEXT_SQL = """
SELECT subject_id, CAST(event_type AS VARCHAR) AS event_type, event_date, sample_type, sample_anti_coagulant, sample_setting,
       CAST(sample_freezethaw AS VARCHAR) AS sample_freezethaw, CAST(sample_fasting AS VARCHAR) AS sample_fasting,
       case_control, CAST(icd_o AS VARCHAR) AS icd_o, CAST(data_id AS VARCHAR) AS data_id, dataset_filename, dataset_datatype
FROM sample_events"""

_PATHS_SQL = """(SELECT dataset_filename AS path FROM sample_events UNION SELECT source_file FROM olink_rows
                 UNION SELECT source_file FROM metabolon_samples UNION SELECT source_file FROM register_rows)"""

PARSE_LAKE_PATHS_SQL = f"""
SELECT path,
       CASE WHEN n IN (4, 5) THEN parts[2] END AS layer,
       CASE WHEN n IN (4, 5) THEN parts[3] END AS project,
       CASE WHEN n = 5 THEN parts[4] END AS dataset,
       parts[-1] AS file_name,
       CASE WHEN contains(parts[-1], '.') THEN regexp_replace(parts[-1], '\\.[^.]*$', '') ELSE parts[-1] END AS stem,
       (CASE WHEN contains(parts[-1], '.') THEN regexp_replace(parts[-1], '\\.[^.]*$', '') ELSE parts[-1] END) || '.ndjson' AS index_name
FROM (SELECT path, string_split(substr(path, 2), '/') AS parts, len(string_split(substr(path, 2), '/')) AS n
      FROM {_PATHS_SQL} WHERE path IS NOT NULL)"""

LIST_LAKE_FILES_SQL = """
SELECT path, count(*) AS n_rows FROM (
  SELECT source_file AS path FROM register_rows UNION ALL SELECT source_file FROM olink_rows
  UNION ALL SELECT source_file FROM metabolon_samples UNION ALL SELECT source_file FROM metabolon_cells
  UNION ALL SELECT source_file FROM analyte_annotations UNION ALL SELECT path FROM meta_files)
WHERE contains(regexp_extract(path, '([^/]*)$', 1), 'meta_') OR contains(regexp_extract(path, '([^/]*)$', 1), 'delivery')
GROUP BY 1"""

TERM_FILTER_EVENTS_SQL = """
SELECT subject_id, event_date, data_id, case_control FROM sample_events
WHERE dataset_filename = (SELECT min(dataset_filename) FROM sample_events)"""

WILDCARD_FILENAME_SEARCH_SQL = """
SELECT dataset_filename, count(*) AS n_events FROM sample_events
WHERE starts_with(dataset_filename, '/lake/1_bronze/x1/') GROUP BY 1"""

SEARCH_HITS_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY dataset_filename NULLS LAST, subject_id NULLS LAST, data_id NULLS LAST) AS INTEGER) AS hit,
       (SELECT count(*) FROM sample_events WHERE case_control = 'case') AS total, dataset_filename, subject_id, data_id
FROM sample_events WHERE case_control = 'case'
ORDER BY dataset_filename NULLS LAST, subject_id NULLS LAST, data_id NULLS LAST LIMIT 10"""

CURATE_SAMPLE_EVENTS_SQL = """
WITH f AS (SELECT min(source_file) AS source_file FROM olink_rows),
ids AS (SELECT SampleID AS data_id, row_number() OVER (ORDER BY first_line) AS k
        FROM (SELECT SampleID, min(line_no) AS first_line FROM olink_rows
              WHERE source_file = (SELECT source_file FROM f) AND NOT starts_with(SampleID, 'CONTROL') GROUP BY 1)),
m AS (SELECT *, row_number() OVER (ORDER BY subject_id) AS pos, count(*) OVER () AS cnt FROM individuals),
ev AS (SELECT subject_id, 1 AS set_no, pos, pos AS k, vip40_date AS d, vip40_freezethaw + 0 AS ft FROM m
       UNION ALL SELECT subject_id, 2, pos, cnt + pos, vip50_date, vip50_freezethaw + 1 FROM m)
SELECT subject_id, 'sample' AS event_type, d AS event_date, 'plasma' AS sample_type, 'EDTA' AS sample_anti_coagulant,
       'VIP' AS sample_setting, CAST(ft AS INTEGER) AS sample_freezethaw, 3 AS sample_fasting,
       CASE WHEN pos % 2 = 1 THEN 'case' ELSE 'control' END AS case_control,
       CASE WHEN pos % 2 = 1 THEN '9440' END AS icd_o, ids.data_id,
       (SELECT source_file FROM f) AS dataset_filename, 'olink' AS dataset_datatype, set_no
FROM ev LEFT JOIN ids USING (k)"""
