"""Register jobs: typing deliveries, quarantining bad cells, merging into the current register, silver events.

Each job takes ``(spark, tables_dir)``. Jobs that keep tables write them below
the session's shared work folder (``spark.checkpoint.dir``) and return what
they stored, read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import body_mass_index, reanchor_dates as reanchor
from cohortlake.operators import register as reg
from cohortlake.operators.assembly import assemble
from cohortlake.operators.events import (
    HEALTH_COLUMNS,
    QUESTIONNAIRE_COLUMNS,
    REGISTER_FILENAME,
    health_events,
    questionnaire_events,
    union_events,
)
from cohortlake.operators.tables import enrich_left, first_n_per_group
from cohortlake.session import run_folder
from cohortlake.sources.bulk import encode_document, write_bulk_ndjson
from cohortlake.sources.delimited import write_tsv
from cohortlake.sources.lake_tables import Lake, replace_partitions, write_table

#: Parts of the current register; a merge replaces those that hold its visits. A table keeps the number it was made with.
REGISTER_BUCKETS = 16


def _current(spark: SparkSession, tables_dir: str, columns=reg.REGISTER_COLUMNS) -> DataFrame:
    return reg.current_register(Lake(spark, tables_dir).register_rows, columns)


def ingest_register_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw register line typed by column name, with file and line lineage; written as a typed table."""
    typed = reg.type_register(Lake(spark, tables_dir).register_rows)
    return write_table(typed, f"{run_folder(spark, 'register_typed')}/typed")


def register_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose raw value fails its column type; the typed rows are still written, with nulls."""
    raw = Lake(spark, tables_dir).register_rows
    out = run_folder(spark, "register_quarantine")
    write_table(reg.type_register(raw), f"{out}/typed")
    return write_table(reg.register_quarantine(raw), f"{out}/quarantine")


def read_register(spark: SparkSession, root: str) -> DataFrame | None:
    """The current register table at ``root``, or None before the first delivery."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_register(raw: DataFrame, root: str, buckets: int = REGISTER_BUCKETS) -> DataFrame:
    """Merge delivery lines into the current register table at ``root``, by pat_code.

    The table is partitioned by a hash of the visit code, and only the parts that the
    delivery touches are read and replaced. A delivery may come in several parts:
    every line counts, in whatever order, and merging a line again changes nothing,
    since the latest line of a visit wins.
    """
    spark = raw.sparkSession
    typed = reg.type_register(raw).filter(F.col("pat_code").isNotNull()).withColumn("bucket", F.pmod(F.xxhash64("pat_code"), F.lit(buckets)).cast("int"))
    current = read_register(spark, root)
    if current is not None:
        touched = [r["bucket"] for r in typed.select("bucket").distinct().collect()]
        typed = current.filter(F.col("bucket").isin(touched)).unionByName(typed)
    cols = [c for c in reg.REGISTER_COLUMNS if c != "pat_code"]
    merged = reg.latest_per_key(typed, "pat_code", ("file_mtime", "source_file", "line_no"), [*cols, "bucket"]).select(*typed.columns)
    if current is not None:  # stored apart first, as the table isn't replaced while it is read
        merged = write_table(merged, run_folder(spark, "register_merge"))
    replace_partitions(merged.hint("rebalance", F.col("bucket")), root, ["bucket"])
    return spark.read.parquet(root)


def register_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current register: one typed row per visit code, later deliveries correcting earlier ones."""
    root = f"{run_folder(spark, 'register_current')}/current"
    merged = merge_register(Lake(spark, tables_dir).register_rows, root)
    return merged.select(*reg.REGISTER_COLUMNS, "source_file", "line_no")


def infer_register_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each register column's type as guessed from all delivered values."""
    return reg.infer_column_types(Lake(spark, tables_dir).register_rows)


def curate_health_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver health events, one per current visit; written as TSV (NA for null) and as a typed table."""
    events = health_events(_current(spark, tables_dir)).select(*HEALTH_COLUMNS)
    out = run_folder(spark, "silver_health_events")
    stored = write_table(events, f"{out}/typed")
    write_tsv(stored.withColumnsRenamed({"dataset_filename": "dataset.filename", "dataset_datatype": "dataset.datatype"}),
              f"{out}/meta_event_health.tsv")
    return stored


def curate_questionnaire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver questionnaire events, one per current visit; written as TSV and as gold bulk documents."""
    events = questionnaire_events(_current(spark, tables_dir)).select(*QUESTIONNAIRE_COLUMNS)
    out = run_folder(spark, "silver_questionnaire_events")
    stored = write_table(events, f"{out}/typed")
    dotted = stored.withColumnsRenamed({"dataset_filename": "dataset.filename", "dataset_datatype": "dataset.datatype"})
    write_tsv(dotted, f"{out}/meta_event_questionnaire.tsv")
    docs = dotted.select(F.lit("register--questionnaire--events").alias("_index"), encode_document(dotted).alias("doc"))
    write_bulk_ndjson(docs, f"{out}/gold")
    return stored


def union_all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health, questionnaire and sample events appended by column name."""
    lake = Lake(spark, tables_dir)
    cur = reg.current_register(lake.register_rows, ("subject_id", "delproj", "pdatum", "q_date"))
    return union_events(cur, lake.sample_events)


def first_n_per_subcohort(spark: SparkSession, tables_dir: str, quotas: dict[str, int] | None = None) -> DataFrame:
    """The first visits of each sub-cohort by visit date, up to its quota (VIP 90, MA 5, MO 5)."""
    cur = _current(spark, tables_dir, ("subject_id", "delproj", "pdatum"))
    picked = first_n_per_group(cur, "delproj", quotas or reg.SUBCOHORT_QUOTAS, [F.asc_nulls_last("pdatum"), F.asc("pat_code")])
    return picked.select("delproj", F.col("rank").cast("int").alias("rank"), "pat_code", "subject_id", "pdatum")


def register_bmi_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body mass index recomputed from weight and height beside the delivered value."""
    cur = _current(spark, tables_dir, ("weight", "height", "bmi"))
    computed = body_mass_index("weight", "height")
    return cur.select(
        "pat_code", "weight", "height",
        computed.alias("bmi_computed"),
        F.col("bmi").alias("bmi_delivered"),
        F.abs(computed - F.col("bmi")).alias("abs_diff"),
    )


def reanchor_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questionnaire dates moved onto each individual's age-40 visit date, keeping the day distance."""
    cur = _current(spark, tables_dir, ("subject_id", "pdatum", "q_date"))
    ind = Lake(spark, tables_dir).individuals.select("subject_id", F.col("vip40_date").alias("new_anchor"))
    joined = cur.join(ind, "subject_id", "inner")
    offset, new_q = reanchor("pdatum", "q_date", "new_anchor")
    return joined.select("pat_code", "pdatum", "q_date", "new_anchor", offset.alias("offset_days"), new_q.alias("new_q_date"))


def enrich_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference weight (age-50 visit) and height brought into each current visit by individual."""
    cur = _current(spark, tables_dir, ("subject_id", "delproj", "weight", "height"))
    ind = Lake(spark, tables_dir).individuals
    out = enrich_left(cur, ind, "subject_id", {"ref_weight": "vip50_weight", "ref_height": "height"})
    return out.select("pat_code", "subject_id", "delproj", "weight", "height", "ref_weight", "ref_height")


def assemble_register(spark: SparkSession, tables_dir: str, quotas: dict[str, int] | None = None) -> DataFrame:
    """Build a register of visits from reference individuals; see ``operators.assembly``."""
    lake = Lake(spark, tables_dir)
    return assemble(lake.individuals, reg.current_register(lake.register_rows), quotas)


# SQL statements of the register jobs, over the raw register lines.
def _typed_sql(c: str) -> str:
    kind = reg.REGISTER_TYPES[c]
    t = f"nullif(nullif(trim({c}), ''), 'NA')"
    if kind == "double":
        return f"try_cast(replace({t}, ',', '.') AS DOUBLE)"
    if kind == "date":
        return f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({t} AS DATE) END"
    if kind == "int":
        return f"try_cast({t} AS INTEGER)"
    return t


TYPED_REGISTER_SQL = "SELECT source_file, line_no, " + ", ".join(f"{_typed_sql(c)} AS {c}" for c in reg.REGISTER_COLUMNS) + ", file_mtime FROM register_rows"

INGEST_REGISTER_TYPED_SQL = TYPED_REGISTER_SQL

CURRENT_TYPED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT t.*, row_number() OVER (PARTITION BY pat_code ORDER BY file_mtime DESC, source_file DESC, line_no DESC) AS rn
  FROM ({TYPED_REGISTER_SQL}) t WHERE pat_code IS NOT NULL) WHERE rn = 1"""

REGISTER_UPSERT_LATEST_SQL = f"SELECT * EXCLUDE (file_mtime) FROM ({CURRENT_TYPED_SQL})"

CURATE_HEALTH_EVENTS_SQL = f"""
SELECT subject_id, pat_code, sex, height, weight, bmi, delproj AS event_setting, pdatum AS event_date,
       fasta_prov AS event_fasting, midja, skol, skol_mo, hdl, ldl, stg, stg_mo, blods0, blods2,
       'health,sample' AS event_type, 'plasma' AS sample_type, 'EDTA' AS sample_anti_coagulant,
       '{REGISTER_FILENAME}' AS dataset_filename, 'register' AS dataset_datatype
FROM ({CURRENT_TYPED_SQL})"""

CURATE_QUESTIONNAIRE_EVENTS_SQL = f"""
SELECT subject_id, pat_code, sex, delproj AS event_setting, enk, fasta_enk, q_date AS event_date,
       CAST(sambo AS VARCHAR) AS sambo, 'questionnaire' AS event_type,
       '{REGISTER_FILENAME}' AS dataset_filename, 'register' AS dataset_datatype
FROM ({CURRENT_TYPED_SQL})"""

UNION_ALL_EVENTS_SQL = f"""
WITH cur AS ({CURRENT_TYPED_SQL})
SELECT subject_id, pat_code, 'health,sample' AS event_type, pdatum AS event_date, delproj AS event_setting,
       NULL AS sample_setting, NULL AS case_control, NULL AS data_id,
       '{REGISTER_FILENAME}' AS dataset_filename, 'register' AS dataset_datatype FROM cur
UNION ALL
SELECT subject_id, pat_code, 'questionnaire', q_date, delproj, NULL, NULL, NULL, '{REGISTER_FILENAME}', 'register' FROM cur
UNION ALL
SELECT subject_id, NULL, event_type, event_date, NULL, sample_setting, case_control, data_id, dataset_filename, dataset_datatype
FROM sample_events"""

FIRST_N_PER_SUBCOHORT_SQL = f"""
SELECT delproj, rank, pat_code, subject_id, pdatum FROM (
  SELECT *, row_number() OVER (PARTITION BY delproj ORDER BY pdatum ASC NULLS LAST, pat_code ASC) AS rank
  FROM ({CURRENT_TYPED_SQL}) WHERE delproj IN ('VIP', 'MA', 'MO'))
WHERE rank <= CASE delproj WHEN 'VIP' THEN 90 ELSE 5 END"""

REGISTER_BMI_CHECK_SQL = f"""
SELECT pat_code, weight, height,
       CASE WHEN height <> 0 THEN weight / ((height / 100) * (height / 100)) END AS bmi_computed,
       bmi AS bmi_delivered,
       abs(CASE WHEN height <> 0 THEN weight / ((height / 100) * (height / 100)) END - bmi) AS abs_diff
FROM ({CURRENT_TYPED_SQL})"""

REANCHOR_DATES_SQL = f"""
SELECT pat_code, pdatum, q_date, i.vip40_date AS new_anchor,
       CAST(pdatum - q_date AS INTEGER) AS offset_days,
       CAST(i.vip40_date + CAST(pdatum - q_date AS INTEGER) AS DATE) AS new_q_date
FROM ({CURRENT_TYPED_SQL}) c JOIN individuals i ON i.subject_id = c.subject_id"""

ENRICH_REGISTER_SQL = f"""
SELECT pat_code, c.subject_id, delproj, weight, c.height, i.vip50_weight AS ref_weight, i.height AS ref_height
FROM ({CURRENT_TYPED_SQL}) c LEFT JOIN individuals i ON i.subject_id = c.subject_id"""

_CELLS_CTE = ("r AS (SELECT source_file, line_no, " + ", ".join(reg.REGISTER_COLUMNS) + " FROM register_rows), "
              "cells AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (v FOR col_name IN (" + ", ".join(reg.REGISTER_COLUMNS) + ")))")

INFER_REGISTER_COLUMN_TYPES_SQL = f"""
WITH {_CELLS_CTE},
c AS (SELECT col_name, nullif(nullif(trim(v), ''), 'NA') AS t FROM cells),
k AS (SELECT col_name, t,
             regexp_full_match(t, '-?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL AS is_int,
             regexp_full_match(t, '-?[0-9]+([.][0-9]+)?') AS is_double,
             regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(t AS DATE) IS NOT NULL AS is_date
      FROM c)
SELECT col_name AS "column",
       CASE WHEN count(t) = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE t IS NOT NULL AND NOT is_int) = 0 THEN 'int'
            WHEN count(*) FILTER (WHERE t IS NOT NULL AND NOT is_int AND NOT is_double) = 0 THEN 'double'
            WHEN count(*) FILTER (WHERE t IS NOT NULL AND NOT is_date) = 0 THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(t) AS n_values, count(*) - count(t) AS n_missing
FROM k GROUP BY 1"""


def _fails_sql(c: str) -> str:
    kind = reg.REGISTER_TYPES[c]
    if kind == "double":
        return "try_cast(replace(t, ',', '.') AS DOUBLE) IS NULL"
    if kind == "date":
        return "NOT coalesce(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(t AS DATE) IS NOT NULL, false)"
    if kind == "int":
        return "try_cast(t AS INTEGER) IS NULL"
    return "false"


REGISTER_QUARANTINE_SQL = f"""
WITH {_CELLS_CTE},
c AS (SELECT source_file, line_no, col_name, v, nullif(nullif(trim(v), ''), 'NA') AS t FROM cells)
SELECT source_file, line_no, col_name AS "column", v AS raw_value FROM c
WHERE (t IS NOT NULL AND CASE col_name {' '.join(f"WHEN '{c}' THEN {_fails_sql(c)}" for c in reg.REGISTER_COLUMNS)} END)
   OR (col_name = 'pdatum' AND (v IS NULL OR trim(v) = ''))"""
