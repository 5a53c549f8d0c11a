"""Cohort questions over the whole lake: dataset sizes, members, overlaps, repeat visits.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The lake's
events are every sample event plus two events (health and questionnaire) per
visit of the current register. The ``*_SQL`` constants state the same results
in plain SQL over the lake's tables, for checking the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import cohorts
from cohortlake.operators.events import lake_events
from cohortlake.operators.register import current_register
from cohortlake.sources.lake_tables import Lake


def lake_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow lake-wide event table (subject_id, event_date, dataset_filename, event_setting)."""
    lake = Lake(spark, tables_dir)
    reg = current_register(lake.register_rows, ("subject_id", "delproj", "pdatum", "q_date"))
    return lake_events(reg, lake.sample_events)


def dataset_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset file of the lake with its number of event documents, largest first."""
    return cohorts.dataset_file_counts(lake_event_table(spark, tables_dir))


def individuals_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every individual of every dataset file, with their number of event documents there."""
    return cohorts.individuals_per_dataset(lake_event_table(spark, tables_dir))


def dataset_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of datasets sharing individuals: both sizes and the number shared."""
    return cohorts.dataset_overlap(lake_event_table(spark, tables_dir))


def repeat_individuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individuals with events on two or more dates anywhere in the lake."""
    return cohorts.repeat_individuals(lake_event_table(spark, tables_dir))


def individual_event_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each individual's events, datasets and date span; reference individuals without events included."""
    return cohorts.individual_timeline(lake_event_table(spark, tables_dir), Lake(spark, tables_dir).individuals)


def approx_individuals_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct individuals per sampled dataset file."""
    return cohorts.approx_individuals_per_dataset(Lake(spark, tables_dir).sample_events)


def approx_dataset_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated shared individuals for every pair of sampled datasets."""
    return cohorts.approx_dataset_overlap(Lake(spark, tables_dir).sample_events)


def dataset_case_control_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, controls and others among the individuals of each sampled dataset."""
    return cohorts.case_control_counts(Lake(spark, tables_dir).sample_events)


def subcohort_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, individuals and date span per sub-cohort of the current register."""
    reg = current_register(Lake(spark, tables_dir).register_rows, ("subject_id", "delproj", "pdatum"))
    return cohorts.subcohort_visit_counts(reg.withColumn("subject_id", F.trim("subject_id")))


# The current register and the lake's events, in SQL.
CURRENT_REGISTER_CTE = """
current_register AS (
  SELECT * FROM (
    SELECT r.*, trim(pat_code) AS pc,
           row_number() OVER (PARTITION BY trim(pat_code)
                              ORDER BY file_mtime DESC, source_file DESC, line_no DESC) AS rn
    FROM register_rows r) WHERE rn = 1
)"""

LAKE_EVENTS_CTE = CURRENT_REGISTER_CTE + """,
lake_events AS (
  SELECT trim(subject_id) AS subject_id, event_date, dataset_filename, sample_setting AS event_setting
  FROM sample_events
  UNION ALL
  SELECT nullif(nullif(trim(subject_id), ''), 'NA'),
         CASE WHEN regexp_full_match(trim(pdatum), '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(trim(pdatum) AS DATE) END,
         '/lake/1_bronze/register/register_delivery_*.tsv', nullif(nullif(trim(delproj), ''), 'NA')
  FROM current_register
  UNION ALL
  SELECT nullif(nullif(trim(subject_id), ''), 'NA'),
         CASE WHEN regexp_full_match(trim(q_date), '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(trim(q_date) AS DATE) END,
         '/lake/1_bronze/register/register_delivery_*.tsv', nullif(nullif(trim(delproj), ''), 'NA')
  FROM current_register
)"""

DATASET_FILE_COUNTS_SQL = "WITH " + LAKE_EVENTS_CTE + """
SELECT dataset_filename, count(*) AS doc_count FROM lake_events
WHERE dataset_filename IS NOT NULL GROUP BY 1"""

INDIVIDUALS_PER_DATASET_SQL = "WITH " + LAKE_EVENTS_CTE + """
SELECT dataset_filename, subject_id, count(*) AS doc_count FROM lake_events
WHERE dataset_filename IS NOT NULL AND subject_id IS NOT NULL GROUP BY 1, 2"""

DATASET_OVERLAP_SQL = "WITH " + LAKE_EVENTS_CTE + """,
m AS (SELECT DISTINCT dataset_filename AS d, subject_id AS s FROM lake_events
      WHERE dataset_filename IS NOT NULL AND subject_id IS NOT NULL),
n AS (SELECT d, count(*) AS n FROM m GROUP BY d)
SELECT a.d AS dataset_a, b.d AS dataset_b, na.n AS n_a, nb.n AS n_b, count(*) AS n_shared
FROM m a JOIN m b ON a.s = b.s AND a.d < b.d
JOIN n na ON na.d = a.d JOIN n nb ON nb.d = b.d
GROUP BY 1, 2, 3, 4"""

REPEAT_INDIVIDUALS_SQL = "WITH " + LAKE_EVENTS_CTE + """
SELECT subject_id, count(DISTINCT event_date) AS n_dates, min(event_date) AS first_date, max(event_date) AS last_date
FROM lake_events WHERE subject_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT event_date) >= 2"""

INDIVIDUAL_EVENT_TIMELINE_SQL = "WITH " + LAKE_EVENTS_CTE + """,
per AS (SELECT subject_id, count(*) AS n_events, count(DISTINCT dataset_filename) AS n_datasets,
               min(event_date) AS first_date, max(event_date) AS last_date
        FROM lake_events WHERE subject_id IS NOT NULL GROUP BY 1)
SELECT coalesce(p.subject_id, i.subject_id) AS subject_id, coalesce(n_events, 0) AS n_events,
       coalesce(n_datasets, 0) AS n_datasets, first_date, last_date, i.subject_id IS NOT NULL AS in_reference
FROM per p FULL OUTER JOIN (SELECT DISTINCT subject_id FROM individuals) i ON p.subject_id = i.subject_id"""

DATASET_CASE_CONTROL_COUNTS_SQL = """
SELECT dataset_filename,
       count(DISTINCT CASE WHEN case_control = 'case' THEN subject_id END) AS n_case,
       count(DISTINCT CASE WHEN case_control = 'control' THEN subject_id END) AS n_control,
       count(DISTINCT CASE WHEN case_control IS NULL OR case_control NOT IN ('case', 'control') THEN subject_id END) AS n_other,
       count(*) AS n_rows
FROM sample_events GROUP BY 1"""

SUBCOHORT_VISIT_COUNTS_SQL = "WITH " + CURRENT_REGISTER_CTE + """
SELECT nullif(nullif(trim(delproj), ''), 'NA') AS delproj, count(*) AS n_visits,
       count(DISTINCT nullif(nullif(trim(subject_id), ''), 'NA')) AS n_individuals,
       min(CASE WHEN regexp_full_match(trim(pdatum), '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(trim(pdatum) AS DATE) END) AS first_date,
       max(CASE WHEN regexp_full_match(trim(pdatum), '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(trim(pdatum) AS DATE) END) AS last_date
FROM current_register GROUP BY 1"""


def dataset_terms(spark: SparkSession, tables_dir: str, size: int | None = None) -> DataFrame:
    """Dataset files by their number of event documents, then name; only the first ``size`` if given."""
    return cohorts.terms_agg(lake_event_table(spark, tables_dir), "dataset_filename", size)


def top_individuals_per_dataset(spark: SparkSession, tables_dir: str, size: int | None = None) -> DataFrame:
    """Individuals of each dataset file ranked by their number of documents, then id; only the first ``size`` if given."""
    from pyspark.sql import Window

    per = cohorts.individuals_per_dataset(lake_event_table(spark, tables_dir))
    w = Window.partitionBy("dataset_filename").orderBy(F.desc("doc_count"), F.asc("subject_id"))
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked if size is None else ranked.filter(F.col("rank") <= size)


DATASET_TERMS_SQL = "WITH " + LAKE_EVENTS_CTE + """
SELECT dataset_filename AS key, count(*) AS doc_count FROM lake_events WHERE dataset_filename IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1"""

TOP_INDIVIDUALS_PER_DATASET_SQL = "WITH " + LAKE_EVENTS_CTE + """
SELECT dataset_filename, subject_id, count(*) AS doc_count,
       row_number() OVER (PARTITION BY dataset_filename ORDER BY count(*) DESC, subject_id) AS rank
FROM lake_events WHERE dataset_filename IS NOT NULL AND subject_id IS NOT NULL GROUP BY 1, 2"""
