"""Assay jobs: typed protein measurements, study-sample ids, metabolite matrices, sampling, QC and links to events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import assays
from cohortlake.session import run_folder
from cohortlake.sources.lake_tables import Lake, write_table


def olink_typed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein-panel lines (read as text) typed into measurements and written as the long assay table."""
    typed = assays.olink_typed(Lake(spark, tables_dir).olink_rows)
    return write_table(typed, f"{run_folder(spark, 'olink_typed')}/typed")


def olink_study_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each protein file's study-sample ids in file order, controls excluded."""
    return assays.olink_study_ids(Lake(spark, tables_dir).olink_rows)


def metabolon_study_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metabolite workbook's study-sample names in sheet order, QC samples excluded."""
    return assays.metabolon_study_ids(Lake(spark, tables_dir).metabolon_samples)


def metabolon_matrix_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak area, batch-normalised and imputed values side by side per sample and analyte."""
    return assays.matrix_long(Lake(spark, tables_dir).metabolon_cells)


def metabolon_subset_assay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workbook's matrices cut to samples linked to events and analytes annotated in that workbook."""
    lake = Lake(spark, tables_dir)
    samples = lake.sample_events.filter(F.col("data_id").isNotNull()).select(
        F.col("dataset_filename").alias("source_file"), F.col("data_id").alias("PARENT_SAMPLE_NAME")
    )
    analytes = lake.analyte_annotations.select("source_file", "CHEM_ID")
    cut = assays.subset_assay(lake.metabolon_cells, samples, analytes)
    return cut.select("source_file", "sheet", "PARENT_SAMPLE_NAME", "CHEM_ID", "value")


def sample_keep_controls(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A seeded draw of ten study samples per protein file, keeping all their lines and every control line."""
    lake = Lake(spark, tables_dir)
    return assays.sample_keep_controls(lake.olink_rows, assays.file_seeds(lake.lake_datasets), n)


def olink_qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per protein plate: study samples, control lines, samples with warnings, missing values and lines."""
    return assays.olink_qc_summary(Lake(spark, tables_dir).olink_rows)


def cohort_olink_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sampled individual's protein measurements attached to their sample event."""
    lake = Lake(spark, tables_dir)
    return assays.olink_values_for_events(lake.sample_events, lake.olink_rows)


def cohort_metabolon_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sampled individual's imputed metabolite values, with analyte names, attached to their sample event."""
    lake = Lake(spark, tables_dir)
    return assays.metabolon_values_for_events(lake.sample_events, lake.metabolon_cells, lake.analyte_annotations)


def unlinked_sample_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report of sample events that do not link to a study sample; written as a table."""
    lake = Lake(spark, tables_dir)
    report = assays.unlinked_sample_events(lake.sample_events, lake.olink_rows, lake.metabolon_samples)
    return write_table(report, f"{run_folder(spark, 'unlinked_sample_events')}/report")


def unmeasured_study_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study samples of assay files that no sample event refers to."""
    lake = Lake(spark, tables_dir)
    return assays.unmeasured_study_samples(lake.sample_events, lake.olink_rows, lake.metabolon_samples)


def export_olink_csv2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein lines written back as ``;``-delimited text with decimal commas, one folder per source file.

    Returns ``(source_file, line_no, line)`` read back from the written files:
    each line as the text of its stored values, so the result is the round trip itself.
    """
    from cohortlake.sources.delimited import scan_olink_export, write_olink_export

    root = f"{run_folder(spark, 'olink_export')}/export"
    write_olink_export(assays.olink_lines(Lake(spark, tables_dir).olink_rows, by_file=True), root, by_file=True)
    back = scan_olink_export(spark, root)
    parts = [F.coalesce(F.col(f"`{c}`"), F.lit("NA")) for c in assays.OLINK_TEXT_COLUMNS]
    return back.select("source_file", F.col("line_no").cast("long").alias("line_no"), F.concat_ws(";", *parts).alias("line"))


_OLINK_LINES_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY SampleID) AS _r
                         FROM olink_rows) WHERE _r = 1)"""


def _num(c: str) -> str:
    return f"try_cast(replace(nullif(nullif(trim({c}), ''), 'NA'), ',', '.') AS DOUBLE)"


OLINK_TYPED_VALUES_SQL = f"""
SELECT source_file, line_no, SampleID, try_cast(nullif(nullif(trim("Index"), ''), 'NA') AS INTEGER) AS sample_index,
       OlinkID, UniProt, Assay, Panel, PlateID, QC_Warning,
       {_num('MissingFreq')} AS missing_freq, {_num('LOD')} AS lod, {_num('NPX')} AS npx,
       starts_with(SampleID, 'CONTROL') AS is_control
FROM {_OLINK_LINES_SQL}"""

OLINK_STUDY_IDS_SQL = """
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY first_line) AS INTEGER) AS position,
       SampleID, first_line
FROM (SELECT source_file, SampleID, min(line_no) AS first_line FROM olink_rows
      WHERE NOT starts_with(SampleID, 'CONTROL') GROUP BY 1, 2)"""

METABOLON_STUDY_IDS_SQL = """
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY row_no) AS INTEGER) AS position,
       PARENT_SAMPLE_NAME, row_no
FROM (SELECT DISTINCT source_file, PARENT_SAMPLE_NAME, row_no FROM metabolon_samples WHERE GROUP_NAME LIKE '%Block%')"""

METABOLON_MATRIX_LONG_SQL = """
SELECT source_file, PARENT_SAMPLE_NAME, CHEM_ID,
       max(CASE WHEN sheet = 'Peak Area Data' THEN value END) AS peak_area,
       max(CASE WHEN sheet = 'Batch-normalized Data' THEN value END) AS batch_normalized,
       max(CASE WHEN sheet = 'Batch-norm Imputed Data' THEN value END) AS imputed
FROM metabolon_cells
WHERE sheet IN ('Peak Area Data', 'Batch-normalized Data', 'Batch-norm Imputed Data')
GROUP BY 1, 2, 3"""

METABOLON_SUBSET_ASSAY_SQL = """
SELECT source_file, sheet, PARENT_SAMPLE_NAME, CHEM_ID, value FROM metabolon_cells c
WHERE EXISTS (SELECT 1 FROM sample_events e WHERE e.dataset_filename = c.source_file AND e.data_id = c.PARENT_SAMPLE_NAME)
  AND EXISTS (SELECT 1 FROM analyte_annotations a WHERE a.source_file = c.source_file AND a.CHEM_ID = c.CHEM_ID)"""

SAMPLE_KEEP_CONTROLS_SQL = f"""
WITH lines AS {_OLINK_LINES_SQL},
seeds AS (SELECT CASE WHEN dataset IS NULL THEN '/lake/1_bronze/' || project || '/' || filename
                      ELSE '/lake/1_bronze/' || project || '/' || dataset || '/' || filename END AS source_file, seed
          FROM lake_datasets WHERE seed IS NOT NULL),
ids AS (SELECT DISTINCT source_file, SampleID FROM lines WHERE NOT starts_with(SampleID, 'CONTROL')),
ranked AS (SELECT i.source_file, i.SampleID,
                  row_number() OVER (PARTITION BY i.source_file ORDER BY md5(CAST(s.seed AS VARCHAR) || ':' || i.SampleID), i.SampleID) AS r
           FROM ids i JOIN seeds s ON s.source_file = i.source_file)
SELECT l.source_file, l.line_no, l.SampleID, starts_with(l.SampleID, 'CONTROL') AS is_control
FROM lines l
WHERE starts_with(l.SampleID, 'CONTROL')
   OR EXISTS (SELECT 1 FROM ranked r WHERE r.r <= 10 AND r.source_file = l.source_file AND r.SampleID = l.SampleID)"""

OLINK_QC_SUMMARY_SQL = f"""
SELECT source_file, PlateID,
       count(DISTINCT CASE WHEN NOT starts_with(SampleID, 'CONTROL') THEN SampleID END) AS n_study,
       count(*) FILTER (WHERE starts_with(SampleID, 'CONTROL')) AS n_control_lines,
       count(DISTINCT CASE WHEN QC_Warning = 'Warning' THEN SampleID END) AS n_warning_samples,
       count(*) FILTER (WHERE NPX IS NULL OR trim(NPX) IN ('', 'NA')) AS n_missing_npx,
       count(*) AS n_lines
FROM {_OLINK_LINES_SQL} GROUP BY 1, 2"""

COHORT_OLINK_VALUES_SQL = f"""
SELECT e.subject_id, e.event_date, e.dataset_filename, e.data_id, l.OlinkID, l.Assay, l.line_no, {_num('l.NPX')} AS npx
FROM (SELECT DISTINCT * FROM sample_events WHERE dataset_datatype = 'olink') e
JOIN {_OLINK_LINES_SQL} l ON l.source_file = e.dataset_filename AND l.SampleID = e.data_id"""

COHORT_METABOLON_VALUES_SQL = """
SELECT e.subject_id, e.event_date, e.dataset_filename, e.data_id, c.CHEM_ID, a.CHEMICAL_NAME AS chemical_name, c.value
FROM (SELECT DISTINCT * FROM sample_events WHERE dataset_datatype = 'metabolon') e
JOIN metabolon_cells c ON c.source_file = e.dataset_filename AND c.PARENT_SAMPLE_NAME = e.data_id
     AND c.sheet = 'Batch-norm Imputed Data'
LEFT JOIN (SELECT DISTINCT ON (source_file, CHEM_ID) source_file, CHEM_ID, CHEMICAL_NAME FROM analyte_annotations) a
     ON a.source_file = c.source_file AND a.CHEM_ID = c.CHEM_ID"""

_STUDY_IDS_SQL = """(SELECT DISTINCT source_file, SampleID AS sample_id, 'olink' AS data_type FROM olink_rows
                      WHERE NOT starts_with(SampleID, 'CONTROL')
                      UNION
                      SELECT DISTINCT source_file, PARENT_SAMPLE_NAME, 'metabolon' FROM metabolon_samples
                      WHERE GROUP_NAME LIKE '%Block%')"""

UNLINKED_SAMPLE_EVENTS_SQL = f"""
WITH ev AS (SELECT DISTINCT subject_id, dataset_filename, data_id FROM sample_events),
files AS (SELECT source_file FROM olink_rows UNION SELECT source_file FROM metabolon_samples),
ids AS {_STUDY_IDS_SQL}
SELECT subject_id, dataset_filename, data_id,
       CASE WHEN data_id IS NULL THEN 'no_data_id'
            WHEN dataset_filename NOT IN (SELECT source_file FROM files) THEN 'no_file'
            ELSE 'not_in_file' END AS reason
FROM ev
WHERE data_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM ids WHERE ids.source_file = ev.dataset_filename AND ids.sample_id = ev.data_id)"""

UNMEASURED_STUDY_SAMPLES_SQL = f"""
SELECT source_file, sample_id, data_type FROM {_STUDY_IDS_SQL} s
WHERE NOT EXISTS (SELECT 1 FROM sample_events e WHERE e.dataset_filename = s.source_file AND e.data_id = s.sample_id)"""

EXPORT_OLINK_CSV2_SQL = f"""
SELECT source_file, line_no, concat_ws(';', {', '.join(f"coalesce({c}, 'NA')" if c != 'Index' else "coalesce(\"Index\", 'NA')" for c in assays.OLINK_TEXT_COLUMNS)}) AS line
FROM {_OLINK_LINES_SQL}"""
