"""Assay files: protein-panel exports (long, one line per sample and protein) and metabolite workbooks.

Protein exports arrive as text lines ``(source_file, line_no, ...)``; a line
repeated with the same file and number is a copy and counts once. Metabolite
workbooks arrive as their sample sheet (one row per sample) and three matrix
sheets (one row per cell).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import bronze_path, clean_text, parse_decimal, parse_int
from cohortlake.operators.ordinal import ordinal
from cohortlake.sources.lake_tables import ROWS_PER_TASK, brought_together

OLINK_TEXT_COLUMNS = (
    "SampleID", "Index", "OlinkID", "UniProt", "Assay", "MissingFreq", "Panel", "Panel_Version", "PlateID",
    "QC_Warning", "LOD", "NPX", "Normalization",
)
CONTROL_PREFIX = "CONTROL"
STUDY_GROUP_MARK = "Block"
# Matrix sheets of a metabolite workbook, and the column each becomes in the long table.
METABOLON_SHEETS = {
    "Peak Area Data": "peak_area",
    "Batch-normalized Data": "batch_normalized",
    "Batch-norm Imputed Data": "imputed",
}
IMPUTED_SHEET = "Batch-norm Imputed Data"


def is_control(sample_id: str | Column = "SampleID") -> Column:
    """QC control samples: the id starts with ``CONTROL`` (case-sensitive)."""
    c = F.col(sample_id) if isinstance(sample_id, str) else sample_id
    return c.startswith(CONTROL_PREFIX)


def olink_lines(rows: DataFrame, by_file: bool = False) -> DataFrame:
    """Distinct ``(source_file, line_no)`` lines; copies of a line count once.

    Copies are rare, so lines are brought together before they are compared: looking
    for copies in each input split first would hold and sort whole splits in memory.
    With ``by_file`` each file's lines come out together and in order, in one task for
    every ``ROWS_PER_TASK`` of them.
    """
    if not by_file:
        return brought_together(rows, "source_file", "line_no").dropDuplicates(["source_file", "line_no"])
    n_ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = rows.withColumn("_part", F.floor(F.col("line_no") / ROWS_PER_TASK)).repartitionByRange(n_ranges, "source_file", "_part")
    return parts.dropDuplicates(["source_file", "_part", "line_no"]).sortWithinPartitions("source_file", "_part", "line_no").drop("_part")


def olink_typed(rows: DataFrame) -> DataFrame:
    """Typed protein measurements, one per distinct line; decimal commas read as points."""
    return olink_lines(rows).select(
        "source_file", "line_no", "SampleID",
        parse_int("Index").alias("sample_index"),
        "OlinkID", "UniProt", "Assay", "Panel", "PlateID", "QC_Warning",
        parse_decimal("MissingFreq").alias("missing_freq"),
        parse_decimal("LOD").alias("lod"),
        parse_decimal("NPX").alias("npx"),
        is_control("SampleID").alias("is_control"),
    )


def olink_study_ids(rows: DataFrame) -> DataFrame:
    """Study-sample ids of each protein file in file order: ``(source_file, position, SampleID, first_line)``."""
    firsts = (
        rows.filter(~is_control("SampleID"))
        .groupBy("source_file", "SampleID")
        .agg(F.min("line_no").alias("first_line"))
    )
    return ordinal(firsts, ["source_file"], ["first_line", "SampleID"], "position").select(
        "source_file", "position", "SampleID", "first_line"
    )


def metabolon_study_rows(samples: DataFrame) -> DataFrame:
    """Study rows of the sample sheets: GROUP_NAME contains ``Block``; null GROUP_NAME is left out."""
    return samples.dropDuplicates(["source_file", "row_no"]).filter(F.col("GROUP_NAME").contains(STUDY_GROUP_MARK))


def metabolon_study_ids(samples: DataFrame) -> DataFrame:
    """Study-sample names of each workbook in sheet order: ``(source_file, position, PARENT_SAMPLE_NAME, row_no)``."""
    study = metabolon_study_rows(samples).select("source_file", "PARENT_SAMPLE_NAME", "row_no")
    return ordinal(study, ["source_file"], ["row_no", "PARENT_SAMPLE_NAME"], "position").select(
        "source_file", "position", "PARENT_SAMPLE_NAME", "row_no"
    )


def study_ids(olink_rows: DataFrame, metabolon_samples: DataFrame) -> DataFrame:
    """Distinct ``(source_file, sample_id, data_type)`` study samples of every assay file."""
    ol = olink_rows.filter(~is_control("SampleID")).select(
        "source_file", F.col("SampleID").alias("sample_id"), F.lit("olink").alias("data_type")
    )
    mb = metabolon_study_rows(metabolon_samples).select(
        "source_file", F.col("PARENT_SAMPLE_NAME").alias("sample_id"), F.lit("metabolon").alias("data_type")
    )
    return ol.unionByName(mb).distinct()


def matrix_long(cells: DataFrame) -> DataFrame:
    """The three matrix sheets side by side: one row per (file, sample, analyte) present in any sheet.

    The sheets of a file are stored one after another, so their cells are brought
    together first: few could be joined within an input split.
    """
    key = ["source_file", "PARENT_SAMPLE_NAME", "CHEM_ID"]
    aggs = [F.max(F.when(F.col("sheet") == name, F.col("value"))).alias(col) for name, col in METABOLON_SHEETS.items()]
    return (
        brought_together(cells, *key)
        .filter(F.col("sheet").isin(list(METABOLON_SHEETS)))
        .groupBy(*key)
        .agg(*aggs)
    )


def subset_assay(cells: DataFrame, samples: DataFrame, analytes: DataFrame) -> DataFrame:
    """Cut every workbook's matrices to kept samples and kept analytes of that workbook.

    ``samples``: ``(source_file, PARENT_SAMPLE_NAME)``; ``analytes``: ``(source_file, CHEM_ID)``.
    Both are semi joins, so every sheet keeps the same samples and analytes.
    """
    return (
        cells.join(samples.distinct(), ["source_file", "PARENT_SAMPLE_NAME"], "left_semi")
        .join(analytes.distinct(), ["source_file", "CHEM_ID"], "left_semi")
    )


def sample_keep_controls(rows: DataFrame, seeds: DataFrame, n: int = 10) -> DataFrame:
    """Per file, the ``n`` study ids ranked first by MD5 of ``'<seed>:<id>'`` plus every control line.

    ``seeds``: ``(source_file, seed)``. The ranking is a hash, so it is the same
    under any partitioning and in any engine. The per-file top ``n`` is a
    window with a literal bound, which Spark limits inside each partition
    before the shuffle.
    """
    lines = olink_lines(rows)
    ids = lines.filter(~is_control("SampleID")).select("source_file", "SampleID").distinct()
    keyed = ids.join(seeds, "source_file", "inner").withColumn(
        "_h", F.md5(F.concat(F.col("seed").cast("string"), F.lit(":"), F.col("SampleID")))
    )
    w = Window.partitionBy("source_file").orderBy("_h", "SampleID")
    chosen = keyed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select("source_file", "SampleID")
    # control lines are kept as they are and never enter the join: one pooled
    # control can hold a large share of all lines
    controls = lines.filter(is_control("SampleID"))
    study = lines.filter(~is_control("SampleID")).join(chosen, ["source_file", "SampleID"], "left_semi")
    return controls.unionByName(study).select("source_file", "line_no", "SampleID", is_control("SampleID").alias("is_control"))


def file_seeds(datasets: DataFrame) -> DataFrame:
    """``(source_file, seed)`` from the lake settings: the dataset's bronze path and its sampling seed."""
    return datasets.filter(F.col("seed").isNotNull()).select(
        bronze_path("project", "dataset", "filename").alias("source_file"), "seed"
    )


def olink_qc_summary(rows: DataFrame) -> DataFrame:
    """Per (file, plate): study samples, control lines, samples with warnings, missing NPX, lines."""
    ctl = is_control("SampleID")
    return olink_lines(rows).groupBy("source_file", "PlateID").agg(
        F.count_distinct(F.when(~ctl, F.col("SampleID"))).alias("n_study"),
        F.count_if(ctl).alias("n_control_lines"),
        F.count_distinct(F.when(F.col("QC_Warning") == "Warning", F.col("SampleID"))).alias("n_warning_samples"),
        F.count_if(clean_text("NPX").isNull()).alias("n_missing_npx"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def olink_values_for_events(events: DataFrame, rows: DataFrame) -> DataFrame:
    """Protein measurements of each distinct protein-panel sample event, matched on file and sample id."""
    ev = events.filter(F.col("dataset_datatype") == "olink").distinct()
    lines = olink_lines(rows).select(
        F.col("source_file").alias("dataset_filename"), F.col("SampleID").alias("data_id"),
        "OlinkID", "Assay", "line_no", parse_decimal("NPX").alias("npx"),
    )
    return ev.join(lines, ["dataset_filename", "data_id"], "inner").select(
        "subject_id", "event_date", "dataset_filename", "data_id", "OlinkID", "Assay", "line_no", "npx"
    )


def metabolon_values_for_events(events: DataFrame, cells: DataFrame, annotations: DataFrame) -> DataFrame:
    """Imputed metabolite values of each distinct metabolite sample event, with analyte names."""
    ev = events.filter(F.col("dataset_datatype") == "metabolon").distinct()
    imputed = cells.filter(F.col("sheet") == IMPUTED_SHEET).select(
        F.col("source_file").alias("dataset_filename"), F.col("PARENT_SAMPLE_NAME").alias("data_id"), "CHEM_ID", "value"
    )
    names = annotations.select(
        F.col("source_file").alias("dataset_filename"), "CHEM_ID", F.col("CHEMICAL_NAME").alias("chemical_name")
    ).dropDuplicates(["dataset_filename", "CHEM_ID"])
    return (
        ev.join(imputed, ["dataset_filename", "data_id"], "inner")
        .join(names, ["dataset_filename", "CHEM_ID"], "left")
        .select("subject_id", "event_date", "dataset_filename", "data_id", "CHEM_ID", "chemical_name", "value")
    )


def unlinked_sample_events(events: DataFrame, olink_rows: DataFrame, metabolon_samples: DataFrame) -> DataFrame:
    """Sample events whose data id is missing, whose file has no assay lines, or which is no study id of it."""
    files = olink_rows.select(F.col("source_file").alias("dataset_filename")).unionByName(
        metabolon_samples.select(F.col("source_file").alias("dataset_filename"))
    ).distinct().withColumn("_file", F.lit(True))
    ids = study_ids(olink_rows, metabolon_samples).select(
        F.col("source_file").alias("dataset_filename"), F.col("sample_id").alias("data_id"), F.lit(True).alias("_id")
    )
    ev = events.select("subject_id", "dataset_filename", "data_id").distinct()
    checked = ev.join(files, "dataset_filename", "left").join(ids, ["dataset_filename", "data_id"], "left")
    reason = (
        F.when(F.col("data_id").isNull(), "no_data_id")
        .when(F.col("_file").isNull(), "no_file")
        .when(F.col("_id").isNull(), "not_in_file")
    )
    return checked.select("subject_id", "dataset_filename", "data_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def unmeasured_study_samples(events: DataFrame, olink_rows: DataFrame, metabolon_samples: DataFrame) -> DataFrame:
    """Study samples of assay files that no sample event refers to."""
    used = events.filter(F.col("data_id").isNotNull()).select(
        F.col("dataset_filename").alias("source_file"), F.col("data_id").alias("sample_id")
    )
    return study_ids(olink_rows, metabolon_samples).join(used, ["source_file", "sample_id"], "left_anti")


def olink_export_lines(rows: DataFrame) -> DataFrame:
    """Each distinct line as ``;``-joined text of its stored values, ``NA`` for null."""
    parts = [F.coalesce(F.col(c), F.lit("NA")) for c in OLINK_TEXT_COLUMNS]
    return olink_lines(rows).select("source_file", "line_no", F.concat_ws(";", *parts).alias("line"))


def data_identifiers(assay: DataFrame, data_type: str) -> DataFrame:
    """Study-sample ids in file order for either assay kind (``data_type`` ignores case).

    Protein files list each study id once, at its first line; metabolite sample
    sheets list study rows in sheet order. Output: ``source_file, position, data_id``.
    """
    kind = data_type.lower()
    if kind == "olink":
        return olink_study_ids(assay).select("source_file", "position", F.col("SampleID").alias("data_id"))
    if kind == "metabolon":
        return metabolon_study_ids(assay).select("source_file", "position", F.col("PARENT_SAMPLE_NAME").alias("data_id"))
    raise ValueError(f"unknown assay data type: {data_type}")


def distinct_analytes(assay: DataFrame, cols=("OlinkID", "UniProt", "Assay", "Panel"), file_col: str = "source_file") -> DataFrame:
    """Distinct analytes of each protein file (control lines included)."""
    return assay.select(file_col, *cols).distinct()
