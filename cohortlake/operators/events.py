"""Silver events from the register, and the lake-wide event table.

An event is ``(subject_id, event_date, event_type)`` plus attributes. The
register gives two per visit (health and questionnaire); each assay dataset
gives one sample event per drawn sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import qcol

# Lake path of the register's bronze files (project 'register', no dataset level).
REGISTER_FILENAME = "/lake/1_bronze/register/register_delivery_*.tsv"

HEALTH_DROPPED = ("enk", "fasta_enk", "q_date", "sambo")
HEALTH_COLUMNS = (
    "subject_id", "pat_code", "sex", "height", "weight", "bmi", "event_setting", "event_date", "event_fasting",
    "midja", "skol", "skol_mo", "hdl", "ldl", "stg", "stg_mo", "blods0", "blods2", "event_type", "sample_type",
    "sample_anti_coagulant", "dataset_filename", "dataset_datatype",
)
QUESTIONNAIRE_COLUMNS = (
    "subject_id", "pat_code", "sex", "event_setting", "enk", "fasta_enk", "event_date", "sambo", "event_type",
    "dataset_filename", "dataset_datatype",
)
SAMPLE_EVENT_COLUMNS = (
    "subject_id", "event_type", "event_date", "sample_type", "sample_anti_coagulant", "sample_setting",
    "sample_freezethaw", "sample_fasting", "case_control", "icd_o", "data_id", "dataset_filename", "dataset_datatype",
)
# Columns of the lake-wide event table.
UNION_EVENT_COLUMNS = (
    "subject_id", "pat_code", "event_type", "event_date", "event_setting", "sample_setting", "case_control",
    "data_id", "dataset_filename", "dataset_datatype",
)


def health_events(register: DataFrame, filename: str = REGISTER_FILENAME) -> DataFrame:
    """Health events from the current register: one per visit.

    Drops the questionnaire columns; renames delproj, pdatum and fasta_prov to
    event_setting, event_date and event_fasting; adds the sample constants.
    """
    return register.select(
        "subject_id", "pat_code", "sex", "height", "weight", "bmi",
        F.col("delproj").alias("event_setting"),
        F.col("pdatum").alias("event_date"),
        F.col("fasta_prov").cast("string").alias("event_fasting"),
        "midja", "skol", "skol_mo", "hdl", "ldl", "stg", "stg_mo", "blods0", "blods2",
        F.lit("health,sample").alias("event_type"),
        F.lit("plasma").alias("sample_type"),
        F.lit("EDTA").alias("sample_anti_coagulant"),
        F.lit(filename).alias("dataset_filename"),
        F.lit("register").alias("dataset_datatype"),
    )


def questionnaire_events(register: DataFrame, filename: str = REGISTER_FILENAME) -> DataFrame:
    """Questionnaire events from the current register: one per visit, also without a date."""
    return register.select(
        "subject_id", "pat_code", "sex",
        F.col("delproj").alias("event_setting"),
        "enk", "fasta_enk",
        F.col("q_date").alias("event_date"),
        F.col("sambo").cast("string").alias("sambo"),
        F.lit("questionnaire").alias("event_type"),
        F.lit(filename).alias("dataset_filename"),
        F.lit("register").alias("dataset_datatype"),
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append by column name, keeping duplicates; a column a source lacks is null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_events(register: DataFrame, samples: DataFrame, filename: str = REGISTER_FILENAME,
                 columns=UNION_EVENT_COLUMNS) -> DataFrame:
    """Health, questionnaire and sample events in one table, appended by column name.

    The register needs only ``subject_id, pat_code, delproj, pdatum, q_date``;
    a column a source lacks is null.
    """
    reg = register.select(
        "subject_id", "pat_code", F.col("delproj").alias("event_setting"),
        F.explode(F.array(
            F.struct(F.lit("health,sample").alias("event_type"), F.col("pdatum").alias("event_date")),
            F.struct(F.lit("questionnaire").alias("event_type"), F.col("q_date").alias("event_date")),
        )).alias("e"),
    ).select(
        "subject_id", "pat_code", "e.event_type", "e.event_date", "event_setting",
        F.lit(filename).alias("dataset_filename"), F.lit("register").alias("dataset_datatype"),
    )
    parts = [reg, samples]
    aligned = [df.select(*[qcol(c) for c in columns if c in set(df.columns)]) for df in parts]
    return union_by_name(*aligned).select(*[qcol(c) for c in columns])


def lake_events(register: DataFrame, samples: DataFrame, filename: str = REGISTER_FILENAME) -> DataFrame:
    """The narrow event table that cohort questions run on.

    ``(subject_id, event_date, dataset_filename, event_setting)``: every sample
    event (repeats kept) and two events per current register visit. Subject ids
    are trimmed.
    """
    reg = register.select(
        "subject_id",
        F.explode(F.array(
            F.struct(F.col("pdatum").alias("event_date"), F.col("delproj").alias("event_setting")),
            F.struct(F.col("q_date").alias("event_date"), F.col("delproj").alias("event_setting")),
        )).alias("e"),
    ).select(
        F.trim("subject_id").alias("subject_id"),
        F.col("e.event_date").alias("event_date"),
        F.lit(filename).alias("dataset_filename"),
        F.col("e.event_setting").alias("event_setting"),
    )
    smp = samples.select(
        F.trim("subject_id").alias("subject_id"),
        "event_date",
        "dataset_filename",
        F.col("sample_setting").alias("event_setting"),
    )
    return reg.unionByName(smp)
