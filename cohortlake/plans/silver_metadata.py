"""The silver metadata files that lie beside each dataset: its description, its analytes, variable dictionaries.

People read these files, and other tools find them by their path, so each is one
file with a name of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.columns import bronze_path
from cohortlake.operators.documents import with_filename, without_null_attributes
from cohortlake.session import run_folder
from cohortlake.sources.bulk import encode_document
from cohortlake.sources.delimited import scan_tsv_typed, write_tsv_files
from cohortlake.sources.documents import scan_yaml_documents, write_yaml_documents
from cohortlake.sources.lake_tables import Lake
from cohortlake.sources.publishing import PATH_COLUMN, path_below

PROTEIN_COLUMNS = ("OlinkID", "UniProt", "Assay", "Panel")
FILENAME = "dataset.filename"


def silver_folder(bronze: Column) -> Column:
    """The folder of a bronze file, in the silver layer."""
    return F.regexp_replace(F.regexp_replace(bronze, r"/[^/]*$", ""), "^/lake/1_bronze/", "/lake/2_silver/")


def _datasets(datasets: DataFrame) -> DataFrame:
    """Each dataset with its ``bronze`` path, ``folder`` and the ``stem`` of its file names."""
    bronze = bronze_path("project", "dataset", "filename")
    stem = F.coalesce(F.concat_ws("_", F.when(F.col("dataset").isNotNull(), F.concat_ws("_", "dataset", "data_type"))), F.lit(""))
    stem = F.when(F.col("dataset").isNull(), F.col("project")).otherwise(stem)
    return datasets.select("data_type", "meta_dataset_template", bronze.alias("bronze"), silver_folder(bronze).alias("folder"), stem.alias("stem"))


def silver_descriptions(decoded: DataFrame, datasets: DataFrame) -> DataFrame:
    """``(path, doc)``: each dataset's description with its real file name, at its silver path."""
    described = _datasets(datasets).join(decoded.select(F.col("path").alias("meta_dataset_template"), "doc"), "meta_dataset_template")
    return described.where("doc IS NOT NULL").select(
        F.concat("folder", F.lit("/meta_file_"), "stem", F.lit(".yaml")).alias("path"), with_filename(F.col("doc"), F.col("bronze")).alias("doc"))


def silver_dictionaries(decoded: DataFrame, datasets: DataFrame) -> DataFrame:
    """``(path, doc)``: the variable dictionaries in the register's folder, without the attributes that a variable lacks."""
    dictionaries = decoded.where("kind = 'vardict' AND doc IS NOT NULL").select("path", "doc", F.lit("register").alias("data_type"))
    placed = dictionaries.join(_datasets(datasets), "data_type")
    return placed.select(F.concat_ws("/", "folder", F.regexp_extract("path", r"([^/]*)$", 1)).alias("path"),
                         without_null_attributes(with_filename(F.col("doc"), F.col("bronze"))).alias("doc"))


def silver_analytes(analytes: DataFrame, datasets: DataFrame, data_type: str) -> DataFrame:
    """Analytes ``(source_file, ...)`` of each dataset of a type, with their file and the path of the TSV they belong in."""
    placed = analytes.join(_datasets(datasets).where(F.col("data_type") == data_type), F.col("source_file") == F.col("bronze"))
    path = F.concat("folder", F.lit("/meta_analytes_"), "stem", F.lit(".tsv"))
    return placed.select(*[c for c in analytes.columns if c != "source_file"], F.col("bronze").alias(FILENAME), path.alias(PATH_COLUMN))


def publish_silver_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all silver metadata files to their lake paths and read them back: ``silver_path`` and ``doc``.

    A YAML file gives one document, a TSV file one for each line.
    """
    lake, root = Lake(spark, tables_dir), run_folder(spark, "silver_metadata")
    decoded = scan_yaml_documents(lake.meta_files)
    documents = silver_descriptions(decoded, lake.lake_datasets).unionByName(silver_dictionaries(decoded, lake.lake_datasets))
    written = scan_yaml_documents(write_yaml_documents(documents, root)).select(F.col("path").alias("silver_path"), "doc")

    proteins = lake.olink_rows.select("source_file", *PROTEIN_COLUMNS).distinct()
    for data_type, analytes in (("olink", proteins), ("metabolon", lake.analyte_annotations)):
        table = silver_analytes(analytes, lake.lake_datasets, data_type)
        if write_tsv_files(table, root):
            types = {f.name: f.dataType.simpleString() for f in table.schema.fields if f.name != PATH_COLUMN}
            lines = scan_tsv_typed(spark, root, {**types, "source_file": "c"}, files=f"meta_analytes_*_{data_type}.tsv", multi_line=True)
            path = path_below(root, F.try_url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B"))))
            written = written.unionByName(lines.select(path.alias("silver_path"), encode_document(lines, list(types), digits=None).alias("doc")))
    return written
