"""Delimited text files of the lake: typed and untyped TSV reads, TSV and ``;`` writes.

Reads take every column as text and type it by name afterwards: a supplied
CSV schema binds by position, and inference would turn ``007`` into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cohortlake.functions.columns import double_code_text, parse_decimal, qcol
from cohortlake.session import run_folder
from cohortlake.sources.publishing import PATH_COLUMN, publish

# Spark's writer cuts blanks off text unless told not to.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Text that holds a separator, a quote or a line break is quoted, quotes inside doubled. NA means missing.
TEXT_OPTIONS = {"header": True, "nullValue": "NA", "quote": '"', "escape": '"', **KEEP_BLANKS}

_TEXT_TYPES = {"c": "string", "n": "double", "i": "int", "D": "date"}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(qcol(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else qcol(f.name) for f in df.schema.fields])


def mark_na_text(df: DataFrame) -> DataFrame:
    """Write the text ``NA`` as ``\\NA``, so that it differs from a missing value (and ``\\NA`` with one more backslash)."""
    return _texts(df, lambda c: F.when(c.rlike(r"^\\*NA$"), F.concat(F.lit("\\"), c)).otherwise(c))


def unmark_na_text(df: DataFrame) -> DataFrame:
    """Undo ``mark_na_text``."""
    return _texts(df, lambda c: F.when(c.rlike(r"^\\+NA$"), F.regexp_replace(c, r"^\\", "")).otherwise(c))


def scan_delimited_text(spark: SparkSession, path: str, sep: str = "\t", null_value: str | None = None, files: str | None = None,
                        multi_line: bool = False) -> DataFrame:
    """Every column as text; adds ``source_file`` from the scan.

    ``files`` takes only files whose name matches, in all folders below ``path``.
    Text with line breaks needs ``multi_line``, which reads each file in one task.
    """
    reader = spark.read.options(**TEXT_OPTIONS).option("sep", sep).option("inferSchema", False).option("multiLine", multi_line)
    reader = reader.option("nullValue", "\u0000" if null_value is None else null_value)
    if files is not None:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", files)
    return reader.csv(path).withColumn("source_file", F.col("_metadata.file_path"))


def bind_types(df: DataFrame, types: dict[str, str], only: bool = False) -> DataFrame:
    """Cast text columns by name (``c``, ``n``, ``i``, ``D`` or Spark type names); bad values are null.

    ``only`` keeps just the listed columns, in the listed order.
    """
    out = []
    for c in df.columns if not only else [c for c in types if c in df.columns]:
        kind = _TEXT_TYPES.get(types.get(c, "string"), types.get(c, "string"))
        if kind == "date":
            out.append(F.try_to_date(F.trim(qcol(c)), "yyyy-MM-dd").alias(c))
        elif kind == "string":
            out.append(qcol(c))
        elif kind == "double":
            out.append(parse_decimal(c).alias(c))
        else:
            out.append(F.trim(qcol(c)).try_cast(kind).alias(c))
    return df.select(*out)


def scan_tsv_typed(spark: SparkSession, path: str, types: dict[str, str], only: bool = False, **scan_options) -> DataFrame:
    """TSV with a header, ``NA`` as null, types bound by column name."""
    return unmark_na_text(bind_types(scan_delimited_text(spark, path, "\t", "NA", **scan_options), {"source_file": "c", **types}, only)).drop(
        *(() if "source_file" in types else ("source_file",)))


def scan_tsv_inferred(spark: SparkSession, path: str, text_cols: tuple[str, ...] = ()) -> DataFrame:
    """TSV with inferred column types (number, date or text); ``text_cols`` stay text."""
    reader = spark.read.option("sep", "\t").option("header", True).option("nullValue", "NA")
    inferred = reader.option("inferSchema", True).csv(path)
    if not text_cols:
        return inferred
    fields = [StructField(f.name, StringType() if f.name in text_cols else f.dataType, True) for f in inferred.schema.fields]
    return reader.schema(StructType(fields)).option("enforceSchema", False).csv(path)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """TSV with a header and ``NA`` for null; dates as yyyy-mm-dd."""
    mark_na_text(df).write.mode(mode).options(**TEXT_OPTIONS).option("sep", "\t").option("dateFormat", "yyyy-MM-dd").csv(path)


def write_tsv_files(df: DataFrame, root: str) -> int:
    """One TSV file for each value of ``PATH_COLUMN``, at that path below ``root``; how many.

    A file is written by one task, so each must fit there, as metadata does.
    """
    staged = run_folder(df.sparkSession, "tsv_files")
    texts = mark_na_text(df).repartition(PATH_COLUMN)
    texts.write.partitionBy(PATH_COLUMN).options(**TEXT_OPTIONS).option("sep", "\t").option("dateFormat", "yyyy-MM-dd").csv(staged)
    return publish(df.sparkSession, staged, root)


def decimal_comma(df: DataFrame) -> DataFrame:
    """Numbers as text with a decimal comma; whole doubles print without a fraction; text untouched."""
    out = []
    for f in df.schema.fields:
        c = qcol(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(F.translate(double_code_text(c), ".", ",").alias(f.name))
        elif isinstance(f.dataType, (IntegerType, LongType, NumericType)):
            out.append(c.cast("string").alias(f.name))
        elif isinstance(f.dataType, DateType):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def write_csv2(df: DataFrame, path: str, partition_by: str) -> None:
    """``;``-delimited text with decimal commas and ``NA`` for null: one file, with a header, per ``partition_by`` value.

    The file lies in a folder named for the value, which is not repeated inside.
    """
    (mark_na_text(decimal_comma(df)).repartition(qcol(partition_by)).sortWithinPartitions(*[qcol(c) for c in df.columns])
     .write.mode("overwrite").partitionBy(partition_by).options(**TEXT_OPTIONS).option("sep", ";").csv(path))


def scan_csv2(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv2`` back as ``schema``, the folder's column included."""
    names = [f.name for f in schema.fields]
    as_text = StructType([StructField(c, StringType(), True) for c in names])
    text = spark.read.schema(as_text).options(**TEXT_OPTIONS).option("sep", ";").option("multiLine", True).csv(path)
    return bind_types(unmark_na_text(text), {f.name: f.dataType.simpleString() for f in schema.fields}).select(*names)


def write_olink_export(lines: DataFrame, root: str, columns: tuple[str, ...] | None = None, by_file: bool = False) -> None:
    """Protein lines as ``;``-delimited text, values as stored, ``NA`` for null, a header in every file.

    Nothing is quoted: the values come from lines like these, so none holds a ``;`` or a line break.

    Files go to one folder per source file. A file of normal size becomes one part; one
    that holds very many lines is divided among several tasks. Lines that come ``by_file``,
    together and in order, are written as they are.
    """
    from cohortlake.operators.assays import OLINK_TEXT_COLUMNS

    cols = list(columns or OLINK_TEXT_COLUMNS)
    lines = lines.select("source_file", "line_no", *cols)
    if not by_file:
        lines = lines.hint("rebalance", F.col("source_file")).sortWithinPartitions("source_file", "line_no")
    (lines.write.mode("overwrite").partitionBy("source_file")
     .option("sep", ";").option("header", True).option("nullValue", "NA").option("quote", "\u0000").options(**KEEP_BLANKS)
     .csv(root))


def scan_olink_export(spark: SparkSession, root: str) -> DataFrame:
    """Read an export written by ``write_olink_export`` back, every column as text, ``NA`` as null."""
    return spark.read.option("sep", ";").option("header", True).option("nullValue", "NA").option("quote", "\u0000").option("inferSchema", False).csv(root)
