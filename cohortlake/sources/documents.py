"""Metadata documents (YAML, TOML): decoded on executors into one JSON document per file.

The lake keeps hand-written metadata as text, one row per file ``(path,
body)``. Decoding runs in Arrow batches on the executors (``mapInPandas``);
the rest of the document work (flattening, picking records) is done with
Spark's JSON and variant functions on the decoded text.

Every YAML scalar stays text exactly as written: dates, numbered keys such as
``1:``, ``yes`` and ``3.0`` are not turned into dates, integers, booleans or
floats. Only ``null``, ``~`` and empty values are null.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
import yaml
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.session import run_folder
from cohortlake.sources.publishing import PATH_COLUMN, path_below, publish

# The decoders run in Python workers; ship this module's code with them, so
# executors need only PyYAML, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOC_SCHEMA = "path string, kind string, doc string, top_keys array<string>"


class TextLoader(yaml.SafeLoader):
    """A safe YAML loader that resolves no implicit types except null."""


TextLoader.yaml_implicit_resolvers = {}
TextLoader.add_implicit_resolver("tag:yaml.org,2002:null", re.compile(r"^(?:~|null|Null|NULL|)$"), ["~", "n", "N", ""])


def _scalar_text(loader: yaml.SafeLoader, node: yaml.Node):
    """Values with an explicit tag, as ``!!timestamp 2020-01-01``, stay text too; tags of lists and records are passed over."""
    if isinstance(node, yaml.ScalarNode):
        return loader.construct_scalar(node)
    return loader.construct_sequence(node, deep=True) if isinstance(node, yaml.SequenceNode) else loader.construct_mapping(node, deep=True)


for _tag in ("int", "float", "bool", "timestamp", "binary", "set", "omap", "pairs"):
    TextLoader.add_constructor(f"tag:yaml.org,2002:{_tag}", _scalar_text)
TextLoader.add_constructor(None, _scalar_text)


def document_kind(path: str) -> str:
    """``dataset`` for ``meta_dataset_*`` files, ``vardict`` for ``*_vardict.yaml``, else ``other``."""
    name = path.rsplit("/", 1)[-1]
    if name.startswith("meta_dataset_"):
        return "dataset"
    if name.endswith("_vardict.yaml"):
        return "vardict"
    return "other"


def _as_text_keys(obj):
    if isinstance(obj, dict):
        return {str(k) if k is not None else "null": _as_text_keys(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_as_text_keys(v) for v in obj]
    return obj


def decode_yaml(body: str):
    """``(doc_json, top_keys)``; an invalid file gives ``(None, None)``."""
    try:
        obj = yaml.load(body, Loader=TextLoader)
    except yaml.YAMLError:
        return None, None
    obj = _as_text_keys(obj)
    keys = list(obj.keys()) if isinstance(obj, dict) else None
    return json.dumps(obj, ensure_ascii=False), keys


def decode_toml(body: str):
    """``(doc_json, top_keys)`` for TOML text; values keep TOML's own types; invalid gives ``(None, None)``."""
    import datetime as dt
    import tomllib

    def text(o):
        if isinstance(o, dict):
            return {k: text(v) for k, v in o.items()}
        if isinstance(o, list):
            return [text(v) for v in o]
        if isinstance(o, (dt.date, dt.time, dt.datetime)):
            return o.isoformat()
        return o

    try:
        obj = text(tomllib.loads(body))
    except (tomllib.TOMLDecodeError, TypeError):
        return None, None
    return json.dumps(obj, ensure_ascii=False), list(obj.keys())


def _decoder(decode):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [decode(body) if body is not None else (None, None) for body in b["body"]]
            yield pd.DataFrame({
                "path": b["path"],
                "kind": [document_kind(p) for p in b["path"]],
                "doc": [o[0] for o in out],
                "top_keys": [o[1] for o in out],
            })
    return run


def scan_yaml_documents(files: DataFrame) -> DataFrame:
    """``(path, kind, doc, top_keys)`` for ``(path, body)`` rows of YAML text, decoded in parallel."""
    return files.select("path", "body").mapInPandas(_decoder(decode_yaml), DOC_SCHEMA)


def scan_toml_documents(files: DataFrame) -> DataFrame:
    """As ``scan_yaml_documents``, for TOML text."""
    return files.select("path", "body").mapInPandas(_decoder(decode_toml), DOC_SCHEMA)


def read_text_files(spark: SparkSession, path: str, glob: str = "*.yaml") -> DataFrame:
    """``(path, body)`` for every file below ``path`` matching ``glob``, read whole on executors."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(path)
        .select(F.col("path"), F.col("content").cast("string").alias("body"))
    )


def _yaml_text(obj) -> str:
    return yaml.safe_dump(obj, allow_unicode=True, sort_keys=False, default_flow_style=False)


def write_yaml_documents(docs: DataFrame, root: str, path_col: str = "path", doc_col: str = "doc") -> DataFrame:
    """Write each JSON document as the YAML file ``<root>/<path>`` and return the files read back, ``(path, body)``.

    A missing document gives an empty file; of several documents with one path, the
    last in text order is kept.
    """
    def dump(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({PATH_COLUMN: b[path_col], "value": [_yaml_text(json.loads(d)) if d is not None else "" for d in b[doc_col]]})

    spark = docs.sparkSession
    text = docs.select(path_col, doc_col).mapInPandas(dump, f"{PATH_COLUMN} string, value string")
    staged = run_folder(spark, "yaml_files")
    text.groupBy(PATH_COLUMN).agg(F.max("value").alias("value")).write.partitionBy(PATH_COLUMN).option("lineSep", "\n").text(staged)
    publish(spark, staged, root)
    return read_text_files(spark, root).select(path_below(root, F.col("path")).alias("path"), "body")


def list_lake_files(spark: SparkSession, root: str, pattern: str = "index_") -> DataFrame:
    """Files below ``root`` whose name contains ``pattern``: ``path, length, modificationTime``.

    Uses the ``binaryFile`` listing without selecting ``content``, so no file is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select("path", "length", "modificationTime").filter(name.contains(pattern))
