"""Putting single files at their paths in the lake.

Spark names the files it writes itself. Files that people and other tools look up
by name are written into one folder for each path first, and moved to their paths
when all are complete: one rename for each file, on whatever file system the
session writes to.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The column that names each row's file; Spark writes a folder for each of its values.
PATH_COLUMN = "lake_path"


def publish(spark: SparkSession, staged: str, root: str) -> int:
    """Move files written with ``partitionBy(PATH_COLUMN)`` below ``staged`` to ``root`` + their path; how many.

    Both folders must be on one file system. A path that has a file already is an
    error, as nothing is overwritten.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staged)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    moved = 0
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if not name.startswith(f"{PATH_COLUMN}="):
            continue
        parts = [f.getPath() for f in fs.listStatus(status.getPath()) if f.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise ValueError(f"{len(parts)} parts for {unquote(name)}")
        target = hadoop.Path(f"{root}/{unquote(name.removeprefix(f'{PATH_COLUMN}=')).lstrip('/')}")
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(parts[0], target):
            raise FileExistsError(target.toString())
        moved += 1
    return moved


def path_below(root: str, file: Column) -> Column:
    """The path in the lake of a file that was read from below ``root``."""
    folder = root.split("://", 1)[-1].removeprefix("file:").rstrip("/")
    return F.substring_index(file, folder, -1)
