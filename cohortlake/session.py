"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables (silver TSV, gold indices, quarantine reports) put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared file system every executor can reach. The setting is read from the
session; only a local session without it gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "cohortlake", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, Arrow)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local
    session without one gets a fresh private folder; a cluster session without
    one is an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cohortlake jobs")
        root = tempfile.mkdtemp(prefix="cohortlake-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared work root."""
    return f"{work_root(spark)}/cohortlake/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, so lost executors do not replay the plan."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
