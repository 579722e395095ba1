"""Session settings and the shared folder the jobs write to.

Jobs never pick a machine-local folder on a cluster: intermediate tables and
outputs go under the session's ``spark.checkpoint.dir``, which a cluster points
at shared storage. Only a local session without that setting gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; applied when this module builds the session.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # No broadcast on file-size estimates: a learner table's compressed Parquet can be 100x
    # smaller than its rows in memory (copied catalog names compress to almost nothing).
    # The jobs broadcast catalog and one-row tables explicitly, and adaptive execution
    # still broadcasts a side whose measured shuffle size is small.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Checkpointed intermediates are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cohortflow", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the recommended settings (used by local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="cohortflow-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(
            f"{tempfile.mkdtemp(prefix='cohortflow-')}/cohortflow", "zip", package.parent, package.name
        )
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one result feeds several later steps, so that the later plans start
    from stored rows instead of repeating (and re-shuffling) the whole lineage. A lost
    executor costs a re-read, not a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
