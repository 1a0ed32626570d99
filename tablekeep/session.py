"""Session helpers: a recommended builder and the shared work folder.

Jobs that write tables, ledgers or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage (HDFS, object store) so that a lost executor or a restarted
driver finds the same files. Only a local-mode session without that setting
gets a fresh folder of its own, so that tests and notebooks work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; applied by builder() unless already set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "tablekeep", master: str | None = None,
            conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A SparkSession builder with the settings the jobs expect."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    merged = dict(RECOMMENDED_CONF)
    merged.update(conf or {})
    for k, v in merged.items():
        b = b.config(k, v)
    return b


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, ledgers and stream checkpoints.

    Read from ``spark.checkpoint.dir``; a local-mode session without it gets
    a new folder, which is also registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tablekeep-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable: register the work folder if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared work folder."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
