"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every ledgerline job relies on: UTC day boundaries, adaptive execution (partition coalescing and
#: skew-join splitting), Arrow transfer for the few pandas steps, and RocksDB for streaming state so that
#: deduplication state can outgrow the heap.  Joins are broadcast only by adaptive execution, after the
#: smaller side has been materialised and measured below the threshold, never on a planning estimate.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, streaming state and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
    a private temporary folder; on a cluster the setting is required, because a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
