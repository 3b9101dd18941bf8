"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or stage intermediate
tables write under the folder the cluster names in ``spark.checkpoint.dir``.
It must be shared storage (HDFS, object store, NFS) so that a lost executor
or a restarted driver can find the data again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf() -> dict[str, str]:
    """Settings the library assumes: UTC, ANSI, AQE with skew handling."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with the same settings but for ``settings``.

    Streams that need a setting of their own start there, so that others that run
    at the same time keep theirs.
    """
    own = spark.newSession()
    changeable = {key: value for key, value in spark.conf.getAll.items() if spark.conf.isModifiable(key)}
    for key, value in (changeable | settings).items():
        own.conf.set(key, value)
    return own


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder, from ``spark.checkpoint.dir``.

    Where the setting is unset and Spark runs in local mode (tests, a laptop),
    a fresh folder is made and registered; on a cluster the setting is
    required, since a machine-local folder would not survive a lost executor.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if context.getCheckpointDir() is None:
            if not _is_local(spark):
                raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running batchwise jobs")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="batchwise-"))
        # The setting can't change in a running session, so the context remembers the folder.
        root = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return f"{work_root(spark)}/batchwise/{kind}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df.checkpoint()`` into the shared work folder: computed once, lineage cut.

    Use it for small intermediate tables that several later steps read, so
    the large input behind them is not scanned again for each.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
