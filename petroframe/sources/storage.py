"""Where jobs put the tables they write.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can reach them and they survive the loss of any one
machine. Each job run writes into a fresh, uniquely named folder, so a run
never deletes output it did not make itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
RESIZE_KEPT_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured. In local mode (one machine, so a local
    folder is shared by every task) an unset folder is filled in with a fresh
    temporary one and recorded on the session.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="petroframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, unique to that run."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex}")


def keep_on_disk(rows: DataFrame) -> DataFrame:
    """Keep ``rows`` on the executors' disks, from their first use until ``unpersist``.

    By default Spark leaves kept rows in as many tasks as ``spark.sql.shuffle.partitions``
    says, however few they are. Here it joins small tasks, as it does for rows that are not kept.
    """
    conf = rows.sparkSession.conf
    before = conf.get(RESIZE_KEPT_CONF)
    conf.set(RESIZE_KEPT_CONF, "true")
    try:
        return rows.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(RESIZE_KEPT_CONF, before)
