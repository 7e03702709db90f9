"""Session settings and shared output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a reconciliation cluster should run with. Adaptive execution re-plans shuffles from
# runtime sizes, coalesces small partitions and splits skewed join partitions; the session zone
# only affects how instants are displayed, never what the jobs compute.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app: str = "tallyline", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs.

    This is ``spark.checkpoint.dir`` when the cluster names one. Otherwise it is the catalog's
    warehouse folder, which the catalog already requires every executor to reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError(
            "neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set; "
            "set one to a folder every executor can reach"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/tallyline/{name}-{uuid.uuid4().hex[:12]}"


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the cluster's shared folder and return that folder.

    Keeps a checkpoint folder already set on the context; otherwise uses the shared root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/tallyline/checkpoints"
    sc.setCheckpointDir(folder)
    return folder
