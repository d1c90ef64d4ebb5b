"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution picks join strategies
# from runtime sizes and splits skewed shuffle partitions; the session time
# zone is pinned so that instant <-> wall-clock conversions are reproducible.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions are coalesced towards this size, and scans split
    # files into splits of about the same size, so tasks stay well inside
    # executor memory however large the input is.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Dimension tables (albums, artists, measures) are broadcast only while their
    # runtime size stays under this bound; beyond it joins fall back to sort-merge.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "replaylab", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    It comes from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory); jobs never invent a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: start the session with spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) naming a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/replaylab-{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage (later actions never recompute the plan, and the
    files survive lost executors) with one columnar write, where
    ``DataFrame.checkpoint`` would evaluate an uncached plan twice.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
