"""Session settings and the shared work folder.

Jobs that write tables (stream sinks, checkpoints, rejects, archives) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared by all executors.  Each run takes a fresh sub-folder so that
nothing written before is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; ``configure`` applies them to a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Joins against a unique-key side (the viral post, a hot seed) rely on the
    # adaptive skew split once pre-aggregation has shrunk them.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended SQL settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/kindred/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared work root if it has no folder yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    d = f"{work_root(spark)}/kindred/rdd-checkpoints"
    sc.setCheckpointDir(d)
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where an expensive frame (a Python projection over the vector
    table) feeds several branches of one plan: every branch then reads the
    stored rows instead of recomputing them, and the lineage is cut.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
