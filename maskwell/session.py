"""Session settings and the shared output folder.

Jobs write their outputs under one root folder.  On a cluster that folder is
the shared ``spark.checkpoint.dir`` the cluster names; a job never invents a
machine-local folder there.  Only in local mode, when no checkpoint folder is
set, does a job create a fresh folder of its own under the system temporary
folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that suit these jobs at any scale: adaptive execution with
# partition coalescing and skew-join splitting, UTC timestamps, ANSI casts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

OUTPUT_ROOT_CONF = "maskwell.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set one in local mode only)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; a cluster run needs a shared folder")
    root = tempfile.mkdtemp(prefix="maskwell-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``maskwell.output.dir`` if set, else a
    ``maskwell`` folder beside the checkpoints."""
    explicit = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_root(spark).rstrip("/")
    # getCheckpointDir appends a per-application folder; outputs sit beside it.
    return f"{base.rsplit('/', 1)[0]}/maskwell-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows over the cluster, for work that takes far longer than reading them.

    A group of rows in a Parquet file is read by one task, and a large table can be a few such
    groups; without this, as few tasks would do all the work."""
    return df.repartition(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back.

    What follows then starts from files that outlive any executor, and a join with the result
    can split a key with very many rows, which it can't above an aggregation."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
