"""Where jobs keep the tables, checkpoints and extracts they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never assumed). Only when a session has none, as in a
bare local session, the SQL warehouse folder is used instead. Every run gets a
fresh sub-folder, so no job ever clears or overwrites another run's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output.

    ``spark.checkpoint.dir`` if the session names one, else the checkpoint
    folder already set on the context, else, in a local session only, the SQL
    warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/ordertally/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` work: point the context at the shared root if it has no folder yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/ordertally/rdd-checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For a small intermediate result that several branches of a job reuse (an
    aggregate of the orders, the distinct requests): every branch then reads
    the stored result instead of scanning and aggregating the orders again,
    and a lost executor re-reads it from shared storage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
