"""Writing result tables and locating shared storage.

Report tables are replaced whole, as Parquet folders.  An overwrite is not
atomic: a reader that looks while a write is running may see nothing or a
partial folder, and a stopped write leaves a partial folder that the next
run replaces.  Jobs therefore rerun cleanly after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_APP_FOLDER = "hhreach"


def output_root(spark: SparkSession) -> str:
    """Default folder for report tables: the session's warehouse folder.

    On a cluster the warehouse lives on shared storage, so every executor
    and every later session sees the tables.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{_APP_FOLDER}"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, from ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used and
    registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        root = f"{output_root(spark)}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the whole content of the Parquet table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where a later step must see exactly the same rows (for example a
    partition assignment) and where a lost executor must not force
    recomputation of a long lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
