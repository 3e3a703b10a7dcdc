"""Where jobs keep the tables and files they write when no location is given.

Jobs that materialise data (checkpoints, loaded tables, reports) need a
folder every executor can reach.  That is the cluster's shared checkpoint
folder, named by ``spark.checkpoint.dir`` (or set on the SparkContext).
This library never invents a machine-local folder: if neither is set it
stops with an error and the caller must configure one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A named folder for a job's outputs under the shared checkpoint folder."""
    return f"{shared_root(spark)}/ledgerline/{name}"


def input_tag(folder: str) -> str:
    """A short stable tag for an input folder, to keep different inputs' outputs apart."""
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]


def work_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read again, so that later steps don't repeat its work."""
    path = work_folder(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
