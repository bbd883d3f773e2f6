"""Work folders that every executor and the driver can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the cluster's ``spark.checkpoint.dir``.

    Fails when no checkpoint folder is set: intermediate tables must never
    land on a disk that only one machine sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return f"{root.rstrip('/')}/corpus/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps start from the files, so nothing is computed twice and a lost
    executor costs a re-read, not a re-run of what came before.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
