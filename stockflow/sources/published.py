"""Publishing tables as whole, versioned snapshots.

A job writes every table of one run into a fresh folder
``<root>/runs/<run_id>/<table>`` and only then appends one line to the commit
log ``<root>/_commits``. Readers take the latest committed run. So a failed
or interrupted run leaves the earlier snapshot current, several tables are
replaced together, and no earlier output is ever deleted: retention of old
runs is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import new_run_id

_COMMIT_SCHEMA = "run_id string, committed_at timestamp"


def run_path(root: str, run_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{table}"


def write_run(
    tables: dict[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    sort_within: dict[str, list[str]] | None = None,
) -> str:
    """Write ``tables`` as a new, not yet committed run under ``root``.

    ``sort_within`` names columns to sort each file by, so row-group
    statistics let later scans skip data. Returns the run id.
    """
    if not tables:
        raise ValueError("nothing to write")
    run_id = new_run_id()
    for name, df in tables.items():
        out = df
        if sort_within and name in sort_within:
            out = out.sortWithinPartitions(*sort_within[name])
        out.write.format(fmt).options(**(options or {})).save(run_path(root, run_id, name))
    return run_id


def commit_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Make ``run_id`` the current run under ``root``."""
    commit = spark.createDataFrame([(run_id, _dt.datetime.now(_dt.timezone.utc))], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_commits")


def publish(
    tables: dict[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    sort_within: dict[str, list[str]] | None = None,
) -> str:
    """Write ``tables`` as one run under ``root`` and commit it."""
    run_id = write_run(tables, root, fmt, options, sort_within)
    commit_run(next(iter(tables.values())).sparkSession, root, run_id)
    return run_id


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The latest committed run under ``root``, or None if there is none."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits")
        row = commits.agg(F.max_by("run_id", "committed_at").alias("run_id")).first()
    except AnalysisException:
        return None
    return row["run_id"] if row else None


def read_published(
    spark: SparkSession,
    root: str,
    table: str,
    fmt: str = "parquet",
    schema=None,
    options: dict[str, str] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """A table of the latest committed run (or of ``run_id``)."""
    run = run_id or latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {root}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(run_path(root, run, table))


def put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Move the complete folder ``new`` to ``path``.

    What was there moves to ``<path>.replaced/<name of new>`` and is not
    deleted. If the second move fails, the first is taken back, so ``path``
    holds the old folder or the new one whole.
    """
    jvm = spark.sparkContext._jvm
    new_path, target = (jvm.org.apache.hadoop.fs.Path(p.rstrip("/")) for p in (new, path))
    aside = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced", new_path.getName())
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    replaces = files.exists(target)
    if replaces and not (files.mkdirs(aside.getParent()) and files.rename(target, aside)):
        raise OSError(f"could not move {path} aside")
    moved = False
    try:
        moved = files.rename(new_path, target)
    finally:
        if not moved and replaces:
            files.rename(aside, target)
    if not moved:
        raise OSError(f"could not move {new} to {path}")
