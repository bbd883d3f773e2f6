"""Session helpers: a configured SparkSession and the shared output folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.stockflow.output.root"


def build_session(master: str | None = None, app_name: str = "stockflow", **conf: str) -> SparkSession:
    """A SparkSession with the settings stockflow relies on.

    Time zone UTC (days of order lines are UTC days), adaptive execution on
    (runtime join choice, partition coalescing and skew splitting) and the UI
    off. Extra settings pass through ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """The shared folder that stockflow jobs write to.

    ``spark.stockflow.output.root`` if set, else ``stockflow`` under the cluster's
    ``spark.checkpoint.dir``. Fails when neither is set: a job must never
    fall back to a folder only one machine can see.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint_dir:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a folder that every executor can reach"
        )
    return checkpoint_dir.rstrip("/") + "/stockflow"


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
