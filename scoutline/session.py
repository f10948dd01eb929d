"""Spark session and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings for large inputs: many shuffle partitions that adaptive execution
# coalesces to ~128 MB, skewed partitions split, small build sides broadcast
# only under a measured 64 MB, and scan splits of 256 MB.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def get_session(
    app: str = "scoutline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    cluster: bool = False,
) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off.

    On a cluster the master comes from spark-submit; ``cluster=True`` applies
    ``CLUSTER_SETTINGS``. ``master`` and ``shuffle_partitions`` are for local runs.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if cluster:
        for key, value in CLUSTER_SETTINGS.items():
            builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def show_package(spark: SparkSession) -> None:
    """Python tasks find this package where the driver has it, unless it is installed."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and models below it, so that
    results survive the loss of executors. When the setting is absent on a
    local master (tests, a laptop) a temporary folder is used for the rest of
    the application and given to the context as its checkpoint folder; on a
    cluster the setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="scoutline-")
    spark.sparkContext.setCheckpointDir(root)
    _LOCAL_ROOTS[app] = root
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of one job, unique so that no earlier output is touched;
    whoever writes first creates it."""
    root = checkpoint_root(spark)
    return f"{root}/{name}/{uuid.uuid4().hex}"
