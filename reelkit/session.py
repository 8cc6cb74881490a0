"""Session construction and shared working folders.

Jobs that write intermediate tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent (a local run or a
test) does :func:`work_root` pick a private temporary folder, remembered for the application.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for large inputs (tens of terabytes on hundreds of executors): many shuffle
# partitions that AQE coalesces to ~128 MB each, scan splits of the same size, skew-join
# splitting of oversized partitions, and broadcast only below a measured size.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "reelkit", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and skew-join handling switched on.

    Pass ``**LARGE_INPUT_CONF`` (or set the same keys at submit time) for cluster-scale data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables (``spark.checkpoint.dir``).

    Without that setting a local session gets a temporary folder of its own.  A cluster's
    executors couldn't see such a folder, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that every executor can "
                             f"reach: jobs on {context.master} keep their tables there.")
        if context.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="reelkit-")
        root = _LOCAL_ROOTS[context.applicationId]
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{root.rstrip('/')}/lineage")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`work_root`."""
    return f"{work_root(spark)}/reelkit/{job}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` into the shared work folder (set up on first use), cutting its
    lineage so a lost executor costs a re-read, not a recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint()
