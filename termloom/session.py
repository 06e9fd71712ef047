"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder is shared storage (HDFS, S3, ...); a machine-local folder would be lost
with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "termloom"
#: Setting that names a lasting folder for stream jobs.
STREAMS_DIR = "spark.termloom.streams.dir"


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "termloom",
    driver_memory: str = "8g",
) -> SparkSession:
    """A ``local[cores]`` session configured the way the jobs expect.

    AQE is on so that joins against small aggregates become broadcasts only
    after their real size is known, and skewed join partitions are split.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(cores))
        .config("spark.termloom.input.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    ``spark.checkpoint.dir`` when the session names it, or a checkpoint folder
    set on the context.  Only a local session may do without: it falls back to
    a folder under ``spark.sql.warehouse.dir``.  On a cluster that could be a
    disk that other machines do not see, so a missing setting is an error.
    The context's checkpoint folder is set to the same place when it is unset,
    for ``DataFrame.checkpoint``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master or 'the cluster'} share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_{WORK_SUBDIR}_checkpoints"
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"


def stream_dir(spark: SparkSession, job: str) -> str:
    """Where a stream job keeps its checkpoint and output.

    With ``spark.termloom.streams.dir`` set, the folder is the same for every
    run, so a run goes on where the last one stopped.  Otherwise it is new.
    """
    root = spark.conf.get(STREAMS_DIR, None)
    return f"{root.rstrip('/')}/{job}" if root else new_work_dir(spark, job)
