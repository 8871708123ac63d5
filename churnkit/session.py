"""Session helpers: a local session for tests and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_DIRS: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "churnkit") -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, named by ``spark.checkpoint.dir``.

    When the setting is absent, a cluster raises an error, since its executors
    share no local disk.  In a local run or a test, a fresh folder is created
    and recorded, so every later job of the same session uses it.  The Spark context's checkpoint folder is aligned with it
    so that ``DataFrame.checkpoint()`` writes to the same place.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = _LOCAL_DIRS.get(spark.sparkContext.applicationId)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        # A local run: the setting is fixed at start-up, so the folder is remembered here.
        path = tempfile.mkdtemp(prefix="churnkit-")
        _LOCAL_DIRS[spark.sparkContext.applicationId] = path
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one job's output."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any storage that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def checkpointed(df, eager: bool = True):
    """Reliable checkpoint into the shared folder, cutting the lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
