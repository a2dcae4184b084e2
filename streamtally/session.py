"""Session settings and the shared folder that jobs write state and results to.

Jobs never pick a machine-local folder on a cluster: every checkpoint, staged
stream input and written result lives under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting (a test or
a laptop run) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins and aggregations from
# runtime sizes: it broadcasts a join side only after measuring it under the
# threshold, splits skewed shuffle partitions and coalesces tiny ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove a job's checkpoint files from the shared folder once nothing
    # references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "streamtally",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the library's defaults; ``extra`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where it is unset.

    A cluster names the folder in ``spark.checkpoint.dir``. A local session
    without it gets a new temporary folder; a cluster session without it is an
    error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="streamtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint root for one run of ``job``."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "streamtally", job, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (table functions, combiners,
    stateful stream functions) pickle references to it. A zip of the package
    is added once per SparkContext; the driver serves it and Spark copies it
    to every executor, so the zip's folder is only read on the driver's host.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="streamtally-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "streamtally"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="streamtally")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
