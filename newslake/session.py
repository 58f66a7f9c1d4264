"""Spark session settings and the shared working folder of a job.

Jobs that write tables, checkpoints or export files put them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; a
local session without it gets a fresh temporary folder, which is also what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects: UTC times, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of multi-pass jobs are removed once their data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "newslake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the package's defaults; ``extra`` settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir``. When it is unset and the session is local, a fresh
    temporary folder is created and registered; a cluster session without the setting
    is an error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="newslake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and ``Path`` object for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def finished(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the sub-folders ``<prefix><number>`` whose write was completed."""
    return sorted(int(name[len(prefix):]) for name in list_dirs(spark, path)
                  if name.startswith(prefix) and path_exists(spark, f"{path}/{name}/_SUCCESS"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers.

    A local session started from a source checkout gets a zip of the package added once.
    Cluster deployments install the package on the executors (or pass it with
    ``--py-files``), so nothing is shipped there.
    """
    sc = spark.sparkContext
    if getattr(sc, "_newslake_shipped", False) or not sc.master.startswith("local"):
        return
    import os
    import zipfile

    import newslake
    pkg_dir = os.path.dirname(os.path.abspath(newslake.__file__))
    out_dir = tempfile.mkdtemp(prefix="newslake-code-")
    archive = os.path.join(out_dir, "newslake.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._newslake_shipped = True


def spread(df, min_partitions: int | None = None):
    """``df`` spread over at least ``min_partitions`` tasks (default: the parallelism).

    CPU-heavy per-row work (HTML parsing, byte-pair encoding, text cleaning) on a
    small table read from one file would otherwise run in one task. Inputs that
    already have enough partitions, as large tables do, are returned unchanged.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


#: Upper bound on the bytes of one Arrow batch sent to Python.
ARROW_BATCH_BYTES = 64 << 20


def bound_arrow_batches(spark: SparkSession, max_bytes: int = ARROW_BATCH_BYTES, max_rows: int | None = None) -> None:
    """Cap Arrow batches to Python at ``max_bytes`` and ``max_rows``, unless the session already caps lower.

    Pages, archives and long texts make row-count batches unpredictable in size; ``max_rows`` is
    for functions whose results are larger than what they read.
    """
    for key, most in (("maxBytesPerBatch", max_bytes), ("maxRecordsPerBatch", max_rows)):
        key = f"spark.sql.execution.arrow.{key}"
        current = spark.conf.get(key, None)
        try:
            # Zero or less stands for no limit.
            too_big = most is not None and (current is None or not 0 < int(str(current).rstrip("bB")) <= most)
        except ValueError:
            too_big = False
        if too_big:
            spark.conf.set(key, str(most))
