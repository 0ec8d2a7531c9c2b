"""Session setup and shared work folders.

Every job that persists intermediate or sink output writes below one shared
folder: the session's ``spark.checkpoint.dir``. On a cluster that setting names
a distributed file system path that all executors and the driver can reach.
Only a local-mode session that has no such setting gets a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    app_name: str = "riverbed",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session configured for the jobs in this package.

    Adaptive query execution re-plans joins and coalesces shuffle partitions at
    run time; skew-join splitting handles hot keys; the RocksDB state store keeps
    large streaming state (all-time word counts, de-duplication keys) off the heap,
    and its changelog checkpointing uploads only the changes of each micro-batch.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. When it is unset on a local-mode session
    a temporary folder is made and registered; on a cluster an unset value is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="riverbed-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder path below the shared checkpoint folder."""
    return f"{shared_root(spark)}/riverbed/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streaming queries inside this block with ``partitions`` state partitions.

    A stateful stream fixes its shuffle and state-store partitioning when it
    first starts (later restarts read it from the checkpoint), and adaptive
    execution does not coalesce streaming shuffles, so a session-wide setting
    sized for large batch shuffles would give every micro-batch that many
    tiny tasks. The default is the cluster's default parallelism (its cores), or
    the shuffle partitions that the session sets itself if those are more.
    A query copies the session configuration when it starts, so the setting
    is restored right after.
    """
    chosen = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    wanted = partitions or max(chosen, spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Hand rows to Python workers in Arrow batches of at most ``most`` bytes.

    Spark's own bound is 64 MB, which tables of long texts reach, and the executor and
    its worker each hold several batches at a time. The setting stays for the session;
    one that is lower already is kept.
    """
    held = spark.conf.get(BATCH_SETTING, None) or ""
    if not held.rstrip("b").isdigit() or int(held.rstrip("b")) > most:
        spark.conf.set(BATCH_SETTING, str(most))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local-mode session.

    Jobs that run Python on executors (telemetry decoding, record processors,
    stateful changelogs) pickle functions by module reference. Clusters ship
    the package with ``--py-files``; a local session gets a zip added here once.
    """
    sc = spark.sparkContext
    if not _is_local(spark) or id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="riverbed-pkg-")
    archive = os.path.join(out, "riverbed.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for fname in files:
                if fname.endswith(".py"):
                    full = os.path.join(folder, fname)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
