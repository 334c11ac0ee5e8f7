"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import os
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. All times in the data model are UTC, so day and
# hour boundaries are computed in UTC whatever the cluster default is.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Payload decoding builds wide projections of conditional expressions;
    # inferring constraints over them grows combinatorially in the optimizer.
    "spark.sql.constraintPropagation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on (idempotent)."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "basketflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a local session for tests and command-line runs."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               # Remove checkpoint files of frames that are no longer referenced.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and landed tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set on the SparkContext). Only when neither is set in a local-mode
    session, as in tests, a private folder is created and registered as the
    checkpoint dir; a cluster session without one is an error, since a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for checkpoints and "
                             "landed tables")
        root = tempfile.mkdtemp(prefix="basketflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of the library's own source, so state from other code versions is not reused."""
    digest = hashlib.sha1()
    package = Path(__file__).resolve().parent
    for path in sorted(package.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(path.relative_to(package).as_posix().encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


def _state_of(spark: SparkSession, inputs: tuple[str, ...]) -> list[tuple]:
    """Size, file count and newest change of each input folder, so that changed input is a new job."""
    found = []
    for path in inputs:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            held, entries = fs.getContentSummary(hpath), fs.listStatus(hpath)
            found.append((held.getLength(), held.getFileCount(), max((x.getModificationTime() for x in entries), default=0)))
    return found


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder under the checkpoint root for one job over given inputs.

    Rerunning a job on the same inputs with the same code lands in the same
    folder, so its idempotent writes and stream checkpoints are exercised,
    not bypassed. Checkpoints left by another version of the code are never
    resumed, since their offsets and state may not fit the new plan.
    """
    tag = hashlib.sha1("|".join([*inputs, *map(str, _state_of(spark, inputs))]).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{code_fingerprint()}-{tag}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it back.

    Cuts the lineage, so the frame is neither recomputed by each consumer nor
    by a retry after an executor is lost.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists; a path without a scheme is on the default filesystem."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path exists and is a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def has_files(spark: SparkSession, pattern: str) -> bool:
    """True when a Hadoop glob pattern matches at least one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def folder_names(spark: SparkSession, pattern: str) -> set[str]:
    """The different last names of the paths that match a Hadoop glob pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {found.getPath().getName() for found in fs.globStatus(hpath) or []}
