"""Where jobs write intermediate and output data.

Jobs that write (CSV reports, streaming checkpoints, intermediate tables)
use a fresh folder under the shared checkpoint folder that the cluster names
in ``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a folder of its own, in the machine's temporary space.

A returned DataFrame is lazy and may still read such a folder, so it is kept
until the caller is done: :func:`remove_run_folders` then removes every
folder that this process made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_made: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a temporary one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder that "
            "every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="larder-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path for one run of one job."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Remove one folder that :func:`run_dir` named in this process."""
    _made.remove(path)
    _delete(spark, path)


def remove_run_folders(spark: SparkSession) -> None:
    """Remove every run folder that this process made and has not removed yet.

    Call it when no DataFrame returned by an earlier job is needed any more.
    """
    while _made:
        _delete(spark, _made.pop())


class RunTables:
    """Intermediate tables of one run, in a run folder of their own.

    Writing a table cuts the plan's lineage: later steps survive the loss of
    an executor by reading the shared folder instead of running it all again.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = run_dir(spark, purpose)
        self._stored: list[tuple[DataFrame, str]] = []
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self._count += 1
        path = f"{self._folder}/{self._count:04d}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._stored.append((stored, path))
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that :meth:`save` returned and nothing reads any more."""
        for path in [p for stored, p in self._stored if any(stored is t for t in tables)]:
            _delete(self._spark, path)
        self._stored = [x for x in self._stored if not any(x[0] is t for t in tables)]
