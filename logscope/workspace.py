"""Where jobs keep the tables they write: below the cluster's checkpoint folder.

Jobs that persist results (stores, dictionaries, quarantine tables, streaming
state) write below the shared folder named by ``spark.checkpoint.dir``. The
setting is read from the session; only when it is unset and Spark runs in
local mode is a private temporary folder created, so tests and notebooks work
without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also registered with the SparkContext."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="logscope-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` alone; Spark creates it with the first table written there."""
    root = checkpoint_root(spark)
    return f"{root}/logscope-runs/{job}-{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables of one run, each in its own folder, dropped as soon as nothing reads them any more.

    Writing a step and reading it back cuts the lineage: an executor lost later
    never forces earlier steps to run again.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = new_run_dir(spark, job)
        self._made: dict[str, str] = {}
        self._saved = 0

    def folder(self, name: str) -> str:
        """A new folder of this run for the caller to write to."""
        self._made[name] = f"{self._root}/{name}-{self._saved}"
        self._saved += 1
        return self._made[name]

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and return it as read from there."""
        path = self.folder(name)
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete the named tables of this run, or all; plans that read them must have run."""
        jvm = self._spark.sparkContext._jvm
        for name in names or list(self._made):
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
