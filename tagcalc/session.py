"""Session settings the jobs rely on.

Intermediate tables and streaming checkpoints live under the shared folder
the cluster names in `spark.checkpoint.dir`; on a cluster nothing is written
to a machine-local folder.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: dict[str, SparkSession] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.  A session that runs on one
    machine only and names none gets a temporary folder of its own; on a
    cluster a missing setting is an error."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a folder that all executors "
                "share for their checkpoints and intermediate tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spark-shared-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run in here delete their shuffle files when they end.
    Otherwise executors keep them until the driver collects its garbage, and a
    job of many steps holds the shuffles of all of them on disk."""
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result as a Parquet table in the shared
    folder and read it back, so that a lost executor does not recompute
    every earlier step.  Parquet (rather than an RDD checkpoint) keeps the
    columns prunable and gives adaptive execution the table's size for its
    join choices.  The table is removed when the program ends, as lazy
    results may read it until then."""
    path = new_folder(df.sparkSession)
    with dropping_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession) -> str:
    """Path of a new folder that all executors share, for files that are
    needed until the program ends and are removed then."""
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    _written[path] = spark
    return path


def _delete(path: str) -> None:
    spark = _written.pop(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _delete_all() -> None:
    for path in list(_written):
        if _written[path].sparkContext._jsc is not None:
            _delete(path)
        else:
            _written.pop(path)
