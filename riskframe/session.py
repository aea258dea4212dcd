"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables that cut lineage, model folders and job outputs all go below it, so
    that a lost executor never takes them along.  When the setting is absent on
    a local master (tests, a laptop) a fresh temporary folder is taken and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/riskframe/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any Hadoop file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def materialize(df, name: str = "stage", partition_by: list[str] | None = None):
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage in one job (an RDD checkpoint would compute the plan
    twice), so a lost executor recomputes nothing upstream, and later reads
    get column pruning and filter pushdown.  Used before a table is read
    several times (k-means rounds, estimator fits, split positions).
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    return out.select(*df.columns) if partition_by else out


def side_by_side(spark: SparkSession, calls: list[Callable], at_once: int = 8) -> list:
    """The results of ``calls``, which start in order and run up to ``at_once`` at a time.

    For work that is a long row of small Spark jobs: alone, it leaves most cores idle.
    """
    with ThreadPool(min(at_once, len(calls))) as pool:
        return pool.map(lambda call: call(), list(map(inheritable_thread_target(spark), calls)), chunksize=1)
