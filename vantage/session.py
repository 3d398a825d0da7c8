"""Session settings and the shared working folder.

Jobs that write (ingest, store builds, models, reports, stream outputs) put
their output under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Only a session on one machine (a laptop or a
test) may leave it unset; :func:`work_dir` then makes a local one.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Settings every job relies on; a cluster session should carry them too.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "vantage") -> SparkSession:
    """A single-machine session with the defaults above, for tests and laptops."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.autoBroadcastJoinThreshold", str(32 * 1024 * 1024))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a session on one machine gets a local one if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="vantage-checkpoint-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's outputs under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    root = base.rsplit("/", 1)[0] if _is_spark_generated(base) else base
    path = "/".join([root, "vantage-work", *parts])
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def _is_spark_generated(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the configured root.
    last = path.rsplit("/", 1)[-1]
    return len(last) == 36 and last.count("-") == 4


def materialize(df):
    """Write ``df`` as a Parquet table in the shared folder and continue from the written copy.

    Used for intermediates that several later steps read (the applicant base,
    the reference/current frame, count tables): it cuts their lineage, so each
    reader scans compressed columnar files (with column pruning) instead of
    recomputing and re-planning the whole chain, and a lost executor costs a
    re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, 'intermediate')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    _made[id(written)] = (weakref.ref(written), path)
    return written


#: Folders that materialize() wrote, by the frame that reads them.
_made: dict[int, tuple] = {}


def discard(df) -> None:
    """Remove the files of a frame that :func:`materialize` returned and that no later step reads."""
    frame, path = _made.pop(id(df), (lambda: None, ""))
    if frame() is df:
        jvm = df.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark removes the shuffle files of each query as soon as the query ends.

    Otherwise they stay until the driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
