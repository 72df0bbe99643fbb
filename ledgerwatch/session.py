"""Session settings and the shared folder that jobs use for durable state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ledgerwatch.sources.files import remove_own

# Let the JIT compile the large generated methods that the scoring network produces.
JIT_OPTIONS = "-XX:-DontCompileHugeMethods"


def build_session(master: str | None = None, app_name: str = "ledgerwatch",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans shuffles at run time, coalesces small
    partitions and splits skewed ones; timestamps are handled in UTC so that
    timestamp-without-zone columns round-trip unchanged.

    The network of a model with many features compiles into large generated methods.
    The JVM by default never JIT-compiles methods above 8,000 bytes of
    bytecode and would interpret it about four times slower, so driver and
    executors are started with ``-XX:-DontCompileHugeMethods``.  JVM options
    only apply to JVMs started by this call; on an existing cluster set
    ``spark.executor.extraJavaOptions`` the same way.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove a checkpoint once nothing refers to it any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.driver.extraJavaOptions": JIT_OPTIONS,
        "spark.executor.extraJavaOptions": JIT_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep intermediate tables there, so the folder
    must be visible to every executor (HDFS, object store or a shared mount).
    The setting is read from the session and registered with the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session has no executors elsewhere, so a private
        # folder on this machine is shared by construction.
        configured = tempfile.mkdtemp(prefix="ledgerwatch-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the checkpoint folder for job output."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh scratch location that is removed again at the end."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        remove_own(spark, path)
