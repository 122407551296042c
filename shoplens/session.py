"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for the shuffle-heavy parts of the workload.  Adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time, and its
# skew handling splits an oversized join partition into several tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing; set
    # spark.sql.shuffle.partitions high enough (total shuffle bytes / this size)
    # for the largest stage and let adaptive execution merge the small ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming group state kept in RocksDB on local disk, checkpointed to the
    # shared checkpoint folder, so state larger than memory does not fail a job.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "shoplens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the actions inside the block; the earlier ones return afterwards."""
    earlier = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in earlier.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    On a local master with neither set, a fresh folder under the system
    temporary directory is made and registered; on a cluster an unset folder
    is an error, since executors need a shared location.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for the outputs of one run of ``name``."""
    return f"{checkpoint_root(spark)}/shoplens-runs/{name}-{uuid.uuid4().hex[:12]}"
