"""Session helpers: the shared work folder and partition counts.

Jobs that write tables, stream checkpoints or cut lineage put their files under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
folder must be on shared storage; the library never falls back to a
machine-local folder there. Only a local-mode session without the setting gets
a fresh temporary folder, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of this session (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs write their tables and stream progress there"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="shelfcast-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shelfcast/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, never less than its parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def warehouse_dir(spark: SparkSession) -> str:
    """Stable folder of the sales namespace's tables, so that reruns replace them."""
    return f"{shared_dir(spark)}/shelfcast/warehouse"
