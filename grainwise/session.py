"""Session settings and the shared working folder.

Jobs that write tables or keep streaming state put them under the shared
folder that the cluster names in ``spark.checkpoint.dir``. The setting is read
from the session; only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a metrics workload wants: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and
# Spark's own size check decides which lookups are broadcast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    app_name: str = "grainwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local session that lacks the setting gets a fresh folder of its own,
    kept for the life of the application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect: no local context; the setting must be present.
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set") from None
        return configured.rstrip("/")
    if not configured:
        configured = context.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach"
            )
        app = context.applicationId
        if app not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="grainwise-")
        configured = _LOCAL_FALLBACK[app]
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables and streaming state."""
    return "/".join([checkpoint_dir(spark), "grainwise", *parts])


def version_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A new path under the shared folder for one refresh of a stored result.

    Results of different source folders are apart, and a refresh writes beside
    the version before it. Readers of that one are not disturbed, and a refresh
    that stops midway leaves it whole.
    """
    source = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, *parts, source, uuid.uuid4().hex)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be checked with ``os``."""
    return path[5:] if path.startswith("file:") else path


def is_local_dir(path: str) -> bool:
    return os.path.isdir(local_path(path))
