"""Session helpers: time zone, checkpoint folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of instants, adaptive execution
# (coalescing small shuffles, splitting skewed join partitions) and aggregate
# push-down of min/max/count into parquet footers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventlens", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Jobs render and bucket instants in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage; it is read from the
    session. Only when it is unset in a local session (tests, a laptop) is a
    fresh local folder made, one for each application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on a cluster")
        app = spark.sparkContext.applicationId
        root = _local_roots.get(app) or tempfile.mkdtemp(prefix="eventlens-ckpt-")
        _local_roots[app] = root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's state."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
