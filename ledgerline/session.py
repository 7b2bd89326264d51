"""Session settings and the shared working folder for tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on. Time zone UTC: invoice and trade times are UTC, and
# window bounds must not move with the machine's zone. AQE re-plans shuffles at run time and
# splits skewed partitions (one store holds about a tenth of all messages).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every time computation here assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``, which a cluster points at shared storage. Jobs never
    fall back to a machine-local folder: on a cluster such a folder is not visible to the other
    executors, and it disappears with the machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for tables and checkpoints"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
