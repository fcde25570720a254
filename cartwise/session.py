"""Session settings and the shared output location.

Jobs that write tables, models or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared
by all executors, so it survives the loss of any one of them.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that every job of this package expects. AQE coalesces small
# shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwise",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets its own.

    Raises on a cluster that names none: output in a folder that only one
    machine sees would be lost when that machine goes away.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach (for example an object-store or HDFS path)")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="cartwise-"))
    return context.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or the session's own."""
    own = ensure_checkpoint_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/")


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for a named output derived from the tables in ``data_dir``.

    Outputs of different input folders never collide: the folder holds a
    short digest of the input location as given.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cartwise/{digest}/{name}"
