"""Session construction and the shared scratch folder.

Written tables, checkpoints and saved models go below the folder the cluster names
in ``spark.checkpoint.dir``. A session without one gets a fresh local folder only
when Spark runs in local mode; on a cluster the setting is required, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app: str = "tabkit",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def scratch_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Uses the session's checkpoint folder. When none is set and Spark runs locally,
    a new folder is made under the system temp folder and registered as the
    checkpoint folder; on a cluster a missing setting is an error.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage visible to all executors"
        )
    local = tempfile.mkdtemp(prefix="tabkit-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    found = _configured_checkpoint_dir(spark)
    return (found or local).rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the scratch folder for one written table."""
    return f"{scratch_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"
