"""Session settings and the shared folder for durable intermediate state.

Jobs never create a session themselves; command-line entry points and
tests use :func:`build_session`. Durable state (stream checkpoints, result
tables written to cut lineage) goes under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations


from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution (runtime broadcast
# decisions from measured sizes, partition coalescing, skew-join splitting)
# and UTC so that timestamps and dates do not shift with the host zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "stay-analytics",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable state, read from the session.

    Raises when the setting is missing: a machine-local fallback would lose
    state with its executor on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at shared storage "
            "such as a distributed file system folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default_dir: str) -> str:
    """Use the session's checkpoint folder, or set ``default_dir`` when none is set.

    Meant for tests and single-machine runs; clusters set the folder in
    their configuration.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(default_dir)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")
