"""Session settings and the shared working folder used for job outputs and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Session settings every query relies on.

    * Time zone UTC: every time value is UTC and calendar parts depend on the session zone.
    * No constraint propagation: indicator plans carry dozens of derived columns over several
      joins and windows, and inferring constraints over them grows exponentially in the
      optimizer. Filters are written where they belong, so nothing depends on inferred ones.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.constraintPropagation.enabled", "true") != "false":
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (it points at shared storage that every executor
    and the driver can reach). Only a local-mode session without it gets a private folder, which
    is then registered as the checkpoint directory so that ``DataFrame.checkpoint`` works too.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
        )
    value = tempfile.mkdtemp(prefix="barsmith-")
    spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/barsmith/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder if Spark has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when they run in Python workers.

    Executors then need only PySpark, NumPy and pandas, not this package on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back with its partitioning.

    Used where a large intermediate result feeds several branches of one plan (a prefix scan
    reads its input for the chunk summary and again to apply the carries): without it each
    branch would rescan and reshuffle the input. The checkpoint also cuts the lineage, so a lost
    executor does not force the upstream stages to rerun.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Adaptive execution reports the partitioning of a finished plan as unknown; planning this
    # one step without it keeps the hash partitioning on the checkpoint, so later joins,
    # windows and aggregations on the same keys need no exchange.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def write_parallelism(spark: SparkSession) -> int:
    """Tasks that write a partitioned table.

    Rows are hash-partitioned on the table's partition columns so each folder gets one file,
    with an explicit task count: adaptive execution would otherwise merge small shuffle
    partitions and leave a single task creating every folder's file in turn.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
