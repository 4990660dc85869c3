"""Session helpers shared by every job: table loading and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def builder(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8):
    """A SparkSession builder with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions coalesce and skewed join partitions split at
    run time; the session zone is UTC because every date in the jobs is a UTC date.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def single_machine(spark: SparkSession) -> bool:
    """Whether all tasks run in the session's own process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, sink outputs and stream checkpoints below it, so
    that every executor sees them and a lost executor loses nothing. The setting is read
    from the session. Only a single-machine (``local``) session without the setting gets a
    fresh folder of its own, since there every task shares the one file system; on a
    cluster a missing setting is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not single_machine(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Used where a small derived table feeds several branches of a job: the expensive input
    is scanned once, and the lineage is cut so a lost executor recomputes nothing.
    """
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def ship_by_value(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value when Spark sends them to
    Python workers, so that executors need only NumPy and pandas, not this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
