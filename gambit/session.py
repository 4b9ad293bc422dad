"""Session helpers: building a session for scripts and finding shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "gambit", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    AQE stays on so shuffle partitions coalesce at run time and skewed joins split;
    the session time zone is pinned to UTC because every timestamp is a naive
    processing time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session has none (a local test session, say) is one set, under
    the warehouse folder, so lineage cuts and written tables always land in a
    location every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_gambit_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this run, for the tables one job writes."""
    return f"{checkpoint_root(spark)}/gambit/{job}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def folder_exists(spark: SparkSession, folder: str) -> bool:
    files, path = _file_system(spark, folder)
    return files.exists(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written itself."""
    files, path = _file_system(spark, folder)
    files.delete(path, True)


def stage(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written as Parquet to a fresh folder and read back.

    Cuts the lineage, so that several readers share the work and each reads only its
    columns. The folder is deleted when the application ends.
    """
    spark = frame.sparkSession
    folder = new_run_folder(spark, job)
    frame.write.parquet(folder)
    files, path = _file_system(spark, folder)
    files.deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(folder)
