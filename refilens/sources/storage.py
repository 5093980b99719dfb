"""Where jobs keep their outputs and intermediate tables.

Outputs of a run must live in storage every executor can reach. A cluster names
that shared folder in ``spark.checkpoint.dir``; jobs read it from the session.
Only a local-mode session without that setting gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: name a folder on shared storage (HDFS, object store) "
                    "so that jobs can write intermediate tables that survive executor loss."
                )
            current = tempfile.mkdtemp(prefix="refilens-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def work_root(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once and
    stores it columnar (an RDD checkpoint recomputes the plan to write it and
    serialises rows one by one). A lost executor then re-reads the stored table
    instead of recomputing everything before it.
    """
    spark = df.sparkSession
    path = work_root(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of any store Spark can reach; callers pass only folders they made themselves."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any store Spark can reach is a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(hadoop_path) and store.getFileStatus(hadoop_path).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder of any store Spark can reach; none where it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(hadoop_path)] if store.exists(hadoop_path) else []


class Scratch:
    """One job's intermediate tables, in a new folder under the shared checkpoint folder.

    ``store`` writes and reads back like ``materialize``; ``drop`` deletes a table
    that no later step reads, so long loops do not fill the store.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_root(spark, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            remove_folder(self.spark, f"{self.root}/{name}")
